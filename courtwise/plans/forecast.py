"""Forecast of court demand: booked slots per court and day of the coming month."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT_MONTHS = 2
PRIOR_DAYS = 10  # days of the club's mean that a court's own figures are mixed with
RIDGE = 1.0
FEATURES = ("one", "level", "recent", "weekday", "last_year")


def _sums(days: DataFrame, keys: list[str]) -> DataFrame:
    """Booked slots and days per key, over the history only; a future month has none."""
    return days.groupBy(*keys).agg(F.sum("past_slots").alias("slots"), F.count("past_slots").alias("days"))


def _with_features(days: DataFrame, club_mean: float) -> DataFrame:
    """What was known about each court-day before its month began.

    Windows run over monthly sums per court, so they span the months of one
    court, never its days.
    """
    before = lambda keys, low, high: Window.partitionBy(*keys).orderBy("month").rangeBetween(low, high)
    mean = lambda window, prior: (F.coalesce(F.sum("slots").over(window), F.lit(0)) + PRIOR_DAYS * prior) / (F.coalesce(F.sum("days").over(window), F.lit(0)) + PRIOR_DAYS)
    always, court = Window.unboundedPreceding, ["court_number"]
    levels = _sums(days, ["court_number", "month"]).withColumn("level", mean(before(court, always, -1), F.lit(club_mean))).select(
        "court_number", "month", "level", mean(before(court, -RECENT_MONTHS, -1), F.col("level")).alias("recent"), mean(before(court, -12, -12), F.col("level")).alias("last_year")
    )
    by_weekday = _sums(days, ["court_number", "weekday", "month"]).join(levels.select("court_number", "month", "level"), ["court_number", "month"])
    by_weekday = by_weekday.select("court_number", "weekday", "month", mean(before(["court_number", "weekday"], always, -1), F.col("level")).alias("weekday_mean"))
    return days.join(levels, ["court_number", "month"]).join(by_weekday, ["court_number", "weekday", "month"]).withColumns(
        {"one": F.lit(1.0), "weekday": F.col("weekday_mean") - F.col("level")}
    )


def forecast_court_demand(daily: DataFrame, last_day: dt.date) -> DataFrame:
    """``predicted_slots`` beside the actual ``booked_slots`` for every court-day after ``last_day``.

    A linear model of a court's long-term, recent, weekday and last year's
    means, each as known before the month in question. It learns from all
    earlier months how well these foretold the bookings. Spark sums the
    products of the features into one row, from which the weights are solved.
    Nothing after ``last_day`` enters a forecast. A court without history
    gets the club's mean.
    """
    past = F.col("reservation_date") <= F.lit(last_day)
    days = daily.select("court_number", "reservation_date", "booked_slots").withColumns({
        "month": (F.year("reservation_date") * 12 + F.month("reservation_date")).cast("long"),
        "weekday": F.dayofweek("reservation_date"),
        "past_slots": F.when(past, F.col("booked_slots")),
    })
    club_mean = float(days.agg(F.avg("past_slots")).first()[0] or 0.0)
    known = _with_features(days, club_mean)

    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs]
    targets = [F.sum(F.col(name) * F.col("past_slots")) for name in FEATURES]
    sums = [float(value or 0) for value in known.filter("past_slots IS NOT NULL").agg(*products, *targets).first()]
    # Without evidence, the model keeps to the court's long-term mean.
    gram, prior = RIDGE * np.eye(len(FEATURES)), np.array([float(name == "level") for name in FEATURES])
    wanted = gram @ prior + np.array(sums[len(pairs):])
    for (i, j), value in zip(pairs, sums, strict=False):
        gram[i, j] += value
        gram[j, i] += value if i != j else 0
    weights = np.linalg.solve(gram, wanted)
    predicted = sum((F.lit(float(weight)) * F.col(name) for weight, name in zip(weights, FEATURES, strict=True)), F.lit(0.0))
    return known.filter(~past).select("court_number", "reservation_date", "booked_slots", F.greatest(predicted, F.lit(0.0)).alias("predicted_slots"))
