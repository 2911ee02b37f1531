"""Latest known values: what was last measured at or before each of many instants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_values(points: DataFrame, readings: DataFrame, time: str, measures: Sequence[str]) -> DataFrame:
    """For each distinct instant of ``points``, every measure's latest value at or before it.

    Each measure is looked up by itself: a reading without it is passed over.
    Of several values with the same time, the largest counts. Later readings
    are never used. Returns ``time``, each measure, and ``<measure>_at``, the
    time of the reading it comes from; both are NULL without an earlier value.

    There is no key to join on, so the time line is cut into days. Values are
    carried forward inside each day in parallel; what a day starts with comes
    from a table with one row per day. Only that one, bounded by the calendar,
    is ordered as a whole.
    """
    seen = {m: F.when(F.col(m).isNotNull(), F.struct(F.col(time).alias("at"), F.col(m).alias("value"))) for m in measures}
    line = readings.filter(F.col(time).isNotNull()).select(
        time, F.lit(False).alias("__point"), *(seen[m].alias(m) for m in measures)
    ).unionByName(
        points.filter(F.col(time).isNotNull()).select(time).distinct().withColumn("__point", F.lit(True)), allowMissingColumns=True
    ).withColumn("__day", F.to_date(time))

    so_far = Window.partitionBy("__day").orderBy(time)  # rows of the same instant see each other
    within = line.withColumns({m: F.max(m).over(so_far) for m in measures}).filter("__point")
    earlier_days = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("__day").agg(*(F.max(m).alias(m) for m in measures))
    before = days.select("__day", *(F.max(m).over(earlier_days).alias(f"__{m}") for m in measures))
    found = within.join(before, "__day").withColumns({m: F.coalesce(m, f"__{m}") for m in measures})
    return found.select(
        time, *(F.col(m)["value"].alias(m) for m in measures), *(F.col(m)["at"].alias(f"{m}_at") for m in measures)
    )
