"""Calendar column jobs and the day spine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock(value: dt.datetime) -> Column:
    """A zone-free timestamp; a plain literal would be an instant in the Python process's zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_spine(spark: SparkSession, start: dt.date, as_of: dt.date, name: str = "date_key") -> DataFrame:
    """One row per day from ``start`` to ``as_of``, both included.

    A start after ``as_of`` yields the start day alone. The spine grows
    with the date range only.
    """
    end = max(start, as_of)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(name)
    )


def spine_expr(start: dt.date, as_of: dt.date) -> Column:
    """The day spine as an array expression, for generating grids without a join."""
    end = max(start, as_of)
    return F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))


def date_in_ranges_expr(col: str | Column, ranges: Sequence[tuple[dt.date, dt.date]]) -> Column:
    """True inside any inclusive ``(first, last)`` range; constant false for none."""
    c = _c(col)
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | c.between(F.lit(lo), F.lit(hi))
    return cond


def flag_date_ranges(df: DataFrame, col: str, ranges: Sequence[tuple[dt.date, dt.date]], out: str) -> DataFrame:
    return df.withColumn(out, date_in_ranges_expr(col, ranges))


def day_of_week_expr(col: str | Column) -> Column:
    """Day of week with Sunday 0 .. Saturday 6."""
    return (F.dayofweek(_c(col)) - 1).cast("int")


def day_name_expr(col: str | Column) -> Column:
    """Three-letter English day name (``Sun``)."""
    return F.date_format(_c(col), "EEE")


def is_weekend_expr(col: str | Column) -> Column:
    return F.dayofweek(_c(col)).isin(1, 7)


def add_calendar_parts(df: DataFrame, date: str, start_seconds: str | Column | None = None) -> DataFrame:
    """``day_of_week``, ``day_of_week_name``, ``is_weekend`` and, with a clock, ``start_hour``."""
    cols = {
        "day_of_week": day_of_week_expr(date),
        "day_of_week_name": day_name_expr(date),
        "is_weekend": is_weekend_expr(date),
    }
    if start_seconds is not None:
        cols["start_hour"] = (_c(start_seconds) / 3600).cast("int")
    return df.withColumns(cols)


def years_crossed_expr(start: str | Column, end: str | Column) -> Column:
    """Calendar-year boundaries from ``start`` to ``end`` (31 Dec to 1 Jan is one)."""
    return (F.year(_c(end)) - F.year(_c(start))).cast("int")


def months_crossed_expr(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries from ``start`` to ``end``."""
    return (12 * (F.year(_c(end)) - F.year(_c(start))) + F.month(_c(end)) - F.month(_c(start))).cast("int")


def days_between_expr(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end``, negative when ``end`` is earlier."""
    return F.datediff(_c(end), _c(start)).cast("int")


def bucket_expr(col: str | Column, width: int = 10) -> Column:
    """Floor to a multiple of ``width`` (ages to decades)."""
    return (F.floor(_c(col) / width) * width).cast("int")


def add_interval_bounds(df: DataFrame, date: str, start: str, end: str) -> DataFrame:
    """Start and end timestamps on the same date and the duration in minutes.

    ``start`` and ``end`` hold seconds of day. A booking that runs past
    midnight therefore ends before it starts and has a negative duration.
    """
    base = F.to_timestamp_ntz(F.date_format(F.col(date), "yyyy-MM-dd"))
    return df.withColumns(
        {
            "reservation_start": F.timestamp_add("SECOND", F.col(start), base),
            "reservation_end": F.timestamp_add("SECOND", F.col(end), base),
            "duration_in_mins": (F.floor(F.col(end) / 60) - F.floor(F.col(start) / 60)).cast("bigint"),
        }
    )


def add_elapsed(df: DataFrame, unit: str, start: str, end: str | Column, out: str) -> DataFrame:
    """Calendar boundaries crossed from ``start`` to ``end``.

    ``unit`` is ``year`` (age, years at the club), ``month`` (tenure),
    ``day`` (days to pay, rental days) or ``day_inclusive`` (tournament length).
    """
    exprs = {
        "year": lambda: years_crossed_expr(start, end),
        "month": lambda: months_crossed_expr(start, end),
        "day": lambda: days_between_expr(start, end),
        "day_inclusive": lambda: days_between_expr(start, end) + 1,
    }
    if unit not in exprs:
        raise ValueError(f"unit must be one of {sorted(exprs)}")
    return df.withColumn(out, exprs[unit]())
