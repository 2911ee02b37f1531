"""Row predicates and derived flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def within_hours_expr(start: str | Column, end: str | Column, open_s: int, close_s: int) -> Column:
    """Inside opening hours: ``start >= open``, ``end <= close`` and ``end > start``.

    Rows outside are dropped by the caller, never clipped.
    """
    s, e = _c(start), _c(end)
    return (s >= F.lit(open_s)) & (e <= F.lit(close_s)) & (e > s)


def within_hours(df: DataFrame, start: str, end: str, open_s: int, close_s: int) -> DataFrame:
    return df.filter(within_hours_expr(start, end, open_s, close_s))


def ideal_weather_expr(
    temperature: str | Column,
    precipitation: str | Column,
    wind_speed: str | Column,
    t_lo: float = 10,
    t_hi: float = 35,
    max_wind: float = 20,
) -> Column:
    """Good tennis weather: temperature in [10, 35], no rain, wind at most 20.

    Three-valued: NULL when a term is NULL and no term is false.
    """
    return (
        _c(temperature).between(F.lit(t_lo), F.lit(t_hi))
        & (_c(precipitation) == F.lit(0))
        & (_c(wind_speed) <= F.lit(max_wind))
    )


def flag_ideal_weather(df: DataFrame, temp: str, precip: str, wind: str, out: str = "ideal_weather") -> DataFrame:
    return df.withColumn(out, ideal_weather_expr(temp, precip, wind))


def precipitation_alerts(df: DataFrame, col: str = "precipitation", mm: float = 2.0) -> DataFrame:
    """Rows whose precipitation is strictly above ``mm``."""
    return df.filter(F.col(col) > F.lit(mm))


def equals_expr(col: str | Column, value: str) -> Column:
    """Exact, case-sensitive equality; NULL in gives NULL out."""
    return _c(col) == F.lit(value)


def derive_flags(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add boolean flag columns from named rules; NULL inputs give NULL flags."""
    return df.withColumns(rules)
