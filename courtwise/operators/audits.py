"""Data-quality audits: each returns the offending rows; an empty result passes.

The audits are plain aggregations, filters and anti-joins, so they run at
the same scale as the tables they check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtwise.functions.calendar import wall_clock


def _text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def audit_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur in two or more rows, with their count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def audit_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, null_rows)`` for each column of ``cols`` holding NULLs, from one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
        ).alias("s")
    ).select("s.*")
    return stacked.filter(F.col("null_rows") > 0)


def combination_text(cols: Sequence[str]) -> Column:
    """The parts as text joined by ``|``; a NULL part is written ``NULL``."""
    return F.concat_ws("|", *[F.coalesce(_text(c), F.lit("NULL")) for c in cols])


def audit_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Composite keys that repeat; NULL parts group like any value."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
        .select(combination_text(cols).alias("combination"), "occurrences")
    )


def audit_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside the inclusive range."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.between(F.lit(lo), F.lit(hi)))


def audit_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``field`` of ``parent``."""
    keys = parent.select(F.col(field).alias("__parent_key")).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__parent_key"), "left_anti")


def audit_string_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """As :func:`audit_relationships`, with both sides compared as text."""
    keys = parent.select(_text(field).alias("__parent_key")).distinct()
    return child.filter(F.col(col).isNotNull()).join(
        keys, _text(col) == F.col("__parent_key"), "left_anti"
    )


def audit_day_coverage(slots: DataFrame, keys: Sequence[str], minutes: str, day_minutes: int = 1440) -> DataFrame:
    """Resource-days whose slot minutes do not add up to a whole day."""
    return (
        slots.groupBy(*keys)
        .agg(F.sum(F.col(minutes).cast("bigint")).alias("total_minutes"))
        .filter(F.col("total_minutes") != F.lit(day_minutes))
    )


def audit_balanced_panel(df: DataFrame, key: str, date: str) -> DataFrame:
    """Keys whose number of distinct dates differs from the overall number.

    Both counts come from the distinct (key, date) pairs, whose exchange
    the scalar subquery reuses.
    """
    days = df.select(key, date).distinct()
    all_days = days.select(F.countDistinct(date)).scalar()
    per_key = days.groupBy(key).agg(F.count(date).alias("court_days"))
    return per_key.withColumn("all_days", all_days).filter(F.col("court_days") != F.col("all_days"))


def audit_no_future(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """Rows dated after ``as_of``; rows on ``as_of`` pass."""
    return df.filter(F.col(col) > F.lit(as_of))


def audit_dst_duplicates(df: DataFrame, ts: str) -> DataFrame:
    """Repeated timestamps other than the legal autumn clock-change repeat.

    A repeated group is legal when its timestamp is not NULL, it has exactly
    two rows and it falls in hour 2 of a Sunday between 25 and 31 October.
    Illegal groups are reported with ``unexpected duplicate timestamp
    shape``; a year with more than one legal group is reported once, at its
    earliest legal timestamp, with ``multiple DST fallback duplicate groups
    in one year``.
    """
    groups = df.groupBy(F.col(ts).alias("observation_datetime")).agg(F.count(F.lit(1)).alias("row_count"))
    groups = groups.filter(F.col("row_count") >= 2)
    t = F.col("observation_datetime")
    legal = (
        t.isNotNull()
        & (F.col("row_count") == 2)
        & (F.month(t) == 10)
        & (F.dayofweek(t) == 1)
        & F.dayofmonth(t).between(25, 31)
        & (F.hour(t) == 2)
    )
    marked = groups.withColumn("__legal", legal)
    shape = marked.filter(~F.col("__legal")).select(
        "observation_datetime",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit("unexpected duplicate timestamp shape").alias("issue_type"),
    )
    multiple = (
        marked.filter(F.col("__legal"))
        .groupBy(F.year("observation_datetime").alias("__year"))
        .agg(
            F.count(F.lit(1)).alias("__groups"),
            F.min("observation_datetime").alias("observation_datetime"),
            F.sum("row_count").cast("bigint").alias("row_count"),
        )
        .filter(F.col("__groups") > 1)
        .select(
            "observation_datetime",
            "row_count",
            F.lit("multiple DST fallback duplicate groups in one year").alias("issue_type"),
        )
    )
    return shape.unionByName(multiple)


def freshness_status(
    newest: Column, as_of: dt.datetime, warn_days: int | None, error_days: int | None
) -> tuple[Column, Column]:
    """``(age_days, status)`` of a newest timestamp as of ``as_of``.

    Age is in whole days, floored, and negative when the newest row is
    later than ``as_of``. No parseable time at all is an error.
    """
    now = wall_clock(as_of)
    clock = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    age = (F.datediff(now, newest) - (clock(now) < clock(newest)).cast("int")).cast("bigint")
    status = F.when(newest.isNull(), F.lit("error"))
    if error_days is not None:
        status = status.when(age > error_days, F.lit("error"))
    if warn_days is not None:
        status = status.when(age > warn_days, F.lit("warn"))
    return age, status.otherwise(F.lit("pass"))


def audit_freshness(
    df: DataFrame, col: str, as_of: dt.datetime, warn_days: int | None = 90, error_days: int | None = 365
) -> DataFrame:
    """One status row for a table: its newest ``col``, that row's age in days and pass/warn/error."""
    newest = df.agg(F.max(F.col(col).cast("timestamp_ntz")).alias("newest"))
    age, status = freshness_status(F.col("newest"), as_of, warn_days, error_days)
    return newest.select("newest", age.alias("age_days"), status.alias("status"))
