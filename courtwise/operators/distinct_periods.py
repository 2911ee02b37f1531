"""Exact distinct counts for any period, from one small additive table.

A member is counted in a period at their first active day in it. That is the
one active day whose previous active day lies before the period. So a table
of how many members were active on a day, by their previous active day, gives
the exact count of any period as a plain sum.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_by_previous_day(events: DataFrame, member: str, day: str, segment: Sequence[str]) -> DataFrame:
    """The table to store: ``segment``, ``day``, ``previous_day``, ``members`` and ``events``.

    A member must have one segment. Rows without a member or day are left out.
    Events are first counted per member and day, so a member with very many of
    them has one row a day.
    """
    days = events.filter(F.col(member).isNotNull() & F.col(day).isNotNull()).groupBy(*segment, member, F.col(day).alias("day")).agg(
        F.count(F.lit(1)).alias("events")
    )
    previous = F.lag("day").over(Window.partitionBy(member).orderBy("day"))
    return days.withColumn("previous_day", previous).groupBy(*segment, "day", "previous_day").agg(
        F.count(F.lit(1)).alias("members"), F.sum("events").alias("events")
    )


def count_period(activity: DataFrame, first: dt.date, last: dt.date, segment: Sequence[str]) -> DataFrame:
    """Distinct ``members`` and ``events`` per segment from ``first`` to ``last``, both included."""
    new = F.col("previous_day").isNull() | (F.col("previous_day") < F.lit(first))
    return activity.filter(F.col("day").between(F.lit(first), F.lit(last))).groupBy(*segment).agg(
        F.coalesce(F.sum(F.when(new, F.col("members"))), F.lit(0)).alias("members"), F.sum("events").alias("events")
    )


def count_month_runs(activity: DataFrame, first: dt.date, last: dt.date, segment: Sequence[str]) -> DataFrame:
    """The same for every run of whole months between the months of ``first`` and ``last``.

    Returns ``first_month`` and ``last_month`` (``yyyy-MM``), the segment,
    ``members`` and ``events``, for runs with at least one event. Days are
    summed to months first; each month then adds to the runs it lies in.
    """
    number = lambda c: F.year(c) * 12 + F.month(c) - 1
    low, high = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    months = activity.groupBy(*segment, number("day").alias("month"), number("previous_day").alias("previous")).agg(
        F.sum("members").alias("members"), F.sum("events").alias("events")
    ).filter(F.col("month").between(low, high))
    new = F.col("previous").isNull() | (F.col("previous") < F.col("start"))
    added = months.withColumn("start", F.explode(F.sequence(F.lit(low), F.col("month")))).groupBy(*segment, "start", "month").agg(
        F.coalesce(F.sum(F.when(new, F.col("members"))), F.lit(0)).alias("members"), F.sum("events").alias("events")
    )
    run = Window.partitionBy(*segment, "start").orderBy("month")
    until_next = F.coalesce(F.lead("month").over(run) - 1, F.lit(high))  # months without events repeat the sum
    runs = added.select(
        *segment, "start", "month", until_next.alias("until"), F.sum("members").over(run).alias("members"), F.sum("events").over(run).alias("events")
    ).withColumn("end", F.explode(F.sequence("month", "until")))
    text = lambda c: F.format_string("%04d-%02d", F.floor(F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"))
    return runs.select(text("start").alias("first_month"), text("end").alias("last_month"), *segment, "members", "events")
