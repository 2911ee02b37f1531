"""Interval operators on bookable resources.

Intervals are ``(resource..., day, start, end)`` with ``start`` and ``end``
in seconds of day; touching ends do not overlap. Every operator works on
one resource-day at a time, partitioned by the key columns, so a group
is one resource's day and stays small however many resources and days
there are. The central operator, :func:`tile_days`, needs a single
shuffle: bookings and grid cells meet in the same window partition and
every slot kind is generated in that one pass.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtwise.operators.dedup import dedup_first
from courtwise.params import SECONDS_PER_DAY


def _day_window(keys: Sequence[str], start: str):
    return Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first())


def mark_overlaps(df: DataFrame, keys: Sequence[str], start: str, end: str, out: str = "blocking_end") -> DataFrame:
    """Add ``out``: the largest end among all earlier-starting rows of the group.

    A row survives the overlap rule when ``out`` is NULL (it is first) or its
    start is at or after ``out``. Rejected rows still raise the running
    maximum, so they block later rows too. Starts must be unique per group.
    """
    w = _day_window(keys, start).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out, F.max(end).over(w))


def survives_expr(start: str, blocking_end: str = "blocking_end") -> Column:
    return F.col(blocking_end).isNull() | (F.col(start) >= F.col(blocking_end))


def reject_overlaps(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Keep rows whose start is at or after the maximum end of all earlier rows."""
    marked = mark_overlaps(df, keys, start, end, "__blocking_end")
    return marked.filter(survives_expr(start, "__blocking_end")).drop("__blocking_end")


def interval_gaps(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Free intervals wherever one row's end is strictly before the next row's start.

    Returns ``keys`` plus ``gap_start`` and ``gap_end``.
    """
    w = _day_window(keys, start)
    nxt = F.lead(start).over(w)
    return (
        df.select(*keys, F.col(end).alias("gap_start"), nxt.alias("gap_end"))
        .filter(F.col("gap_end").isNotNull() & (F.col("gap_start") < F.col("gap_end")))
    )


def edge_gaps(df: DataFrame, keys: Sequence[str], start: str, end: str, open_s: int, close_s: int) -> DataFrame:
    """Free time from opening to the first start and from the last end to closing, when not empty.

    ``df`` holds non-overlapping intervals. Returns ``keys``, ``gap_start``,
    ``gap_end``; one aggregate per group.
    """
    bounds = df.groupBy(*keys).agg(F.min(start).alias("__first"), F.max(end).alias("__last"))
    head = bounds.select(*keys, F.lit(open_s).alias("gap_start"), F.col("__first").alias("gap_end")).filter(
        F.col("gap_end") > F.col("gap_start")
    )
    tail = bounds.select(*keys, F.col("__last").alias("gap_start"), F.lit(close_s).alias("gap_end")).filter(
        F.col("gap_end") > F.col("gap_start")
    )
    return head.unionByName(tail)


def empty_days(grid: DataFrame, bookings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Grid cells without any booking (an anti-join on the day keys)."""
    return grid.join(bookings.select(*keys).distinct(), list(keys), "left_anti")


def prefer_real_slot(slots: DataFrame, keys: Sequence[str], start: str, booking_id: str) -> DataFrame:
    """One slot per ``keys`` + ``start``: a real booking ahead of filler (NULL id)."""
    return dedup_first(slots, [*keys, start], [(booking_id, "asc")])


def _slot(cond: Column, s: Column, e: Column, kind: Column, text: Column, booking: Column) -> Column:
    value = F.struct(
        s.cast("int").alias("slot_start"),
        e.cast("int").alias("slot_end"),
        kind.cast("string").alias("slot_type"),
        text.cast("string").alias("slot_description"),
        booking.cast("string").alias("slot_booking_id"),
    )
    return F.when(cond, value)


def tile_days(
    bookings: DataFrame,
    grid: DataFrame,
    keys: Sequence[str],
    open_s: int,
    close_s: int,
    *,
    start: str = "start_s",
    end: str = "end_s",
    booking_id: str = "reservation_id",
    booking_type: str = "reservation_type",
    booking_text: str = "event_description",
    available_type: str = "Beschikbaar",
    closed_type: str = "Gesloten",
    not_booked_text: str = "Niet geboekt",
    closed_text: str = "Club niet open",
) -> DataFrame:
    """Cover every grid resource-day with slots, from midnight to midnight.

    ``bookings`` must be deduplicated on ``keys`` + ``start`` and already
    inside opening hours. Per resource-day the result holds:

    * each booking that survives the overlap rule (:func:`reject_overlaps`);
    * an available slot between consecutive survivors that do not touch
      (``not_booked_text``);
    * an available slot from opening to the first survivor and from the last
      survivor to closing, when not empty (``closed_text``);
    * for a grid cell without survivors, one available slot over the whole
      opening hours (``not_booked_text``);
    * for every grid cell, closed slots from midnight to opening and from
      closing to midnight (end 86,400).

    Bookings on days outside the grid get their gaps but no closed slots.
    Output: ``keys``, ``slot_start``, ``slot_end``, ``slot_type``,
    ``slot_description``, ``slot_booking_id``. One shuffle on ``keys``.
    """
    keys = list(keys)
    b = bookings.select(
        *keys,
        F.col(start).cast("int").alias("__s"),
        F.col(end).cast("int").alias("__e"),
        F.col(booking_id).cast("string").alias("__id"),
        F.col(booking_type).cast("string").alias("__type"),
        F.col(booking_text).cast("string").alias("__text"),
        F.lit(False).alias("__grid"),
    )
    g = grid.select(
        *keys,
        F.lit(None).cast("int").alias("__s"),
        F.lit(None).cast("int").alias("__e"),
        F.lit(None).cast("string").alias("__id"),
        F.lit(None).cast("string").alias("__type"),
        F.lit(None).cast("string").alias("__text"),
        F.lit(True).alias("__grid"),
    )
    rows = b.unionByName(g)
    w = _day_window(keys, "__s")
    rows = rows.withColumn("__block", F.max("__e").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.filter(F.col("__grid") | F.col("__block").isNull() | (F.col("__s") >= F.col("__block")))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.select(
        *keys,
        "__s",
        "__e",
        "__id",
        "__type",
        "__text",
        "__grid",
        F.lag("__s").over(w).alias("__prev"),
        F.lead("__s").over(w).alias("__next"),
        F.count("__s").over(whole).alias("__n"),
    )
    s, e, nxt = F.col("__s"), F.col("__e"), F.col("__next")
    is_grid, is_booking = F.col("__grid"), ~F.col("__grid")
    lit_open, lit_close = F.lit(open_s), F.lit(close_s)
    avail, closed = F.lit(available_type), F.lit(closed_type)
    free_text, shut_text = F.lit(not_booked_text), F.lit(closed_text)
    none = F.lit(None).cast("string")
    slots = F.array(
        _slot(is_grid, F.lit(0), lit_open, closed, shut_text, none),
        _slot(is_grid, lit_close, F.lit(SECONDS_PER_DAY), closed, shut_text, none),
        _slot(is_grid & (F.col("__n") == 0), lit_open, lit_close, avail, free_text, none),
        _slot(is_booking, s, e, F.col("__type"), F.col("__text"), F.col("__id")),
        _slot(is_booking & F.col("__prev").isNull() & (s > lit_open), lit_open, s, avail, shut_text, none),
        _slot(is_booking & nxt.isNotNull() & (e < nxt), e, nxt, avail, free_text, none),
        _slot(is_booking & nxt.isNull() & (e < lit_close), e, lit_close, avail, shut_text, none),
    )
    return rows.select(*keys, F.inline(F.filter(slots, lambda x: x.isNotNull())))


def greedy_schedule(
    df: DataFrame, keys: Sequence[str], start: str, end: str, kept: str = "kept"
) -> DataFrame:
    """Mark the rows a greedy scheduler keeps, per group in ascending start order.

    A row is kept when nothing is kept yet in its group or its start is at
    or after the end of the most recently kept row; rejected rows never
    block later ones. The decision is sequential, so it runs as a streaming
    pass over partitions sorted by ``keys`` and ``start`` (one Python state
    machine per partition, Arrow batches in and out); a group never has to
    fit in memory at once.
    """
    keys = list(keys)
    out_schema = T.StructType(df.schema.fields + [T.StructField(kept, T.BooleanType(), False)])
    sorted_df = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, start)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key: tuple | None = None
        last_end = None
        for pdf in batches:
            flags = []
            key_cols = [pdf[k].tolist() for k in keys]
            starts = pdf[start].tolist()
            ends = pdf[end].tolist()
            for i in range(len(pdf)):
                key = tuple(col[i] for col in key_cols)
                if key != current_key:
                    current_key, last_end = key, None
                if last_end is None or starts[i] >= last_end:
                    flags.append(True)
                    last_end = ends[i]
                else:
                    flags.append(False)
            yield pdf.assign(**{kept: flags})

    return sorted_df.mapInPandas(run, out_schema)


def bucket_overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Pairs of rows that share ``keys`` and whose intervals overlap.

    Overlap is strict (``l.start < r.end`` and ``r.start < l.end``). Each
    side is exploded into the fixed time buckets it covers and the sides
    are equi-joined on ``keys`` + bucket, so only rows that are close in
    time meet; a pair is emitted once, in the bucket where the later of
    the two starts falls. Column names of the two sides must not clash
    apart from ``keys``.
    """
    keys = list(keys)
    ls, le = left_span
    rs, re_ = right_span

    def buckets(df: DataFrame, s: str, e: str, name: str) -> DataFrame:
        first = F.floor(F.col(s) / bucket_seconds).cast("int")
        # An interval without length lies in the bucket of its start.
        last = F.floor(F.greatest(F.col(e) - 1, F.col(s)) / bucket_seconds).cast("int")
        return df.filter(F.col(e) >= F.col(s)).withColumn(name, F.explode(F.sequence(first, last)))

    lb = buckets(left, ls, le, "__bucket")
    rb = buckets(right, rs, re_, "__bucket")
    pairs = lb.join(rb, keys + ["__bucket"], "inner")
    later_start = F.greatest(F.col(ls), F.col(rs))
    return pairs.filter(
        (F.col(ls) < F.col(re_))
        & (F.col(rs) < F.col(le))
        & (F.floor(later_start / bucket_seconds).cast("int") == F.col("__bucket"))
    ).drop("__bucket")


def peak_in_progress(df: DataFrame, keys: Sequence[str], start: str, end: str, bucket_seconds: int = 3600) -> DataFrame:
    """The largest number of intervals in progress at once, per group and time bucket.

    Returns ``keys``, ``bucket`` (from 0), ``peak`` and ``peak_start``, the
    earliest second of day with that number; buckets without an interval have
    no row, and intervals without length are never in progress. Starts and
    ends are summed per second before they are ordered, so a group holds at
    most one row per second of its bucket.
    """
    keys = [*keys, "bucket"]
    first, last = F.floor(F.col(start) / bucket_seconds), F.floor((F.col(end) - 1) / bucket_seconds)
    parts = df.filter(F.col(end) > F.col(start)).withColumn("bucket", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    steps = F.array(
        F.struct(F.greatest(F.col(start), F.col("bucket") * bucket_seconds).cast("int").alias("at"), F.lit(1).alias("change")),
        F.struct(F.least(F.col(end), (F.col("bucket") + 1) * bucket_seconds).cast("int").alias("at"), F.lit(-1).alias("change")),
    )
    changes = parts.select(*keys, F.inline(steps)).groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy(*keys).orderBy("at"))
    levels = changes.select(*keys, F.struct(running.alias("n"), (-F.col("at")).alias("earliest")).alias("level"))
    return levels.groupBy(*keys).agg(F.max("level").alias("level")).select(
        *keys, F.col("level.n").alias("peak"), (-F.col("level.earliest")).alias("peak_start")
    )


def place_intervals(
    df: DataFrame, day: str, resource: str, start: str, end: str, fixed: str, resources: str | Sequence[int], out: str
) -> DataFrame:
    """Give each interval that is not ``fixed`` a free resource on its day, or NULL if all are taken.

    ``fixed`` intervals keep their resource and must not overlap on it.
    ``resources`` lists the resources to choose from, or names an array column
    that does so for each row, which takes far more memory. The others are placed in order of start, end and own resource, on their own
    resource if it is free and else on the first free one. As nothing placed
    moves again, an interval left over fits nowhere. Returns the rows that
    were to be placed, with ``out``. One group is one day over all resources.
    """
    kept = [f for f in df.schema.fields if f.name != fixed and f.name != resources]
    schema = T.StructType([*kept, T.StructField(out, T.LongType())])
    shared = None if isinstance(resources, str) else sorted(resources)
    known = set(shared or ())

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        # Per resource, starts and ends of its intervals; both ascend, as nothing overlaps.
        taken: dict[int, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
        stay = rows[rows[fixed] & rows[resource].notna()].sort_values([start, end])
        for where, s, e in zip(stay[resource], stay[start], stay[end], strict=True):
            taken[int(where)][0].append(s)
            taken[int(where)][1].append(e)
        move = rows[~rows[fixed]].sort_values([start, end, resource])
        found: list[int | None] = []
        # What is taken for an interval stays taken, so the next equal one goes on from there.
        passed: dict[tuple, int] = defaultdict(int)

        def fits(where: int, s: int, e: int) -> bool:
            starts, ends = taken[where]
            i = bisect_right(ends, s)  # the first interval that ends later
            if i < len(starts) and starts[i] < e:
                return False
            starts.insert(i, s)
            ends.insert(i, e)
            return True

        for own, s, e, choice in zip(move[resource], move[start], move[end], repeat(shared) if shared is not None else move[resources]):
            ordered = shared if shared is not None else tuple(sorted(map(int, choice)))
            interval = (s, e) if shared is not None else (s, e, ordered)
            place_at = int(own) if own in (known if shared is not None else ordered) and fits(int(own), s, e) else None
            while place_at is None and passed[interval] < len(ordered):
                if fits(ordered[passed[interval]], s, e):
                    place_at = ordered[passed[interval]]
                else:
                    passed[interval] += 1
            found.append(place_at)
        return move[[f.name for f in kept]].assign(**{out: pd.array(found, dtype="Int64")})

    return df.groupBy(day).applyInPandas(place, schema)
