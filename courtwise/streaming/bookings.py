"""Structured Streaming front ends for the booking loaders.

Bookings arrive as files of raw export rows. A late booking (or a late
copy of one) can change its whole court-day: the deduplication, the
overlap rule and the gap tiling all look at the day as a whole. Spark
rejects non-time window functions on a stream, so every micro-batch is
handled in ``foreachBatch``:

1. the batch's raw rows are landed in a bronze table partitioned by
   booking month and batch id (an overwrite of exactly those partitions,
   so replaying a batch after a failure lands the same rows once);
2. the court-days the batch touches are recomputed from all bronze rows
   of those dates (month pruning and date-sorted files keep the read to
   the touched dates);
3. the touched partitions of the target are rewritten through the staged,
   journalled path of :mod:`courtwise.operators.incremental`.

The stream's checkpoint keeps progress, so a restart resumes without
loss or repeats, and ``availableNow`` processes what is there and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwise.operators.contract import enforce_contract
from courtwise.operators.incremental import _staged_rewrite, resume_pending
from courtwise.params import ClubParams
from courtwise.plans import facts
from courtwise.plans import occupancy as occ
from courtwise.plans.contracts import schema_of
from courtwise.plans.staging import stage_bookings
from courtwise.sources import fs
from courtwise.sources.schemas import raw_schema

DAY_KEYS = list(occ.DAY_KEYS)


def _land(batch: DataFrame, batch_id: int, bronze: str) -> None:
    """Land a batch's raw rows, partitioned by booking month and batch id, sorted by date."""
    (
        batch.withColumns({"booking_month": F.substring("startdatum", 1, 7), "batch_id": F.lit(batch_id)})
        .hint("rebalance", "booking_month")
        .sortWithinPartitions("startdatum")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("booking_month", "batch_id")
        .parquet(bronze)
    )


def _bronze_days(spark: SparkSession, bronze: str, dates: list[str]) -> DataFrame:
    """Raw rows of the given booking dates, across all batches landed so far.

    The month filter prunes partitions; the date filter is pushed into the
    Parquet scan, where the date-sorted files let row groups be skipped.
    """
    months = sorted({d[:7] for d in dates})
    rows = spark.read.parquet(bronze).filter(
        F.col("booking_month").cast("string").isin(months) & F.col("startdatum").isin(dates)
    )
    return _raw_columns(rows)


def _raw_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in raw_schema("court_usage").fields])


def _touched(batch: DataFrame) -> tuple[DataFrame, list[str]]:
    days = stage_bookings(batch).select(*DAY_KEYS).distinct()
    dates = [r[0] for r in batch.select(F.col("startdatum").cast("string")).distinct().collect()]
    return days, dates


def _rewrite(spark, target, fresh: DataFrame, touched_days: DataFrame, partition_col: str, key_days: list[str]):
    """Replace the target rows of the touched court-days by ``fresh`` rows."""
    if not fs.has_data(spark, target):
        (fresh.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(target))
        return
    current = spark.read.parquet(target).select(*fresh.columns)
    touched_parts = [
        r[0]
        for r in fresh.select(partition_col)
        .unionByName(current.join(touched_days, key_days, "left_semi").select(partition_col))
        .distinct()
        .collect()
    ]
    if not touched_parts:
        return
    kept = current.filter(F.col(partition_col).isin(touched_parts)).join(touched_days, key_days, "left_anti")
    kind = "text" if isinstance(touched_parts[0], str) else "date"
    _staged_rewrite(spark, target, kept.unionByName(fresh), partition_col, touched_parts, kind)


def stream_reservation_events(
    spark: SparkSession,
    input_dir: str,
    members: DataFrame,
    target: str,
    work_dir: str,
    params: ClubParams,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the monthly-partitioned reservation-events table from a stream of raw bookings.

    ``members`` is the member dimension, read as a static table. After all
    available input is processed the table equals the batch build.
    """
    bronze = f"{work_dir}/bronze_bookings"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        resume_pending(spark, target)
        if batch.isEmpty():
            return
        _land(batch, batch_id, bronze)
        days, dates = _touched(batch)
        staged = stage_bookings(_bronze_days(spark, bronze, dates)).join(days, DAY_KEYS, "left_semi")
        res = occ.reservations(staged)
        events = enforce_contract(facts.reservation_events(res, members, params), schema_of("fct_reservation_events"))
        events = events.withColumn("reservation_month", F.date_format("reservation_date", "yyyy-MM"))
        touched_days = days.select(*DAY_KEYS)
        _rewrite(spark, target, events, touched_days, "reservation_month", DAY_KEYS)

    _run(spark, input_dir, per_batch, f"{work_dir}/checkpoint_events", max_files_per_trigger)
    return spark.read.parquet(target)


def stream_daily_court_stats(
    spark: SparkSession,
    input_dir: str,
    target: str,
    work_dir: str,
    params: ClubParams,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain daily court utilization from a stream of raw bookings.

    Each batch restates the court-days it touches. A court seen for the first
    time brings in all its grid days, so days that never get a booking still
    have their all-available row. The table is partitioned by month.
    """
    bronze = f"{work_dir}/bronze_bookings"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        resume_pending(spark, target)
        if batch.isEmpty():
            return
        _land(batch, batch_id, bronze)
        days, dates = _touched(batch)
        # By earlier batches, not by the target: that may hold part of a write that stopped.
        earlier = spark.read.parquet(bronze).filter(F.col("batch_id") < batch_id)
        known = stage_bookings(_raw_columns(earlier)).select("court_number").distinct()
        new_courts = days.select("court_number").distinct().join(known, "court_number", "left_anti")
        new_court_days = occ.court_date_grid(new_courts, params).select(*DAY_KEYS)
        touched = days.unionByName(new_court_days).distinct()
        calendar = occ.court_date_grid(days.select("court_number").distinct(), params).select(*DAY_KEYS)
        grid = touched.join(calendar.unionByName(new_court_days), DAY_KEYS, "left_semi")
        staged = stage_bookings(_bronze_days(spark, bronze, dates)).join(days, DAY_KEYS, "left_semi")
        res = occ.reservations(staged)
        slots = occ.court_slots(res, grid, params)
        stats = enforce_contract(occ.daily_court_stats(slots, params), schema_of("fct_daily_court_stats"))
        stats = stats.withColumn("reservation_month", F.date_format("reservation_date", "yyyy-MM"))
        _rewrite(spark, target, stats, touched, "reservation_month", DAY_KEYS)

    _run(spark, input_dir, per_batch, f"{work_dir}/checkpoint_daily", max_files_per_trigger)
    return spark.read.parquet(target)


def _run(
    spark: SparkSession, input_dir: str, per_batch, checkpoint: str, max_files: int | None, source: str = "court_usage"
) -> None:
    reader = spark.readStream.schema(raw_schema(source))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(input_dir)
    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
