"""The published weather table from a stream of hourly readings.

Of several readings for one time, the table keeps the smallest by their
measures. That choice does not depend on the order in which they arrive,
so each micro-batch is merged with the rows already written for its
months: however late a reading is, it counts. A batch that runs again
after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwise.operators.contract import enforce_contract
from courtwise.operators.incremental import _staged_rewrite, first_load, is_loaded, resume_pending
from courtwise.plans import facts
from courtwise.plans.contracts import schema_of
from courtwise.plans.staging import stage_weather
from courtwise.streaming.bookings import _run

MONTH = "weather_month"
UNDATED = "undated"  # the month of readings without a valid time


def merge_readings(spark: SparkSession, target: str, raw: DataFrame) -> None:
    """Merge raw readings into the weather table at ``target``, rewriting only their months."""
    resume_pending(spark, target)
    fresh = stage_weather(raw).select("datetime", *facts.WEATHER_MEASURES)
    month = F.coalesce(F.date_format("datetime", "yyyy-MM"), F.lit(UNDATED))
    merged = lambda readings: enforce_contract(facts.weather(readings), schema_of("fct_weather")).withColumn(MONTH, month)
    if not is_loaded(spark, target):
        first_load(spark, merged(fresh), target, MONTH)
        return
    touched = [row[0] for row in fresh.select(month).distinct().collect()]
    written = spark.read.parquet(target).filter(F.col(MONTH).isin(touched)).select(*fresh.columns)
    _staged_rewrite(spark, target, merged(written.unionByName(fresh)), MONTH, touched, "text")


def stream_weather(spark: SparkSession, input_dir: str, target: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all readings that have arrived, then stop; equals a batch build over all of them.

    Progress is kept below ``work_dir``, so the next run goes on from there.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge_readings(spark, target, batch)

    _run(spark, input_dir, per_batch, f"{work_dir}/checkpoint_weather", max_files_per_trigger, source="weather_data")
    return spark.read.parquet(target).drop(MONTH)
