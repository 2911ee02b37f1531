"""Intermediate results as tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_path
from ..sources.fs import remove_own


def stored(df: DataFrame, label: str, scratch: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which cuts its lineage and lets Spark know its size.

    The path is added to ``scratch``, if given, for ``remove_stored``.
    """
    df.write.parquet(path := new_work_path(df.sparkSession, label))
    if scratch is not None:
        scratch.append(path)
    return df.sparkSession.read.parquet(path)


def remove_stored(spark: SparkSession, scratch: list[str]) -> None:
    """Remove stored tables that nothing reads any more, lazy results included."""
    while scratch:
        remove_own(spark, scratch.pop())
