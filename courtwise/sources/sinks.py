"""Sinks: full-replace tables, partitioned tables and temporary views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Create or fully replace the Parquet table at ``path``.

    With ``partition_by`` and the session in dynamic partition-overwrite
    mode, an overwrite replaces only the partitions present in ``df``.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return the stored table.

    Reading the table back cuts the lineage: later jobs start from the
    written files, not from a re-run of the plan that made them.
    """
    write_table(df, path, partition_by=partition_by)
    return read_table(df.sparkSession, path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df
