"""Scans of the declared raw sources (one Parquet dataset per source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwise.sources.schemas import raw_schema


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project and cast a frame onto the declared schema of source ``name``.

    Every declared column must be present; its values are cast to the
    declared type (a no-op when the file already matches). Undeclared
    columns are dropped, so later stages prune to what they use.
    """
    schema = raw_schema(name)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"source {name!r} lacks declared columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def scan_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source from ``source_dir`` with its declared schema."""
    return conform(spark.read.parquet(source_path(source_dir, name)), name)
