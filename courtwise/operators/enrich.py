"""Star-schema enrichment: left joins that keep every fact row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Mapping[str, str] | Sequence[str],
    key_as_text: bool = False,
) -> DataFrame:
    """Attach ``columns`` of ``dim`` to every ``fact`` row by a left join.

    ``dim`` must hold one row per ``dim_key``; then the join neither adds
    nor drops fact rows, and unmatched keys (orphans, NULL) get NULLs.
    ``columns`` maps dimension column to output name. With
    ``key_as_text`` the dimension key is compared as text, for facts that
    store a numeric key as a string. No broadcast is forced: adaptive
    execution broadcasts the dimension when its measured size is small and
    splits skewed fact keys otherwise.
    """
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    key = F.col(dim_key).cast("string") if key_as_text else F.col(dim_key)
    right = dim.select(key.alias("__dim_key"), *[F.col(c).alias(o) for c, o in mapping.items()])
    joined = fact.join(right, F.col(fact_key) == F.col("__dim_key"), "left")
    return joined.drop("__dim_key")


def known_keys(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact rows whose non-NULL key exists in ``dim`` (a semi-join)."""
    right = dim.select(F.col(dim_key).alias("__dim_key"))
    return fact.filter(F.col(fact_key).isNotNull()).join(
        right, F.col(fact_key) == F.col("__dim_key"), "left_semi"
    )
