"""Set operations by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_violations(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns (audit findings, slot kinds)."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """Deduplicating union. Prefer :func:`union_violations` when the parts are disjoint:
    the ``distinct`` costs a shuffle."""
    return union_violations(dfs).distinct()
