"""One row per key, chosen by an explicit order.

Both operators keep the ``row_number() == 1`` shape. Spark plans it with a
``WindowGroupLimit`` on each side of the shuffle: every map task keeps
only its best row per key before anything is exchanged, so repeated
copies collapse early and a hot key that holds a large share of the rows
never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[tuple[str, str]]


def dedup_first(df: DataFrame, keys: Sequence[str], order: Order = (), nulls_last: bool = True) -> DataFrame:
    """Keep, per ``keys``, the row that sorts first by ``order``.

    ``order`` lists ``(column, "asc" | "desc")`` pairs. Remaining ties are
    broken by the other columns in ascending order, so the survivor is
    deterministic and any other engine can repeat it. NULLs sort last by default.
    Exact copies collapse to one row.
    """
    keys = list(keys)
    ordered = [name for name, _ in order]
    others = [c for c in df.columns if c not in keys and c not in ordered]
    if not ordered and not others:
        return df.select(*keys).distinct()

    def sort_key(name: str, direction: str):
        col = F.col(name)
        if direction == "desc":
            return col.desc_nulls_last() if nulls_last else col.desc_nulls_first()
        return col.asc_nulls_last() if nulls_last else col.asc_nulls_first()

    spec = [sort_key(n, d) for n, d in order] + [sort_key(c, "asc") for c in others]
    w = Window.partitionBy(*keys).orderBy(*spec)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def dedup_stable(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with no business order: the smallest by all other columns."""
    return dedup_first(df, keys, ())
