"""Surrogate and natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def surrogate_key_expr(*parts: str | Column, sep: str = "-", null_text: str = "_null_") -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``sep``; NULL parts use a sentinel."""
    texts = [F.coalesce(_c(p).cast("string"), F.lit(null_text)) for p in parts]
    return F.md5(F.concat_ws(sep, *texts))


def natural_key_expr(*parts: str | Column, sep: str = "_") -> Column:
    """Readable key such as ``1_2023-06-15_08:00:00``; NULL if any part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_c(p).cast("string"))
    return F.concat(*pieces)
