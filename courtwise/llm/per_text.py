"""Run a Python function over the texts of a DataFrame, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int = 0, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def joined(parts: pa.LargeBinaryArray, order: np.ndarray, borders: np.ndarray) -> list[bytes]:
    """Lay ``parts`` out in ``order`` and cut the result at ``borders``, which are places in ``order``."""
    _, offsets, data = parts.take(pa.array(order)).buffers()
    laid = memoryview(data or b"")
    return [bytes(laid[a:b]) for a, b in pairwise(np.frombuffer(offsets, np.int64)[borders].tolist())]


def kept_columns(df: DataFrame, keep: list[str] | None, text: str, added: list[str]) -> list[str]:
    """Columns to carry along: ``keep``, or all but the text; new columns replace old ones of their name."""
    new = {name.lower() for name in added}
    return [c for c in (keep if keep is not None else [c for c in df.columns if c != text]) if c.lower() not in new]


def map_texts(
    df: DataFrame,
    text: str,
    keep: list[str] | None,
    added: str,
    start: Callable[[], Callable[[list[str]], list]],
) -> DataFrame:
    """Add columns computed from each text.

    ``start()`` runs once a task and returns the function that turns a
    list of texts (null: empty) into one list or array per added column.
    ``added`` is their DDL schema. The text itself is only carried along if
    ``keep`` names it.
    """
    fields = T._parse_datatype_string(added).fields
    carried = kept_columns(df, keep, text, [f.name for f in fields])
    schema = T.StructType([df.schema[c] for c in carried] + fields)
    renamed = df.select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"), *(F.col(f"`{c}`") for c in carried))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch):
                columns = compute(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], *(c if isinstance(c, pa.Array) else pa.array(c, to_arrow(f.dataType)) for c, f in zip(columns, fields, strict=True))],
                    names=schema.names,
                )

    return renamed.mapInArrow(run, schema)


def to_arrow(kind: T.DataType) -> pa.DataType:
    """The Arrow type of a Spark type, for the types that these operators add."""
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
