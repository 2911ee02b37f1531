"""Raw ingest: headed CSV extracts to one landed table without personal data.

Steps, in order: read each extract (comma or semicolon, optional UTF-8
byte-order mark), drop personal columns under their original header
spelling, sanitize the remaining headers, stack the extracts by column
name, and write the landed table. Values stay text exactly as in the
files; empty fields are NULL. Every step is a projection; only a record
that lies across two blocks of a large file is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtwise.sources.schemas import BOOKING_PII, MEMBER_PII
from courtwise.sources.sinks import publish

BOM = "\ufeff"


# Marks a quoted empty field while parsing, so it stays an empty string
# while an unquoted empty field becomes NULL.
_QUOTED_EMPTY = "\u0001courtwise-empty\u0001"

END_STATES = pa.schema({"file": pa.int64(), "block": pa.int64(), "closed": pa.bool_(), "opened": pa.bool_()})
PIECES = pa.schema({"value": pa.string(), "file": pa.int64(), "block": pa.int64(), "opens": pa.bool_()})


def _left_open(sep: str) -> re.Pattern:
    """Matches a line that ends inside a quoted field; a quote opens a field only at its start."""
    rest, quoted = f"(?:(?!{re.escape(sep)}).)*+", '"(?:[^"]++|"")*+'
    return re.compile(rf'(?:(?:{quoted}"{rest}|(?!"){rest}){re.escape(sep)})*+{quoted}\Z', re.DOTALL)


def _open_blocks(lines: DataFrame, sep: str) -> dict[int, tuple[list[int], list[bool]]]:
    """Per file, the blocks that hold quotes, and whether each ends inside a quoted field.

    How a block begins is not known while it is read, so each is followed
    from both beginnings; one row a block comes back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_open, ends = _left_open(sep), {}
        for batch in batches:
            for line, *block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                closed, opened = ends.get(tuple(block), (False, True))
                after = {state: bool(left_open.match('"' + line if state else line)) for state in {closed, opened}}
                ends[tuple(block)] = after[closed], after[opened]
        rows = [(*block, *states) for block, states in ends.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "block", "closed", "opened"), r, strict=True)) for r in rows], END_STATES)

    found: dict[int, tuple[list[int], list[bool]]] = {}
    for file, block, closed, opened in sorted(lines.filter(F.contains("value", F.lit('"'))).mapInArrow(run, "file long, block long, closed boolean, opened boolean").collect()):
        blocks, states = found.setdefault(file, ([], []))
        states.append(opened if states and states[-1] else closed)
        blocks.append(block)
    return found


def _records(spark: SparkSession, paths: str | list[str], sep: str) -> DataFrame:
    """The records of headed CSV files as text, in ``value``, without the headers.

    A record may span lines, so a file is cut into lines first, by any number
    of tasks, and lines are joined again where a quoted field goes on. Pieces
    of a record that lies across two blocks of a file meet in a shuffle.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )
    first = lines.filter("block = 0").first()
    ending = "\r" if first and first["value"].endswith("\r") else ""
    states = _open_blocks(lines, sep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_open = _left_open(sep)
        at, header, opens, waiting = None, False, True, []  # of the block being read
        out: list[tuple] = []

        def add(last: bool = False) -> None:
            """Hand on the lines that wait, as a record or as a piece of one."""
            nonlocal header, opens, waiting
            text = "\n".join(waiting)
            text = text if last else text.removesuffix(ending)
            if last or not opens:
                out.append((text, *at, opens))
            elif text and header:
                header = False
            elif text:
                out.append((text, *at, None))
            opens, waiting = True, []

        for batch in batches:
            for line, *block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != at:
                    if waiting:
                        add(last=True)
                    at, header = block, block[1] == 0
                    blocks, ends = states.get(block[0], ([], []))
                    before = bisect_left(blocks, block[1])
                    inside = before > 0 and ends[before - 1]
                    opens = not inside
                    line = line.removeprefix(BOM) if header else line
                waiting.append(line)
                if '"' in line:
                    inside = bool(left_open.match('"' + line if inside else line))
                if not inside:
                    add()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 4, PIECES.types, strict=True)], schema=PIECES)
            out = []
        if waiting:
            add(last=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), PIECES.types, strict=True)], schema=PIECES)

    pieces = lines.mapInArrow(run, "value string, file long, block long, opens boolean")
    whole = pieces.filter("opens IS NULL").select("value")
    if not any(any(ends) for _, ends in states.values()):
        return whole
    # In one block, the end of a record from before comes ahead of the record that the block leaves open.
    in_order = Window.partitionBy("file").orderBy("block", "opens")
    cut = pieces.filter("opens IS NOT NULL").withColumn("record", F.count_if("opens").over(in_order))
    parts = F.array_sort(F.collect_list(F.struct("block", "opens", "value")))
    # The first piece of a record opens it, also where the next one lies in a later block.
    joined = cut.groupBy("file", "record").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"))
    return whole.unionByName(joined.select("value"))


def ingest_csv(spark: SparkSession, paths: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Read headed CSV text as strings; fields may be quoted and span lines.

    An unquoted empty field is NULL; a quoted empty field (``""``) is the
    empty string. Lines end with ``\\n`` or ``\\r\\n``. A large file is read
    by many tasks.
    """
    paths = list(paths) if not isinstance(paths, str) else paths
    options = {
        "sep": sep, "emptyValue": _QUOTED_EMPTY, "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    names = spark.read.options(header=True, encoding="UTF-8", **options).csv(paths).columns
    # A byte-order mark that survives decoding sticks to the first header.
    names[0] = names[0].removeprefix(BOM)
    fields = F.from_csv("value", ", ".join(f"c{i} string" for i in range(len(names))), {**options, "lineSep": "\n"})
    df = _records(spark, paths, sep).select(F.inline(F.array(fields)))
    return df.select(
        *[F.when(F.col(c) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(c)).alias(name) for c, name in zip(df.columns, names, strict=True)]
    )


def sanitize_name(name: str) -> str:
    """Lower case; each run of characters other than letters and digits becomes ``_``; outer ``_`` stripped."""
    return re.sub(r"[\W_]+", "_", name.strip().lower()).strip("_")


def sanitize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its sanitized form; two headers mapping to one name is an error."""
    names = [sanitize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, clean in zip(df.columns, names):
        if clean in seen:
            raise ValueError(f"headers {seen[clean]!r} and {original!r} both become {clean!r}")
        if not clean:
            raise ValueError(f"header {original!r} has no letters or digits")
        seen[clean] = original
    return df.toDF(*names)


def drop_pii(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the personal-data columns that are present (matched exactly, before renaming)."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present) if present else df


def union_extracts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack extracts by column name; a column missing from one extract is NULL there; repeats kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def land_extracts(
    spark: SparkSession,
    extracts: Sequence[tuple[str, str]],
    personal_columns: Iterable[str],
    target: str,
) -> DataFrame:
    """Land ``(path, separator)`` extracts as one table at ``target``, replacing it."""
    personal = list(personal_columns)
    frames = [sanitize_headers(drop_pii(ingest_csv(spark, path, sep), personal)) for path, sep in extracts]
    landed = union_extracts(frames)
    return publish(landed.select(*[F.col(f"`{c}`") for c in landed.columns]), target)


def ingest_member_extracts(spark: SparkSession, extracts: Sequence[tuple[str, str]], target: str) -> DataFrame:
    """Land yearly member extracts without the member export's personal columns."""
    return land_extracts(spark, extracts, MEMBER_PII, target)


def ingest_booking_extracts(spark: SparkSession, extracts: Sequence[tuple[str, str]], target: str) -> DataFrame:
    """Land booking extracts without the booking export's contact columns."""
    return land_extracts(spark, extracts, BOOKING_PII, target)
