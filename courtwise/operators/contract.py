"""Published-schema contracts and schema-drift checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ContractError(ValueError):
    """A relation does not meet its published schema."""


class SchemaDriftError(ValueError):
    """New rows for an incremental table do not match the table's schema."""


def published_schema(columns: Sequence[tuple[str, str]], docs: Mapping[str, str]) -> T.StructType:
    """A ``StructType`` from ``(name, type)`` pairs, each carrying its description."""
    fields = []
    for name, dtype in columns:
        fields.append(
            T.StructField(name, T._parse_datatype_string(dtype), True, {"comment": docs.get(name, name)})
        )
    return T.StructType(fields)


def enforce_contract(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: exact names and types, published order, descriptions.

    A missing column or a type that differs raises :class:`ContractError`
    before anything is written; extra columns are dropped. Rows are not
    changed.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, published as {f.dataType.simpleString()}"
            )
    if problems:
        raise ContractError("; ".join(problems))
    return df.select(*[F.col(f.name).alias(f.name, metadata=dict(f.metadata)) for f in schema.fields])


def schema_drift(target: T.StructType, source: T.StructType, spark: SparkSession) -> DataFrame:
    """Columns whose presence or type differs between a target table and new rows.

    One row per column name (case-sensitive): ``missing`` when only the
    target has it, ``added`` when only the new rows do, ``type`` when both
    have it with different types. Equal schemas give no rows.
    """
    t = {f.name: f.dataType.simpleString() for f in target.fields}
    s = {f.name: f.dataType.simpleString() for f in source.fields}
    rows = []
    for name in list(t) + [n for n in s if n not in t]:
        if name in t and name not in s:
            rows.append((name, t[name], None, "missing"))
        elif name in s and name not in t:
            rows.append((name, None, s[name], "added"))
        elif t[name] != s[name]:
            rows.append((name, t[name], s[name], "type"))
    return spark.createDataFrame(
        rows, "column_name string, target_type string, source_type string, issue string"
    )


def guard_schema_change(target: T.StructType, source: T.StructType) -> None:
    """Fail an incremental run when the new rows' columns or types drift from the target."""
    t = [(f.name, f.dataType.simpleString()) for f in target.fields]
    s = [(f.name, f.dataType.simpleString()) for f in source.fields]
    if sorted(t) != sorted(s):
        missing = sorted(set(t) - set(s))
        added = sorted(set(s) - set(t))
        raise SchemaDriftError(f"schema drift: target only {missing}, new rows only {added}")
