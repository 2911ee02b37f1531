"""Incremental loads on plain Parquet tables.

Four strategies, each ``(target, new rows) -> next state`` plus a writer:

* :func:`load_append` inserts rows strictly after the target's high-water mark;
* :func:`load_delete_insert` replaces target rows whose key reappears in the
  rows after the mark, partition by partition;
* :func:`load_merge` upserts on a composite key, failing on a repeated key;
* :func:`load_microbatch` replaces whole event-time months in a window.

Parquet has no transactions, so a load that must read and rewrite the
same table computes the next state of the touched partitions into a
staging folder first, records the step in an append-only journal and then
overwrites those partitions from the staging copy. A run that stops half
way leaves a pending journal entry; the next run applies it again before
doing anything else, so a rerun converges to the same table. A first load
is noted before and after it: if it stopped, the next run starts it anew.
This is not atomic for concurrent readers.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtwise.operators.contract import guard_schema_change
from courtwise.sources import fs


def _open_entries(spark: SparkSession, path: str, kind: str) -> list[str]:
    """Journal entries of a kind (``pending``, ``first``) that have no ``done`` beside them."""
    names = fs.list_names(spark, _journal(path))
    done = {n.removesuffix(".done") for n in names if n.endswith(".done")}
    return [n for n in names if n.endswith(f".{kind}") and n.removesuffix(f".{kind}") not in done]


def is_loaded(spark: SparkSession, path: str) -> bool:
    """Whether the table exists and its first load came to its end."""
    return fs.has_data(spark, path) and not _open_entries(spark, path, "first")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if is_loaded(spark, path) else None


def high_water_mark(target: DataFrame, col: str):
    """The target's maximum ``col`` (one scalar), NULL for an empty table."""
    return target.agg(F.max(col).alias("m")).first()["m"]


def first_load(spark: SparkSession, df: DataFrame, path: str, partition_col: str | None = None) -> DataFrame:
    """Write a whole new table, replacing what an earlier first load left if it stopped."""
    stopped = _open_entries(spark, path, "first")
    run = uuid.uuid4().hex[:12]
    fs.write_text(spark, f"{_journal(path)}/{run}.first", "")
    # Rebalancing gathers each partition in few files, and still splits a large one.
    writer = (df.hint("rebalance", partition_col) if partition_col else df).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static")
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)
    for name in [f"{run}.first", *stopped]:
        fs.write_text(spark, f"{_journal(path)}/{name.removesuffix('.first')}.done", "")
    return spark.read.parquet(path)


def _sql_literal(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return f"'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "\\'") + "'"
    return str(value)


def clear_partitions(spark: SparkSession, path: str, partition_col: str, values: Sequence) -> None:
    """Empty the given partitions of the Parquet table at ``path``.

    Uses Spark's static-partition ``INSERT OVERWRITE`` of no rows through a
    temporary external catalog entry; dropping the entry keeps the data.
    """
    if not values:
        return
    schema = spark.read.parquet(path).schema
    name = f"courtwise_clear_{uuid.uuid4().hex[:10]}"
    data_cols = [f for f in schema.fields if f.name != partition_col]
    part = schema[partition_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + [part])
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    empty = f"{name}_none"
    spark.createDataFrame([], T.StructType(data_cols)).createOrReplaceTempView(empty)
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        select = ", ".join(f"`{f.name}`" for f in data_cols)
        for v in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {_sql_literal(v)}) "
                f"SELECT {select} FROM {empty}"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(empty)


def _overwrite_partitions(spark: SparkSession, path: str, staged: DataFrame, partition_col: str) -> None:
    (
        staged.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _journal(path: str) -> str:
    return path.rstrip("/") + "__journal"


def _apply_staged(spark: SparkSession, path: str, entry: dict) -> None:
    staged = spark.read.parquet(entry["staging"]) if fs.has_data(spark, entry["staging"]) else None
    if staged is not None:
        _overwrite_partitions(spark, path, staged, entry["partition_col"])
    clear_partitions(spark, path, entry["partition_col"], [_parse(v, entry["kind"]) for v in entry["clear"]])


def _parse(value: str, kind: str):
    return dt.date.fromisoformat(value) if kind == "date" else value


def resume_pending(spark: SparkSession, path: str) -> int:
    """Finish loads into ``path`` that stopped after staging; returns how many."""
    entries = _open_entries(spark, path, "pending")
    for name in entries:
        entry = json.loads(fs.read_text(spark, f"{_journal(path)}/{name}"))
        (_apply_append if "watermark" in entry else _apply_staged)(spark, path, entry)
        fs.write_text(spark, f"{_journal(path)}/{name.removesuffix('.pending')}.done", "")
    return len(entries)


def _staged_rewrite(
    spark: SparkSession, path: str, next_state: DataFrame, partition_col: str, touched: list, kind: str
) -> None:
    """Stage the next state of the touched partitions, journal it, then apply it."""
    run = uuid.uuid4().hex[:12]
    staging = path.rstrip("/") + f"__staging/{run}"
    next_state.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    present = {r[0] for r in spark.read.parquet(staging).select(partition_col).distinct().collect()} if fs.has_data(
        spark, staging
    ) else set()
    clear = [v for v in touched if v not in present]
    entry = {
        "staging": staging,
        "partition_col": partition_col,
        "kind": kind,
        "clear": [v.isoformat() if isinstance(v, dt.date) else v for v in clear],
    }
    journal = _journal(path)
    fs.write_text(spark, f"{journal}/{run}.pending", json.dumps(entry))
    _apply_staged(spark, path, entry)
    fs.write_text(spark, f"{journal}/{run}.done", "")
    fs.remove_own(spark, staging)


def _after(target: DataFrame, watermark: str, mark: str | None) -> Column:
    """Rows after a mark that was read as text, compared in the column's own type; without a mark, all dated rows."""
    if mark is None:
        return F.col(watermark).isNotNull()
    return F.col(watermark) > F.lit(mark).cast(target.schema[watermark].dataType)


def _apply_append(spark: SparkSession, path: str, entry: dict) -> None:
    """Append the staged rows that are not there yet.

    Before the load the table had no rows after the mark, so those that it
    has now come from an append that stopped. Without a mark it had no
    dated row at all.
    """
    staged, target = spark.read.parquet(entry["staging"]), spark.read.parquet(path)
    present = target.filter(_after(target, entry["watermark"], entry["mark"])).select(*staged.columns)
    staged.exceptAll(present).write.mode("append").parquet(path)


def load_append(spark: SparkSession, path: str, source: DataFrame, watermark: str) -> DataFrame:
    """Append source rows strictly after the target's latest ``watermark``.

    An absent or empty target loads every row with a non-NULL watermark.
    Existing rows are never restated, so a rerun adds nothing. New rows are
    staged and journalled first; an append that stopped is completed by the
    next run. Returns the target's rows after the old mark.
    """
    source = source.filter(F.col(watermark).isNotNull())
    if is_loaded(spark, path):
        resume_pending(spark, path)
    target = _read(spark, path)
    if target is None:
        return first_load(spark, source, path)
    guard_schema_change(target.schema, source.schema)
    mark = target.agg(F.max(watermark).cast("string").alias("mark")).first()["mark"]
    run = uuid.uuid4().hex[:12]
    entry = {"staging": path.rstrip("/") + f"__staging/{run}", "watermark": watermark, "mark": mark}
    source.filter(_after(target, watermark, mark)).write.parquet(entry["staging"])
    fs.write_text(spark, f"{_journal(path)}/{run}.pending", json.dumps(entry))
    spark.read.parquet(entry["staging"]).write.mode("append").parquet(path)
    fs.write_text(spark, f"{_journal(path)}/{run}.done", "")
    fs.remove_own(spark, entry["staging"])
    loaded = spark.read.parquet(path)
    return loaded.filter(_after(loaded, watermark, mark))


def _cut(mark, lookback_days: int):
    return mark - dt.timedelta(days=lookback_days) if lookback_days else mark


def _touched_values(df: DataFrame, col: str) -> list:
    """Distinct partition values touched by a load: one per day or month, so a short list."""
    return [r[0] for r in df.select(col).distinct().collect()]


def partition_values(spark: SparkSession, path: str, partition_col: str, kind: str = "date") -> list:
    """Values of a partition column, read from the folder names (no data scan)."""
    prefix = f"{partition_col}="
    values = [n[len(prefix):] for n in fs.list_names(spark, path) if n.startswith(prefix)]
    return sorted(_parse(v, kind) for v in values)


def _mark(spark: SparkSession, path: str, target: DataFrame, date_col: str):
    """Latest ``date_col`` of the target: from partition folder names when it is the partition column."""
    if isinstance(target.schema[date_col].dataType, T.DateType):
        values = partition_values(spark, path, date_col, "date")
        if values:
            return values[-1]
    return high_water_mark(target, date_col)


def load_delete_insert(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    key: str | Sequence[str],
    date_col: str,
    lookback_days: int = 0,
    unique_key: bool = False,
    partition_col: str | None = None,
) -> DataFrame:
    """Replace target rows whose key appears among source rows after the mark.

    The mark is the target's latest ``date_col``; source rows dated after
    ``mark - lookback_days`` are new. Next state: target rows whose key is
    not among the new rows, unchanged, plus all new rows. The table is
    partitioned by ``partition_col``, such as the month of the date, or else
    by ``date_col``, and only partitions that gain or lose rows are
    rewritten. An absent or empty target loads everything. With
    ``unique_key`` a repeated key among the new rows fails the run (the
    merge strategy). The new rows are computed once and stored in the
    run's staging folder, which cuts their lineage.
    """
    keys = [key] if isinstance(key, str) else list(key)
    part = partition_col or date_col
    resume_pending(spark, path)
    target = _read(spark, path)
    if target is None:
        if not unique_key:
            return first_load(spark, source, path, part)
        # Check the key on a stored copy, so the rows are computed only once.
        delta_path = path.rstrip("/") + f"__staging/{uuid.uuid4().hex[:12]}-first"
        source.write.mode("overwrite").parquet(delta_path)
        try:
            staged = spark.read.parquet(delta_path)
            _check_unique(staged, keys, unique_key)
            first_load(spark, staged, path, part)
        finally:
            fs.remove_own(spark, delta_path)
        return spark.read.parquet(path)
    guard_schema_change(target.schema, source.schema)
    target = target.select(*source.columns)
    mark = _mark(spark, path, target, date_col)
    new = source if mark is None else source.filter(F.col(date_col) > F.lit(_cut(mark, lookback_days)))
    run = uuid.uuid4().hex[:12]
    delta_path = path.rstrip("/") + f"__staging/{run}-new"
    new.write.mode("overwrite").parquet(delta_path)
    new = spark.read.parquet(delta_path)
    try:
        _check_unique(new, keys, unique_key)
        new_keys = new.select(*keys).distinct()
        # A key that holds the date can only recur on the new rows' dates.
        recent = target.filter(F.col(date_col) > F.lit(_cut(mark, lookback_days))) if date_col in keys and mark is not None else target
        replaced = recent.join(new_keys, keys, "left_semi")
        touched = sorted(set(_touched_values(new, part)) | set(_touched_values(replaced, part)))
        if touched:
            kept = target.filter(F.col(part).isin(touched)).join(new_keys, keys, "left_anti")
            kind = "date" if isinstance(touched[0], dt.date) else "text"
            _staged_rewrite(spark, path, kept.unionByName(new), part, touched, kind)
    finally:
        fs.remove_own(spark, delta_path)
    return spark.read.parquet(path)


def _check_unique(df: DataFrame, keys: list[str], required: bool) -> None:
    if not required:
        return
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"merge key {keys} is not unique in the new rows: {dup[0].asDict()}")


def load_merge(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    date_col: str,
    lookback_days: int = 0,
    partition_col: str | None = None,
) -> DataFrame:
    """Upsert source rows after the mark on ``keys``; a repeated key fails the run."""
    return load_delete_insert(spark, path, source, list(keys), date_col, lookback_days, unique_key=True, partition_col=partition_col)


def month_start(d: dt.date, back: int = 0) -> dt.date:
    y, m = d.year, d.month - back
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1)


def load_microbatch(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    event_time: str,
    as_of: dt.date,
    lookback: int = 3,
    begin: dt.date = dt.date(2022, 1, 1),
    partition_col: str = "event_month",
) -> DataFrame:
    """Replace whole calendar months: the as-of month and the ``lookback`` before it.

    ``source`` must carry ``partition_col`` as ``yyyy-MM`` text. Window
    months without source rows are cleared. The first run (no target) loads
    every month from ``begin``. No key is used. Rewriting a month is
    idempotent, so a rerun after a stop gives the same table.
    """
    resume_pending(spark, path)
    target = _read(spark, path)
    if target is None:
        return first_load(spark, source.filter(F.col(event_time) >= F.lit(begin)), path, partition_col)
    guard_schema_change(target.schema, source.schema)
    first = month_start(as_of, lookback)
    months = []
    m = first
    while m <= as_of:
        months.append(m.strftime("%Y-%m"))
        m = month_start(dt.date(m.year + (m.month // 12), m.month % 12 + 1, 1))
    window = source.filter(F.col(partition_col).isin(months))
    present = set(_touched_values(window, partition_col))
    if present:
        _overwrite_partitions(spark, path, window, partition_col)
    clear_partitions(spark, path, partition_col, [mo for mo in months if mo not in present])
    return spark.read.parquet(path)
