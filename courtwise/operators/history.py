"""Type-2 history: versioned rows with a validity range."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtwise.functions.calendar import wall_clock
from courtwise.functions.keys import surrogate_key_expr
from courtwise.sources import fs

HISTORY_COLUMNS = ("snapshot_id", "valid_from", "valid_to", "updated_at")


def _changed(cols: Sequence[str], left: str, right: str) -> Column:
    """True when any tracked column differs; NULL equals NULL, NULL differs from a value."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def snapshot_scd2(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: dt.datetime,
) -> DataFrame:
    """Next state of a type-2 history after one load of ``current`` rows.

    ``current`` holds one row per ``key``. A key without an open version
    opens one; a key whose open version differs in a tracked column gets
    that version closed at ``run_ts`` and a new one opened at ``run_ts``.
    Untracked changes make no version and keys absent from the load stay
    open. Each version carries ``snapshot_id`` (MD5 of key and
    ``valid_from``), ``valid_from``, ``valid_to`` (NULL while open) and
    ``updated_at``.
    """
    ts = wall_clock(run_ts)
    data_cols = [c for c in current.columns]

    def versions(df: DataFrame) -> DataFrame:
        return df.select(
            *data_cols,
            surrogate_key_expr(key, ts).alias("snapshot_id"),
            ts.alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
            ts.alias("updated_at"),
        )

    if history is None:
        return versions(current).select("snapshot_id", *data_cols, "valid_from", "valid_to", "updated_at")
    ordered = ["snapshot_id", *data_cols, "valid_from", "valid_to", "updated_at"]
    history = history.select(*ordered)
    open_rows = history.filter(F.col("valid_to").isNull())
    closed_rows = history.filter(F.col("valid_to").isNotNull())
    pairs = open_rows.alias("h").join(current.alias("c"), F.col(f"h.{key}") == F.col(f"c.{key}"), "left")
    changed = F.col(f"c.{key}").isNotNull() & _changed(check_cols, "h", "c")
    marked = pairs.select(F.col("h.*"), changed.alias("__changed"))
    still_open = marked.filter(~F.col("__changed")).drop("__changed")
    now_closed = marked.filter(F.col("__changed")).drop("__changed").withColumns(
        {"valid_to": ts, "updated_at": ts}
    )
    changed_keys = marked.filter(F.col("__changed")).select(key)
    open_keys = open_rows.select(key)
    fresh = current.join(open_keys, key, "left_anti").unionByName(current.join(changed_keys, key, "left_semi"))
    new_versions = versions(fresh).select(*ordered)
    return closed_rows.unionByName(still_open).unionByName(now_closed).unionByName(new_versions)


def _journal(path: str) -> str:
    return path.rstrip("/") + "__journal"


def resume_history(spark: SparkSession, path: str) -> int:
    """Finish a replacement of the history table that stopped after staging."""
    journal = _journal(path)
    names = fs.list_names(spark, journal)
    done = {n[: -len(".done")] for n in names if n.endswith(".done")}
    resumed = 0
    for n in names:
        run = n[: -len(".pending")]
        if n.endswith(".pending") and run not in done:
            staging = fs.read_text(spark, f"{journal}/{n}").strip()
            spark.read.parquet(staging).write.mode("overwrite").parquet(path)
            fs.write_text(spark, f"{journal}/{run}.done", "")
            resumed += 1
    return resumed


def write_history(spark: SparkSession, path: str, next_state: DataFrame) -> DataFrame:
    """Replace the history table at ``path`` with ``next_state``.

    The next state reads the current table, so it is written to a staging
    folder first, journalled, and the table is then replaced from that copy;
    a replacement that stops half way is finished by the next load.
    """
    run = uuid.uuid4().hex[:12]
    staging = path.rstrip("/") + f"__staging/{run}"
    next_state.write.mode("overwrite").parquet(staging)
    journal = _journal(path)
    fs.write_text(spark, f"{journal}/{run}.pending", staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    fs.write_text(spark, f"{journal}/{run}.done", "")
    fs.remove_own(spark, staging)
    return spark.read.parquet(path)


def load_snapshot(
    spark: SparkSession, path: str, current: DataFrame, key: str, check_cols: Sequence[str], run_ts: dt.datetime
) -> DataFrame:
    """Apply one load to the history table at ``path`` (created on the first load).

    Loads must come in time order; an earlier one is refused, as it would close
    versions before they began. :func:`load_in_any_order` takes late loads.
    """
    resume_history(spark, path)
    history = spark.read.parquet(path) if fs.has_data(spark, path) else None
    if history is not None and history.filter(F.col("valid_from") > wall_clock(run_ts)).limit(1).count():
        raise ValueError(f"load of {run_ts} is older than the history at {path}")
    return write_history(spark, path, snapshot_scd2(history, current, key, check_cols, run_ts))


def history_as_of(history: DataFrame, ts: dt.datetime) -> DataFrame:
    """Each key's version valid at ``ts``: ``valid_from <= ts`` and ``valid_to`` NULL or later."""
    t = wall_clock(ts)
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def history_changes(history: DataFrame, key: str, check_cols: Sequence[str]) -> DataFrame:
    """Each version of each key: ``version`` from 1, and the tracked columns that differ from the one before.

    ``changed_attributes`` joins their names by commas in the order of
    ``check_cols``; it is NULL for the first version.
    """
    w = Window.partitionBy(key).orderBy("valid_from")
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in check_cols])
    version = F.row_number().over(w)
    return history.select(
        key,
        "valid_from",
        version.alias("version"),
        F.when(version > 1, F.array_join(changed, ",")).alias("changed_attributes"),
    )


def apply_load(history: DataFrame | None, current: DataFrame, key: str, check_cols: Sequence[str], load_ts: dt.datetime) -> DataFrame:
    """Next state of a history whose loads may arrive in any order.

    ``current`` holds one row per ``key``, as it stood at ``load_ts``. The
    result is what all loads so far give in time order: one version per key
    and longest run of successive loads without a tracked change, from the
    run's first load (``valid_from``) to the key's next version (``valid_to``,
    NULL for the last). A key absent from a load stays as it was. Applying a
    load again changes nothing; other rows for the same instant replace it.

    Each version remembers the loads that confirmed it (``loaded_at``). A late
    load cuts every version at its instant, puts its own rows there, and joins
    neighbours that agree. All of it happens in one shuffle by key. Only the
    key and the tracked columns are kept, as others may differ inside a version.
    """
    ts = wall_clock(load_ts)
    cols = [key, *check_cols]
    pieces = current.select(*cols, F.array(ts).alias("loaded_at"))
    if history is not None:
        cut = F.array(F.filter("loaded_at", lambda t: t < ts), F.filter("loaded_at", lambda t: t > ts))
        pieces = pieces.unionByName(history.select(*cols, F.explode(cut).alias("loaded_at")).filter(F.size("loaded_at") > 0))
    tracked = F.struct(*check_cols)
    by_time = Window.partitionBy(key).orderBy(F.col("loaded_at")[0])
    changed = F.lag(F.lit(1)).over(by_time).isNull() | ~tracked.eqNullSafe(F.lag(tracked).over(by_time))
    runs = pieces.withColumn("__new", changed.cast("int")).withColumn("__run", F.sum("__new").over(by_time))
    versions = runs.groupBy(*cols, "__run").agg(F.array_sort(F.flatten(F.collect_list("loaded_at"))).alias("loaded_at"))
    versions = versions.withColumn("valid_from", F.col("loaded_at")[0])
    valid_to = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return versions.select(*cols, "valid_from", valid_to.alias("valid_to"), "loaded_at")


def read_timeline(spark: SparkSession, path: str) -> DataFrame | None:
    """The history that :func:`load_in_any_order` keeps at ``path``; None before the first load."""
    pointer = f"{path}/_current"
    return spark.read.parquet(fs.read_text(spark, pointer).strip()) if fs.exists(spark, pointer) else None


def load_in_any_order(
    spark: SparkSession, path: str, current: DataFrame, key: str, check_cols: Sequence[str], load_ts: dt.datetime
) -> DataFrame:
    """Apply one load to the history at ``path``, however late it arrives.

    The next state is written whole to a folder of its own before the pointer
    names it. A load that stops half way leaves the history as it was and is
    simply applied again.
    """
    state = f"{path}/states/{uuid.uuid4().hex[:12]}"
    apply_load(read_timeline(spark, path), current, key, check_cols, load_ts).write.parquet(state)
    fs.write_text(spark, f"{path}/_current", state)
    return spark.read.parquet(state)


def attach_version(df: DataFrame, history: DataFrame, key: str, day: str, columns: dict[str, str]) -> DataFrame:
    """Add to each row the version of its ``key`` that is valid at 00:00 of ``day``.

    ``columns`` maps columns of the history to their new names; they are NULL
    without a key or before its first version. Versions are looked up once per
    distinct key and day, and joined back on both, so a key with very many
    rows is spread over its days. No row is lost or doubled.
    """
    at = F.col("__day").cast("timestamp_ntz")
    wanted = df.select(F.col(key).alias("__key"), F.col(day).alias("__day")).dropna().distinct()
    versions = history.select(F.col(key).alias("__version_of"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"), *(F.col(c).alias(name) for c, name in columns.items()))
    valid = (F.col("__key") == F.col("__version_of")) & (F.col("__from") <= at) & (F.col("__to").isNull() | (F.col("__to") > at))
    found = wanted.join(versions, valid).select("__key", "__day", *columns.values())
    return df.join(found, (df[key] == found["__key"]) & (df[day] == found["__day"]), "left").drop("__key", "__day")
