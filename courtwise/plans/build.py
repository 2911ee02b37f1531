"""Whole-warehouse jobs: the full build and the repeat (incremental) build.

A warehouse folder holds one sub-folder per full build (``runs/<id>``),
the member history (``history/club_members``) and a pointer to the
published run (``_current``). A full build writes every table into a new
run folder, audits it and moves the pointer only when no error-level
audit fails, so readers never see an unaudited build.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwise.operators.compare import compare_tables
from courtwise.operators.contract import guard_schema_change
from courtwise.operators.history import load_snapshot
from courtwise.operators.incremental import month_start
from courtwise.params import ClubParams
from courtwise.plans import audits as club_audits
from courtwise.plans import dimensions as dims
from courtwise.plans.club import Club
from courtwise.plans.contracts import PUBLISHED
from courtwise.plans.publishing import MONTH, load_table, materialize, storable, store_table
from courtwise.sources import fs
from courtwise.sources.sinks import publish

# Relations that three or more published tables read; stored once per build.
HUBS = ("reservations", "slots", "dim_members", "dim_products", "dim_tournaments", "dim_coaches", "weather")

# Columns of the member history whose change opens a new version.
TRACKED_MEMBER_COLUMNS = (
    "current_type_of_membership",
    "is_club_member",
    "city",
    "reasons_for_cancellation",
    "singles_level",
    "doubles_level",
)

INCREMENTAL_TABLES = ("fct_weather", "fct_daily_court_stats", "fct_hourly_weather_usage", "fct_reservation_events")


def current_run(spark: SparkSession, warehouse: str) -> str | None:
    """Folder of the published build, or None before the first publication."""
    pointer = f"{warehouse}/_current"
    if not fs.exists(spark, pointer):
        return None
    return json.loads(fs.read_text(spark, pointer))["run"]


def history_path(warehouse: str) -> str:
    return f"{warehouse}/history/club_members"


def snapshot_members(club: Club, path: str, run_ts: dt.datetime) -> DataFrame:
    """Apply today's member export to the type-2 member history."""
    current = dims.latest_members(club.staged_members)
    return load_snapshot(club.spark, path, current, "member_id", TRACKED_MEMBER_COLUMNS, run_ts)


def full_club_build(
    spark: SparkSession, source_dir: str, warehouse: str, params: ClubParams, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Build every published table, audit, and publish with the member history if clean.

    Returns the audit report with two more columns: ``run`` (the build's
    folder) and ``published`` (whether the pointer now names it).
    """
    run_ts = run_ts or dt.datetime.combine(params.as_of, dt.time())
    run = f"{warehouse}/runs/{uuid.uuid4().hex[:12]}"
    club = Club(spark, source_dir, params)
    for hub in HUBS:
        materialize(club, hub, f"{run}/_hubs/{hub}")
    for table in PUBLISHED:
        if club.buildable(table):
            load_table(club, table, f"{run}/{table}")
    report = publish(club_audits.audit_report(club), f"{run}/_audit_report")
    blocked = bool(report.filter("publish_blocked").limit(1).count())
    if not blocked:
        snapshot_members(club, history_path(warehouse), run_ts)
        fs.write_text(spark, f"{warehouse}/_current", json.dumps({"run": run, "as_of": params.as_of.isoformat()}))
    return report.withColumns({"run": F.lit(run), "published": F.lit(not blocked)})


def incremental_club_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    params: ClubParams,
    run_ts: dt.datetime | None = None,
    run: str | None = None,
) -> DataFrame:
    """Repeat build of an existing warehouse: the four incremental loads and the snapshot.

    Works on the published build (or ``run``). Each loader first finishes
    any staged step a stopped run left behind, so running this again after
    an interruption converges to the same tables. Returns one row per
    table with its row count after the load.
    """
    run = run or current_run(spark, warehouse)
    if run is None:
        raise ValueError(f"no published build in {warehouse}; run the full build first")
    run_ts = run_ts or dt.datetime.combine(params.as_of, dt.time())
    club = Club(spark, source_dir, params)
    for hub in ("reservations", "slots", "dim_members", "weather"):
        materialize(club, hub, f"{run}/_hubs/{hub}__{uuid.uuid4().hex[:8]}")
    counts = []
    for table in INCREMENTAL_TABLES:
        stored = load_table(club, table, f"{run}/{table}")
        counts.append((table, stored.count()))
    history = snapshot_members(club, history_path(warehouse), run_ts)
    counts.append(("history_club_members", history.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Tables that keep their published rows and take only later ones, and the column that orders them.
GROWING_TABLES = {"fct_weather": "datetime", "fct_daily_court_stats": "reservation_date", "fct_hourly_weather_usage": "reservation_date"}
RESTATED_MONTHS = 3  # months before that of the run's date whose events are replaced


def _continued(table: str, old: DataFrame, fresh: DataFrame, params: ClubParams) -> DataFrame:
    """The next state of a table that grows: published rows as they are, and what is new."""
    guard_schema_change(old.schema, fresh.schema)
    old = old.select(*fresh.columns)
    if table == "fct_reservation_events":
        first, last = month_start(params.as_of, RESTATED_MONTHS).strftime("%Y-%m"), params.as_of.strftime("%Y-%m")
        window = F.col(MONTH).between(first, last)
        return old.filter(~window).unionByName(fresh.filter(window))
    column = GROWING_TABLES[table]
    # Read as text, so that a wall-clock time keeps its value in any session zone.
    mark = old.agg(F.max(column).cast("string")).first()[0]
    later = F.lit(True) if mark is None else F.col(column) > F.lit(mark).cast(old.schema[column].dataType)
    return old.unionByName(fresh.filter(later))


def refresh_club_warehouse(
    spark: SparkSession, source_dir: str, warehouse: str, params: ClubParams, run_ts: dt.datetime | None = None, base: str | None = None
) -> DataFrame:
    """Repeat build into a new run, published only if both audits of it pass.

    Weather, daily and hourly statistics keep the rows of the published run
    (or ``base``) and take later ones; events replace their latest months;
    all other tables are built anew. The audit report and the keys of the new
    tables decide. Only then are the member history and the pointer moved,
    so a blocked or stopped run changes nothing that readers see, and a
    stopped one is simply run again. Returns one row per table with its rows
    before and after, and whether the run was published.
    """
    base = base or current_run(spark, warehouse)
    if base is None:
        raise ValueError(f"no published build in {warehouse}; run the full build first")
    run = f"{warehouse}/runs/{uuid.uuid4().hex[:12]}"
    club = Club(spark, source_dir, params)
    for hub in HUBS:
        materialize(club, hub, f"{run}/_hubs/{hub}")
    stored = {}
    for table in PUBLISHED:
        if club.buildable(table):
            rows = storable(club, table)
            if table in INCREMENTAL_TABLES:
                rows = _continued(table, spark.read.parquet(f"{base}/{table}"), rows, params)
            stored[table] = store_table(rows, table, f"{run}/{table}")

    report = publish(club_audits.audit_report(club), f"{run}/_audit_report")
    keyed = {table: df for table, df in stored.items() if table in club_audits.PUBLISHED_KEYS}
    bad_keys = publish(club_audits.repeated_or_null_keys(keyed), f"{run}/_audit_published_keys")
    published = report.filter("publish_blocked").isEmpty() and bad_keys.isEmpty()
    if published:
        snapshot_members(club, history_path(warehouse), run_ts or dt.datetime.combine(params.as_of, dt.time()))
        fs.write_text(spark, f"{warehouse}/_current", json.dumps({"run": run, "as_of": params.as_of.isoformat()}))

    before = lambda table: spark.read.parquet(f"{base}/{table}").count() if fs.has_data(spark, f"{base}/{table}") else 0
    rows = [(table, before(table), df.count(), published) for table, df in stored.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, published boolean")


# What identifies a row when two builds are compared. Invoice lines may repeat, so they have no key.
COMPARED_KEYS = {
    **{table: (key,) for table, key in club_audits.PUBLISHED_KEYS.items()},
    "fct_hourly_weather_usage": ("reservation_date", "start_hour", "court_number"),
    "fct_invoice_line_items": (),
}


def compare_club_builds(first: dict[str, DataFrame], second: dict[str, DataFrame]) -> DataFrame:
    """Per table of two builds: rows that are equal, changed or in one build only, and the columns that changed."""
    parts = [
        compare_tables(first[table], second[table], COMPARED_KEYS[table]).select(F.lit(table).alias("table_name"), "*")
        for table in PUBLISHED if table in first and table in second
    ]
    return reduce(DataFrame.unionByName, parts)
