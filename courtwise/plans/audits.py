"""The club's audits and the audit report that gates publication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtwise.functions.clean import day_first_date_expr, local_timestamp_expr
from courtwise.operators import audits as au
from courtwise.operators.audits import freshness_status
from courtwise.plans.club import Club
from courtwise.sources.schemas import SOURCE_KEYS, SOURCE_NOT_NULL

# Foreign keys among the typed sources: (child table, child column, parent table, parent column).
RELATIONS = (
    ("lessons", "coach_id", "coaches", "coach_id"),
    ("matches", "tournament_id", "tournaments", "tournament_id"),
    ("sales_transactions", "product_id", "products", "product_id"),
    ("equipment_rentals", "product_id", "products", "product_id"),
    ("invoice_line_items", "invoice_id", "invoices", "invoice_id"),
)

# Text member ids of the facts and the severity of an orphan in each.
MEMBER_CHECKS = (
    ("lessons", "member_id", "warn"),
    ("invoices", "member_id", "warn"),
    ("matches", "player1_member_id", "error"),
    ("matches", "player2_member_id", "error"),
    ("matches", "winner_member_id", "error"),
    ("sales_transactions", "member_id", "error"),
    ("equipment_rentals", "member_id", "error"),
)

# Sources whose freshness is judged by a business date, and how to read it.
BUSINESS_TIME_SOURCES = ("court_usage", "club_members", "weather_data")
LOADED_AT_SOURCES = (
    "coaches", "tournaments", "products", "lessons", "matches", "invoices",
    "invoice_line_items", "sales_transactions", "equipment_rentals",
)


def _first_column(club: Club, table: str) -> str:
    return club.raw(table).columns[0]


def audit_unique_keys(club: Club) -> DataFrame:
    """Declared source keys whose non-NULL values occur more than once."""
    parts = []
    for table, col in SOURCE_KEYS.items():
        dup = au.audit_unique(club.raw(table), col)
        parts.append(
            dup.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col("value").cast("string").alias("key_value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
    return _union(parts)


def audit_not_null(club: Club) -> DataFrame:
    """NULL counts of the columns the sources declare not null."""
    declared: dict[str, list[str]] = {t: list(cols) for t, cols in SOURCE_NOT_NULL.items()}
    for table, col in SOURCE_KEYS.items():
        declared.setdefault(table, []).append(col)
    parts = [
        au.audit_not_null(club.raw(table), cols).select(
            F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
        )
        for table, cols in declared.items()
    ]
    return _union(parts)


def audit_unique_combination(club: Club) -> DataFrame:
    """Repeated composite keys in the hourly usage table and the slot grid."""
    hourly = au.audit_unique_combination(
        club.hourly_weather_usage, ["reservation_date", "start_hour", "court_number"]
    ).select(F.lit("fct_hourly_weather_usage").alias("check_name"), "combination", "occurrences")
    slots = au.audit_unique_combination(
        club.slots, ["court_number", "reservation_date", "start_time"]
    ).select(F.lit("fct_court_usage").alias("check_name"), "combination", "occurrences")
    return hourly.unionByName(slots)


def audit_court_range(club: Club) -> DataFrame:
    """Staged bookings whose court number lies outside the club's range."""
    lo, hi = club.params.court_range
    return au.audit_between(club.staged_bookings, "court_number", lo, hi).select(
        "court_number", "reservation_date", "start_time"
    )


def audit_orphan_members(club: Club) -> DataFrame:
    """Fact rows whose text member id matches no member, with each check's severity.

    Each table is scanned once for all its checks. They are stacked into one
    frame, so a single anti-join against the member ids (as text without
    fraction) serves them all.
    """
    checks: dict[str, list] = {}
    for table, col, severity in MEMBER_CHECKS:
        check = F.struct(
            F.lit(col).alias("child_column"), F.col(col).cast("string").alias("member_value"),
            F.lit(severity).alias("severity"),
        )
        checks.setdefault(table, []).append(check)
    parts = []
    for table, of_table in checks.items():
        raw = club.raw(table)
        rows = raw.select(F.col(raw.columns[0]).cast("string").alias("child_id"), F.inline(F.array(*of_table)))
        parts.append(rows.select(F.lit(table).alias("child_table"), "child_column", "child_id", "member_value", "severity"))
    children = _union(parts)
    members = club.raw("club_members").select(F.col("clublidnummer").cast("string").alias("clublidnummer"))
    return au.audit_relationships(children, "member_value", members, "clublidnummer")


def audit_relationships(club: Club) -> DataFrame:
    """Non-NULL foreign keys with no parent row among the typed sources.

    Children and parents of all relations are tagged and stacked, so one
    anti-join on (relation, value) checks them all.
    """
    children, parents = [], []
    for child, col, parent, field in RELATIONS:
        name = f"{child}.{col} -> {parent}.{field}"
        raw = club.raw(child)
        children.append(
            raw.select(
                F.lit(name).alias("relation"),
                F.col(raw.columns[0]).cast("string").alias("child_id"),
                F.col(col).cast("string").alias("missing_value"),
            )
        )
        parents.append(
            club.raw(parent).select(F.lit(name).alias("__rel"), F.col(field).cast("string").alias("__key"))
        )
    kids = _union(children).filter(F.col("missing_value").isNotNull())
    keys = _union(parents).distinct()
    cond = (F.col("relation") == F.col("__rel")) & (F.col("missing_value") == F.col("__key"))
    return kids.join(keys, cond, "left_anti")


def audit_day_coverage(club: Club) -> DataFrame:
    """Court-days whose slots do not add up to 1,440 minutes."""
    return au.audit_day_coverage(club.slots, ["court_number", "reservation_date"], "duration_in_mins")


def audit_balanced_panel(club: Club) -> DataFrame:
    """Courts whose distinct-day count differs from the overall one."""
    return au.audit_balanced_panel(club.slots, "court_number", "reservation_date").select(
        "court_number", F.col("court_days").cast("bigint"), "all_days"
    )


def audit_no_future_bookings(club: Club) -> DataFrame:
    """Bookings dated after the run date."""
    return au.audit_no_future(club.reservations, "reservation_date", club.params.as_of).select(
        "reservation_id", "reservation_date"
    )


def audit_weather_dst_duplicates(club: Club) -> DataFrame:
    """Repeated weather timestamps other than the legal autumn repeat."""
    return au.audit_dst_duplicates(club.staged_weather, "datetime")


def source_freshness(club: Club, as_of: dt.datetime) -> DataFrame:
    """Newest load or business time per source, its age and a status."""
    newest = {
        "court_usage": F.max(F.to_timestamp_ntz(F.date_format(F.to_date("startdatum"), "yyyy-MM-dd"))),
        "club_members": F.max(
            F.to_timestamp_ntz(
                F.date_format(day_first_date_expr("actieve_lidmaatschap_pen_datum"), "yyyy-MM-dd")
            )
        ),
        "weather_data": F.max(local_timestamp_expr("datetime")),
    }
    parts = []
    for name in BUSINESS_TIME_SOURCES + LOADED_AT_SOURCES:
        agg = newest.get(name, F.max(F.col("loaded_at").cast("timestamp_ntz")))
        one = club.raw(name).agg(agg.alias("newest"))
        if name in BUSINESS_TIME_SOURCES:
            age, status = freshness_status(F.col("newest"), as_of, warn_days=90, error_days=None)
        else:
            age, status = freshness_status(F.col("newest"), as_of, warn_days=90, error_days=365)
        parts.append(
            one.select(F.lit(name).alias("source_name"), "newest", age.alias("age_days"), status.alias("status"))
        )
    return _union(parts)


AUDITS = (
    ("audit_unique_keys", audit_unique_keys),
    ("audit_not_null", audit_not_null),
    ("audit_unique_combination", audit_unique_combination),
    ("audit_court_range", audit_court_range),
    ("audit_orphan_members", audit_orphan_members),
    ("audit_relationships", audit_relationships),
    ("audit_day_coverage", audit_day_coverage),
    ("audit_balanced_panel", audit_balanced_panel),
    ("audit_no_future_bookings", audit_no_future_bookings),
    ("audit_weather_dst_duplicates", audit_weather_dst_duplicates),
)


# The column that identifies a row of each published table.
PUBLISHED_KEYS = {
    "dim_calendar": "date_key",
    "dim_members": "member_id",
    "dim_coaches": "coach_id",
    "dim_products": "product_id",
    "dim_tournaments": "tournament_id",
    "fct_court_usage": "slot_key",
    "fct_reservations": "reservation_id",
    "bridge_member_reservations": "reservation_id",
    "fct_reservation_events": "reservation_id",
    "fct_daily_court_stats": "daily_court_key",
    "fct_weather": "datetime",
    "fct_lessons": "lesson_id",
    "fct_matches": "match_id",
    "fct_tournament_entries": "entry_id",
    "fct_invoices": "invoice_id",
    "fct_invoice_line_items": "line_item_id",
    "fct_sales_transactions": "transaction_id",
    "fct_equipment_rentals": "rental_id",
}


def repeated_or_null_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that several rows of a published table share, and how many rows have none."""
    keys = [
        df.select(
            F.lit(name).alias("table_name"),
            F.lit(PUBLISHED_KEYS[name]).alias("column_name"),
            F.col(PUBLISHED_KEYS[name]).cast("string").alias("key_value"),
        )
        for name, df in tables.items()
    ]
    counts = _union(keys).groupBy("table_name", "column_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    issue = F.when(F.col("key_value").isNull(), F.lit("null")).otherwise(F.lit("repeated"))
    return counts.filter(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
        "table_name", "column_name", issue.alias("issue"), "key_value", "occurrences"
    )


def audit_report(club: Club) -> DataFrame:
    """Failures and status per (audit, severity), and whether publication is blocked.

    Every audit contributes an ``error`` row; the orphan-member audit adds a
    ``warn`` row and counts its findings by their own severity. All findings
    are tagged and counted in one aggregation; the expected rows come from
    the audit list, so an audit without findings still reports ``pass``.
    """
    tagged = []
    for name, audit in AUDITS:
        found = audit(club)
        severity = F.col("severity") if "severity" in found.columns else F.lit("error")
        tagged.append(found.select(F.lit(name).alias("audit_name"), severity.alias("severity")))
    counts = _union(tagged).groupBy("audit_name", "severity").agg(F.count(F.lit(1)).alias("failures"))
    expected_rows = [(n, "error") for n, _ in AUDITS] + [("audit_orphan_members", "warn")]
    expected = club.spark.createDataFrame(expected_rows, "audit_name string, severity string")
    report = expected.join(counts, ["audit_name", "severity"], "left").select(
        "audit_name",
        "severity",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )
    report = report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )
    # The report has one row per audit and severity, so this window spans a handful of rows.
    blocked = F.bool_or((F.col("severity") == "error") & (F.col("failures") > 0)).over(Window.partitionBy())
    return report.withColumn("publish_blocked", blocked)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
