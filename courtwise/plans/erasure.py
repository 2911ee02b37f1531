"""Erase members on request, while what they booked, played and paid still counts.

A member's own rows go. In all other sources the rows stay, without the
member's id and, in bookings, without the booker's personal data. The
published tables and the member history are then written anew from these
sources, so that nothing is left of a member in a column derived from them.

Of bookings that repeat each other one is published, which may be another
one once a member's id is gone. Everything is written to a new folder: a run that stops leaves the old
tables as they were, and is started again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwise.functions.clean import narrow_number_expr
from courtwise.params import ClubParams
from courtwise.plans import staging as stg
from courtwise.plans.club import Club
from courtwise.plans.publishing import materialize, storable, store_table
from courtwise.sources import fs
from courtwise.sources.scan import source_path
from courtwise.sources.sinks import publish

# Columns that hold member ids, by source.
SOURCE_MEMBER_COLUMNS = {
    "court_usage": ("clublidnummer",),
    "lessons": ("member_id",),
    "matches": ("player1_member_id", "player2_member_id", "winner_member_id"),
    "tournament_entries": ("member_id",),
    "invoices": ("member_id",),
    "sales_transactions": ("member_id",),
    "equipment_rentals": ("member_id",),
}
# What a booking says about the person who made it.
BOOKER_COLUMNS = (
    "inschrijver_persoon1", "voornaam", "tussenvoegsel", "achternaam", "persoon", "naam",
    "e_mail", "e_mail_1", "telefoonnummer", "telefoonnummer_1", "bondsnummer",
)
# Columns that hold member ids, by published table.
TABLE_MEMBER_COLUMNS = {
    "dim_members": ("member_id",),
    "bridge_member_reservations": ("member_id",),
    "fct_reservation_events": ("member_id",),
    "fct_lessons": ("member_id",),
    "fct_tournament_entries": ("member_id",),
    "fct_matches": SOURCE_MEMBER_COLUMNS["matches"],
    "fct_invoices": ("member_id",),
    "fct_invoice_line_items": ("member_id",),
    "fct_sales_transactions": ("member_id",),
    "fct_equipment_rentals": ("member_id",),
}
HISTORY = "snap_club_members"


def _as_text(df: DataFrame, column: str) -> Column:
    """A member id as the text that all tables compare it by; the exports hold some as numbers."""
    number = df.schema[column].dataType.typeName() in ("double", "decimal")
    return (narrow_number_expr(column, 20, "bigint") if number else F.col(column)).cast("string")


def _marked(df: DataFrame, erased: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Add ``_erased_<column>``: true where the column names an erased member, else NULL."""
    for column in columns:
        ids = erased.select(F.col("id").alias("_id"), F.lit(True).alias(f"_erased_{column}"))
        df = df.join(ids, _as_text(df, column) == F.col("_id"), "left").drop("_id")
    return df


def without_members(df: DataFrame, erased: DataFrame, columns: tuple[str, ...], personal: tuple[str, ...] = ()) -> DataFrame:
    """All rows of ``df``; ids of erased members become NULL, and with any of them the ``personal`` columns."""
    named = reduce(lambda a, b: a | b, (F.col(f"_erased_{c}").isNotNull() for c in columns))
    emptied = {c: F.when(F.col(f"_erased_{c}").isNull(), F.col(c)) for c in columns}
    emptied |= {c: F.when(~named, F.col(c)) for c in personal}
    return _marked(df, erased, columns).withColumns(emptied).select(*df.columns)


def _counts(df: DataFrame, erased: DataFrame, columns: tuple[str, ...]) -> tuple[int, int]:
    """Rows, and rows that name an erased member in any column."""
    named = F.coalesce(*(F.col(f"_erased_{c}") for c in columns), F.lit(False))
    return tuple(_marked(df.select(*columns), erased, columns).agg(F.count("*"), F.count_if(named)).first())


def erase_members(
    spark: SparkSession, source_dir: str, history: DataFrame, leaving: DataFrame, out: str, params: ClubParams
) -> DataFrame:
    """Write ``out/sources``, ``out/tables`` and the member history without the members in ``leaving``.

    ``leaving`` has ``member_id``; ids that nobody has erase nothing. Returns
    one row per table: its rows before and after, and how many of them named
    an erased member. Fails if one is still named afterwards.
    """
    before = Club(spark, source_dir, params)
    erased = publish(leaving.select(F.col("member_id").cast("string").alias("id")).dropna().distinct(), f"{out}/_erased")
    for hub in ("reservations", "dim_members"):
        materialize(before, hub, f"{out}/_before/{hub}")

    def write(name: str, df: DataFrame) -> DataFrame:
        return publish(df, source_path(f"{out}/sources", name))

    members = before.raw("club_members")
    raw = {"club_members": write("club_members", members.join(erased, _as_text(members, "clublidnummer") == F.col("id"), "left_anti"))}
    for name, columns in SOURCE_MEMBER_COLUMNS.items():
        if before.has_source(name):
            raw[name] = write(name, without_members(before.raw(name), erased, columns, BOOKER_COLUMNS if name == "court_usage" else ()))
    staged = {
        "staged_members": stg.stage_club_members(raw["club_members"]),
        "staged_bookings": stg.stage_bookings(raw["court_usage"]),
        "staged_lessons": stg.stage_lessons(raw["lessons"]),
        "staged_matches": stg.stage_matches(raw["matches"]),
        "staged_invoices": stg.stage_invoices(raw["invoices"]),
        "staged_sales": stg.stage_sales_transactions(raw["sales_transactions"]),
        "staged_rentals": stg.stage_equipment_rentals(raw["equipment_rentals"]),
    }
    if "tournament_entries" in raw:
        staged["staged_entries"] = stg.stage_tournament_entries(raw["tournament_entries"])
    after = Club(spark, source_dir, params, **staged)
    for hub in ("reservations", "dim_members"):
        materialize(after, hub, f"{out}/_after/{hub}")

    report = []
    for table, columns in TABLE_MEMBER_COLUMNS.items():
        if before.buildable(table):
            stored = store_table(storable(after, table), table, f"{out}/tables/{table}")
            report.append((table, *_counts(before.table(table), erased, columns), *_counts(stored, erased, columns)))
    kept = publish(history.join(erased, _as_text(history, "member_id") == F.col("id"), "left_anti"), f"{out}/history/club_members")
    report.append((HISTORY, *_counts(history, erased, ("member_id",)), *_counts(kept, erased, ("member_id",))))
    for used in ("_before", "_after", "_erased"):  # they name the erased members
        fs.remove_own(spark, f"{out}/{used}")
    left = [table for table, _, _, _, naming in report if naming]
    if left:
        raise ValueError(f"erased members are still named in {left}")
    rows = [(table, rows_before, naming, rows_after) for table, rows_before, naming, rows_after, _ in report]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_naming bigint, rows_after bigint")
