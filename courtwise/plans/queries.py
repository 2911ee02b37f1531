"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw sources as ``<name>.parquet``.
Jobs that publish a table write it below the session's shared folder
(``spark.checkpoint.dir``), in a fresh folder per run, and return the
stored table projected onto the job's output columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtwise.operators.contract import enforce_contract
from courtwise.operators.distinct_periods import activity_by_previous_day, count_month_runs
from courtwise.operators.incremental import month_start
from courtwise.params import DEFAULT_PARAMS
from courtwise.plans import audits as club_audits
from courtwise.plans import build, facts, forecast
from courtwise.plans import occupancy as occ
from courtwise.plans import reports
from courtwise.plans.club import Club
from courtwise.plans.contracts import schema_of
from courtwise.plans.publishing import load_table, materialize
from courtwise.plans.staging import STAGED_RESERVATION_COLUMNS
from courtwise.session import new_work_path
from courtwise.sources.sinks import publish

AS_OF = DEFAULT_PARAMS.as_of
FRESHNESS_AS_OF = dt.datetime(2025, 7, 15)


def _club(spark: SparkSession, source_dir: str) -> Club:
    return Club(spark, source_dir, DEFAULT_PARAMS)


# --- Staging and column jobs ------------------------------------------------------

def stage_reservations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bookings, every raw row kept."""
    return _club(spark, source_dir).staged_bookings.select(*STAGED_RESERVATION_COLUMNS)


def stage_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed hourly weather, every raw row kept."""
    return _club(spark, source_dir).staged_weather


def stage_club_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The member export in 32 English columns, every raw row kept."""
    return _club(spark, source_dir).staged_members


def normalize_place_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct town name and its title-cased form."""
    return reports.place_name_report(_club(spark, source_dir).raw("club_members"))


def normalize_description_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct booking description and its cleaned form."""
    return reports.description_text_report(_club(spark, source_dir).raw("court_usage"))


def precipitation_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather hours with more than the alert threshold of rain."""
    club = _club(spark, source_dir)
    return reports.rain_alerts(club.staged_weather, club.params.rain_alert_mm)


# --- Occupancy ----------------------------------------------------------------------

def court_date_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every court on every calendar day, with the winter-break flag."""
    return _club(spark, source_dir).grid


def court_surviving_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-hours bookings that pass the overlap rule."""
    return _club(spark, source_dir).surviving_bookings.select(*occ.SURVIVOR_COLUMNS)


def booking_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-hours bookings rejected as overlaps, with the end that blocked each."""
    club = _club(spark, source_dir)
    return occ.booking_conflicts(club.reservations, club.params).select(
        "reservation_id", "court_number", "reservation_date", "start_time", "end_time",
        "reservation_type", "blocking_end",
    )


def greedy_nonoverlap_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bookings a greedy scheduler keeps per court-day."""
    club = _club(spark, source_dir)
    return occ.greedy_bookings(club.reservations, club.params).select(
        "reservation_id", "court_number", "reservation_date", "start_time", "end_time", "reservation_type"
    )


def minute_weighted_daily_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily utilization weighted by minutes."""
    club = _club(spark, source_dir)
    return occ.minute_weighted_daily_utilization(club.slots, club.params)


def lesson_booking_clashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lessons that overlap a surviving booking on the same court and day."""
    club = _club(spark, source_dir)
    return occ.lesson_booking_clashes(club.staged_lessons, club.surviving_bookings)


def peak_courts_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many courts were in use at the busiest moment of every hour."""
    club = _club(spark, source_dir)
    return occ.peak_courts_in_use(club.surviving_bookings, club.params)


def reassign_rejected_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Another free court at the same time for bookings rejected as overlaps."""
    club = _club(spark, source_dir)
    return occ.reassign_rejected_bookings(club.reservations, occ.court_numbers(club.staged_bookings), club.params)


def usage_with_latest_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly court usage with the latest weather known at the time; the usage is stored once first."""
    club = _club(spark, source_dir)
    hourly = publish(occ.hourly_slot_counts(club.slots, club.params), f"{new_work_path(spark, 'usage_with_latest_weather')}/hourly")
    return occ.usage_with_latest_weather(hourly, club.weather)


def distinct_bookers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of booking members per segment, for every run of whole months.

    Counted from a stored table that gives it for any period of whole days.
    """
    club = _club(spark, source_dir)
    segment = ("age_group", "gender", "current_type_of_membership")
    activity = activity_by_previous_day(club.reservation_events, "member_id", "reservation_date", segment)
    stored = publish(activity, f"{new_work_path(spark, 'distinct_bookers_any_period')}/booker_activity")
    runs = count_month_runs(stored, club.params.start_date, club.params.as_of, segment)
    return runs.withColumnRenamed("events", "bookings")


def court_gap_fragmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free gaps between bookings per court and month, with the short ones counted."""
    club = _club(spark, source_dir)
    return reports.court_gap_fragmentation(club.slots, club.params)


def court_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slots and minutes per court and slot type."""
    return reports.court_type_mix(_club(spark, source_dir).slots)


# --- Published tables -------------------------------------------------------------------

def _publish(spark, source_dir, table, cols, hub: str | None = None) -> DataFrame:
    club = _club(spark, source_dir)
    work = new_work_path(spark, table)
    if hub:
        materialize(club, hub, f"{work}/_hub_{hub}")
    stored = load_table(club, table, f"{work}/{table}")
    return stored.select(*cols)


def build_fct_reservations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish one row per booked court, date and start, with id, timestamps and duration."""
    return _publish(spark, source_dir, "fct_reservations", _published_cols("fct_reservations"), hub="reservations")


def build_bridge_member_reservations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish reservation-to-member pairs of known members."""
    return _publish(spark, source_dir, "bridge_member_reservations", ("reservation_id", "member_id"))


def build_fct_reservation_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish booked reservations with calendar parts and profile, loaded by month."""
    return _publish(spark, source_dir, "fct_reservation_events", _published_cols("fct_reservation_events"))


def build_fct_court_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the slot tiling of every court-day."""
    return _publish(spark, source_dir, "fct_court_usage", _published_cols("fct_court_usage"))


def build_fct_daily_court_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish daily court utilization, loaded by delete-insert."""
    return _publish(spark, source_dir, "fct_daily_court_stats", _published_cols("fct_daily_court_stats"))


def build_fct_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish one weather row per local timestamp, loaded by append."""
    return _publish(spark, source_dir, "fct_weather", _published_cols("fct_weather"))


def build_fct_hourly_weather_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish slot counts per court, day and hour with that hour's weather, loaded by merge."""
    return _publish(spark, source_dir, "fct_hourly_weather_usage", _published_cols("fct_hourly_weather_usage"))


def build_fct_lessons(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "fct_lessons", _published_cols("fct_lessons"))


def build_fct_tournament_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "fct_tournament_entries", _published_cols("fct_tournament_entries"))


def build_fct_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "fct_matches", _published_cols("fct_matches"))


def build_fct_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "fct_invoices", _published_cols("fct_invoices"))


def build_fct_invoice_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "fct_invoice_line_items", _published_cols("fct_invoice_line_items"))


def build_fct_sales_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "fct_sales_transactions", _published_cols("fct_sales_transactions"))


def build_fct_equipment_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "fct_equipment_rentals", _published_cols("fct_equipment_rentals"))


def build_dim_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dim_members", _published_cols("dim_members"))


def build_dim_coaches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dim_coaches", _published_cols("dim_coaches"))


def build_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dim_products", _published_cols("dim_products"))


def build_dim_tournaments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish(spark, source_dir, "dim_tournaments", _published_cols("dim_tournaments"))


def _published_cols(table: str) -> tuple[str, ...]:
    from courtwise.plans.contracts import PUBLISHED

    return tuple(name for name, _ in PUBLISHED[table])


def enforce_published_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reservations relation checked against and projected onto its published schema."""
    club = _club(spark, source_dir)
    return enforce_contract(club.reservations, schema_of("fct_reservations"))


# --- Reports ---------------------------------------------------------------------------------

def monthly_court_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_court_utilization(_club(spark, source_dir).daily_court_stats)


def utilization_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.utilization_by_weather(_club(spark, source_dir).hourly_weather_usage)


def peak_hours_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    club = _club(spark, source_dir)
    return reports.peak_hours_by_weekday(occ.hourly_slot_counts(club.slots, club.params))


def member_segment_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.member_segment_activity(_club(spark, source_dir).reservation_events)


def member_booking_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.member_booking_frequency(_club(spark, source_dir).reservation_events)


def member_cohort_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.member_cohort_churn(_club(spark, source_dir).dim_members)


def member_spend_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    club = _club(spark, source_dir)
    return reports.member_spend_profile(
        club.staged_invoices, club.staged_sales, facts.priced_rentals(club.staged_rentals), club.staged_lessons,
        club.staged_members,
    )


def coach_lesson_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    club = _club(spark, source_dir)
    return reports.coach_lesson_summary(facts.coached_lessons(club.staged_lessons, club.dim_coaches))


def player_match_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.player_match_records(_club(spark, source_dir).staged_matches)


def player_strength_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players rated by whom they beat and whom they lost to, for seeding."""
    return reports.player_strength_ratings(_club(spark, source_dir).staged_matches, new_work_path(spark, "player_strength_ratings"))


def tournament_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tournament_summary(_club(spark, source_dir).matches)


def monthly_shop_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    club = _club(spark, source_dir)
    return reports.monthly_shop_revenue(facts.product_sales(club.staged_sales, club.dim_products))


def open_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    club = _club(spark, source_dir)
    return reports.open_rentals(facts.product_rentals(club.staged_rentals, club.dim_products), AS_OF)


def overdue_invoice_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overdue_invoice_aging(_club(spark, source_dir).staged_invoices, AS_OF)


def invoice_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    club = _club(spark, source_dir)
    return reports.invoice_line_reconciliation(club.staged_invoices, club.staged_invoice_lines)


def daily_weather_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_weather_summary(_club(spark, source_dir).weather)


def booking_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.booking_cancellation_rate(_club(spark, source_dir).raw("court_usage"))


def booking_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.booking_lead_time(_club(spark, source_dir).raw("court_usage"))


def monthly_active_bookers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_active_bookers_approx(_club(spark, source_dir).staged_bookings)


def duplicate_booking_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_booking_report(_club(spark, source_dir).raw("court_usage"))


def forecast_court_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked slots per court and day of the latest month, forecast from the months before; the daily statistics are stored once first."""
    daily = publish(_club(spark, source_dir).daily_court_stats, f"{new_work_path(spark, 'forecast_court_demand')}/daily")
    return forecast.forecast_court_demand(daily, month_start(AS_OF) - dt.timedelta(days=1))


# --- Audits ---------------------------------------------------------------------------------

def audit_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.audit_unique_keys(_club(spark, source_dir))


def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.audit_not_null(_club(spark, source_dir))


def audit_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.audit_unique_combination(_club(spark, source_dir))


def audit_court_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.audit_court_range(_club(spark, source_dir))


def audit_orphan_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.audit_orphan_members(_club(spark, source_dir))


def audit_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.audit_relationships(_club(spark, source_dir))


def audit_day_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.audit_day_coverage(_club(spark, source_dir))


def audit_balanced_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.audit_balanced_panel(_club(spark, source_dir))


def audit_no_future_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.audit_no_future_bookings(_club(spark, source_dir))


def audit_weather_dst_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.audit_weather_dst_duplicates(_club(spark, source_dir))


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return club_audits.source_freshness(_club(spark, source_dir), FRESHNESS_AS_OF)


def audit_published_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL keys of all published tables; relations that several share are stored once first."""
    club = _club(spark, source_dir)
    work = new_work_path(spark, "audit_published_keys")
    for hub in ("reservations", "slots", "dim_members"):
        materialize(club, hub, f"{work}/_hub_{hub}")
    tables = {name: club.table(name) for name in club_audits.PUBLISHED_KEYS if club.buildable(name)}
    return club_audits.repeated_or_null_keys(tables)


def audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All audits summarised; the slot tiling they share is stored once first."""
    club = _club(spark, source_dir)
    work = new_work_path(spark, "audit_report")
    for hub in ("reservations", "slots"):
        materialize(club, hub, f"{work}/_hub_{hub}")
    return club_audits.audit_report(club)



# --- Whole warehouse ------------------------------------------------------------------------

def full_club_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, audit and (when clean) publish every table into a fresh warehouse folder."""
    return build.full_club_build(spark, source_dir, new_work_path(spark, "warehouse"), DEFAULT_PARAMS)
