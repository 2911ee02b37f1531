"""Staging jobs: one typed, renamed projection per raw source.

Each job keeps every raw row (repeats included) and is a single
``select``: renames, casts and the column jobs of ``courtwise.functions``.
Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwise.functions.clean import (
    clock_text_expr,
    day_first_date_expr,
    dutch_bool_expr,
    iso_date_expr,
    local_timestamp_expr,
    mixed_time_seconds_expr,
    narrow_number_expr,
    place_name_expr,
    resource_number_expr,
    tolerant_double_expr,
)


def _level(col: str):
    """A playing-strength grade rounded half up to a whole grade."""
    return F.round(F.col(col), 0).cast("int")


def stage_bookings(raw: DataFrame) -> DataFrame:
    """Typed bookings with the clock also held as seconds of day (``start_s``, ``end_s``).

    ``reservation_date`` and ``court_number`` are strict: an unparseable date
    or a court label without trailing digits fails the job.
    """
    timed = raw.withColumns(
        {"__start_s": mixed_time_seconds_expr("begintijd"), "__end_s": mixed_time_seconds_expr("eindtijd")}
    )
    return timed.select(
        iso_date_expr("startdatum", strict=True, label="startdatum").alias("reservation_date"),
        clock_text_expr("__start_s").alias("start_time"),
        clock_text_expr("__end_s").alias("end_time"),
        F.col("uren").alias("duration_in_hours"),
        resource_number_expr("banen", strict=True).alias("court_number"),
        F.col("inschrijver_persoon1").alias("player_1"),
        F.col("persoon2").alias("player_2"),
        F.col("persoon3").alias("player_3"),
        F.col("persoon4").alias("player_4"),
        narrow_number_expr("clublidnummer", 20, "bigint").alias("member_id"),
        F.col("type").alias("reservation_type"),
        F.col("beschrijving").alias("event_description"),
        F.col("__start_s").alias("start_s"),
        F.col("__end_s").alias("end_s"),
    )


STAGED_RESERVATION_COLUMNS = (
    "reservation_date",
    "start_time",
    "end_time",
    "duration_in_hours",
    "court_number",
    "player_1",
    "player_2",
    "player_3",
    "player_4",
    "member_id",
    "reservation_type",
    "event_description",
)


def stage_reservations(raw: DataFrame) -> DataFrame:
    """Typed bookings: ISO date, two mixed-format clocks, court number, member id."""
    return stage_bookings(raw).select(*STAGED_RESERVATION_COLUMNS)


def stage_club_members(raw: DataFrame) -> DataFrame:
    """The member export typed and translated to 32 English columns.

    Birth and join dates are strict; the other dates are tolerant.
    """
    def tolerant(c: str):
        return day_first_date_expr(c, strict=False)

    return raw.select(
        narrow_number_expr("clublidnummer", 38, "bigint").alias("member_id"),
        F.col("postcode").alias("post_code"),
        place_name_expr("woonplaats").alias("city"),
        place_name_expr("land").alias("country"),
        F.col("labels"),
        F.col("rollen").alias("roll"),
        dutch_bool_expr("clublid").alias("is_club_member"),
        dutch_bool_expr("bondslid").alias("is_knltb_member"),
        F.col("geslacht").alias("gender"),
        F.col("actieve_lidmaatschap_pen").alias("current_type_of_membership"),
        tolerant("actieve_lidmaatschap_pen_datum").alias("current_membership_start_date"),
        F.col("inactieve_lidmaatschap_pen").alias("inactive_type_of_membership"),
        tolerant("inactieve_lidmaatschap_pen_datum").alias("former_membership_start_date"),
        F.col("actieve_product_en").alias("active_products"),
        tolerant("actieve_product_en_datum").alias("active_product_date"),
        F.col("inactieve_product_en").alias("inactive_products"),
        tolerant("inactieve_product_en_datum").alias("inactive_products_date"),
        F.col("extra_informatie").cast("string").alias("additional_information"),
        F.col("opzegreden").alias("reasons_for_cancellation"),
        F.col("opzegreden_opmerking").alias("reasons_for_cancellation_comment"),
        tolerant("clubapp_login").alias("club_app_login_date"),
        narrow_number_expr("dienstenpunten_dit_seizoen", 3, "int").alias("services_current_year"),
        _level("tennis_speelsterkte_enkel").alias("singles_level"),
        _level("tennis_speelsterkte_dubbel").alias("doubles_level"),
        _level("padel_speelsterkte").alias("padel_level"),
        tolerant_double_expr("tennis_rating_enkel").alias("ranking_singles"),
        tolerant_double_expr("tennis_rating_dubbel").alias("ranking_doubles"),
        tolerant_double_expr("padel_rating").alias("ranking_padel"),
        F.col("keuze_lidmaatschap").alias("choice_of_membership"),
        F.col("vrijwilligers").alias("volunteer_type"),
        day_first_date_expr("geboortedatum", strict=True, label="geboortedatum").alias("birth_date"),
        day_first_date_expr("lid_sinds", strict=True, label="lid_sinds").alias("member_since"),
    )


def stage_weather(raw: DataFrame) -> DataFrame:
    """Hourly weather: zone-free timestamp, English names, narrowed integers."""
    return raw.select(
        local_timestamp_expr("datetime").alias("datetime"),
        F.col("temp").alias("temperature"),
        F.col("feelslike").alias("thermal_sensation"),
        F.col("dew"),
        F.col("humidity"),
        F.col("precip").alias("precipitation"),
        narrow_number_expr("precipprob", 3, "int").alias("precipitation_probability"),
        F.col("preciptype").alias("precipitation_type"),
        F.col("snow"),
        F.col("snowdepth").alias("snow_depth"),
        F.col("windgust").alias("wind_gust"),
        F.col("windspeed").alias("wind_speed"),
        F.col("winddir").alias("wind_direction"),
        F.col("sealevelpressure").alias("sea_level_pressure"),
        F.col("cloudcover").alias("cloud_cover"),
        F.col("visibility"),
        F.col("solarradiation").alias("solar_radiation"),
        F.col("solarenergy").alias("solar_energy"),
        narrow_number_expr("uvindex", 2, "int").alias("uv_index"),
        narrow_number_expr("severerisk", 3, "int").alias("severe_risk"),
        F.col("conditions"),
        F.col("icon"),
        F.col("stations"),
    )


def stage_coaches(raw: DataFrame) -> DataFrame:
    return raw.select(
        "coach_id", "first_name", "last_name", "email", "phone", "hire_date",
        "specialty", "certification_level", "hourly_rate", "is_active",
    )


def stage_tournaments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "tournament_id",
        F.col("name").alias("tournament_name"),
        "start_date",
        "end_date",
        "category",
        "entry_fee",
        narrow_number_expr("max_participants", 6, "int").alias("max_participants"),
        narrow_number_expr("season_year", 4, "int").alias("season_year"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        "brand",
        "unit_price",
        "is_rentable",
        "rental_fee",
        narrow_number_expr("stock_quantity", 9, "int").alias("stock_quantity"),
    )


def stage_lessons(raw: DataFrame) -> DataFrame:
    return raw.select(
        "lesson_id",
        "member_id",
        "coach_id",
        "court_id",
        resource_number_expr("court_id", strict=False).alias("court_number"),
        "lesson_date",
        "start_time",
        narrow_number_expr("duration_minutes", 6, "int").alias("duration_minutes"),
        "lesson_type",
        F.col("level").alias("skill_level"),
        "price",
        "status",
        "created_at",
    )


def stage_tournament_entries(raw: DataFrame) -> DataFrame:
    return raw.select(
        "entry_id",
        "tournament_id",
        "member_id",
        "registration_date",
        narrow_number_expr("seed", 4, "int").alias("seed"),
        "entry_fee_paid",
        "final_placement",
    )


def stage_matches(raw: DataFrame) -> DataFrame:
    return raw.select(
        "match_id",
        "tournament_id",
        "player1_member_id",
        "player2_member_id",
        "court_id",
        resource_number_expr("court_id", strict=False).alias("court_number"),
        "match_date",
        "start_time",
        narrow_number_expr("duration_minutes", 6, "int").alias("duration_minutes"),
        "winner_member_id",
        "score",
        "round_name",
    )


def stage_invoices(raw: DataFrame) -> DataFrame:
    return raw.select(
        "invoice_id", "member_id", "invoice_date", "due_date", "total_amount",
        "status", "payment_method", "paid_date",
    )


def stage_invoice_line_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        "line_item_id",
        "invoice_id",
        "category",
        "description",
        narrow_number_expr("quantity", 6, "int").alias("quantity"),
        "unit_amount",
        "line_amount",
    )


def stage_sales_transactions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "transaction_id",
        "member_id",
        "product_id",
        "transaction_date",
        narrow_number_expr("quantity", 6, "int").alias("quantity"),
        "unit_price",
        "discount_pct",
        "total_amount",
    )


def stage_equipment_rentals(raw: DataFrame) -> DataFrame:
    return raw.select(
        "rental_id", "member_id", "product_id", "rental_date", "return_date",
        "rental_fee", "late_fee", "was_returned",
    )
