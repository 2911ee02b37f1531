"""Facts: reservations, events, weather, lessons, competition, billing and shop.

Every fact keeps its source rows; enrichment is a left join against a
dimension that holds one row per key. Member ids in the facts are text
(with orphan values such as ``GHOST-12``), so the numeric member key of
the dimension is compared as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwise.functions.calendar import add_calendar_parts, days_between_expr
from courtwise.functions.clean import clock_text_seconds_expr, count_delimited_expr
from courtwise.functions.metrics import money_round_expr
from courtwise.functions.predicates import equals_expr, ideal_weather_expr
from courtwise.operators.dedup import dedup_first
from courtwise.operators.enrich import enrich, known_keys
from courtwise.params import ClubParams

PROFILE = {"gender": "gender", "age_group": "age_group", "city": "city"}
PROFILE_WITH_TYPE = {**PROFILE, "current_type_of_membership": "current_type_of_membership"}


# --- Bookings ------------------------------------------------------------------

def bridge_member_reservations(reservations: DataFrame, members: DataFrame) -> DataFrame:
    """(reservation, member) pairs whose member is a known club member."""
    return known_keys(reservations, members, "member_id", "member_id").select("reservation_id", "member_id")


FCT_RESERVATION_EVENTS_COLUMNS = (
    "reservation_id", "reservation_date", "court_number", "start_time", "end_time",
    "duration_in_mins", "day_of_week", "day_of_week_name", "start_hour", "member_id", "gender",
    "age_group", "city", "current_type_of_membership", "is_club_member", "is_knltb_member",
)


def reservation_events(reservations: DataFrame, members: DataFrame, params: ClubParams) -> DataFrame:
    """Booked reservations with calendar parts and the booking member's profile.

    Only the booked types count. A member id that matches no member becomes
    NULL, like the profile; the join to the dimension also decides the bridge.
    """
    booked = reservations.filter(F.col("reservation_type").isin(*params.booked_types))
    booked = add_calendar_parts(booked, "reservation_date", "start_s")
    enriched = enrich(
        booked.withColumnRenamed("member_id", "booking_member_id"),
        members,
        "booking_member_id",
        "member_id",
        {
            "member_id": "member_id",
            **PROFILE_WITH_TYPE,
            "is_club_member": "is_club_member",
            "is_knltb_member": "is_knltb_member",
        },
    )
    return enriched.select(*FCT_RESERVATION_EVENTS_COLUMNS)


# --- Weather -------------------------------------------------------------------

FCT_WEATHER_COLUMNS = (
    "datetime", "temperature", "thermal_sensation", "humidity", "precipitation", "snow",
    "wind_gust", "wind_speed", "solar_energy", "ideal_weather",
)

WEATHER_MEASURES = FCT_WEATHER_COLUMNS[1:-1]


def weather(staged_weather: DataFrame) -> DataFrame:
    """One observation per local timestamp with the ideal-tennis-weather flag.

    Among rows sharing a timestamp (the repeated autumn hour, exact copies,
    all unparseable texts as one NULL group) the smallest by the measures
    survives, NULLs last.
    """
    measures = staged_weather.select("datetime", *WEATHER_MEASURES)
    unique = dedup_first(measures, ["datetime"], [(m, "asc") for m in WEATHER_MEASURES])
    return unique.withColumn(
        "ideal_weather", ideal_weather_expr("temperature", "precipitation", "wind_speed")
    ).select(*FCT_WEATHER_COLUMNS)


# --- Lessons and competition -----------------------------------------------------

FCT_LESSONS_COLUMNS = (
    "lesson_id", "lesson_date", "start_time", "start_hour", "day_of_week", "day_of_week_name",
    "is_weekend", "duration_minutes", "lesson_type", "skill_level", "price", "status",
    "is_cancelled", "court_id", "court_number", "coach_id", "coach_name", "coach_specialty",
    "member_id", "gender", "age_group", "city", "current_type_of_membership", "created_at",
)


def coached_lessons(staged_lessons: DataFrame, coaches: DataFrame) -> DataFrame:
    """Every lesson with coach, calendar parts and a cancelled flag."""
    df = add_calendar_parts(staged_lessons, "lesson_date", clock_text_seconds_expr("start_time"))
    df = df.withColumn("is_cancelled", equals_expr("status", "Cancelled"))
    return enrich(df, coaches, "coach_id", "coach_id", {"full_name": "coach_name", "specialty": "coach_specialty"})


def lessons(staged_lessons: DataFrame, coaches: DataFrame, members: DataFrame) -> DataFrame:
    """Every coached lesson with its member's profile."""
    df = coached_lessons(staged_lessons, coaches)
    df = enrich(df, members, "member_id", "member_id", PROFILE_WITH_TYPE, key_as_text=True)
    return df.select(*FCT_LESSONS_COLUMNS)


FCT_MATCHES_COLUMNS = (
    "match_id", "tournament_id", "tournament_name", "tournament_category", "season_year",
    "round_name", "match_date", "start_time", "duration_minutes", "court_id", "court_number",
    "player1_member_id", "player2_member_id", "winner_member_id", "winner_is_player1", "score",
    "sets_played",
)


def matches(staged_matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Matches with tournament attributes, winner side and sets played."""
    df = staged_matches.withColumns(
        {
            "winner_is_player1": F.col("winner_member_id") == F.col("player1_member_id"),
            "sets_played": count_delimited_expr("score", ","),
        }
    )
    df = enrich(
        df,
        tournaments,
        "tournament_id",
        "tournament_id",
        {"tournament_name": "tournament_name", "category": "tournament_category", "season_year": "season_year"},
    )
    return df.select(*FCT_MATCHES_COLUMNS)


FCT_TOURNAMENT_ENTRIES_COLUMNS = (
    "entry_id", "tournament_id", "tournament_name", "tournament_category", "season_year",
    "registration_date", "seed", "entry_fee_paid", "final_placement", "is_champion",
    "member_id", "gender", "age_group", "city",
)


def tournament_entries(staged_entries: DataFrame, tournaments: DataFrame, members: DataFrame) -> DataFrame:
    """Entries with tournament attributes, member profile and a champion flag."""
    df = staged_entries.withColumn("is_champion", equals_expr("final_placement", "Champion"))
    df = enrich(
        df,
        tournaments,
        "tournament_id",
        "tournament_id",
        {"tournament_name": "tournament_name", "category": "tournament_category", "season_year": "season_year"},
    )
    df = enrich(df, members, "member_id", "member_id", PROFILE, key_as_text=True)
    return df.select(*FCT_TOURNAMENT_ENTRIES_COLUMNS)


# --- Billing and shop --------------------------------------------------------------

FCT_INVOICES_COLUMNS = (
    "invoice_id", "member_id", "gender", "age_group", "city", "current_type_of_membership",
    "invoice_date", "due_date", "paid_date", "days_to_pay", "total_amount", "status", "is_paid",
    "is_overdue", "payment_method",
)


def invoices(staged_invoices: DataFrame, members: DataFrame) -> DataFrame:
    """Invoices with member profile, days to pay and paid and overdue flags."""
    df = staged_invoices.withColumns(
        {
            "days_to_pay": days_between_expr("invoice_date", "paid_date"),
            "is_paid": equals_expr("status", "Paid"),
            "is_overdue": equals_expr("status", "Overdue"),
        }
    )
    df = enrich(df, members, "member_id", "member_id", PROFILE_WITH_TYPE, key_as_text=True)
    return df.select(*FCT_INVOICES_COLUMNS)


FCT_INVOICE_LINE_ITEMS_COLUMNS = (
    "line_item_id", "invoice_id", "invoice_date", "member_id", "category", "description",
    "quantity", "unit_amount", "line_amount",
)


def invoice_line_items(staged_lines: DataFrame, staged_invoices: DataFrame) -> DataFrame:
    """Invoice lines, each inheriting its invoice's date and member; repeats kept."""
    df = enrich(
        staged_lines, staged_invoices, "invoice_id", "invoice_id",
        {"invoice_date": "invoice_date", "member_id": "member_id"},
    )
    return df.select(*FCT_INVOICE_LINE_ITEMS_COLUMNS)


FCT_SALES_TRANSACTIONS_COLUMNS = (
    "transaction_id", "transaction_date", "member_id", "gender", "age_group", "city",
    "product_id", "product_name", "product_category", "product_brand", "quantity",
    "unit_price", "discount_pct", "gross_amount", "net_amount",
)


def product_sales(staged_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Shop sales with product attributes, gross and net amounts.

    Gross is quantity times the sale's own unit price, exact and rounded half
    up to cents; net is the recorded total.
    """
    gross = F.col("quantity").cast("decimal(6,0)") * F.col("unit_price")
    df = staged_sales.withColumns(
        {"gross_amount": money_round_expr(gross, 14), "net_amount": F.col("total_amount")}
    )
    return enrich(
        df, products, "product_id", "product_id",
        {"product_name": "product_name", "category": "product_category", "brand": "product_brand"},
    )


def sales_transactions(staged_sales: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """Shop sales with product attributes, amounts and the member's profile."""
    df = product_sales(staged_sales, products)
    df = enrich(df, members, "member_id", "member_id", PROFILE, key_as_text=True)
    return df.select(*FCT_SALES_TRANSACTIONS_COLUMNS)


FCT_EQUIPMENT_RENTALS_COLUMNS = (
    "rental_id", "member_id", "gender", "age_group", "city", "product_id", "product_name",
    "product_category", "rental_date", "return_date", "rental_duration_days", "rental_fee",
    "late_fee", "total_fee", "was_returned",
)


def priced_rentals(staged_rentals: DataFrame) -> DataFrame:
    """Rentals with days out and total fee.

    A missing late fee is not zero: the total is NULL when either fee is.
    """
    return staged_rentals.withColumns(
        {
            "rental_duration_days": days_between_expr("rental_date", "return_date"),
            "total_fee": money_round_expr(F.col("rental_fee") + F.col("late_fee"), 7),
        }
    )


def product_rentals(staged_rentals: DataFrame, products: DataFrame) -> DataFrame:
    """Priced rentals with product attributes."""
    return enrich(
        priced_rentals(staged_rentals), products, "product_id", "product_id",
        {"product_name": "product_name", "category": "product_category"},
    )


def equipment_rentals(staged_rentals: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """Priced rentals with product attributes and the member's profile."""
    df = product_rentals(staged_rentals, products)
    df = enrich(df, members, "member_id", "member_id", PROFILE, key_as_text=True)
    return df.select(*FCT_EQUIPMENT_RENTALS_COLUMNS)
