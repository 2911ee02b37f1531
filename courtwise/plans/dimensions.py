"""Dimensions: members, coaches, products, tournaments and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwise.functions.calendar import (
    bucket_expr,
    date_spine,
    days_between_expr,
    months_crossed_expr,
    years_crossed_expr,
)
from courtwise.functions.keys import natural_key_expr
from courtwise.operators.dedup import dedup_first
from courtwise.params import ClubParams

DIM_MEMBERS_COLUMNS = (
    "member_id", "post_code", "city", "country", "labels", "roll", "is_club_member",
    "is_knltb_member", "gender", "current_type_of_membership", "current_membership_start_date",
    "inactive_type_of_membership", "former_membership_start_date", "active_products",
    "active_product_date", "inactive_products", "inactive_products_date", "additional_information",
    "reasons_for_cancellation", "reasons_for_cancellation_comment", "club_app_login_date",
    "services_current_year", "singles_level", "doubles_level", "padel_level", "ranking_singles",
    "ranking_doubles", "ranking_padel", "choice_of_membership", "volunteer_type", "birth_date",
    "member_since", "age", "age_group", "membership_length_in_months",
)


def latest_members(staged_members: DataFrame) -> DataFrame:
    """One row per member: the latest ``member_since``, ties by the other columns."""
    return dedup_first(staged_members, ["member_id"], [("member_since", "desc")])


def dim_members(staged_members: DataFrame, params: ClubParams) -> DataFrame:
    """Cleaned members with age, age group and tenure in months as of ``params.as_of``."""
    as_of = F.lit(params.as_of)
    members = latest_members(staged_members)
    age = years_crossed_expr("birth_date", as_of)
    return members.withColumns(
        {
            "age": age,
            "age_group": bucket_expr(age, 10),
            "membership_length_in_months": months_crossed_expr("member_since", as_of),
        }
    ).select(*DIM_MEMBERS_COLUMNS)


DIM_COACHES_COLUMNS = (
    "coach_id", "first_name", "last_name", "full_name", "email", "phone", "hire_date",
    "years_at_club", "specialty", "certification_level", "hourly_rate", "is_active",
)


def dim_coaches(staged_coaches: DataFrame, params: ClubParams) -> DataFrame:
    """One row per coach (earliest hire date) with full name and years at the club."""
    coaches = dedup_first(staged_coaches, ["coach_id"], [("hire_date", "asc")])
    return coaches.withColumns(
        {
            "full_name": natural_key_expr("first_name", "last_name", sep=" "),
            "years_at_club": years_crossed_expr("hire_date", F.lit(params.as_of)),
        }
    ).select(*DIM_COACHES_COLUMNS)


DIM_PRODUCTS_COLUMNS = (
    "product_id", "product_name", "category", "brand", "unit_price", "is_rentable",
    "rental_fee", "stock_quantity", "is_service", "is_in_stock",
)

PRODUCT_SURVIVOR_ORDER = (
    ("product_name", "asc"), ("category", "asc"), ("brand", "asc"), ("unit_price", "asc"),
    ("is_rentable", "asc"), ("rental_fee", "asc"), ("stock_quantity", "asc"),
)


def dim_products(staged_products: DataFrame) -> DataFrame:
    """One row per product with service and in-stock flags."""
    products = dedup_first(staged_products, ["product_id"], PRODUCT_SURVIVOR_ORDER)
    return products.withColumns(
        {
            "is_service": F.col("category") == F.lit("Services"),
            "is_in_stock": F.col("stock_quantity") > 0,
        }
    ).select(*DIM_PRODUCTS_COLUMNS)


DIM_TOURNAMENTS_COLUMNS = (
    "tournament_id", "tournament_name", "start_date", "end_date", "duration_days",
    "is_multi_day", "category", "entry_fee", "max_participants", "season_year",
)


def dim_tournaments(staged_tournaments: DataFrame) -> DataFrame:
    """One row per tournament (earliest start) with inclusive duration and a multi-day flag."""
    t = dedup_first(staged_tournaments, ["tournament_id"], [("start_date", "asc")])
    return t.withColumns(
        {
            "duration_days": days_between_expr("start_date", "end_date") + 1,
            "is_multi_day": F.col("end_date") > F.col("start_date"),
        }
    ).select(*DIM_TOURNAMENTS_COLUMNS)


def dim_calendar(spark: SparkSession, params: ClubParams) -> DataFrame:
    """Every day from the start date to ``as_of``."""
    return date_spine(spark, params.start_date, params.as_of, "date_key")
