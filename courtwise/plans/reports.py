"""Reports over the published facts: utilization, members, coaching, shop, billing.

Every report is one or two aggregations. Spark aggregates partially on
the map side, so a hot key (the club account that books a tenth of all
courts, say) is pre-combined in every task before the shuffle. Where a
report needs a distinct count next to plain sums, the distinct part is
expanded by Spark into a two-level aggregation rather than a collected set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwise.functions.calendar import day_of_week_expr, days_between_expr
from courtwise.functions.clean import (
    clean_text_expr,
    clock_12h_expr,
    clock_text_expr,
    iso_date_expr,
    mixed_time_seconds_expr,
    place_name_expr,
    resource_number_expr,
)
from courtwise.functions.metrics import pct_half_up_expr
from courtwise.functions.predicates import precipitation_alerts
from courtwise.operators.strengths import estimate_strengths


def _month(col: str):
    return F.date_format(F.col(col), "yyyy-MM")


def _zero_if_null(c, dtype: str):
    return F.coalesce(c, F.lit(0).cast(dtype)).cast(dtype)


# --- Utilization -------------------------------------------------------------------

def monthly_court_utilization(daily: DataFrame) -> DataFrame:
    """Daily court statistics rolled up to court and month (a ratio of sums)."""
    agg = daily.groupBy("court_number", _month("reservation_date").alias("month")).agg(
        F.sum("booked_slots").cast("bigint").alias("booked_slots"),
        F.sum("total_playable_slots").cast("bigint").alias("total_playable_slots"),
        F.sum("booked_minutes").cast("bigint").alias("booked_minutes"),
    )
    return agg.withColumn("utilization_pct", pct_half_up_expr("booked_slots", "total_playable_slots"))


def _slot_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "utilization_pct", pct_half_up_expr("booked_slots", F.col("booked_slots") + F.col("available_slots"))
    )


def utilization_by_weather(hourly: DataFrame) -> DataFrame:
    """Utilization in ideal, non-ideal and unknown weather hours."""
    agg = hourly.groupBy("ideal_weather").agg(
        F.count(F.lit(1)).alias("court_hours"),
        F.sum("booked_slots").cast("bigint").alias("booked_slots"),
        F.sum("available_slots").cast("bigint").alias("available_slots"),
    )
    return _slot_ratio(agg).select("ideal_weather", "court_hours", "booked_slots", "available_slots", "utilization_pct")


def peak_hours_by_weekday(hourly: DataFrame) -> DataFrame:
    """Booked and available slots by weekday (Sunday 0) and start hour, all courts."""
    agg = hourly.groupBy(day_of_week_expr("reservation_date").alias("day_of_week"), "start_hour").agg(
        F.sum("booked_slots").cast("bigint").alias("booked_slots"),
        F.sum("available_slots").cast("bigint").alias("available_slots"),
    )
    return _slot_ratio(agg)


def court_type_mix(slots: DataFrame) -> DataFrame:
    """Slot counts and minutes per court and slot type over the whole period."""
    return slots.groupBy("court_number", "reservation_type").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum(F.col("duration_in_mins").cast("bigint")).cast("bigint").alias("minutes"),
    )


def court_gap_fragmentation(slots: DataFrame, params, short_minutes: int = 60) -> DataFrame:
    """Free gaps between bookings per court and month, and how many are too short to sell.

    A gap is a free slot that starts after opening and ends before closing,
    so it lies between two bookings. Winter-break days are left out.
    """
    gaps = slots.filter(
        ~F.col("is_winter_break")
        & (F.col("reservation_type") == F.lit(params.available_type))
        & (F.col("start_time") != F.lit(params.open_time))
        & (F.col("end_time") != F.lit(params.close_time))
    )
    minutes = F.col("duration_in_mins").cast("bigint")
    return gaps.groupBy("court_number", _month("reservation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.sum(minutes).cast("bigint").alias("gap_minutes"),
        F.count_if(minutes < short_minutes).alias("short_gaps"),
        F.avg(minutes).cast("double").alias("avg_gap_minutes"),
    )


# --- Members ---------------------------------------------------------------------------

def member_segment_activity(events: DataFrame) -> DataFrame:
    """Bookings, distinct members and minutes per (age group, gender, membership type)."""
    return events.groupBy("age_group", "gender", "current_type_of_membership").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("member_id").alias("members"),
        F.sum("duration_in_mins").cast("bigint").alias("minutes"),
    )


def member_booking_frequency(events: DataFrame) -> DataFrame:
    """Per known member: bookings, minutes, first and last day and active months."""
    known = events.filter(F.col("member_id").isNotNull())
    return known.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("duration_in_mins").cast("bigint").alias("minutes"),
        F.min("reservation_date").alias("first_date"),
        F.max("reservation_date").alias("last_date"),
        F.countDistinct(_month("reservation_date")).alias("active_months"),
    )


def member_cohort_churn(members: DataFrame) -> DataFrame:
    """Members and cancellations per join-year cohort."""
    agg = members.groupBy(F.year("member_since").cast("int").alias("cohort")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count("reasons_for_cancellation").alias("cancelled"),
    )
    return agg.withColumn("churn_pct", pct_half_up_expr("cancelled", "members"))


def member_spend_profile(
    invoices: DataFrame, sales: DataFrame, rentals: DataFrame, lessons: DataFrame, members: DataFrame
) -> DataFrame:
    """One row per text member id seen in billing, shop, rentals or lessons.

    The four channels and the member dimension are stacked into one tall
    frame and aggregated once, so there is a single shuffle and no join;
    ``is_known`` comes from the dimension rows of the stack.
    """
    inv_t, shop_t, rent_t = "decimal(10,2)", "decimal(10,2)", "decimal(7,2)"

    def part(df, member_col, inv=None, shop=None, rent=None, lesson=False, known=False):
        return df.select(
            F.col(member_col).cast("string").alias("member_id"),
            (inv if inv is not None else F.lit(None)).cast(inv_t).alias("inv"),
            (shop if shop is not None else F.lit(None)).cast(shop_t).alias("shop"),
            (rent if rent is not None else F.lit(None)).cast(rent_t).alias("rent"),
            F.lit(1 if lesson else 0).alias("lesson"),
            F.lit(known).alias("known"),
            F.lit(not known).alias("seen"),
        )

    paid = F.when(F.col("status") == F.lit("Paid"), F.col("total_amount"))
    stacked = (
        part(invoices, "member_id", inv=paid)
        .unionByName(part(sales, "member_id", shop=F.col("total_amount")))
        .unionByName(part(rentals, "member_id", rent=F.col("total_fee")))
        .unionByName(part(lessons, "member_id", lesson=True))
        .unionByName(part(members, "member_id", known=True))
        .filter(F.col("member_id").isNotNull())
    )
    agg = stacked.groupBy("member_id").agg(
        F.bool_or("known").alias("is_known"),
        F.bool_or("seen").alias("__seen"),
        _zero_if_null(F.sum("inv"), "decimal(20,2)").alias("invoices_paid"),
        _zero_if_null(F.sum("shop"), "decimal(20,2)").alias("shop_net"),
        _zero_if_null(F.sum("rent"), "decimal(17,2)").alias("rental_fees"),
        F.sum("lesson").cast("bigint").alias("lessons"),
    )
    return agg.filter("__seen").drop("__seen")


# --- Coaching and competition -------------------------------------------------------------

def coach_lesson_summary(lessons: DataFrame) -> DataFrame:
    """Per coach: lessons, cancellations, revenue of lessons not cancelled, distinct members."""
    revenue = F.sum(F.when(F.col("is_cancelled") == F.lit(False), F.col("price")))
    return lessons.groupBy("coach_id", "coach_name").agg(
        F.count(F.lit(1)).alias("lessons"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
        _zero_if_null(revenue, "decimal(17,2)").alias("revenue"),
        F.countDistinct("member_id").alias("distinct_members"),
    )


def player_match_records(matches: DataFrame) -> DataFrame:
    """Win and loss record per player id; each match counts once per side."""
    sides = matches.select(
        F.explode(F.array("player1_member_id", "player2_member_id")).alias("player_id"),
        "winner_member_id",
    ).filter(F.col("player_id").isNotNull())
    agg = sides.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("winner_member_id") == F.col("player_id")).alias("won"),
        F.count_if(F.col("winner_member_id").isNotNull()).alias("decided"),
    )
    return agg.withColumn("win_pct", pct_half_up_expr("won", "decided"))


def player_strength_ratings(matches: DataFrame, work: str) -> DataFrame:
    """Ratings for seeding: who beats strong players rates higher; the mean is 1500.

    Matches without two different players, or not won by one of them, don't
    count. A lead of 400 points means winning ten times as often as losing.
    Intermediate tables go below the new folder ``work``.
    """
    one, two, winner = (F.col(f"{name}_member_id") for name in ("player1", "player2", "winner"))
    decided = matches.filter((one != two) & winner.isin(one, two)).select(winner.alias("winner"), F.when(winner == one, two).otherwise(one).alias("loser"))
    strengths = estimate_strengths(decided, "winner", "loser", work)
    return strengths.select(
        F.col("player").alias("player_id"), "matches", F.col("wins").cast("bigint").alias("wins"),
        (F.lit(1500.0) + 400 * F.col("strength") / F.log(F.lit(10.0))).alias("rating"),
    )


def tournament_summary(matches: DataFrame) -> DataFrame:
    """Per tournament: matches, distinct players, sets and minutes.

    Each match is exploded into its two sides; match-level sums count the
    first side only, and players are the distinct non-NULL ids of either.
    """
    sides = matches.select(
        "tournament_id",
        "tournament_name",
        "sets_played",
        "duration_minutes",
        F.posexplode(F.array("player1_member_id", "player2_member_id")).alias("side", "player_id"),
    )
    first = F.col("side") == 0
    return sides.groupBy("tournament_id", "tournament_name").agg(
        F.count_if(first).alias("matches"),
        F.countDistinct("player_id").alias("players"),
        F.sum(F.when(first, F.col("sets_played"))).cast("bigint").alias("sets"),
        F.sum(F.when(first, F.col("duration_minutes"))).cast("bigint").alias("minutes"),
    )


# --- Shop, rentals and billing --------------------------------------------------------------

def monthly_shop_revenue(sales: DataFrame) -> DataFrame:
    """Transactions, quantity, gross and net per month and product category."""
    return sales.groupBy(_month("transaction_date").alias("month"), "product_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("gross_amount").alias("gross_amount"),
        F.sum("net_amount").alias("net_amount"),
    )


def open_rentals(rentals: DataFrame, as_of: dt.date) -> DataFrame:
    """Rentals out on ``as_of``: not returned (false or unknown) or without a return date."""
    d = F.lit(as_of)
    out = rentals.filter(
        (F.col("rental_date") <= d)
        & (~F.coalesce(F.col("was_returned"), F.lit(False)) | F.col("return_date").isNull())
    )
    return out.select(
        "rental_id", "member_id", "product_id", "product_name", "rental_date",
        days_between_expr("rental_date", d).alias("days_out"),
    )


def overdue_invoice_aging(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Unpaid, not cancelled invoices past due on ``as_of``, bucketed by days overdue."""
    d = F.lit(as_of)
    due = invoices.filter(
        F.col("paid_date").isNull()
        & (F.col("status").isNull() | (F.col("status") != F.lit("Cancelled")))
        & F.col("due_date").isNotNull()
        & (F.col("due_date") < d)
    )
    days = days_between_expr("due_date", d)
    bucket = (
        F.when(days <= 30, F.lit("1-30"))
        .when(days <= 60, F.lit("31-60"))
        .when(days <= 90, F.lit("61-90"))
        .otherwise(F.lit("90+"))
    )
    return due.select("invoice_id", "member_id", "due_date", "total_amount", days.alias("days_overdue"),
                      bucket.alias("bucket"))


def invoice_line_reconciliation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices whose line amounts do not add up to the invoice total.

    Lines are summed per invoice first (partially, map side), so the join
    sees one row per invoice on both sides.
    """
    sums = lines.groupBy("invoice_id").agg(
        F.sum("line_amount").alias("__sum"), F.count(F.lit(1)).alias("__rows")
    )
    joined = invoices.select("invoice_id", "total_amount").join(sums, "invoice_id", "left")
    lines_total = _zero_if_null(F.col("__sum"), "decimal(20,2)")
    out = joined.select(
        "invoice_id",
        "total_amount",
        lines_total.alias("lines_total"),
        (F.col("total_amount") - lines_total).cast("decimal(21,2)").alias("difference"),
        F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("line_rows"),
    )
    return out.filter(F.col("total_amount").isNull() | (F.col("lines_total") != F.col("total_amount")))


# --- Weather -----------------------------------------------------------------------------

def daily_weather_summary(weather: DataFrame) -> DataFrame:
    """Hours, temperature range, rain total and ideal hours per day."""
    obs = weather.filter(F.col("datetime").isNotNull())
    return obs.groupBy(F.to_date("datetime").alias("weather_date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
        F.count_if(F.col("ideal_weather")).alias("ideal_hours"),
    )


def rain_alerts(staged_weather: DataFrame, mm: float) -> DataFrame:
    """Weather rows with precipitation strictly above ``mm``, repeats kept."""
    return precipitation_alerts(staged_weather, "precipitation", mm).select("datetime", "precipitation")


# --- Raw bookings --------------------------------------------------------------------------

def booking_cancellation_rate(raw_bookings: DataFrame) -> DataFrame:
    """Monthly share of raw booking rows that carry a cancellation time."""
    agg = raw_bookings.groupBy(F.date_format(F.to_date("startdatum"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count("annulering").alias("cancelled")
    )
    return agg.withColumn("cancel_pct", pct_half_up_expr("cancelled", "bookings"))


def booking_lead_time(raw_bookings: DataFrame) -> DataFrame:
    """Average days from creating a booking to playing it, per month and channel."""
    created = F.try_to_timestamp(F.col("reserveringsdatum"), F.lit("yyyy-MM-dd HH:mm"))
    played = F.to_date("startdatum")
    df = raw_bookings.select(
        F.date_format(played, "yyyy-MM").alias("month"),
        "boekingsbron",
        F.datediff(played, F.to_date(created)).alias("lead_days"),
    )
    return df.groupBy("month", "boekingsbron").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("lead_days").cast("double").alias("avg_lead_days")
    )


def monthly_active_bookers_approx(staged_bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Bookings and an estimate of distinct booking members per month (HyperLogLog++)."""
    return staged_bookings.groupBy(_month("reservation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.approx_count_distinct("member_id", rsd).cast("double").alias("active_members"),
    )


def duplicate_booking_report(raw_bookings: DataFrame) -> DataFrame:
    """Per court-day: raw rows, exact repeats and rows sharing a start time.

    Exact repeats are counted by first collapsing identical raw rows (a
    partial aggregation, so a large group of copies shrinks on the map
    side), then counting per court-day with the staged court, date and
    start time. A court-day is reported when it has an exact repeat or two
    rows with the same (non-NULL) start time; ``shared_starts`` counts rows
    minus distinct non-NULL start times.
    """
    raw_cols = raw_bookings.columns
    copies = raw_bookings.groupBy(*[F.col(f"`{c}`") for c in raw_cols]).agg(F.count(F.lit(1)).alias("__n"))
    staged = copies.select(
        resource_number_expr("banen", strict=True).alias("court_number"),
        iso_date_expr("startdatum", strict=True, label="startdatum").alias("reservation_date"),
        clock_text_expr(mixed_time_seconds_expr("begintijd")).alias("start_time"),
        "__n",
    )
    agg = staged.groupBy("court_number", "reservation_date").agg(
        F.sum("__n").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.countDistinct("start_time").alias("__starts"),
        F.sum(F.when(F.col("start_time").isNotNull(), F.col("__n"))).alias("__timed_rows"),
    )
    out = agg.select(
        "court_number",
        "reservation_date",
        "raw_rows",
        (F.col("raw_rows") - F.col("__distinct_rows")).alias("exact_repeats"),
        (F.col("raw_rows") - F.col("__starts")).alias("shared_starts"),
        (F.coalesce(F.col("__timed_rows"), F.lit(0)) > F.col("__starts")).alias("__shared"),
    )
    return out.filter((F.col("exact_repeats") > 0) | F.col("__shared")).drop("__shared")


# --- Text normalisation reports ------------------------------------------------------------

def distinct_mapping(values: DataFrame, col: str, fn, out: str, keep_null: bool) -> DataFrame:
    """``(raw_value, out)`` for every distinct value of ``col``."""
    distinct = values.select(F.col(col).alias("raw_value")).distinct()
    if not keep_null:
        distinct = distinct.filter(F.col("raw_value").isNotNull())
    return distinct.select("raw_value", fn(F.col("raw_value")).alias(out))


def place_name_report(raw_members: DataFrame) -> DataFrame:
    return distinct_mapping(raw_members, "woonplaats", place_name_expr, "normalized", keep_null=False)


def description_text_report(raw_bookings: DataFrame) -> DataFrame:
    return distinct_mapping(raw_bookings, "beschrijving", clean_text_expr, "description_clean", keep_null=True)


def clock_12h_report(texts: DataFrame, col: str = "raw_value") -> DataFrame:
    return distinct_mapping(texts, col, clock_12h_expr, "clock_24h", keep_null=False)
