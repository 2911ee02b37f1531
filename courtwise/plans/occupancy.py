"""Court occupancy: bookings, the court-day grid, the slot tiling and rollups.

The deepest path of the club pipeline:

raw bookings -> staged -> one row per (court, date, start) -> inside
opening hours -> overlap rule -> slots covering all 1,440 minutes of every
grid court-day -> daily and hourly utilization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwise.functions.calendar import add_interval_bounds, date_in_ranges_expr, spine_expr
from courtwise.functions.clean import clock_text_expr, clock_text_seconds_expr
from courtwise.functions.keys import natural_key_expr, surrogate_key_expr
from courtwise.functions.metrics import int_div, pct_half_up_expr
from courtwise.functions.predicates import ideal_weather_expr, within_hours_expr
from courtwise.operators.asof import latest_values
from courtwise.operators.dedup import dedup_first
from courtwise.operators.intervals import (
    bucket_overlap_join,
    greedy_schedule,
    mark_overlaps,
    peak_in_progress,
    place_intervals,
    survives_expr,
    tile_days,
)
from courtwise.params import ClubParams

DAY_KEYS = ("court_number", "reservation_date")

# Order that picks the surviving row among bookings sharing court, date and start.
BOOKING_SURVIVOR_ORDER = (
    ("end_time", "asc"),
    ("reservation_type", "asc"),
    ("event_description", "asc"),
    ("member_id", "asc"),
    ("player_1", "asc"),
    ("player_2", "asc"),
    ("player_3", "asc"),
    ("player_4", "asc"),
)


def reservations(staged_bookings: DataFrame) -> DataFrame:
    """One row per booked (court, date, start), with a stable id, timestamps and duration.

    Among repeats the survivor is the smallest by end time, type,
    description, member and players, NULLs last. Overlapping, cancelled
    and out-of-hours bookings all stay; a booking past midnight ends before
    it starts and has a negative duration.
    """
    unique = dedup_first(
        staged_bookings, ["court_number", "reservation_date", "start_s"], BOOKING_SURVIVOR_ORDER
    )
    keyed = unique.withColumn(
        "reservation_id",
        surrogate_key_expr("court_number", F.date_format("reservation_date", "yyyy-MM-dd"), "start_time"),
    )
    return add_interval_bounds(keyed, "reservation_date", "start_s", "end_s")


FCT_RESERVATIONS_COLUMNS = (
    "reservation_id",
    "reservation_date",
    "reservation_start",
    "reservation_end",
    "start_time",
    "end_time",
    "court_number",
    "reservation_type",
    "event_description",
    "duration_in_mins",
)


def in_hours(bookings: DataFrame, params: ClubParams) -> DataFrame:
    """Bookings inside opening hours (never clipped)."""
    return bookings.filter(within_hours_expr("start_s", "end_s", params.open_seconds, params.close_seconds))


def overlap_marked(bookings: DataFrame, params: ClubParams) -> DataFrame:
    """In-hours bookings with ``blocking_end``: the largest earlier end of the court-day."""
    return mark_overlaps(in_hours(bookings, params), DAY_KEYS, "start_s", "end_s", "blocking_end_s")


SURVIVOR_COLUMNS = (
    "reservation_id",
    "court_number",
    "reservation_date",
    "start_time",
    "end_time",
    "reservation_type",
    "event_description",
)


def surviving_bookings(bookings: DataFrame, params: ClubParams) -> DataFrame:
    """In-hours bookings that pass the overlap rule: the input of the tiling."""
    marked = overlap_marked(bookings, params)
    return marked.filter(survives_expr("start_s", "blocking_end_s"))


def booking_conflicts(bookings: DataFrame, params: ClubParams) -> DataFrame:
    """In-hours bookings rejected by the overlap rule, with the end that blocked each."""
    marked = overlap_marked(bookings, params)
    return marked.filter(~survives_expr("start_s", "blocking_end_s")).withColumn(
        "blocking_end", clock_text_expr("blocking_end_s")
    )


def greedy_bookings(bookings: DataFrame, params: ClubParams) -> DataFrame:
    """Per court-day, the bookings a greedy scheduler keeps in start order."""
    cols = ["reservation_id", "court_number", "reservation_date", "start_time", "end_time",
            "reservation_type", "start_s", "end_s"]
    marked = greedy_schedule(in_hours(bookings, params).select(*cols), DAY_KEYS, "start_s", "end_s")
    return marked.filter("kept").drop("kept")


def court_numbers(staged_bookings: DataFrame) -> DataFrame:
    """Distinct non-NULL court numbers seen in the bookings."""
    return staged_bookings.select("court_number").filter(F.col("court_number").isNotNull()).distinct()


def court_date_grid(staged_bookings: DataFrame, params: ClubParams) -> DataFrame:
    """Every court on every day of the calendar, with the winter-break flag.

    Generated per court from the day sequence, so no join is needed; the
    output grows with courts x days, which is the grid itself.
    """
    grid = court_numbers(staged_bookings).select(
        "court_number", F.explode(spine_expr(params.start_date, params.as_of)).alias("reservation_date")
    )
    return grid.withColumn("is_winter_break", date_in_ranges_expr("reservation_date", params.winter_breaks))


def court_slots(bookings: DataFrame, grid: DataFrame, params: ClubParams) -> DataFrame:
    """Tile every grid court-day into slots that cover all 1,440 minutes.

    ``bookings`` are the deduplicated reservations. Slot kinds: surviving
    bookings, free gaps between them, the edges to opening and closing,
    whole empty days and the two closed periods. Filler slots have a NULL
    ``reservation_id``; a slot ending at midnight publishes ``00:00:00``.
    """
    slots = tile_days(
        in_hours(bookings, params),
        grid.select(*DAY_KEYS),
        DAY_KEYS,
        params.open_seconds,
        params.close_seconds,
        available_type=params.available_type,
        closed_type=params.closed_type,
        not_booked_text=params.not_booked_text,
        closed_text=params.club_closed_text,
    )
    start_text = clock_text_expr("slot_start")
    return slots.select(
        natural_key_expr("court_number", F.date_format("reservation_date", "yyyy-MM-dd"), start_text).alias(
            "slot_key"
        ),
        F.col("slot_booking_id").alias("reservation_id"),
        F.col("court_number").cast("bigint").alias("court_number"),
        "reservation_date",
        start_text.alias("start_time"),
        clock_text_expr("slot_end").alias("end_time"),
        F.col("slot_type").alias("reservation_type"),
        F.col("slot_description").alias("event_description"),
        int_div(F.col("slot_end") - F.col("slot_start"), F.lit(60)).cast("int").alias("duration_in_mins"),
        date_in_ranges_expr("reservation_date", params.winter_breaks).alias("is_winter_break"),
        F.col("slot_start").alias("start_s"),
    )


FCT_COURT_USAGE_COLUMNS = (
    "slot_key",
    "reservation_id",
    "court_number",
    "reservation_date",
    "start_time",
    "end_time",
    "reservation_type",
    "event_description",
    "duration_in_mins",
    "is_winter_break",
)


def playable_slots(slots: DataFrame, params: ClubParams, hourly: bool = False) -> DataFrame:
    """Slots outside winter breaks; the hourly rollup also drops closed and untyped slots."""
    kept = slots.filter(~F.col("is_winter_break"))
    if hourly:
        kept = kept.filter(
            F.col("reservation_type").isNotNull() & (F.col("reservation_type") != F.lit(params.closed_type))
        )
    return kept


def daily_court_stats(slots: DataFrame, params: ClubParams) -> DataFrame:
    """Per court-day outside winter breaks: slot counts, minutes and utilization.

    Utilization is booked slots over booked plus available slots, a ratio of
    slot counts; other types count on neither side.
    """
    booked = F.col("reservation_type").isin(*params.booked_types)
    available = F.col("reservation_type") == F.lit(params.available_type)
    minutes = F.col("duration_in_mins").cast("bigint")
    agg = (
        playable_slots(slots, params)
        .groupBy(*DAY_KEYS)
        .agg(
            F.count_if(booked).alias("booked_slots"),
            F.count_if(available).alias("available_slots"),
            F.coalesce(F.sum(F.when(booked, minutes)), F.lit(0)).cast("bigint").alias("booked_minutes"),
            F.coalesce(F.sum(F.when(booked | available, minutes)), F.lit(0)).cast("bigint").alias(
                "available_minutes"
            ),
        )
    )
    total = F.col("booked_slots") + F.col("available_slots")
    return agg.select(
        natural_key_expr("court_number", F.date_format("reservation_date", "yyyy-MM-dd")).alias("daily_court_key"),
        "court_number",
        "reservation_date",
        "booked_slots",
        "available_slots",
        total.alias("total_playable_slots"),
        "booked_minutes",
        "available_minutes",
        pct_half_up_expr("booked_slots", total).alias("utilization_pct"),
    )


FCT_DAILY_COURT_STATS_COLUMNS = (
    "daily_court_key",
    "court_number",
    "reservation_date",
    "booked_slots",
    "available_slots",
    "total_playable_slots",
    "booked_minutes",
    "available_minutes",
    "utilization_pct",
)


def minute_weighted_daily_utilization(slots: DataFrame, params: ClubParams) -> DataFrame:
    """Daily utilization by minutes: booked minutes over booked plus available minutes."""
    booked = F.col("reservation_type").isin(*params.booked_types)
    available = F.col("reservation_type") == F.lit(params.available_type)
    minutes = F.col("duration_in_mins").cast("bigint")
    agg = (
        playable_slots(slots, params)
        .groupBy(*DAY_KEYS)
        .agg(
            F.coalesce(F.sum(F.when(booked, minutes)), F.lit(0)).cast("bigint").alias("booked_minutes"),
            F.coalesce(F.sum(F.when(booked | available, minutes)), F.lit(0)).cast("bigint").alias(
                "playable_minutes"
            ),
        )
    )
    return agg.withColumn("utilization_pct", pct_half_up_expr("booked_minutes", "playable_minutes"))


def hourly_slot_counts(slots: DataFrame, params: ClubParams) -> DataFrame:
    """Booked and available slots per court, day and start hour.

    A slot belongs wholly to the hour it starts in; an hour in which no
    playable slot starts has no row. Closed and untyped slots are left out.
    """
    playable = playable_slots(slots, params, hourly=True)
    booked = F.col("reservation_type").isin(*params.booked_types)
    available = F.col("reservation_type") == F.lit(params.available_type)
    return (
        playable.withColumn("start_hour", int_div(F.col("start_s"), F.lit(3600)).cast("int"))
        .groupBy("reservation_date", "start_hour", "court_number")
        .agg(F.count_if(booked).alias("booked_slots"), F.count_if(available).alias("available_slots"))
        .withColumn(
            "utilization_pct",
            pct_half_up_expr("booked_slots", F.col("booked_slots") + F.col("available_slots")),
        )
    )


def join_hourly_weather(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach the first weather reading of the slot's date and start hour."""
    reading = F.struct("datetime", "temperature", "precipitation", "wind_speed", "ideal_weather")
    obs = (
        weather.filter(F.col("datetime").isNotNull())
        .groupBy(F.to_date("datetime").alias("reservation_date"), F.hour("datetime").alias("start_hour"))
        .agg(F.min(reading).alias("__reading"))
        .select("reservation_date", "start_hour", "__reading.*")
        .drop("datetime")
    )
    return hourly.join(obs, ["reservation_date", "start_hour"], "left")


FCT_HOURLY_WEATHER_USAGE_COLUMNS = (
    "reservation_date",
    "start_hour",
    "court_number",
    "booked_slots",
    "available_slots",
    "utilization_pct",
    "temperature",
    "precipitation",
    "wind_speed",
    "ideal_weather",
)


def hourly_weather_usage(slots: DataFrame, weather: DataFrame, params: ClubParams) -> DataFrame:
    return join_hourly_weather(hourly_slot_counts(slots, params), weather).select(
        *FCT_HOURLY_WEATHER_USAGE_COLUMNS
    )


def lesson_booking_clashes(lessons: DataFrame, survivors: DataFrame) -> DataFrame:
    """Lessons whose court and time overlap a surviving booking on the same day.

    ``lessons`` are staged lessons. Touching intervals do not clash; the
    overlap is reported in minutes. Uses a time-bucketed equi-join, so
    only lessons and bookings that share an hour bucket are compared.
    """
    les = lessons.select(
        "lesson_id",
        F.col("court_number"),
        F.col("lesson_date").alias("reservation_date"),
        clock_text_seconds_expr("start_time").alias("__ls"),
        F.col("duration_minutes"),
    ).filter(
        F.col("court_number").isNotNull()
        & F.col("reservation_date").isNotNull()
        & F.col("__ls").isNotNull()
        & F.col("duration_minutes").isNotNull()
    ).withColumn("__le", F.col("__ls") + F.col("duration_minutes") * 60)
    bok = survivors.select(
        "reservation_id",
        "court_number",
        "reservation_date",
        F.col("start_s").alias("__bs"),
        F.col("end_s").alias("__be"),
    )
    pairs = bucket_overlap_join(les, bok, DAY_KEYS, ("__ls", "__le"), ("__bs", "__be"))
    overlap = F.least("__le", "__be") - F.greatest("__ls", "__bs")
    return pairs.select(
        "lesson_id",
        "reservation_id",
        F.col("court_number").cast("bigint").alias("court_number"),
        F.col("reservation_date").alias("lesson_date"),
        clock_text_expr("__ls").alias("lesson_start"),
        clock_text_expr("__bs").alias("booking_start"),
        int_div(overlap, F.lit(60)).cast("int").alias("overlap_minutes"),
    )


def peak_courts_in_use(survivors: DataFrame, params: ClubParams) -> DataFrame:
    """The most courts booked at the same moment, per day and hour, and when that was first reached.

    Surviving bookings of one court never overlap, so each one in progress is
    a court in use.
    """
    booked = survivors.filter(F.col("reservation_type").isin(*params.booked_types))
    peaks = peak_in_progress(booked, ["reservation_date"], "start_s", "end_s")
    return peaks.select(
        "reservation_date", F.col("bucket").alias("hour"), F.col("peak").alias("peak_courts"), clock_text_expr("peak_start").alias("peak_start")
    )


def reassign_rejected_bookings(bookings: DataFrame, courts: DataFrame, params: ClubParams) -> DataFrame:
    """Each booking rejected as an overlap, with a court that is free at its time (NULL if none is).

    ``courts`` holds the club's court numbers, which are few.
    """
    marked = overlap_marked(bookings, params).select(
        "reservation_id", F.col("court_number").cast("bigint").alias("court_number"), "reservation_date", "start_time", "end_time",
        "start_s", "end_s", survives_expr("start_s", "blocking_end_s").alias("kept"),
    )
    choice = [r[0] for r in courts.select(F.col("court_number").cast("bigint")).filter("court_number IS NOT NULL").distinct().collect()]
    return place_intervals(marked, "reservation_date", "court_number", "start_s", "end_s", "kept", choice, "new_court_number").drop("start_s", "end_s")


def usage_with_latest_weather(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Court-hours with the latest temperature, rain and wind known when the hour began.

    ``oldest_reading`` tells how far back the oldest of the three lies.
    """
    measures = ("temperature", "precipitation", "wind_speed")
    start = F.col("reservation_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("start_hour"))
    usage = hourly.select("reservation_date", "start_hour", "court_number", "booked_slots", "available_slots", start.alias("datetime"))
    known = latest_values(usage, weather, "datetime", measures)
    return usage.join(known, "datetime", "left").select(
        "reservation_date", "start_hour", "court_number", "booked_slots", "available_slots", *measures,
        ideal_weather_expr(*measures).alias("ideal_weather"), F.least(*(f"{m}_at" for m in measures)).alias("oldest_reading"),
    )
