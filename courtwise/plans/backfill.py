"""Late bookings: restate the court-days that they touch in every court table.

One late row can replace a published booking, block others or open a court
that had none, so a touched court-day is computed anew from all its rows.
All other court-days are taken over as they are. The result goes to a new
run folder; a stopped run leaves the old tables untouched and is simply
started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwise.params import ClubParams
from courtwise.plans import occupancy as occ
from courtwise.plans.club import Club
from courtwise.plans.publishing import materialize, storable, store_table
from courtwise.plans.staging import stage_bookings

COURT_TABLES = (
    "fct_reservations", "bridge_member_reservations", "fct_reservation_events", "fct_court_usage",
    "fct_daily_court_stats", "fct_hourly_weather_usage",
)
DAY = ("court_number", "reservation_date")


def _of_days(df: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Rows on the given court-days (``left_semi``) or on all others (``left_anti``); an unknown court is a court too."""
    return df.join(days, [df[c].eqNullSafe(days[f"_{c}"]) for c in DAY], how)


def backfill_late_bookings(
    spark: SparkSession, source_dir: str, landed: DataFrame, late: DataFrame, run: str, new_run: str, params: ClubParams
) -> DataFrame:
    """Write the six court tables of ``run`` to ``new_run`` with the late bookings applied.

    ``landed`` are the raw bookings behind ``run`` and ``late`` the raw ones
    that arrived since. Returns one row per late court-day of the daily
    statistics, with its booked slots and utilization before and after.
    """
    before, fresh = stage_bookings(landed), stage_bookings(late)
    late_days = fresh.select(*DAY).distinct()
    opened = fresh.select("court_number").distinct().join(before.select("court_number").distinct(), "court_number", "left_anti")
    touched = late_days.unionByName(occ.court_date_grid(opened, params).select(*DAY)).distinct()
    touched.write.parquet(f"{new_run}/_touched")
    touched = spark.read.parquet(f"{new_run}/_touched").select(*(F.col(c).alias(f"_{c}") for c in DAY))

    club = Club(
        spark, source_dir, params,
        staged_bookings=_of_days(before.unionByName(fresh), touched, "left_semi"),
        grid=_of_days(occ.court_date_grid(before.unionByName(fresh), params), touched, "left_semi"),
    )
    for hub in ("reservations", "slots"):
        materialize(club, hub, f"{new_run}/_hubs/{hub}")
    old = lambda table: spark.read.parquet(f"{run}/{table}")
    replaced = _of_days(old("fct_reservations"), touched, "left_semi").select("reservation_id")
    for table in COURT_TABLES:
        restated = storable(club, table)
        if table == "bridge_member_reservations":  # has no court-day of its own
            kept = old(table).join(replaced, "reservation_id", "left_anti")
        else:
            kept = _of_days(old(table), touched, "left_anti")
        store_table(kept.select(*restated.columns).unionByName(restated), table, f"{new_run}/{table}")

    stats = lambda df, when: df.select(*DAY, F.col("booked_slots").alias(f"booked_slots_{when}"), F.col("utilization_pct").alias(f"utilization_{when}"))
    after = stats(spark.read.parquet(f"{new_run}/fct_daily_court_stats"), "after")
    return after.join(late_days, list(DAY), "left_semi").join(stats(old("fct_daily_court_stats"), "before"), list(DAY), "left").select(
        *DAY, "booked_slots_before", "booked_slots_after", "utilization_before", "utilization_after"
    )
