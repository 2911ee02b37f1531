"""Plan properties: no Python evaluation in the relational paths, windows always
partitioned, and results that do not depend on input order or partitioning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from courtwise.params import DEFAULT_PARAMS
from courtwise.plans import queries
from courtwise.plans.club import Club
from courtwise.plans.occupancy import join_hourly_weather
from courtwise.plans.staging import stage_bookings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def club(spark):
    return Club(spark, data_dir("sf0.01"), DEFAULT_PARAMS)


@pytest.mark.parametrize(
    "relation", ["reservations", "slots", "daily_court_stats", "hourly_weather_usage", "reservation_events",
                 "lessons", "sales_transactions", "dim_members"],
)
def test_no_python_and_partitioned_windows(club, relation):
    plan = _plan(getattr(club, relation))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert not spec.startswith(("specifiedwindowframe", "unspecifiedframe")), spec


def test_filters_and_columns_reach_the_scan(club):
    plan = club.daily_court_stats._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "beschrijving" in scan and "e_mail" not in scan and "telefoonnummer" not in scan


def test_results_ignore_input_partitioning(spark, club):
    shuffled = Club(spark, data_dir("sf0.01"), DEFAULT_PARAMS)
    raw = shuffled.raw("court_usage").repartition(7, F.rand(seed=3))
    shuffled.__dict__["staged_bookings"] = stage_bookings(raw)
    cols = ["slot_key", "reservation_id", "reservation_type", "duration_in_mins"]
    a = sorted(tuple(r) for r in club.slots.select(*cols).collect())
    b = sorted(tuple(r) for r in shuffled.slots.select(*cols).collect())
    assert a == b


def test_published_tables_as_sql_views(spark, club):
    from courtwise.plans.publishing import register_views

    names = register_views(club, ["fct_reservations", "fct_daily_court_stats"])
    assert names == ["fct_reservations", "fct_daily_court_stats"]
    n = spark.sql("SELECT count(*) AS n FROM fct_reservations WHERE duration_in_mins < 0").first().n
    assert n == club.reservations.filter("duration_in_mins < 0").count()


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("overdue_invoice_aging", "club_members"), ("open_rentals", "club_members"),
        ("monthly_shop_revenue", "club_members"), ("coach_lesson_summary", "club_members"),
        ("member_spend_profile", "products"), ("peak_hours_by_weekday", "weather_data"),
    ],
)
def test_reports_read_no_table_they_do_not_need(spark, job, unread):
    plan = _plan(getattr(queries, job)(spark, data_dir("sf0.001")))
    assert "FileScan parquet" in plan and f"{unread}.parquet" not in plan


def test_orphan_audit_scans_each_table_once(spark):
    plan = _plan(queries.audit_orphan_members(spark, data_dir("sf0.001")))
    initial = plan.split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet[^\n]*matches\.parquet", initial)) == 1


def test_weather_of_an_hour_is_its_first_reading(spark):
    hourly = spark.sql("SELECT DATE'2024-05-01' AS reservation_date, h AS start_hour, 1L AS court_number FROM VALUES (9), (10) t(h)")
    weather = spark.sql(
        "SELECT CAST(t AS timestamp_ntz) AS datetime, v AS temperature, 0D AS precipitation, 0D AS wind_speed, true AS ideal_weather"
        " FROM VALUES ('2024-05-01 09:40', 2D), ('2024-05-01 09:10', 1D), (NULL, 3D) w(t, v)"
    )
    rows = join_hourly_weather(hourly, weather).select("start_hour", "temperature").collect()
    assert sorted(map(tuple, rows)) == [(9, 1.0), (10, None)]
