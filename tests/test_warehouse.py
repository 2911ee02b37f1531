"""Repeat builds, late bookings, build comparison and the demand forecast. Rows in the small tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from courtwise.params import DEFAULT_PARAMS
from courtwise.plans import audits, build
from courtwise.plans.backfill import backfill_late_bookings
from courtwise.plans.forecast import forecast_court_demand
from courtwise.plans.staging import stage_bookings
from courtwise.sources import fs

ROW = "id long, name string, v double"


def test_forecast_ignores_the_future_and_learns_weekdays(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(i) for i in range(547)]
    busy = lambda court, day: 3 * court + (6 if day.weekday() >= 5 else 0)
    rows = [(court, day, busy(court, day)) for court in (1, 2) for day in days] + [(3, day, 4) for day in days if day >= dt.date(2024, 6, 1)]
    daily = spark.createDataFrame(rows, "court_number long, reservation_date date, booked_slots long")
    last = dt.date(2024, 5, 31)
    found = {(r.court_number, r.reservation_date): r.predicted_slots for r in forecast_court_demand(daily, last).collect()}
    assert len(found) == 90
    assert all(abs(slots - busy(*key)) < 1 for key, slots in found.items() if key[0] < 3)
    changed = daily.withColumn("booked_slots", F.when(F.col("reservation_date") > F.lit(last), 99).otherwise(F.col("booked_slots")))
    again = {(r.court_number, r.reservation_date): r.predicted_slots for r in forecast_court_demand(changed, last).collect()}
    assert again == pytest.approx(found)


def test_refresh_publishes_only_what_passes_both_audits(spark, data_root, workdir, monkeypatch):
    source, tables = f"{data_root}/sf0.001", {"fct_weather", "fct_daily_court_stats", "fct_reservation_events", "dim_members"}
    monkeypatch.setattr(build, "PUBLISHED", {name: build.PUBLISHED[name] for name in build.PUBLISHED if name in tables})
    monkeypatch.setattr(build, "HUBS", ("reservations", "slots"))
    no_keys = audits.repeated_or_null_keys({"dim_members": spark.createDataFrame([("1",)], "member_id string")})
    report = lambda blocked: lambda club: club.spark.createDataFrame([("audit", blocked)], "audit_name string, publish_blocked boolean")
    monkeypatch.setattr(audits, "audit_report", report(False))
    warehouse, earlier = f"{workdir}/warehouse", replace(DEFAULT_PARAMS, as_of=dt.date(2024, 3, 31))
    build.full_club_build(spark, source, warehouse, earlier)
    first = build.current_run(spark, warehouse)
    old = spark.read.parquet(f"{first}/fct_daily_court_stats")
    state = lambda: (build.current_run(spark, warehouse), spark.read.parquet(build.history_path(warehouse)).count())
    before = state()

    # The weather feed has a row without a time, which the key audit finds.
    blocked = {r.table_name: r for r in build.refresh_club_warehouse(spark, source, warehouse, DEFAULT_PARAMS).collect()}
    assert set(blocked) == tables and not any(r.published for r in blocked.values())
    assert state() == before

    monkeypatch.setattr(audits, "repeated_or_null_keys", lambda stored: no_keys)
    write = fs.write_text

    def stop(spark, path, text):
        raise InterruptedError(path)

    monkeypatch.setattr(fs, "write_text", stop)
    with pytest.raises(InterruptedError):
        build.refresh_club_warehouse(spark, source, warehouse, DEFAULT_PARAMS)
    monkeypatch.setattr(fs, "write_text", write)
    assert build.current_run(spark, warehouse) == first
    done = {r.table_name: r for r in build.refresh_club_warehouse(spark, source, warehouse, DEFAULT_PARAMS).collect()}
    assert all(r.published for r in done.values()) and build.current_run(spark, warehouse) != first
    new = spark.read.parquet(f"{build.current_run(spark, warehouse)}/fct_daily_court_stats")
    assert done["fct_daily_court_stats"].rows_after == new.count() > old.count() == done["fct_daily_court_stats"].rows_before
    assert old.exceptAll(new.select(*old.columns)).isEmpty()
