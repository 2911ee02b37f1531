"""The streaming loaders end equal to the batch build, whatever the micro-batch split."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from courtwise.params import DEFAULT_PARAMS
from courtwise.plans import facts
from courtwise.plans import occupancy as occ
from courtwise.plans.staging import stage_bookings, stage_club_members
from courtwise.plans.dimensions import dim_members
from courtwise.sources.schemas import raw_schema
from courtwise.streaming.bookings import stream_daily_court_stats, stream_reservation_events
from test_occupancy import _raw_bookings

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)

# Three micro-batches of made-up bookings; later ones bring a repeat, an
# earlier-starting overlap and a booking for an old day.
BATCHES = [
    [("Baan 1", D1, "10:00", "11:00", "Gereserveerd", 1), ("Baan 2", D2, "09:00", "10:00", "Gereserveerd", 2)],
    [("Baan 1", D1, "10:00", "11:00", "Gereserveerd", 1), ("Baan 1", D1, "09:30", "10:30", "Gereserveerd", 3)],
    [("Baan 1", dt.date(2022, 6, 1), "12:00", "13:00", "Gereserveerd", 9), ("Baan 3", D2, "08:00", "09:00", "Training", None)],
]


def _members(spark):
    rows = []
    schema = raw_schema("club_members")
    for mid in (1, 2, 3):
        values = {f.name: None for f in schema.fields}
        values.update(clublidnummer=Decimal(mid), geboortedatum="1/1/1990", lid_sinds="1/1/2010", woonplaats="UTRECHT")
        rows.append(tuple(values[f.name] for f in schema.fields))
    return dim_members(stage_club_members(spark.createDataFrame(rows, schema)), DEFAULT_PARAMS)


def _write_batches(spark, folder):
    for i, rows in enumerate(BATCHES):
        _raw_bookings(spark, rows).coalesce(1).write.parquet(f"{folder}/batch_{i}")
    return f"{folder}/batch_*"


def _bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_events_equal_batch(spark, workdir):
    members = _members(spark)
    files = _write_batches(spark, f"{workdir}/in")
    out = stream_reservation_events(spark, files, members, f"{workdir}/events", workdir, DEFAULT_PARAMS, 1)
    all_rows = _raw_bookings(spark, [r for b in BATCHES for r in b])
    batch = facts.reservation_events(occ.reservations(stage_bookings(all_rows)), members, DEFAULT_PARAMS)
    cols = ["reservation_id", "reservation_date", "court_number", "start_time", "member_id", "day_of_week"]
    assert _bag(out, cols) == _bag(batch, cols)
    again = stream_reservation_events(spark, files, members, f"{workdir}/events", workdir, DEFAULT_PARAMS, 1)
    assert _bag(again, cols) == _bag(batch, cols)


def test_stream_daily_stats_equal_batch(spark, workdir):
    files = _write_batches(spark, f"{workdir}/in")
    out = stream_daily_court_stats(spark, files, f"{workdir}/daily", workdir, DEFAULT_PARAMS, 1)
    all_rows = stage_bookings(_raw_bookings(spark, [r for b in BATCHES for r in b]))
    res = occ.reservations(all_rows)
    slots = occ.court_slots(res, occ.court_date_grid(all_rows, DEFAULT_PARAMS), DEFAULT_PARAMS)
    batch = occ.daily_court_stats(slots, DEFAULT_PARAMS)
    cols = ["daily_court_key", "booked_slots", "available_slots", "utilization_pct"]
    assert _bag(out, cols) == _bag(batch, cols)
    assert out.filter(F.col("court_number") == 3).count() == batch.filter(F.col("court_number") == 3).count()
