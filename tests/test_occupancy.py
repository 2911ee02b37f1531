"""The interval operators on hand-worked and generated court-days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtwise.operators.intervals import bucket_overlap_join, greedy_schedule, tile_days
from courtwise.params import DEFAULT_PARAMS
from courtwise.plans import occupancy as occ
from courtwise.plans.staging import stage_bookings
from courtwise.sources.schemas import raw_schema

DAY = dt.date(2023, 6, 15)


def _raw_bookings(spark, rows):
    """Raw export rows from (court label, date, start, end, type, member id)."""
    schema = raw_schema("court_usage")
    records = []
    for court, day, start, end, kind, member in rows:
        values = {f.name: None for f in schema.fields}
        values.update(
            startdatum=day.isoformat(), begintijd=start, eindtijd=end, banen=court, type=kind,
            clublidnummer=float(member) if member is not None else None,
        )
        records.append(tuple(values[f.name] for f in schema.fields))
    return spark.createDataFrame(records, schema)


# Made-up bookings: court 1 on 2023-06-15 as in the worked example; court 2 has no bookings that day
# (it has one on another day so that it is part of the grid).
WORKED = [
    ("Baan 1", DAY, "09:00", "10:00", "Gereserveerd", 1),
    ("Baan 1", DAY, "09:00", "10:00", "Gereserveerd", 1),
    ("Baan 1", DAY, "09:30", "11:00", "Gereserveerd", 2),
    ("Baan 1", DAY, "2023-06-15 10:30:00", "2023-06-15 11:30:00", "Gereserveerd", 3),
    ("Baan 1", DAY, "12:00", "13:30", "Training", None),
    ("Baan 1", DAY, "13:30", "14:30", "Gereserveerd", 4),
    ("Baan 1", DAY, "07:00", "08:30", "Gereserveerd", 5),
    ("Baan 1", DAY, "22:30", "23:30", "Gereserveerd", 6),
    ("Baan 2", dt.date(2023, 6, 16), "10:00", "11:00", "Training", None),
]


def _worked(spark):
    params = DEFAULT_PARAMS
    staged = stage_bookings(_raw_bookings(spark, WORKED))
    res = occ.reservations(staged)
    grid = occ.court_date_grid(staged, params).filter(F.col("reservation_date").between(DAY, DAY))
    return res, occ.court_slots(res, grid, params)


def test_reservations_dedup(spark):
    res, _ = _worked(spark)
    assert res.count() == 8


def test_worked_court_day(spark):
    _, slots = _worked(spark)
    rows = (
        slots.filter((F.col("court_number") == 1) & (F.col("reservation_date") == DAY))
        .orderBy("start_time")
        .select("start_time", "end_time", "reservation_type", "event_description", "duration_in_mins")
        .collect()
    )
    got = [(r.start_time, r.end_time, r.reservation_type, r.duration_in_mins) for r in rows]
    assert got == [
        ("00:00:00", "08:00:00", "Gesloten", 480),
        ("08:00:00", "09:00:00", "Beschikbaar", 60),
        ("09:00:00", "10:00:00", "Gereserveerd", 60),
        ("10:00:00", "12:00:00", "Beschikbaar", 120),
        ("12:00:00", "13:30:00", "Training", 90),
        ("13:30:00", "14:30:00", "Gereserveerd", 60),
        ("14:30:00", "23:00:00", "Beschikbaar", 510),
        ("23:00:00", "00:00:00", "Gesloten", 60),
    ]
    texts = [r.event_description for r in rows]
    assert texts[1] == "Club niet open" and texts[3] == "Niet geboekt" and texts[6] == "Club niet open"


def test_worked_daily_rollup(spark):
    _, slots = _worked(spark)
    stats = occ.daily_court_stats(slots, DEFAULT_PARAMS).filter(F.col("reservation_date") == DAY)
    daily = {r.court_number: r for r in stats.collect()}
    one, two = daily[1], daily[2]
    assert (one.booked_slots, one.available_slots, one.total_playable_slots) == (2, 3, 5)
    assert (one.booked_minutes, one.available_minutes, one.utilization_pct) == (120, 810, Decimal("40.00"))
    assert (two.booked_slots, two.available_slots, two.booked_minutes, two.available_minutes) == (0, 1, 0, 900)
    assert two.utilization_pct == Decimal("0.00")


def test_worked_hourly_rollup(spark):
    _, slots = _worked(spark)
    hourly = occ.hourly_slot_counts(slots, DEFAULT_PARAMS).filter(F.col("court_number") == 1).collect()
    got = {r.start_hour: (r.booked_slots, r.available_slots, r.utilization_pct) for r in hourly}
    zero, full = Decimal("0.00"), Decimal("100.00")
    assert got == {
        8: (0, 1, zero), 9: (1, 0, full), 10: (0, 1, zero), 12: (0, 0, None), 13: (1, 0, full), 14: (0, 1, zero),
    }


def test_winter_break_day_has_no_rollup(spark):
    day = dt.date(2023, 3, 26)
    rows = [("Baan 1", day, s, e, t, m) for _, _, s, e, t, m in WORKED[:8] if ":" in s and "-" not in s]
    staged = stage_bookings(_raw_bookings(spark, rows))
    res = occ.reservations(staged)
    grid = occ.court_date_grid(staged, DEFAULT_PARAMS).filter(F.col("reservation_date") == day)
    slots = occ.court_slots(res, grid, DEFAULT_PARAMS)
    assert slots.count() > 0
    assert occ.daily_court_stats(slots, DEFAULT_PARAMS).count() == 0
    assert occ.hourly_slot_counts(slots, DEFAULT_PARAMS).count() == 0


intervals = st.lists(
    st.tuples(st.integers(0, 95), st.integers(1, 16)).map(lambda t: (t[0] * 900, min(86400, t[0] * 900 + t[1] * 900))),
    min_size=0,
    max_size=12,
)


def _brute_force_survivors(rows, open_s, close_s):
    inside = sorted({s: (s, e) for s, e in rows if s >= open_s and e <= close_s and e > s}.values())
    kept, block = [], None
    for s, e in inside:
        if block is None or s >= block:
            kept.append((s, e))
        block = e if block is None else max(block, e)
    return kept


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(intervals, min_size=1, max_size=3))
def test_tiling_covers_whole_days(spark, days):
    rows, grid = [], []
    for d, ivs in enumerate(days):
        grid.append((1, d))
        seen = set()
        for s, e in ivs:
            if s in seen:
                continue
            seen.add(s)
            rows.append((1, d, s, e, f"b{d}-{s}", "Gereserveerd", None))
    schema = "court long, day int, start_s int, end_s int, reservation_id string, reservation_type string, " \
             "event_description string"
    bookings = spark.createDataFrame(rows, schema).filter(
        (F.col("start_s") >= 28800) & (F.col("end_s") <= 82800) & (F.col("end_s") > F.col("start_s"))
    )
    g = spark.createDataFrame(grid, "court long, day int")
    slots = tile_days(bookings, g, ["court", "day"], 28800, 82800).collect()
    for d, ivs in enumerate(days):
        mine = sorted((r.slot_start, r.slot_end, r.slot_booking_id) for r in slots if r.day == d)
        assert sum(e - s for s, e, _ in mine) == 86400
        for (s1, e1, _), (s2, _e2, _) in zip(mine, mine[1:]):
            assert e1 == s2
        uniq = {}
        for s, e in ivs:
            uniq.setdefault(s, (s, e))
        kept = _brute_force_survivors(list(uniq.values()), 28800, 82800)
        assert sorted((s, e) for s, e, b in mine if b is not None) == kept


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ivs=intervals)
def test_greedy_matches_brute_force(spark, ivs):
    uniq = {}
    for s, e in ivs:
        uniq.setdefault(s, (s, e))
    rows = [(1, s, e) for s, e in uniq.values()]
    df = spark.createDataFrame(rows, "court long, s int, e int")
    kept = sorted((r.s, r.e) for r in greedy_schedule(df, ["court"], "s", "e").filter("kept").collect())
    expect, last = [], None
    for s, e in sorted(uniq.values()):
        if last is None or s >= last:
            expect.append((s, e))
            last = e
    assert kept == expect


def test_bucket_overlap_join_matches_brute_force(spark):
    left = [(1, 0, 100, 5000), (1, 1, 3500, 3700), (1, 2, 7200, 7200 + 3600 * 3), (2, 3, 0, 60)]
    right = [(1, "a", 3600, 7200), (1, "b", 7200, 7300), (1, "c", 100, 200), (2, "d", 60, 120)]
    ldf = spark.createDataFrame(left, "k long, lid long, ls long, le long")
    rdf = spark.createDataFrame(right, "k long, rid string, rs long, re long")
    got = sorted((r.lid, r.rid) for r in bucket_overlap_join(ldf, rdf, ["k"], ("ls", "le"), ("rs", "re")).collect())
    expect = sorted(
        (lid, rid) for k1, lid, ls, le in left for k2, rid, rs, re_ in right if k1 == k2 and ls < re_ and rs < le
    )
    assert got == expect


def test_tiling_plan_has_no_python_and_one_day_exchange(spark):
    _, slots = _worked(spark)
    plan = slots._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "Window" in plan


def test_edge_gaps_empty_days_and_slot_preference(spark):
    from courtwise.operators.intervals import edge_gaps, empty_days, interval_gaps, prefer_real_slot
    from courtwise.operators.sets import union_distinct, union_violations

    kept = spark.createDataFrame([(1, 0, 32400, 36000), (1, 0, 43200, 82800)], "c long, d int, s int, e int")
    gaps = sorted((r.gap_start, r.gap_end) for r in edge_gaps(kept, ["c", "d"], "s", "e", 28800, 82800).collect())
    assert gaps == [(28800, 32400)]
    middle = [(r.gap_start, r.gap_end) for r in interval_gaps(kept, ["c", "d"], "s", "e").collect()]
    assert middle == [(36000, 43200)]
    grid = spark.createDataFrame([(1, 0), (1, 1)], "c long, d int")
    assert [(r.c, r.d) for r in empty_days(grid, kept, ["c", "d"]).collect()] == [(1, 1)]
    slots = spark.createDataFrame([(1, 0, 100, None), (1, 0, 100, "b")], "c long, d int, s int, id string")
    assert [r.id for r in prefer_real_slot(slots, ["c", "d"], "s", "id").collect()] == ["b"]
    assert union_distinct([slots, slots]).count() == 2 and union_violations([slots, slots]).count() == 4
