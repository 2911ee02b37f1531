"""Late history loads, versions by day, latest readings, distinct counts, peaks and free courts, against plain Python.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from courtwise.operators.asof import latest_values
from courtwise.operators.distinct_periods import activity_by_previous_day, count_month_runs, count_period
from courtwise.operators.history import attach_version, load_in_any_order, load_snapshot
from courtwise.operators.intervals import peak_in_progress, place_intervals

LOADS = {  # rows (key, tracked, untracked) by load; key 3 misses the second, key 4 comes with it
    dt.datetime(2022, 1, 1): [(1, "a", 1), (2, None, 1), (3, "a", 1)],
    dt.datetime(2023, 1, 1): [(1, "b", 2), (2, None, 2), (4, "x", 2)],
    dt.datetime(2024, 1, 1): [(1, "a", 3), (2, "c", 3), (3, "a", 3), (4, None, 3)],
}
VERSIONS = {
    (1, 2022, 2023, "a"), (1, 2023, 2024, "b"), (1, 2024, None, "a"), (2, 2022, 2024, None), (2, 2024, None, "c"),
    (3, 2022, None, "a"), (4, 2023, 2024, "x"), (4, 2024, None, None),
}


def _versions(history):
    return sorted(((r.k, r.valid_from.year, r.valid_to and r.valid_to.year, r.v) for r in history.collect()), key=str)


@pytest.mark.parametrize("order", itertools.permutations(LOADS))
def test_loads_in_any_order_give_one_history(spark, workdir, order):
    for ts in (*order, order[0]):  # the first one once more
        history = load_in_any_order(spark, f"{workdir}/history", spark.createDataFrame(LOADS[ts], "k long, v string, other int"), "k", ["v"], ts)
    assert _versions(history) == sorted(VERSIONS, key=str)


def test_a_stopped_load_leaves_the_history_as_it_was(spark, workdir, monkeypatch):
    from courtwise.operators import history as h

    path, (first, second, _) = f"{workdir}/history", LOADS
    load = lambda ts: load_in_any_order(spark, path, spark.createDataFrame(LOADS[ts], "k long, v string, other int"), "k", ["v"], ts)
    before = _versions(load(second))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(h.fs, "write_text", stop)
        with pytest.raises(OSError, match="stopped"):
            load(first)
    assert _versions(h.read_timeline(spark, path)) == before
    assert (1, 2022, 2023, "a") in _versions(load(first))


def test_the_time_ordered_loader_refuses_a_late_load(spark, workdir):
    rows = spark.createDataFrame([(1, "a")], "k long, v string")
    load_snapshot(spark, f"{workdir}/history", rows, "k", ["v"], dt.datetime(2024, 1, 1))
    with pytest.raises(ValueError, match="older than the history"):
        load_snapshot(spark, f"{workdir}/history", rows, "k", ["v"], dt.datetime(2023, 1, 1))


def test_rows_get_the_version_of_their_day(spark, workdir):
    for ts, rows in LOADS.items():
        history = load_in_any_order(spark, f"{workdir}/history", spark.createDataFrame(rows, "k long, v string, other int"), "k", ["v"], ts)
    days = [dt.date(2021, 12, 31), dt.date(2022, 1, 1), dt.date(2022, 12, 31), dt.date(2023, 1, 1), dt.date(2025, 1, 1), None]
    rows = [(i, k, day) for i, (k, day) in enumerate(itertools.product([1, 2, 3, 4, 9, None], [*days, days[1]]))]
    got = attach_version(spark.createDataFrame(rows, "id long, k long, day date"), history, "k", "day", {"v": "value", "valid_from": "since"}).collect()

    def valid(k, day):
        found = [(v, a) for key, a, b, v in VERSIONS if key == k and day and a <= day.year and (b is None or day.year < b)]
        return found[0] if found else (None, None)

    assert sorted((r.id, r.value, r.since and r.since.year) for r in got) == [(i, *valid(k, day)) for i, k, day in rows]


def test_latest_values_equal_a_search(spark):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    moment = lambda: start + dt.timedelta(hours=rng.choice([rng.randrange(60), rng.randrange(700, 760)]))  # leaves days without readings
    readings = [(moment(), rng.choice([None, rng.random()]), rng.choice([None, None, rng.random()])) for _ in range(60)] + [(None, 1.0, 1.0)]
    points = [(start + dt.timedelta(hours=h),) for h in range(-5, 800, 7)] * 2
    got = latest_values(spark.createDataFrame(points, "t timestamp_ntz"), spark.createDataFrame(readings, "t timestamp_ntz, a double, b double"), "t", ["a", "b"])

    def latest(t, i):
        return max(((r[0], r[i]) for r in readings if r[0] and r[0] <= t and r[i] is not None), default=(None, None))

    expected = {t: (latest(t, 1), latest(t, 2)) for t, in points}
    rows = got.collect()
    assert len(rows) == len(expected) and {r.t: ((r.a_at, r.a), (r.b_at, r.b)) for r in rows} == expected


def test_distinct_counts_equal_sets_for_any_period(spark):
    rng, first = random.Random(3), dt.date(2023, 11, 1)
    segment = {m: rng.choice(["x", "y", None]) for m in range(12)}
    rows = [(m, segment[m], first + dt.timedelta(days=rng.randrange(200))) for m in (rng.choice([0, rng.randrange(12)]) for _ in range(150))]
    events = spark.createDataFrame([*rows, (None, "x", first), (1, segment[1], None)], "m long, s string, d date")
    activity = activity_by_previous_day(events, "m", "d", ["s"]).cache()

    def counts(keep):
        inside = [(m, s) for m, s, d in rows if keep(d)]
        return {s: (len({m for m, t in inside if t == s}), sum(t == s for _, t in inside)) for s in {s for _, s in inside}}

    for _ in range(6):
        a, b = sorted(first + dt.timedelta(days=rng.randrange(200)) for _ in range(2))
        assert {r.s: (r.members, r.events) for r in count_period(activity, a, b, ["s"]).collect()} == counts(lambda d: a <= d <= b)
    months = ["2023-12", "2024-01", "2024-02", "2024-03"]
    got = {(r.first_month, r.last_month, r.s): (r.members, r.events) for r in count_month_runs(activity, dt.date(2023, 12, 1), dt.date(2024, 3, 31), ["s"]).collect()}
    assert got == {(a, b, s): n for a in months for b in months if a <= b for s, n in counts(lambda d: a <= f"{d:%Y-%m}" <= b).items()}


def test_peaks_equal_counting_second_by_second(spark):
    rng = random.Random(1)
    spans = [(day, s, s + rng.choice([0, 5, 10, 25])) for day in (1, 2) for s in (rng.randrange(50) for _ in range(15))]
    got = {(r.day, r.bucket): (r.peak, r.peak_start) for r in peak_in_progress(spark.createDataFrame(spans, "day int, s int, e int"), ["day"], "s", "e", 10).collect()}
    expected = {}
    for day, bucket in itertools.product((1, 2), range(10)):
        n, at = max((sum(d == day and s <= t < e for d, s, e in spans), -t) for t in range(bucket * 10, bucket * 10 + 10))
        if n:
            expected[day, bucket] = (n, -at)
    assert got == expected


def test_placed_intervals_never_overlap_and_none_left_over_fits(spark):
    rng, courts = random.Random(2), [1, 2, 3]
    kept = [(f"k{d}-{c}-{s}", d, c, s, s + rng.choice([10, 20]), True) for d in range(4) for c in courts for s in (0, 20, 60) if rng.random() < 0.7]
    moved = [(f"m{i}", rng.randrange(5), rng.choice([*courts, None]), s, s + rng.choice([10, 15, 30]), False) for i, s in enumerate(rng.choices(range(0, 80, 5), k=60))]
    df = spark.createDataFrame([*kept, *moved], "id string, day int, court long, s int, e int, fixed boolean").withColumn("courts", F.lit(courts))
    got = place_intervals(df, "day", "court", "s", "e", "fixed", "courts", "new").collect()
    # One list for all rows gives the same places.
    assert sorted(map(str, place_intervals(df.drop("courts"), "day", "court", "s", "e", "fixed", courts, "new").collect())) == sorted(map(str, got))
    assert sorted((r.id, r.day, r.court, r.s, r.e) for r in got if r.court) == sorted(r[:5] for r in moved if r[2]) and len(got) == len(moved)
    taken = [(d, c, s, e) for _, d, c, s, e, _ in kept] + [(r.day, r.new, r.s, r.e) for r in got if r.new]
    clash = lambda a, b: a[:2] == b[:2] and a[2] < b[3] and b[2] < a[3]
    assert not any(clash(a, b) for a, b in itertools.combinations(taken, 2))
    left = [r for r in got if r.new is None]
    assert left and all(any(clash((r.day, c, r.s, r.e), t) for t in taken) for r in left for c in courts)
