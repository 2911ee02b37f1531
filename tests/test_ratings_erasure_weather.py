"""Player ratings, erased members and the weather stream, against plain Python and the batch build. All rows are made up."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from courtwise.operators.strengths import estimate_strengths
from courtwise.params import DEFAULT_PARAMS
from courtwise.plans import facts
from courtwise.plans.club import Club
from courtwise.plans.erasure import BOOKER_COLUMNS, erase_members
from courtwise.plans.reports import player_strength_ratings
from courtwise.plans.staging import stage_weather
from courtwise.sources.schemas import raw_schema
from courtwise.streaming.weather import merge_readings, stream_weather


def _slopes(results, strength):
    """How far each player is from the minimum: zero everywhere at the exact strengths."""
    slope = dict(strength)
    for won, lost in results:
        surprise = 1 / (1 + math.exp(strength[won] - strength[lost]))
        slope[won] -= surprise
        slope[lost] += surprise
    return slope


def test_strengths_reach_the_minimum_with_one_player_in_a_third_of_all_results(spark, workdir):
    rng = random.Random(4)
    names = [f"p{i}" for i in range(40)]
    results = [tuple(rng.sample(names, 2)) for _ in range(300)] + [("p0", rng.choice(names[1:])) for _ in range(150)]
    found = estimate_strengths(spark.createDataFrame(results, "w string, l string"), "w", "l", workdir, tolerance=0.001).collect()
    assert max(map(abs, _slopes(results, {r.player: r.strength for r in found}).values())) <= 0.00101
    assert all((r.matches, r.wins) == (sum(r.player in x for x in results), sum(r.player == x[0] for x in results)) for r in found)


def test_ratings_count_decided_matches_only(spark, workdir):
    rows = [("a", "b", "a"), ("b", "a", "a"), ("b", "c", "b"), ("a", None, "a"), ("d", "d", "d"), ("a", "c", None), ("a", "c", "x")]
    matches = spark.createDataFrame(rows, "player1_member_id string, player2_member_id string, winner_member_id string")
    found = {r.player_id: r for r in player_strength_ratings(matches, f"{workdir}/some").collect()}
    assert {p: (r.matches, r.wins) for p, r in found.items()} == {"a": (2, 2), "b": (3, 1), "c": (1, 0)}
    assert found["a"].rating > found["b"].rating and abs(sum(r.rating for r in found.values()) / 3 - 1500) < 0.5
    assert player_strength_ratings(matches.limit(0), f"{workdir}/none").count() == 0


def _readings(spark, rows):
    schema = raw_schema("weather_data")
    empty = dict.fromkeys(schema.fieldNames())
    return spark.createDataFrame([tuple({**empty, "datetime": t, "temp": temp, "precip": 0.0, "windspeed": 5.0}.values()) for t, temp in rows], schema)


READINGS = [
    [("2024-03-01T10:00:00", 12.0), ("2024-03-01T11:00:00", 13.0), ("nonsense", 3.0)],
    [("2024-03-01T10:00:00", 11.0), ("2024-03-01T10:00:00", None), ("2022-01-01T00:00:00", 1.0), ("", 2.0)],
    [("2024-03-01T11:00:00", 20.0), ("2024-04-01T00:00:00", 9.0)],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_weather_stream_equals_the_batch_build(spark, workdir, order):
    table = lambda df: sorted(map(tuple, df.select(*facts.FCT_WEATHER_COLUMNS).collect()), key=str)
    run = lambda: stream_weather(spark, f"{workdir}/in/batch_*", f"{workdir}/fct_weather", workdir, 1)
    for i, part in enumerate(order):
        _readings(spark, READINGS[part]).coalesce(1).write.parquet(f"{workdir}/in/batch_{i}")
        if i != 1:  # the second run takes in two files and goes on where the first one ended
            out = run()
    expected = table(facts.weather(stage_weather(_readings(spark, [r for part in READINGS for r in part]))))
    assert len(expected) == 5 and table(out) == expected
    merge_readings(spark, f"{workdir}/fct_weather", _readings(spark, READINGS[1]))  # a batch that runs once more
    assert table(run()) == expected


def test_erased_members_leave_no_trace_but_their_rows_count(spark, workdir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    club = Club(spark, source, DEFAULT_PARAMS)
    leaving = club.dim_members.filter("reasons_for_cancellation IS NOT NULL")
    gone = {str(r.member_id) for r in leaving.collect()}
    report = {r.table_name: r for r in erase_members(spark, source, club.dim_members, leaving, f"{workdir}/a", DEFAULT_PARAMS).collect()}
    assert report["dim_members"].rows_naming == len(gone) == report["dim_members"].rows_before - report["dim_members"].rows_after
    assert all(r.rows_before == r.rows_after for name, r in report.items() if name.startswith("fct_"))
    assert report["fct_matches"].rows_naming == sum(
        any(i in gone for i in r) for r in club.matches.select("player1_member_id", "player2_member_id", "winner_member_id").collect()
    )
    old, new = club.raw("court_usage"), spark.read.parquet(f"{workdir}/a/sources/court_usage.parquet")
    named = F.col("clublidnummer").isin([int(i) for i in gone])
    assert new.count() == old.count() and new.filter(named).isEmpty() and not old.filter(named).isEmpty()
    unnamed = lambda df: df.filter(F.coalesce(*(F.col(c).cast("string") for c in BOOKER_COLUMNS)).isNull()).count()
    assert unnamed(new) == unnamed(old) + old.filter(named).count()
