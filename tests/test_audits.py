"""Each audit passes on a clean table and finds a planted fault (tables made up for the test)."""

from __future__ import annotations

import datetime as dt

from courtwise.operators import audits as au
from courtwise.operators.audits import freshness_status
from pyspark.sql import functions as F


def test_unique(spark):
    clean = spark.createDataFrame([("a",), ("b",), (None,), (None,)], "k string")
    assert au.audit_unique(clean, "k").count() == 0
    dirty = clean.union(spark.createDataFrame([("a",)], "k string"))
    assert [(r.value, r.occurrences) for r in au.audit_unique(dirty, "k").collect()] == [("a", 2)]


def test_not_null(spark):
    df = spark.createDataFrame([("a", None), ("", "x")], "a string, b string")
    assert [(r.column_name, r.null_rows) for r in au.audit_not_null(df, ["a", "b"]).collect()] == [("b", 1)]


def test_unique_combination_counts_null_parts(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    assert [(r.combination, r.occurrences) for r in au.audit_unique_combination(df, ["a", "b"]).collect()] == [
        ("1|NULL", 2)
    ]


def test_between(spark):
    df = spark.createDataFrame([(1,), (5,), (6,), (None,), (0,)], "c int")
    assert sorted(r.c for r in au.audit_between(df, "c", 1, 5).collect()) == [0, 6]


def test_string_relationships(spark):
    # Invoices for member 7, an orphan and NULL; only member 7 exists.
    child = spark.createDataFrame([("i1", "7"), ("i2", "GHOST-1"), ("i3", None)], "id string, member string")
    parent = spark.createDataFrame([(7,)], "member_id bigint")
    found = au.audit_string_relationships(child, "member", parent, "member_id").collect()
    assert [r.id for r in found] == ["i2"]


def test_day_coverage_and_balanced_panel(spark):
    slots = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1440), (2, dt.date(2024, 1, 1), 1000), (2, dt.date(2024, 1, 1), 440),
         (1, dt.date(2024, 1, 2), 60)],
        "court long, day date, minutes int",
    )
    cov = au.audit_day_coverage(slots, ["court", "day"], "minutes").collect()
    assert [(r.court, r.day, r.total_minutes) for r in cov] == [(1, dt.date(2024, 1, 2), 60)]
    panel = au.audit_balanced_panel(slots, "court", "day").collect()
    assert [(r.court, r.court_days, r.all_days) for r in panel] == [(2, 1, 2)]


def test_no_future(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),)], "d date")
    assert [r.d for r in au.audit_no_future(df, "d", dt.date(2024, 6, 30)).collect()] == [dt.date(2024, 7, 1)]


def _ts(*a):
    return dt.datetime(*a)


def test_dst_duplicates(spark):
    def issues(rows):
        df = spark.createDataFrame([(t,) for t in rows], "t timestamp_ntz")
        return sorted((r.observation_datetime, r.row_count, r.issue_type) for r in au.audit_dst_duplicates(df, "t").collect())

    legal = _ts(2022, 10, 30, 2)
    assert issues([legal, legal, _ts(2022, 10, 30, 3)]) == []
    assert issues([legal] * 3)[0][1:] == (3, "unexpected duplicate timestamp shape")
    assert issues([_ts(2022, 6, 1, 2)] * 2)[0][2] == "unexpected duplicate timestamp shape"
    assert issues([None, None]) == [(None, 2, "unexpected duplicate timestamp shape")]
    half = _ts(2022, 10, 30, 2, 30)
    assert issues([legal, legal, half, half]) == [(legal, 4, "multiple DST fallback duplicate groups in one year")]


def test_freshness(spark):
    as_of = dt.datetime(2025, 7, 15)
    rows = [(as_of - dt.timedelta(days=d),) for d in (30, 100, 400)] + [(None,)]
    df = spark.createDataFrame(rows, "newest timestamp_ntz")
    age, status = freshness_status(F.col("newest"), as_of, 90, 365)
    got = [(r.age, r.status) for r in df.select(age.alias("age"), status.alias("status")).collect()]
    assert got == [(30, "pass"), (100, "warn"), (400, "error"), (None, "error")]


def test_audit_freshness_row(spark):
    as_of = dt.datetime(2025, 7, 15)
    df = spark.createDataFrame([(as_of - dt.timedelta(days=100),), (as_of - dt.timedelta(days=400),)], "t timestamp_ntz")
    r = au.audit_freshness(df, "t", as_of).first()
    assert (r.age_days, r.status) == (100, "warn")


def test_published_keys_find_a_planted_repeat_in_each_table(spark):
    from courtwise.plans.audits import PUBLISHED_KEYS, repeated_or_null_keys

    tables = {t: spark.createDataFrame([("a",), ("a",), ("A",), (None,)], f"{c} string") for t, c in PUBLISHED_KEYS.items()}
    found = {(r.table_name, r.issue, r.key_value, r.occurrences) for r in repeated_or_null_keys(tables).collect()}
    assert found == {(t, *rest) for t in PUBLISHED_KEYS for rest in (("repeated", "a", 2), ("null", None, 1))}
