"""Incremental loads, history and resumption on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from courtwise.operators.contract import SchemaDriftError
from courtwise.operators.history import history_as_of, load_snapshot
from courtwise.operators.incremental import (
    _journal,
    load_append,
    load_delete_insert,
    load_merge,
    load_microbatch,
    resume_pending,
)
from courtwise.sources import fs

D = dt.date


def _ts(h):
    return dt.datetime(2024, 1, 1, h)


def test_append_only_after_mark(spark, workdir):
    path = f"{workdir}/weather"
    spark.createDataFrame([(_ts(9), 1.0), (_ts(10), 2.0)], "datetime timestamp_ntz, t double").write.parquet(path)
    source = spark.createDataFrame([(_ts(9), 9.0), (_ts(10), 9.0), (_ts(11), 3.0), (None, 4.0)],
                                   "datetime timestamp_ntz, t double")
    load_append(spark, path, source, "datetime")
    load_append(spark, path, source, "datetime")
    got = sorted((r.datetime, r.t) for r in spark.read.parquet(path).collect())
    assert got == [(_ts(9), 1.0), (_ts(10), 2.0), (_ts(11), 3.0)]


def test_append_rejects_drift(spark, workdir):
    path = f"{workdir}/weather"
    spark.createDataFrame([(_ts(9), 1.0)], "datetime timestamp_ntz, t double").write.parquet(path)
    source = spark.createDataFrame([(_ts(11), 3.0)], "datetime timestamp_ntz, t float")
    with pytest.raises(SchemaDriftError):
        load_append(spark, path, source, "datetime")


def _stats(spark, rows):
    return spark.createDataFrame(rows, "k string, day date, v bigint")


def test_delete_insert_restates_nothing_before_the_mark(spark, workdir):
    path = f"{workdir}/stats"
    _stats(spark, [("a_1", D(2024, 1, 1), -1), ("a_2", D(2024, 1, 2), -1)]).write.partitionBy("day").parquet(path)
    source = _stats(spark, [("a_1", D(2024, 1, 1), 5), ("a_2", D(2024, 1, 2), 6), ("a_3", D(2024, 1, 3), 7)])
    for _ in range(2):
        load_delete_insert(spark, path, source, "k", "day")
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a_1", -1), ("a_2", -1), ("a_3", 7)]


def test_delete_insert_with_lookback(spark, workdir):
    path = f"{workdir}/stats"
    _stats(spark, [("a_1", D(2024, 1, 1), -1), ("a_2", D(2024, 1, 2), -1)]).write.partitionBy("day").parquet(path)
    source = _stats(spark, [("a_1", D(2024, 1, 1), 5), ("a_2", D(2024, 1, 2), 6), ("a_3", D(2024, 1, 3), 7)])
    load_delete_insert(spark, path, source, "k", "day", lookback_days=1)
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a_1", -1), ("a_2", 6), ("a_3", 7)]


def test_empty_target_loads_everything(spark, workdir):
    path = f"{workdir}/stats"
    source = _stats(spark, [("a_1", D(2024, 1, 1), 5), ("a_3", D(2024, 1, 3), 7)])
    load_delete_insert(spark, path, source, "k", "day")
    assert spark.read.parquet(path).count() == 2


def test_merge_fails_on_repeated_key(spark, workdir):
    path = f"{workdir}/hourly"
    _stats(spark, [("a", D(2024, 1, 1), 1)]).write.partitionBy("day").parquet(path)
    source = _stats(spark, [("b", D(2024, 1, 2), 1), ("b", D(2024, 1, 2), 2)])
    with pytest.raises(ValueError, match="not unique"):
        load_merge(spark, path, source, ["k", "day"], "day")


def test_merge_upserts(spark, workdir):
    path = f"{workdir}/hourly"
    _stats(spark, [("a", D(2024, 1, 1), 1), ("b", D(2024, 1, 1), 1)]).write.partitionBy("day").parquet(path)
    source = _stats(spark, [("a", D(2024, 1, 1), 9), ("c", D(2024, 1, 2), 3)])
    load_merge(spark, path, source, ["k", "day"], "day", lookback_days=1)
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 9), ("b", 1), ("c", 3)]


def _events(spark, rows):
    df = spark.createDataFrame(rows, "rid string, day date, name string")
    return df.withColumn("month", F.date_format("day", "yyyy-MM"))


def test_microbatch_replaces_window_months_and_clears_empty_ones(spark, workdir):
    path = f"{workdir}/events"
    target = _events(spark, [("feb", D(2023, 2, 10), "old"), ("mar", D(2023, 3, 5), "old"),
                             ("apr", D(2023, 4, 5), "old"), ("jun", D(2023, 6, 1), "old")])
    target.write.partitionBy("month").parquet(path)
    source = _events(spark, [("feb", D(2023, 2, 10), "new"), ("mar", D(2023, 3, 5), "new"),
                             ("jun", D(2023, 6, 1), "new"), ("jun2", D(2023, 6, 2), "new")])
    for _ in range(2):
        load_microbatch(spark, path, source, "day", D(2023, 6, 15), 3, D(2022, 1, 1), partition_col="month")
    got = sorted((r.rid, r.name) for r in spark.read.parquet(path).collect())
    assert got == [("feb", "old"), ("jun", "new"), ("jun2", "new"), ("mar", "new")]


def test_interrupted_load_is_finished_by_the_next_run(spark, workdir):
    path = f"{workdir}/stats"
    _stats(spark, [("a_1", D(2024, 1, 1), -1)]).write.partitionBy("day").parquet(path)
    staging = f"{workdir}/stats__staging/stopped"
    _stats(spark, [("a_2", D(2024, 1, 2), 2)]).write.partitionBy("day").parquet(staging)
    entry = {"staging": staging, "partition_col": "day", "kind": "date", "clear": []}
    fs.write_text(spark, f"{_journal(path)}/stopped.pending", json.dumps(entry))
    assert resume_pending(spark, path) == 1
    assert resume_pending(spark, path) == 0
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a_1", -1), ("a_2", 2)]


def _members(spark, rows):
    return spark.createDataFrame(rows, "member_id bigint, city string, post_code string, level int")


def test_scd2_versions(spark, workdir):
    path = f"{workdir}/history"
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1), dt.datetime(2024, 9, 1)
    load_snapshot(spark, path, _members(spark, [(1, "A", "p1", None), (2, "B", "p2", 3), (3, "C", "p3", 1)]),
                  "member_id", ["city", "level"], t1)
    # Member 1: level NULL -> 7 opens a version; 2: only the postcode changes; 3 vanishes.
    load_snapshot(spark, path, _members(spark, [(1, "A", "p1", 7), (2, "B", "px", 3)]),
                  "member_id", ["city", "level"], t2)
    history = load_snapshot(spark, path, _members(spark, [(1, "Z", "p1", 7), (2, "B", "px", 3)]),
                            "member_id", ["city", "level"], t3)
    rows = sorted((r.member_id, r.valid_from, r.valid_to, r.city, r.level) for r in history.collect())
    assert rows == [
        (1, t1, t2, "A", None), (1, t2, t3, "A", 7), (1, t3, None, "Z", 7),
        (2, t1, None, "B", 3), (3, t1, None, "C", 1),
    ]
    assert history.filter(F.col("valid_to").isNull()).groupBy("member_id").count().filter("count > 1").count() == 0
    assert history.select("snapshot_id").distinct().count() == history.count()
    past = sorted((r.member_id, r.city, r.level) for r in history_as_of(history, dt.datetime(2024, 8, 1)).collect())
    assert past == [(1, "A", 7), (2, "B", 3), (3, "C", 1)]


# --- Loads that stop half way ------------------------------------------------


class Stopped(Exception):
    pass


def _stop_first_write(monkeypatch, path, keep, partition):
    """The first write of a whole table leaves only some rows behind and fails."""
    from courtwise.operators import incremental

    write_text = fs.write_text

    def half(spark, name, text):
        write_text(spark, name, text)
        if name.endswith(".first"):
            keep.write.partitionBy(partition).parquet(path)
            raise Stopped

    monkeypatch.setattr(incremental.fs, "write_text", half)


@pytest.mark.parametrize("load", ["delete_insert", "merge", "microbatch"])
def test_first_load_that_stopped_is_started_anew(spark, workdir, monkeypatch, load):
    path = f"{workdir}/stats"
    source = _stats(spark, [(f"a_{i}", D(2024, 1, i), i) for i in range(1, 11)])
    run = {
        "delete_insert": lambda: load_delete_insert(spark, path, source, "k", "day"),
        "merge": lambda: load_merge(spark, path, source, ["day", "k"], "day"),
        "microbatch": lambda: load_microbatch(
            spark, path, source.withColumn("month", F.date_format("day", "yyyy-MM")), "day", D(2024, 1, 31), partition_col="month"
        ),
    }[load]
    with monkeypatch.context() as patch:
        part = "month" if load == "microbatch" else "day"
        _stop_first_write(patch, path, source.withColumn("month", F.date_format("day", "yyyy-MM")).filter("v > 6"), part)
        with pytest.raises(Stopped):
            run()
    for _ in range(2):
        run()
        assert sorted(r.v for r in spark.read.parquet(path).collect()) == list(range(1, 11))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam", "America/New_York"])
def test_append_that_stopped_is_completed_in_any_zone(spark, workdir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        path, kind = f"{workdir}/weather", "datetime timestamp_ntz, t double"
        spark.createDataFrame([(_ts(9), 1.0), (_ts(10), 2.0)], kind).write.parquet(path)
        new = [(_ts(11), 3.0), (_ts(11), 3.0), (_ts(12), 4.0), (_ts(20), 5.0)]
        spark.createDataFrame(new, kind).write.parquet(f"{workdir}/staged")
        entry = {"staging": f"{workdir}/staged", "watermark": "datetime", "mark": "2024-01-01 10:00:00"}
        fs.write_text(spark, f"{_journal(path)}/run.pending", json.dumps(entry))
        spark.createDataFrame([new[0], new[3]], kind).write.mode("append").parquet(path)
        source = spark.createDataFrame([(_ts(10), 9.0), *new, (_ts(21), 6.0)], kind)
        for _ in range(2):
            load_append(spark, path, source, "datetime")
            got = sorted((r.datetime, r.t) for r in spark.read.parquet(path).collect())
            assert got == [(_ts(9), 1.0), (_ts(10), 2.0), *new, (_ts(21), 6.0)]
        history = load_snapshot(spark, f"{workdir}/history", spark.createDataFrame([(1, "a")], "k long, v string"), "k", ["v"], _ts(0))
        assert history.first().valid_from == _ts(0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_large_partition_is_written_as_several_files(spark, workdir):
    from courtwise.operators.incremental import first_load

    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.lit(D(2024, 1, 1)).alias("day"))
        first_load(spark, rows, f"{workdir}/hot", "day")
    finally:
        spark.conf.unset(size)
    assert len([n for n in fs.list_names(spark, f"{workdir}/hot/day=2024-01-01") if n.startswith("part-")]) > 1


def test_history_changes_name_what_differs(spark, workdir):
    from courtwise.operators.history import history_changes

    path, kind = f"{workdir}/history", "k long, a string, b string, c string"
    load_snapshot(spark, path, spark.createDataFrame([(1, "x", None, "p"), (2, "x", "y", "p")], kind), "k", ["b", "a"], _ts(1))
    history = load_snapshot(spark, path, spark.createDataFrame([(1, "z", "y", "p"), (2, "x", "y", "q")], kind), "k", ["b", "a"], _ts(2))
    got = {tuple(r) for r in history_changes(history, "k", ["b", "a"]).collect()}
    assert got == {(1, _ts(1), 1, None), (2, _ts(1), 1, None), (1, _ts(2), 2, "b,a")}


@pytest.mark.parametrize("load", ["delete_insert", "merge"])
@pytest.mark.parametrize("drift", ["missing", "added", "retyped"])
def test_loads_refuse_drift_before_they_write(spark, workdir, load, drift):
    path = f"{workdir}/stats"
    rows = [("a_1", D(2024, 1, 1), 1), ("a_2", D(2024, 1, 2), 2)]
    _stats(spark, rows[:1]).write.partitionBy("day").parquet(path)
    source = _stats(spark, rows)
    source = {"missing": source.drop("v"), "added": source.withColumn("w", F.lit(1)), "retyped": source.withColumn("v", F.col("v").cast("int"))}[drift]
    with pytest.raises(SchemaDriftError):
        load_delete_insert(spark, path, source, "k", "day") if load == "delete_insert" else load_merge(spark, path, source, ["day", "k"], "day")
    assert [(r.k, r.v) for r in spark.read.parquet(path).collect()] == [("a_1", 1)]


def test_append_to_an_empty_table_that_stopped_is_completed(spark, workdir):
    path, kind = f"{workdir}/weather", "datetime timestamp_ntz, t double"
    source = spark.createDataFrame([(_ts(9), 1.0), (_ts(12), 2.0)], kind)
    source.limit(0).write.parquet(path)
    source.write.parquet(f"{workdir}/staged")
    entry = {"staging": f"{workdir}/staged", "watermark": "datetime", "mark": None}
    fs.write_text(spark, f"{_journal(path)}/run.pending", json.dumps(entry))
    source.filter("t = 2").write.mode("append").parquet(path)  # only the latest row landed
    for _ in range(2):
        load_append(spark, path, source, "datetime")
        assert sorted(r.t for r in spark.read.parquet(path).collect()) == [1.0, 2.0]


def test_month_layout_keeps_other_days_of_a_month(spark, workdir):
    path = f"{workdir}/stats"
    month = lambda rows: _stats(spark, rows).withColumn("month", F.date_format("day", "yyyy-MM"))
    month([("a_1", D(2024, 1, 1), -1), ("a_2", D(2024, 1, 2), -1)]).write.partitionBy("month").parquet(path)
    source = month([("a_1", D(2024, 1, 1), 5), ("a_3", D(2024, 1, 3), 7), ("a_4", D(2024, 2, 1), 8)])
    for _ in range(2):
        load_delete_insert(spark, path, source, "k", "day", partition_col="month")
    assert sorted((r.k, r.v) for r in spark.read.parquet(path).collect()) == [("a_1", -1), ("a_2", -1), ("a_3", 7), ("a_4", 8)]

