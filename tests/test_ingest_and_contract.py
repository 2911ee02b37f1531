"""CSV ingest and published-schema contracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtwise.operators.contract import ContractError, enforce_contract, schema_drift
from courtwise.plans.contracts import schema_of
from courtwise.sources.ingest import ingest_csv, ingest_member_extracts, sanitize_headers


def _write(path: str, text: str, bom: bool = False) -> None:
    import os

    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8-sig" if bom else "utf-8") as fh:
        fh.write(text)


def test_semicolon_csv_with_bom_round_trips_without_personal_columns(spark, workdir):
    from courtwise.session import local_path

    base = local_path(workdir)
    # Made-up member rows; the personal columns carry invented text.
    _write(f"{base}/a", 'Clublidnummer,Voornaam,Woonplaats,Bedrag (EUR)\n1,Ann,UTRECHT,"1,5"\n2,Bo,,3\n')
    _write(f"{base}/b", 'Clublidnummer;Huisnr.;Woonplaats;Lid sinds\n3;12a;"De ""Bilt""";1/2/2020\n', bom=True)
    landed = ingest_member_extracts(spark, [(f"{base}/a", ","), (f"{base}/b", ";")], f"{base}/landed")
    assert sorted(landed.columns) == ["bedrag_eur", "clublidnummer", "lid_sinds", "woonplaats"]
    rows = sorted(tuple(r) for r in landed.select("clublidnummer", "woonplaats", "bedrag_eur", "lid_sinds").collect())
    assert rows == [("1", "UTRECHT", "1,5", None), ("2", None, "3", None), ("3", 'De "Bilt"', None, "1/2/2020")]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_one_large_csv_is_read_by_many_tasks(spark, workdir, ending):
    """Made-up fields, with quotes, separators and line ends inside; blocks are so small that records lie across them."""
    import csv

    from courtwise.session import local_path

    odd = ["", "x", "a,b", 'say "hi"', f"two{ending}lines", f'"{ending}{ending},"",', "long " * 30 + ending + "end", 'in"side', " space "]
    rows = [[str(i), odd[i % len(odd)], odd[i * 7 % len(odd)]] for i in range(150)]
    base = local_path(workdir)
    _write(base, "")
    with open(f"{base}/part-0.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows([["id", "first", "second one"], *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        df = ingest_csv(spark, base)
        tasks = df.select(F.spark_partition_id()).distinct().count()
        found = sorted((tuple(r) for r in df.collect()), key=lambda r: int(r[0]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert df.columns == ["id", "first", "second one"] and tasks > 1
    assert found == [tuple(v or None for v in row) for row in rows]


def test_colliding_headers_fail(spark):
    df = spark.createDataFrame([(1, 2)], "`Lid sinds` int, `lid-sinds` int")
    with pytest.raises(ValueError, match="both become"):
        sanitize_headers(df)


def _reservations(spark):
    return spark.sql(
        "SELECT 'x' AS reservation_id, DATE'2024-01-01' AS reservation_date, "
        "TIMESTAMP_NTZ'2024-01-01 08:00:00' AS reservation_start, TIMESTAMP_NTZ'2024-01-01 09:00:00' AS reservation_end, "
        "'08:00:00' AS start_time, '09:00:00' AS end_time, CAST(1 AS BIGINT) AS court_number, "
        "'Gereserveerd' AS reservation_type, CAST(NULL AS STRING) AS event_description, "
        "CAST(60 AS BIGINT) AS duration_in_mins, 'extra' AS member_note"
    )


def test_contract_projects_in_order_with_descriptions(spark):
    out = enforce_contract(_reservations(spark), schema_of("fct_reservations"))
    assert out.columns == [f.name for f in schema_of("fct_reservations").fields]
    assert all(f.metadata.get("comment") for f in out.schema.fields)


def test_contract_fails_on_type_or_missing_column(spark):
    wrong = _reservations(spark).withColumn("court_number", F.col("court_number").cast("int"))
    with pytest.raises(ContractError, match="court_number"):
        enforce_contract(wrong, schema_of("fct_reservations"))
    with pytest.raises(ContractError, match="missing column reservation_id"):
        enforce_contract(_reservations(spark).drop("reservation_id"), schema_of("fct_reservations"))


def test_schema_drift_rows(spark):
    target = spark.createDataFrame([], "a double, b double, c string").schema
    source = spark.createDataFrame([], "a double, b float, d boolean").schema
    rows = sorted(tuple(r) for r in schema_drift(target, source, spark).collect())
    assert rows == [("b", "double", "float", "type"), ("c", "string", None, "missing"), ("d", None, "boolean", "added")]
    assert schema_drift(target, target, spark).count() == 0
