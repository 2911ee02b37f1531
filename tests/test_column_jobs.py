"""Hand-worked cases of the column jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtwise.functions import calendar as cal
from courtwise.functions import clean
from courtwise.functions.keys import natural_key_expr, surrogate_key_expr
from courtwise.functions.metrics import pct_half_up_expr
from courtwise.functions.predicates import ideal_weather_expr
from courtwise.sources.ingest import sanitize_name


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_dutch_booleans(spark):
    out = _one(spark, clean.dutch_bool_expr("v"), [(" JA ",), ("nee",), ("yes",), ("",), (None,)], "v string")
    assert out == [True, False, None, None, None]


def test_place_names(spark):
    values = ["UTRECHT", "IJSSELSTEIN", "BREUKELEN UT", "DE MEERN", "utrecht", "NIEUW-VENNEP",
              "IJMARTUZAN", "NELKAPAKA UT", "DE NIEUW-IJANDEFIROS UT", "BELGIË", None]
    out = _one(spark, clean.place_name_expr("v"), [(v,) for v in values], "v string")
    assert out == ["Utrecht", "IJsselstein", "Breukelen UT", "De Meern", "utrecht", "Nieuw-Vennep",
                   "IJmartuzan", "Nelkapaka UT", "De Nieuw-Ijandefiros UT", "België", None]


def test_place_names_idempotent(spark):
    values = [("UTRECHT",), ("DE  MEERN",), ("NIEUW-VENNEP UT",), ("A-B",)]
    df = spark.createDataFrame(values, "v string")
    once = df.select(clean.place_name_expr("v").alias("v"))
    twice = once.select(clean.place_name_expr("v").alias("v"))
    assert once.collect() == twice.collect()


def test_clean_text(spark):
    # Made-up description text with tabs, newlines and a no-break space.
    rows = [("  Les   Sessie ",), ("\tÉÉN\n\r twee\f",), ("a b",), (None,)]
    out = _one(spark, clean.clean_text_expr("v"), rows, "v string")
    assert out == ["les sessie", "één twee", "a b", None]


def test_clock_12h(spark):
    rows = [("2:00:00 pm",), ("12:15:00 pm",), ("12:30:00 am",), ("14:00:00",), ("9:05:00 AM",), (None,)]
    out = _one(spark, clean.clock_12h_expr("v"), rows, "v string")
    assert out == ["14:00:00", "12:15:00", "00:30:00", None, "09:05:00", None]


def test_mixed_times(spark):
    rows = [("09:30",), ("2024-05-01 09:30:00",), ("9:30:15",), ("n/b",), (None,)]
    out = _one(spark, clean.mixed_time_seconds_expr("v"), rows, "v string")
    assert out == [34200, 34200, 34215, None, None]


def test_clock_text_end_of_day(spark):
    out = _one(spark, clean.clock_text_expr("s"), [(0,), (34200,), (86400,), (None,)], "s int")
    assert out == ["00:00:00", "09:30:00", "00:00:00", None]


def test_day_first_dates(spark):
    rows = [("01/02/2020",), ("1/2/2020",), ("31/02/2020",), ("onbekend",), (None,)]
    out = _one(spark, clean.day_first_date_expr("v"), rows, "v string")
    assert out == [dt.date(2020, 2, 1), dt.date(2020, 2, 1), None, None, None]


def test_strict_day_first_date_fails(spark):
    df = spark.createDataFrame([("31/02/2020",)], "v string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(clean.day_first_date_expr("v", strict=True)).collect()


def test_resource_numbers(spark):
    rows = [("Baan 3",), ("COURT-X",), ("Baan 10",), (None,)]
    assert _one(spark, clean.resource_number_expr("v"), rows, "v string") == [3, None, 10, None]
    assert _one(spark, clean.resource_number_expr("v", last_char_only=True), rows, "v string") == [3, None, 0, None]


def test_strict_resource_number_fails(spark):
    df = spark.createDataFrame([("COURT-X",)], "v string")
    with pytest.raises(Exception, match="no resource number"):
        df.select(clean.resource_number_expr("v", strict=True)).collect()


def test_narrowing_rounds_and_overflows(spark):
    assert _one(spark, clean.narrow_number_expr("v", 1), [(2.5,)], "v double") == [3]
    df = spark.createDataFrame([(100.0,)], "v double")
    with pytest.raises(Exception):
        df.select(clean.narrow_number_expr("v", 2)).collect()


def test_surrogate_key(spark):
    expr = surrogate_key_expr(F.col("c"), F.date_format("d", "yyyy-MM-dd"), F.col("t"))
    out = _one(spark, expr, [(1, dt.date(2023, 6, 15), "08:00:00")], "c bigint, d date, t string")
    assert out == ["49c3b95529cfec431cf624ecb4273eef"]


def test_natural_key_null_part(spark):
    out = _one(spark, natural_key_expr("a", "b"), [("1", "x"), ("1", None)], "a string, b string")
    assert out == ["1_x", None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2023, 6, 18),), (dt.date(2023, 6, 15),)], "d date")
    rows = cal.add_calendar_parts(df, "d").collect()
    assert [(r.day_of_week, r.day_of_week_name, r.is_weekend) for r in rows] == [(0, "Sun", True), (4, "Thu", False)]


def test_calendar_boundaries(spark):
    df = spark.createDataFrame([(dt.date(1993, 12, 31), dt.date(2023, 1, 1))], "a date, b date")
    age = cal.years_crossed_expr("a", "b")
    r = df.select(age.alias("age"), cal.bucket_expr(age).alias("grp"),
                  cal.months_crossed_expr("a", "b").alias("m")).first()
    assert (r.age, r.grp, r.m) == (30, 30, 349)


def test_count_delimited(spark):
    out = _one(spark, clean.count_delimited_expr("s"), [("6-4, 6-3",), ("",), ("W.O.",), (None,)], "s string")
    assert out == [2, 1, 1, None]


def test_ideal_weather_three_valued(spark):
    rows = [(10.0, 0.0, 20.0), (35.0, 0.0, 0.0), (20.0, 0.1, 5.0), (None, 0.0, 5.0), (None, 1.0, 5.0)]
    out = _one(spark, ideal_weather_expr("t", "p", "w"), rows, "t double, p double, w double")
    assert out == [True, True, False, None, False]


def test_percentage_is_exact_half_up(spark):
    rows = [(2, 5), (1, 3), (2, 3), (1, 8), (1, 0), (1, 200)]
    out = _one(spark, pct_half_up_expr("n", "d"), rows, "n long, d long")
    assert [str(v) if v is not None else None for v in out] == ["40.00", "33.33", "66.67", "12.50", None, "0.50"]


def test_sanitize_headers():
    assert sanitize_name("Bedrag (EUR)") == "bedrag_eur"
    assert sanitize_name("Actieve product(en)") == "actieve_product_en"
    assert sanitize_name("  Lid sinds ") == "lid_sinds"


def test_date_spine_clamps(spark):
    spine = cal.date_spine(spark, dt.date(2024, 1, 5), dt.date(2024, 1, 1))
    assert [r.date_key for r in spine.collect()] == [dt.date(2024, 1, 5)]
    assert cal.date_spine(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 31)).count() == 31


def test_elapsed_and_amounts(spark):
    from decimal import Decimal

    from courtwise.functions.metrics import add_amounts

    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.date(2024, 1, 3), Decimal("2.50"), None), (dt.date(2023, 12, 31), dt.date(2024, 1, 1),
                                                                             Decimal("1.00"), Decimal("0.50"))],
        "a date, b date, fee decimal(6,2), late decimal(6,2)",
    )
    df = cal.add_elapsed(df, "day_inclusive", "a", "b", "days")
    df = cal.add_elapsed(df, "year", "a", "b", "years")
    df = add_amounts(df, {"total": (F.col("fee") + F.col("late"), 7)})
    rows = [(r.days, r.years, r.total) for r in df.collect()]
    assert rows == [(3, 0, None), (2, 1, Decimal("1.50"))]
