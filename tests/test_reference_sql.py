"""Every job with reference SQL gives the same bag of rows as DuckDB on the test tables."""

from __future__ import annotations

import pytest

from comparing import data_dir, diff, duck_rows, duckdb_with_sources, spark_rows
from courtwise.plans import queries
from courtwise.plans.reference_sql import REFERENCE_SQL

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def duck(scale):
    return duckdb_with_sources(data_dir(scale))


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, scale, duck, name):
    sql = REFERENCE_SQL[name]
    df = getattr(queries, name)(spark, data_dir(scale))
    cols = list(duck.sql(sql).columns)
    assert list(df.columns)[: len(cols)] == cols or set(cols) <= set(df.columns)
    ours, reference = spark_rows(df, cols), duck_rows(duck, sql, cols)
    assert ours == reference, diff(ours, reference)


def test_approximate_bookers_within_five_percent(spark, duck, scale):
    df = queries.monthly_active_bookers_approx(spark, data_dir(scale))
    exact = dict(
        duck.sql(
            "SELECT strftime(CAST(startdatum AS DATE), '%Y-%m'), count(DISTINCT CAST(round(clublidnummer) AS BIGINT)) "
            "FROM court_usage GROUP BY 1"
        ).fetchall()
    )
    rows = df.collect()
    assert {r.month for r in rows} == set(exact)
    for r in rows:
        assert abs(r.active_members - exact[r.month]) <= 0.05 * exact[r.month]
