"""Publishing core tables: contract, storage layout and load strategy per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtwise.operators.contract import enforce_contract
from courtwise.operators.incremental import first_load, is_loaded, load_append, load_delete_insert, load_merge, load_microbatch
from courtwise.plans.club import Club
from courtwise.plans.contracts import schema_of
from courtwise.sources.sinks import publish, publish_view

MONTH = "reservation_month"
# Tables stored by month of the reservation date.
BY_MONTH = ("fct_daily_court_stats", "fct_hourly_weather_usage", "fct_reservation_events")


def contracted(club: Club, table: str) -> DataFrame:
    """The table's relation projected onto its published schema (fails on a mismatch)."""
    return enforce_contract(club.table(table), schema_of(table))


def materialize(club: Club, attr: str, path: str) -> DataFrame:
    """Write one of the club's hub relations and use the stored copy from now on."""
    stored = publish(getattr(club, attr), path)
    club.__dict__[attr] = stored
    return stored


def publish_full(club: Club, table: str, path: str) -> DataFrame:
    """Create or fully replace a core table."""
    return publish(contracted(club, table), path)


def storable(club: Club, table: str) -> DataFrame:
    """The contracted relation as it is stored: with the month column if the table is laid out by month."""
    df = contracted(club, table)
    return df.withColumn(MONTH, F.date_format("reservation_date", "yyyy-MM")) if table in BY_MONTH else df


def store_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write a whole table in its layout; rebalancing gathers each month in few files and still splits a large one."""
    if table not in BY_MONTH:
        return publish(df, path)
    return publish(df.hint("rebalance", MONTH), path, [MONTH])


def load_table(club: Club, table: str, path: str) -> DataFrame:
    """Load a core table by its strategy: append, delete-insert, merge or microbatch.

    Against an absent target every table gets its first, full load (the
    weather table then keeps its unparseable-time row too); later runs use
    the table's incremental strategy.
    """
    spark, p = club.spark, club.params
    if table == "fct_reservation_events":
        return load_microbatch(
            spark, path, storable(club, table), "reservation_date", p.as_of, 3, p.start_date, partition_col=MONTH
        )
    if table == "fct_daily_court_stats":
        return load_delete_insert(spark, path, storable(club, table), "daily_court_key", "reservation_date", partition_col=MONTH)
    if table == "fct_hourly_weather_usage":
        return load_merge(
            spark, path, storable(club, table), ["reservation_date", "start_hour", "court_number"],
            "reservation_date", partition_col=MONTH,
        )
    if table == "fct_weather":
        if not is_loaded(spark, path):
            return first_load(spark, contracted(club, table), path)
        load_append(spark, path, contracted(club, table), "datetime")
        return spark.read.parquet(path)
    return publish_full(club, table, path)


def register_views(club: Club, tables=None) -> list[str]:
    """Expose the published tables to Spark SQL as temporary views, under their table names.

    Nothing is computed or stored; each view is the contracted relation,
    so SQL users query the same plans as the DataFrame jobs.
    """
    from courtwise.plans.contracts import PUBLISHED

    names = [t for t in (tables or PUBLISHED) if club.buildable(t)]
    for name in names:
        publish_view(contracted(club, name), name)
    return names
