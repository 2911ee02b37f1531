"""The club pipeline: every staged relation, dimension and fact of one source folder.

A :class:`Club` binds a session, a folder of raw Parquet sources and the
run parameters. Each relation is built lazily on first use and memoised,
so one query plan that needs, say, the member dimension twice refers to
the same logical subplan and Spark can reuse its exchange.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from courtwise.params import DEFAULT_PARAMS, ClubParams
from courtwise.plans import dimensions as dims
from courtwise.plans import facts
from courtwise.plans import occupancy as occ
from courtwise.plans import staging as stg
from courtwise.sources import fs
from courtwise.sources.scan import scan_source, source_path

# Published tables that need a source some club exports lack.
TABLE_EXTRA_SOURCES = {"fct_tournament_entries": ("tournament_entries",)}


class Club:
    def __init__(self, spark: SparkSession, source_dir: str, params: ClubParams = DEFAULT_PARAMS, **relations: DataFrame):
        """``relations`` replace relations of this class by their name, such as ``staged_bookings``."""
        self.spark = spark
        self.source_dir = source_dir
        self.params = params
        self.__dict__.update(relations)

    def raw(self, name: str) -> DataFrame:
        """The declared scan of one source; built once per club, so the folder is listed once."""
        cache = self.__dict__.setdefault("_raw", {})
        if name not in cache:
            cache[name] = scan_source(self.spark, self.source_dir, name)
        return cache[name]

    def has_source(self, name: str) -> bool:
        return fs.exists(self.spark, source_path(self.source_dir, name))

    def buildable(self, table: str) -> bool:
        """Whether the sources a published table needs are present in the folder."""
        return all(self.has_source(s) for s in TABLE_EXTRA_SOURCES.get(table, ()))

    # --- staging ---------------------------------------------------------------
    @cached_property
    def staged_bookings(self) -> DataFrame:
        return stg.stage_bookings(self.raw("court_usage"))

    @cached_property
    def staged_members(self) -> DataFrame:
        return stg.stage_club_members(self.raw("club_members"))

    @cached_property
    def staged_weather(self) -> DataFrame:
        return stg.stage_weather(self.raw("weather_data"))

    @cached_property
    def staged_coaches(self) -> DataFrame:
        return stg.stage_coaches(self.raw("coaches"))

    @cached_property
    def staged_tournaments(self) -> DataFrame:
        return stg.stage_tournaments(self.raw("tournaments"))

    @cached_property
    def staged_products(self) -> DataFrame:
        return stg.stage_products(self.raw("products"))

    @cached_property
    def staged_lessons(self) -> DataFrame:
        return stg.stage_lessons(self.raw("lessons"))

    @cached_property
    def staged_matches(self) -> DataFrame:
        return stg.stage_matches(self.raw("matches"))

    @cached_property
    def staged_entries(self) -> DataFrame:
        return stg.stage_tournament_entries(self.raw("tournament_entries"))

    @cached_property
    def staged_invoices(self) -> DataFrame:
        return stg.stage_invoices(self.raw("invoices"))

    @cached_property
    def staged_invoice_lines(self) -> DataFrame:
        return stg.stage_invoice_line_items(self.raw("invoice_line_items"))

    @cached_property
    def staged_sales(self) -> DataFrame:
        return stg.stage_sales_transactions(self.raw("sales_transactions"))

    @cached_property
    def staged_rentals(self) -> DataFrame:
        return stg.stage_equipment_rentals(self.raw("equipment_rentals"))

    # --- dimensions ------------------------------------------------------------
    @cached_property
    def dim_members(self) -> DataFrame:
        return dims.dim_members(self.staged_members, self.params)

    @cached_property
    def dim_coaches(self) -> DataFrame:
        return dims.dim_coaches(self.staged_coaches, self.params)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dims.dim_products(self.staged_products)

    @cached_property
    def dim_tournaments(self) -> DataFrame:
        return dims.dim_tournaments(self.staged_tournaments)

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return dims.dim_calendar(self.spark, self.params)

    # --- occupancy -------------------------------------------------------------
    @cached_property
    def reservations(self) -> DataFrame:
        return occ.reservations(self.staged_bookings)

    @cached_property
    def grid(self) -> DataFrame:
        return occ.court_date_grid(self.staged_bookings, self.params)

    @cached_property
    def slots(self) -> DataFrame:
        return occ.court_slots(self.reservations, self.grid, self.params)

    @cached_property
    def surviving_bookings(self) -> DataFrame:
        return occ.surviving_bookings(self.reservations, self.params)

    @cached_property
    def daily_court_stats(self) -> DataFrame:
        return occ.daily_court_stats(self.slots, self.params)

    @cached_property
    def weather(self) -> DataFrame:
        return facts.weather(self.staged_weather)

    @cached_property
    def hourly_weather_usage(self) -> DataFrame:
        return occ.hourly_weather_usage(self.slots, self.weather, self.params)

    # --- facts -----------------------------------------------------------------
    @cached_property
    def bridge_member_reservations(self) -> DataFrame:
        return facts.bridge_member_reservations(self.reservations, self.dim_members)

    @cached_property
    def reservation_events(self) -> DataFrame:
        return facts.reservation_events(self.reservations, self.dim_members, self.params)

    @cached_property
    def lessons(self) -> DataFrame:
        return facts.lessons(self.staged_lessons, self.dim_coaches, self.dim_members)

    @cached_property
    def matches(self) -> DataFrame:
        return facts.matches(self.staged_matches, self.dim_tournaments)

    @cached_property
    def tournament_entries(self) -> DataFrame:
        return facts.tournament_entries(self.staged_entries, self.dim_tournaments, self.dim_members)

    @cached_property
    def invoices(self) -> DataFrame:
        return facts.invoices(self.staged_invoices, self.dim_members)

    @cached_property
    def invoice_line_items(self) -> DataFrame:
        return facts.invoice_line_items(self.staged_invoice_lines, self.staged_invoices)

    @cached_property
    def sales_transactions(self) -> DataFrame:
        return facts.sales_transactions(self.staged_sales, self.dim_products, self.dim_members)

    @cached_property
    def equipment_rentals(self) -> DataFrame:
        return facts.equipment_rentals(self.staged_rentals, self.dim_products, self.dim_members)

    # --- published tables --------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The relation behind a published core table, by its table name."""
        from courtwise.plans.contracts import PUBLISHED

        source = {
            "dim_calendar": lambda: self.dim_calendar,
            "dim_members": lambda: self.dim_members,
            "dim_coaches": lambda: self.dim_coaches,
            "dim_products": lambda: self.dim_products,
            "dim_tournaments": lambda: self.dim_tournaments,
            "fct_reservations": lambda: self.reservations,
            "bridge_member_reservations": lambda: self.bridge_member_reservations,
            "fct_reservation_events": lambda: self.reservation_events,
            "fct_court_usage": lambda: self.slots,
            "fct_daily_court_stats": lambda: self.daily_court_stats,
            "fct_weather": lambda: self.weather,
            "fct_hourly_weather_usage": lambda: self.hourly_weather_usage,
            "fct_lessons": lambda: self.lessons,
            "fct_matches": lambda: self.matches,
            "fct_tournament_entries": lambda: self.tournament_entries,
            "fct_invoices": lambda: self.invoices,
            "fct_invoice_line_items": lambda: self.invoice_line_items,
            "fct_sales_transactions": lambda: self.sales_transactions,
            "fct_equipment_rentals": lambda: self.equipment_rentals,
        }
        if name not in source or name not in PUBLISHED:
            raise KeyError(f"unknown published table {name!r}")
        return source[name]()
