"""courtwise: occupancy and operations analytics for a tennis club, on Spark.

The package turns raw booking, membership, weather, coaching, competition,
shop and billing extracts into a tested star schema. Its layers:

* ``sources``   – declared raw schemas, scans, CSV ingest and sinks.
* ``functions`` – column jobs built from native Spark expressions.
* ``operators`` – general DataFrame operators: dedup, interval tiling,
  rollups, audits, contracts, incremental loads and type-2 history.
* ``plans``     – the club pipeline that composes operators into tables
  and reports.
* ``streaming`` – Structured Streaming front ends for the loaders.
"""

from courtwise.params import ClubParams, DEFAULT_PARAMS

__all__ = ["ClubParams", "DEFAULT_PARAMS"]
