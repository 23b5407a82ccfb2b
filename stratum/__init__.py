"""stratum: a PySpark library for building analytics warehouses from raw daily exports.

The package is organised by concern:

* ``stratum.functions`` -- column expressions (missing-text tokens, strict time and
  money parsing, calendar attributes).
* ``stratum.sources`` -- readers for raw exports (headered CSV or Parquet) that keep
  each row's source position, and the calendar generator.
* ``stratum.operators`` -- reusable DataFrame operators: deduplication, keyed upsert,
  stable surrogate keys, versioned table storage, the run log, incremental loads and
  data-quality gates.
* ``stratum.plans`` -- the retail order warehouse (raw, cleaned and star-schema layers)
  composed from those operators, plus reports over it.
* ``stratum.streaming`` -- Structured Streaming variants of the order ingest.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
