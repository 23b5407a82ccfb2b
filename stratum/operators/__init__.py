"""Reusable DataFrame operators: projections, joins, deduplication, keyed upsert,
stable surrogate keys, versioned storage, the run log, incremental loads and
data-quality gates."""
