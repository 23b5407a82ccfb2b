"""Structured Streaming variants of the order ingest and its running aggregates."""
