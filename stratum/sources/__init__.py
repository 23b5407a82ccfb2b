"""Sources: raw export readers and generated series."""

from stratum.sources.calendar import date_series
from stratum.sources.files import (
    SOURCE_POS,
    csv_scan,
    read_export,
    read_table,
    resolve_table_path,
    source_position,
    table_scan,
)

__all__ = [
    "SOURCE_POS",
    "csv_scan",
    "date_series",
    "read_export",
    "read_table",
    "resolve_table_path",
    "source_position",
    "table_scan",
]
