"""The current state of every order, also of those that arrive late or are sent again.

The incremental raw load takes only orders purchased after its mark.  This table
takes every delivered row instead: an order's latest row counts, whenever it was
purchased.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from stratum.operators.current_rows import merge_current
from stratum.plans.bronze import null_missing_text
from stratum.plans.silver import CLEANED_AT, clean_orders
from stratum.plans.sqltext import cleaned_ctes, with_ctes
from stratum.sources.files import SOURCE_POS


def merge_orders(path: str, delivery: DataFrame, run_time: dt.datetime, buckets: int = 64) -> None:
    """Clean a delivery of raw order rows and merge it into the current orders at ``path``.

    Within the delivery the row latest in source order counts.
    """
    cleaned = clean_orders(null_missing_text(delivery), run_time).drop(CLEANED_AT)
    merge_current(path, cleaned, ["order_id"], [SOURCE_POS], buckets)


# Reference statement (DuckDB dialect, over the raw exports).
CURRENT_ORDERS_SQL = with_ctes(cleaned_ctes(), "SELECT * EXCLUDE (pos, _cleaned_at) FROM latest_orders")
