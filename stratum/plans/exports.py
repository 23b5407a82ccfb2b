"""Access to the daily export of the retail order system.

The export is a folder holding one table per source (``src_orders`` ...
``src_categories``) as headered CSV or Parquet, plus ``load_runs``, the history of
earlier warehouse loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.plans.schemas import RAW, RUN_LOG
from stratum.sources.files import read_table


# Exports whose row order matters downstream (latest order row, customer ties,
# first seller row); only these carry a source position, so other scans stay narrow.
POSITIONED = ("src_orders", "src_customers", "src_sellers")


class RetailExport:
    """The seven raw exports (and the earlier run log) found in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def read(self, name: str, keep_position: bool | None = None) -> DataFrame:
        """One export bound to its schema by column name (with ``_source_pos`` where order matters)."""
        keep = name in POSITIONED if keep_position is None else keep_position
        return read_table(self.spark, self.source_dir, name, RAW[name], keep)

    def load_runs(self) -> DataFrame:
        """History of earlier loads, in run-log columns."""
        return read_table(self.spark, self.source_dir, "load_runs", RUN_LOG, keep_position=False)
