"""The warehouse that jobs write to, organized into layers.

=========  ==========================================================
staging    raw exports as strings, exactly as delivered
quality    rule results, quarantined records and quality gate results
clean      typed tables
analytics  the KPI marts
models     fitted models and their scores, if any have been trained
=========  ==========================================================
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Self

from pyspark.sql import SparkSession

from tallyhouse.session import map_in_parallel, clone_session
from tallyhouse.sources.datasets import LazyTables, Tables
from tallyhouse.sources.location import Location
from tallyhouse.sources.scratch import new_scratch_folder
from tallyhouse.sources.stored import KeyedTable, Table, open_table

log = logging.getLogger(__name__)

STAGING = "staging"
QUALITY = "quality"
CLEAN = "clean"
ANALYTICS = "analytics"
MODELS = "models"
LAYERS = (STAGING, QUALITY, CLEAN, ANALYTICS)

# Only the DataSource V2 Parquet reader can compute aggregates from footer statistics.
AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Warehouse:
    """A collection of tables stored at ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Return the warehouse at ``root``, or a new one in shared scratch space if ``root`` is None."""
        if root is None:
            root = new_scratch_folder(spark, "warehouse").path
            log.info("storing results in %s", root)
        return cls(spark, root)

    def annex(self, name: str) -> Warehouse:
        """Return a nested warehouse in the subfolder ``name``, for a variant of the same tables."""
        return Warehouse(self.spark, (self.root / name).path)

    def for_counting(self) -> Warehouse:
        """Return this warehouse with aggregate pushdown enabled, so a full-table ``count`` reads only Parquet footers.

        Use it to count rows or numeric and timestamp values. Footers may lack statistics for string columns.
        """
        return Warehouse(
            clone_session(self.spark, AGGREGATE_PUSHDOWN_CONF), self.root.path
        )

    def create_layers(self) -> None:
        for layer in LAYERS:
            (self.root / layer).make_folder()

    def table(self, layer: str, name: str) -> Table:
        """Return a table that supports overwrites and appends. It does not have to exist yet."""
        return Table(self.root / layer / name)

    def keyed_table(
        self, layer: str, name: str, key: Sequence[str], keep: str = "true"
    ) -> KeyedTable:
        """Return a table that supports upserts by ``key``. It does not have to exist yet."""
        return KeyedTable(self.root / layer / name, key, keep)

    def read(self, layer: str) -> Tables:
        """Return the committed tables in a layer, loaded lazily."""
        names = [
            name
            for name in (self.root / layer).names()
            if self.table(layer, name).exists()
        ]
        return LazyTables(
            names, lambda name: open_table(self.root / layer / name).read()
        )

    def replace(self, layer: str, tables: Tables) -> Tables:
        """Overwrite several tables in a layer in parallel and return them read back from storage."""
        stored_dfs = map_in_parallel(
            self.spark,
            lambda name: self.table(layer, name).replace(tables[name]),
            tables,
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def compact(self) -> None:
        """Compact every incrementally written table. Must not run concurrently with other writers."""
        for table in self._tables():
            if table.exists():
                open_table(table.location).compact()

    def superseded(self) -> list[Location]:
        """Return the version folders that readers no longer need."""
        return [folder for table in self._tables() for folder in table.superseded()]

    def _tables(self) -> list[Table]:
        return [
            self.table(layer, name)
            for layer in (*LAYERS, MODELS)
            for name in (self.root / layer).names()
        ]
