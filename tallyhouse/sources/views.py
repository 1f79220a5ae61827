"""Catalog views over the stored tables, for SQL users and dashboards.

A table's folder changes with every version. A view in the session catalog provides a stable
name, such as ``analytics.v_monthly_sales``, and switches to a new version in a single statement.
"""

from __future__ import annotations

from collections.abc import Sequence

from tallyhouse.functions.expressions import quoted
from tallyhouse.session import map_in_parallel
from tallyhouse.sources.stored import KeyedTable, open_table
from tallyhouse.sources.warehouse import LAYERS, Warehouse


def register_views(
    warehouse: Warehouse, prefix: str = "", layers: Sequence[str] = LAYERS
) -> list[str]:
    """Create a ``<prefix><layer>`` database per layer with one view per table, and return the view names.

    Each view is pinned to the current version and updated on every refresh. Streaming and merge
    targets are skipped because their views would immediately become stale.
    """
    spark = warehouse.spark

    def register_view(table_id: tuple[str, str]) -> str | None:
        layer, name = table_id
        table = open_table(warehouse.root / layer / name)
        versions = table.current()
        if isinstance(table, KeyedTable) or not versions[0].is_full:
            return None
        query = " UNION ALL ".join(
            f"SELECT * FROM parquet.{quoted(version.folder.uri)}"
            for version in versions
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(prefix + layer)}.{quoted(name)} AS {query}"
        )
        return f"{prefix}{layer}.{name}"

    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(prefix + layer)}")
    table_ids = [(layer, name) for layer in layers for name in warehouse.read(layer)]
    return list(filter(None, map_in_parallel(spark, register_view, table_ids)))


def update_views(
    warehouse: Warehouse, prefix: str = "", layers: Sequence[str] = LAYERS
) -> list[str]:
    """Run ``register_views`` for only the layers that are already registered."""
    registered_layers = [
        layer
        for layer in layers
        if warehouse.spark.catalog.databaseExists(quoted(prefix + layer))
    ]
    return register_views(warehouse, prefix, registered_layers)
