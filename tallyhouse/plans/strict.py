"""Jobs that remove invalid rows instead of only reporting them.

Each job writes its layers to a dedicated warehouse subdirectory, separate from the standard layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.cleaning.cascade import cascade
from tallyhouse.cleaning.duplicates import (
    deduplicate_with_counts,
    split_duplicate_candidates,
    build_duplicate_records,
)
from tallyhouse.functions.parsing import cast_columns
from tallyhouse.model import TABLES
from tallyhouse.plans import stages
from tallyhouse.reconciliation.layers import reconcile_cascade_counts
from tallyhouse.session import map_in_parallel
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.warehouse import ANALYTICS, CLEAN, STAGING, Warehouse

DEDUPLICATED_LAYER = "deduplicated"
INTACT_LAYER = "intact"
STRICT = "strict"
REMOVED_RECORDS_TABLE = "removed_records"


def deduplicate(staging: Tables, warehouse: Warehouse) -> DataFrame:
    """Write the staging tables deduplicated by key, then quarantine and return the duplicate rows.

    The ``source_rows`` column of each retained row holds the row count for its key before deduplication.
    """
    job_warehouse = warehouse.annex(DEDUPLICATED_LAYER)
    candidates, deduplicated_tables = {}, {}

    def write_deduplicated_table(name: str) -> None:
        unique_df, candidates[name] = split_duplicate_candidates(
            staging[name], TABLES[name]
        )
        df = deduplicate_with_counts(candidates[name], TABLES[name]).unionByName(
            unique_df.selectExpr("*", "1L AS source_rows")
        )
        deduplicated_tables[name] = job_warehouse.table(STAGING, name).replace(df)

    map_in_parallel(job_warehouse.spark, write_deduplicated_table, TABLES)
    return stages.store_quarantine(
        build_duplicate_records(candidates, deduplicated_tables),
        job_warehouse,
        REMOVED_RECORDS_TABLE,
    )


def build_strict_layer(staging: Tables, warehouse: Warehouse) -> DataFrame:
    """Write typed tables that pass every high-severity rule, quarantine the removed rows, and reconcile counts."""
    job_warehouse = warehouse.annex(INTACT_LAYER)
    result = cascade(job_warehouse.spark, staging)
    clean = job_warehouse.replace(
        CLEAN,
        {name: cast_columns(df, TABLES[name]) for name, df in result.kept.items()},
    )
    return reconcile_cascade_counts(
        staging,
        clean,
        stages.store_quarantine(result.removed, job_warehouse, REMOVED_RECORDS_TABLE),
    )


def run_strict_refresh(staging: Tables, warehouse: Warehouse) -> Tables:
    """Publish the marts and report from the rows retained by the cascade, enforcing the report's cross-grain gate.

    Returns the published marts.
    """
    job_warehouse = warehouse.annex(STRICT)
    result = cascade(job_warehouse.spark, staging)
    stages.store_quarantine(result.removed, job_warehouse, REMOVED_RECORDS_TABLE)
    stages.build_clean_layer(result.kept, job_warehouse)
    stages.publish_stored_marts(job_warehouse)
    marts = job_warehouse.read(ANALYTICS)
    stages.publish_report(marts, job_warehouse.read(CLEAN), job_warehouse, enforce=True)
    return marts
