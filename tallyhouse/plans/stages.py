"""Refresh pipeline stages. Each can run standalone, overwrites its previous output, and returns its checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.cleaning.quarantine import invalid_records, add_audit_columns
from tallyhouse.marts.core import MARTS, QUARANTINE_TABLE, build_marts
from tallyhouse.model import TABLES
from tallyhouse.operators.frames import literal_table, union_all
from tallyhouse.quality.builtin import BUILTIN_RULES
from tallyhouse.quality.catalog import append_error_results
from tallyhouse.quality.engine import evaluate_rules
from tallyhouse.quality.monitoring import rule_drift
from tallyhouse.quality.report import REPORT_FILE, write_report
from tallyhouse.quality.rules import Rule
from tallyhouse.reconciliation.gates import (
    BLOCKING_FAILURE_CONDITION,
    Checks,
    baseline_checks,
    cross_grain_checks,
    headline_metrics,
)
from tallyhouse.reconciliation.layers import (
    VolumeObserver,
    blanked_milestones,
    mart_checks,
    row_accounts,
    staging_rows,
)
from tallyhouse.reporting.pages import cards
from tallyhouse.reporting.sections import build_report_sections
from tallyhouse.reporting.store import ReportStore
from tallyhouse.session import map_in_parallel, run_in_parallel
from tallyhouse.sources.csv_files import CsvExport, read_export
from tallyhouse.sources.datasets import LazyTables, Tables
from tallyhouse.sources.location import Location
from tallyhouse.sources.warehouse import ANALYTICS, CLEAN, QUALITY, STAGING, Warehouse

log = logging.getLogger(__name__)

RULE_RESULTS_TABLE = "data_quality_results"
RULE_DRIFT_TABLE = "rule_drift"
BASELINE_TABLE = "baseline"
BUSINESS_REPORT_PATH = "reports/business"

LOAD_STATUS_EXPR = """CASE WHEN source_rows IS NULL THEN 'MISSING'
                      WHEN source_rows = staging_rows THEN 'OK'
                      ELSE 'MISMATCH' END"""


def load_staging(
    exports_dir: str, warehouse: Warehouse, file_names: Mapping[str, str] | None = None
) -> Checks:
    """Overwrite the staging tables with the CSV exports and reconcile source and staging row counts.

    Each table is read from the file or directory ``<table>.csv`` unless overridden in ``file_names``. A
    missing export is reported with status MISSING and its staging table is left unchanged. Records
    with extra fields or an unclosed quote are written to ``quality/rejected_records`` and cause a MISMATCH.
    """
    spark, file_names = warehouse.spark, file_names or {}
    if unknown_tables := sorted(file_names.keys() - TABLES.keys()):
        raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
    export_locations = {
        name: Location(spark, exports_dir) / file_names.get(name, f"{name}.csv")
        for name in TABLES
    }
    available_tables = [name for name in TABLES if export_locations[name].exists()]
    if not available_tables:
        raise FileNotFoundError(f"none of the exports is in {exports_dir}")
    for name in TABLES.keys() - available_tables:
        log.error(
            "%s is missing; staging table %s is not loaded",
            export_locations[name].path,
            name,
        )
    warehouse.create_layers()

    def load_table(name: str) -> CsvExport:
        export = read_export(export_locations[name], TABLES[name])
        warehouse.table(STAGING, name).replace(export.rows)
        return export

    exports = dict(
        zip(
            available_tables,
            map_in_parallel(spark, load_table, available_tables),
            strict=True,
        )
    )
    source_counts = [
        (name, exports[name].record_count if name in exports else None)
        for name in TABLES
    ]
    staging = warehouse.for_counting().read(STAGING)
    counts = (
        literal_table(spark, source_counts, "table_name STRING, source_rows BIGINT")
        .join(
            staging_rows({name: staging[name] for name in exports}),
            "table_name",
            "left",
        )
        .selectExpr("*", f"{LOAD_STATUS_EXPR} AS status")
    )
    checks = Checks(
        warehouse.table(QUALITY, "load_counts").replace(counts), "status <> 'OK'"
    )

    # Rescan an export for rejected records only if its row counts do not match.
    rejected_dfs = [
        export.rejects.selectExpr(f"'{name}' AS source_table", "*")
        for name, export in exports.items()
        if name in checks.failed
    ]
    empty_df = literal_table(
        spark, [], "source_table STRING, problem STRING, record STRING"
    )
    store_quarantine(
        union_all([empty_df, *rejected_dfs]), warehouse, "rejected_records"
    )
    return checks


def validate(
    staging: Tables,
    warehouse: Warehouse,
    rules: Sequence[Rule] = BUILTIN_RULES,
    faulty_rule_ids: Sequence[str] = (),
) -> Checks:
    """Evaluate the quality rules, store the results and write the Markdown report. Failures are non-blocking.

    Catalog entries that could not be parsed into rules are stored with the results under status ERROR. If
    previous results exist, ``quality/rule_drift`` records how each rule's result has changed since then.
    """
    results_table = warehouse.table(QUALITY, RULE_RESULTS_TABLE)
    results = evaluate_rules(warehouse.spark, staging, rules)
    was_evaluated = "status <> 'ERROR'"
    previous_results = (
        results_table.read().where(was_evaluated) if results_table.exists() else None
    )
    stored_results = results_table.replace(
        add_audit_columns(append_error_results(results, faulty_rule_ids), "result_id")
    )
    stored_results = stored_results.where(was_evaluated).select(results.columns)
    write_report(stored_results, rules, warehouse.root / REPORT_FILE)
    if previous_results is not None:
        warehouse.table(QUALITY, RULE_DRIFT_TABLE).replace(
            rule_drift(previous_results, stored_results)
        )
    return Checks(stored_results, "status = 'FAIL'")


def store_quarantine(
    records: DataFrame, warehouse: Warehouse, name: str = QUARANTINE_TABLE
) -> DataFrame:
    """Overwrite a quarantine table and return its records without the ID and detection time audit columns.

    Each task of a large scan yields only a few records, so the output is rebalanced to avoid small files.
    """
    rebalanced = add_audit_columns(records.hint("rebalance"), "invalid_record_id")
    return warehouse.table(QUALITY, name).replace(rebalanced).select(records.columns)


def build_clean_layer(staging: Tables, warehouse: Warehouse) -> Checks:
    """Write the clean and quarantine tables, then reconcile row counts, nulled timestamps and monetary totals."""
    observer = VolumeObserver()
    available_tables = [name for name in TABLES if name in staging]
    tables = LazyTables(
        available_tables, lambda name: observer.clean_table(staging[name], name)
    )
    clean, quarantine = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(CLEAN, tables),
        lambda: store_quarantine(invalid_records(staging), warehouse),
    )
    stored_tables = warehouse.for_counting().read(CLEAN)
    reconciliation_tables = {
        "row_accounts": row_accounts(
            observer.staging_counts(clean),
            {name: stored_tables[name] for name in clean},
            quarantine,
        ),
        "blanked_milestones": blanked_milestones(clean["orders"]),
        "volumes": observer.volumes(clean),
    }
    return Checks(warehouse.replace(QUALITY, reconciliation_tables)["row_accounts"])


def publish_marts(marts: Tables, clean: Tables, warehouse: Warehouse) -> Checks:
    """Write the marts and reconcile them with the clean tables. Mismatches are non-blocking."""
    return _reconcile(warehouse.replace(ANALYTICS, marts), clean, warehouse)


def publish_stored_marts(warehouse: Warehouse) -> Checks:
    """Like ``publish_marts``, but build the marts from the warehouse's stored clean and quarantine tables.

    The KPI mart is written last because it counts unique customers from the stored customer mart.
    """
    clean = warehouse.read(CLEAN)
    kpi_mart_name = "v_order_kpis"
    marts = build_marts(
        clean, warehouse.table(QUALITY, QUARANTINE_TABLE).read, share_totals=True
    )
    other_marts = LazyTables(
        (name for name in marts if name != kpi_mart_name), lambda name: marts[name]
    )
    published_marts = warehouse.replace(ANALYTICS, other_marts)
    build_kpis, input_tables = MARTS[kpi_mart_name]
    kpis = build_kpis(
        *(clean[table] for table in input_tables),
        persons=published_marts["v_customer_analysis"],
    )
    return _reconcile(
        {**warehouse.replace(ANALYTICS, {kpi_mart_name: kpis}), **published_marts},
        clean,
        warehouse,
    )


def _reconcile(marts: Tables, clean: Tables, warehouse: Warehouse) -> Checks:
    reconciliation_tables = {
        "mart_checks": mart_checks(clean, marts),
        "kpi_values": cards(marts["v_order_kpis"]),
    }
    return Checks(
        warehouse.replace(QUALITY, reconciliation_tables)["mart_checks"], "NOT is_match"
    )


def publish_report(
    marts: Tables,
    clean: Tables,
    warehouse: Warehouse,
    enforce: bool = True,
    created_at: datetime | None = None,
) -> Checks:
    """Store the cross-grain checks and publish the report. If enforced, a blocking failure leaves reports unchanged."""
    results = cross_grain_checks(marts, clean["order_payments"])
    checks = Checks(
        warehouse.table(QUALITY, "cross_grain_checks").replace(results),
        BLOCKING_FAILURE_CONDITION,
    )
    if enforce:
        checks.enforce("cross-grain")
    get_report_store(warehouse).publish(
        build_report_sections(warehouse.spark, marts), created_at or datetime.now()
    )
    return checks


def record_baseline(marts: Tables, warehouse: Warehouse) -> DataFrame:
    """Store the marts' headline metrics as the approved baseline for later refreshes of this warehouse."""
    return warehouse.table(QUALITY, BASELINE_TABLE).replace(headline_metrics(marts))


def check_baseline(
    marts: Tables, baseline: DataFrame, warehouse: Warehouse, enforce: bool = True
) -> Checks:
    """Compare the headline metrics with a baseline and store the results. If enforced, raise on any mismatch."""
    results = baseline_checks(headline_metrics(marts), baseline)
    checks = Checks(
        warehouse.table(QUALITY, "baseline_checks").replace(results), "status = 'FAIL'"
    )
    if enforce:
        checks.enforce("baseline")
    return checks


def get_report_store(warehouse: Warehouse) -> ReportStore:
    """Return the store for the warehouse's business reports."""
    return ReportStore(warehouse.root / BUSINESS_REPORT_PATH)
