"""Row count reconciliation for loading and cleaning. The invalid rows are synthetic test data."""

from __future__ import annotations

from pathlib import Path

from tallyhouse.model import APPROVED_AT, PURCHASED_AT, SELLERS, TABLES, WEIGHT_COLUMN
from tallyhouse.plans.stages import build_clean_layer, load_staging
from tallyhouse.reconciliation.layers import staging_rows
from tallyhouse.session import build_session, session_settings
from tallyhouse.sources.warehouse import AGGREGATE_PUSHDOWN_CONF, QUALITY, STAGING
from tests.compare import collect_sorted_rows
from tests.support import make_raw_table, count_parquet_scans, make_staging_tables

EDGE_CASE_ROWS = {
    "customers": [{}, {}],
    "orders": [{"order_id": "o", PURCHASED_AT: "2024-01-02", APPROVED_AT: "2024-01-01"}]
    * 2
    + [{PURCHASED_AT: "soon"}, {}],
    "order_items": [{"price": "9" * 5_000, "freight_value": "2"}],
    "order_payments": [
        {"payment_installments": count, "payment_value": "?"}
        for count in ("1", "0", "two", None)
    ],
    "products": [{"product_id": "p", WEIGHT_COLUMN: "0", "product_length_cm": "3"}],
}
EDGE_CASE_ACCOUNTS = [
    ("customers", 2, 2, 0, 0, 0),
    ("order_items", 1, 1, 0, 0, 1),
    ("order_payments", 4, 1, 1, 2, 1),
    ("order_reviews", 0, 0, 0, 0, 0),
    ("orders", 4, 4, 0, 0, 3),
    ("product_category_name_translation", 0, 0, 0, 0, 0),
    ("products", 1, 1, 1, 0, 2),
    ("sellers", 0, 0, 0, 0, 0),
]


def get_scanned_tables(scans, layer: str) -> list[str]:
    return sorted(
        Path(path).parts[-2]
        for path in scans.elements()
        if Path(path).parts[-3] == layer
    )


def test_cleaning_reconciles_null_duplicate_and_empty_inputs_without_rescanning(
    spark, warehouse
):
    staging = warehouse.replace(STAGING, make_staging_tables(spark, **EDGE_CASE_ROWS))
    scans = count_parquet_scans(lambda: build_clean_layer(staging, warehouse))
    assert (
        collect_sorted_rows(warehouse.read(QUALITY)["row_accounts"])
        == EDGE_CASE_ACCOUNTS
    )
    # The quarantine scans two staging tables. Nulled timestamps and monetary amounts come from three clean tables.
    assert get_scanned_tables(scans, "staging") == sorted(
        [*TABLES, "order_payments", "products"]
    )
    assert get_scanned_tables(scans, "clean") == [
        "order_items",
        "order_payments",
        "orders",
    ]


def test_load_counts_do_not_scan_staging(folder, warehouse):
    (folder / "sellers.csv").write_text(
        f"{','.join(SELLERS.columns)}\ns,1\ns,1\n,,,\nbad,1,porto,sul,SP\n"
    )
    scans = count_parquet_scans(lambda: load_staging(folder.path, warehouse))
    assert ("sellers", 4, 3, "MISMATCH") in collect_sorted_rows(
        warehouse.read(QUALITY)["load_counts"]
    )
    assert get_scanned_tables(scans, "staging") == []


def test_row_counts_reflect_stored_files(spark, warehouse):
    table = warehouse.table(STAGING, "sellers")
    sellers_df = make_raw_table(spark, "sellers", {}, {})
    table.replace(sellers_df)
    sellers_df.write.parquet(table.current()[0].folder.path, mode="append")
    assert collect_sorted_rows(
        staging_rows(warehouse.for_counting().read(STAGING))
    ) == [("sellers", 4)]


def test_counting_session_inherits_conf_without_modifying_parent(spark, warehouse):
    # Reusing a session can add configs that cannot be set individually at runtime.
    build_session(settings={"spark.task.maxFailures": "3"})
    with session_settings(spark, {"fs.example.endpoint": "nearby"}):
        original_conf = spark.conf.getAll
        assert (
            warehouse.for_counting().spark.conf.getAll
            == original_conf | AGGREGATE_PUSHDOWN_CONF
        )
        assert spark.conf.getAll == original_conf
        assert (
            spark.sparkContext.emptyRDD().toDF("id INT").sparkSession.conf.getAll
            == original_conf
        )
