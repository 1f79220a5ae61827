"""Tests that corrected records are released from quarantine exactly once, even across failures and reruns."""

from __future__ import annotations

import pytest

from tallyhouse.cli import main
from tallyhouse.marts.core import QUARANTINE_TABLE
from tallyhouse.model import MEASUREMENT_COLUMNS, WEIGHT_COLUMN
from tallyhouse.operators.frames import literal_table
from tallyhouse.plans import release, stages
from tallyhouse.sources.warehouse import CLEAN, QUALITY
from tests.compare import collect_sorted_rows
from tests.support import make_raw_table

SCHEMA = """
    correction_id BIGINT, source_table STRING, record_identifier STRING, column_name STRING, corrected_value STRING
"""
CORRECTIONS = [
    (2, "products", "light", WEIGHT_COLUMN, "250"),
    (2, "products", "light", WEIGHT_COLUMN, "250"),
    (1, "products", "light", WEIGHT_COLUMN, "-1"),
    (3, "products", "sound", WEIGHT_COLUMN, "999"),
    (4, "products", "bare", WEIGHT_COLUMN, "5"),
    (5, "order_payments", "o-1", "payment_installments", " 3 "),
    (6, "order_payments", "o-2", "payment_sequential", "9"),
]


def test_release_is_idempotent_across_failures_and_reruns(
    spark, warehouse, tmp_path, monkeypatch
):
    defaults = dict.fromkeys(MEASUREMENT_COLUMNS, "7")
    products = [defaults | {"product_id": "light", WEIGHT_COLUMN: "0"}] * 2
    products += [
        defaults | {"product_id": "light"},
        defaults | {"product_id": "sound"},
        {"product_id": "bare"},
    ]
    payments = [
        {"order_id": "o", "payment_sequential": seq, "payment_installments": "0"}
        for seq in "12"
    ]
    tables = {
        "products": products,
        "order_payments": payments,
        "orders": [],
        "order_items": [],
    }
    stages.build_clean_layer(
        {name: make_raw_table(spark, name, *rows) for name, rows in tables.items()},
        warehouse,
    )
    corrections = literal_table(spark, CORRECTIONS, SCHEMA)
    corrections.write.parquet(path := str(tmp_path / "corrections"))

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(
            release, "unused_corrections", lambda corrections, records: 1 / 0
        )
        release.release(corrections, warehouse)
    for _ in range(2):
        assert (
            main(["release", "--warehouse", warehouse.root.path, "--corrections", path])
            == 0
        )
        clean = warehouse.read(CLEAN)
        quality = warehouse.read(QUALITY)
        weights = collect_sorted_rows(
            clean["products"].select("product_id", WEIGHT_COLUMN)
        )
        assert weights == [
            ("bare", None),
            ("light", 7),
            ("light", 250),
            ("light", 250),
            ("sound", 7),
        ]
        assert collect_sorted_rows(clean["order_payments"]) == [("o", 1, None, 3, None)]
        assert collect_sorted_rows(
            quality[QUARANTINE_TABLE].select("record_identifier")
        ) == [("bare",), ("o-2",)]
        assert collect_sorted_rows(
            quality[release.RELEASED_RECORDS_TABLE].select("record_identifier")
        ) == [("light",), ("light",), ("o-1",)]
        unused_df = quality[release.UNUSED_CORRECTIONS_TABLE].select(
            "correction_id", "reason"
        )
        assert collect_sorted_rows(unused_df) == [(3, "no_record"), (6, "no_column")]
