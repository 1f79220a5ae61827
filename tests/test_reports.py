"""Tests for report publishing, archiving and row ordering."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tallyhouse.marts.core import build_marts_from_staging
from tallyhouse.model import PURCHASED_AT
from tallyhouse.reporting.sections import build_report_sections
from tallyhouse.reporting.store import ReportStore
from tallyhouse.sources.location import Location
from tests.compare import collect_sorted_rows
from tests.support import make_staging_tables

MORNING_TIMESTAMP = datetime(2025, 1, 3, 6)


def make_report(spark, value):
    return {
        "First Page": spark.range(2),
        "Last Page": spark.range(1).selectExpr(f"bigint({value}) AS figure"),
    }


def test_runs_with_same_timestamp_are_archived_separately(spark, folder):
    store = ReportStore(folder)
    assert store.latest() is None
    for value in (10, 20, 30):
        store.publish(make_report(spark, value), MORNING_TIMESTAMP)
    reports = [*store.archived(), store.latest()]
    assert [
        (report.name, report.run_no, report.sections["Last Page"].first().figure)
        for report in reports
    ] == [
        ("2025-01-03_06-00-00", 1, 10),
        ("2025-01-03_06-00-00_1", 2, 20),
        ("2025-01-03_06-00-00_2", 3, 30),
        ("latest", 3, 30),
    ]


def test_failed_publish_leaves_latest_report_and_archive_unchanged(spark, folder):
    store = ReportStore(folder)
    store.publish(make_report(spark, 10), MORNING_TIMESTAMP)
    with pytest.raises(PySparkException):
        store.publish(make_report(spark, "raise_error('lost')"), datetime(2025, 1, 4))
    assert [report.name for report in store.archived()] == ["2025-01-03_06-00-00"]
    assert collect_sorted_rows(store.latest().sections["Last Page"]) == [(10,)]


def test_failure_before_archiving_preserves_latest_report(spark, folder, monkeypatch):
    store = ReportStore(folder)
    store.publish(make_report(spark, 10), MORNING_TIMESTAMP)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Location, "rename", lambda source, target: 1 / 0)
        store.publish(make_report(spark, 20), datetime(2025, 1, 4))
    assert (
        len(store.archived()),
        collect_sorted_rows(store.latest().sections["Last Page"]),
    ) == (1, [(10,)])

    assert (
        store.publish(make_report(spark, 30), datetime(2025, 1, 5)).folder
        == folder / "latest"
    )
    assert (
        store.latest().run_no,
        collect_sorted_rows(store.latest().sections["Last Page"]),
    ) == (2, [(30,)])


def test_section_rows_are_sorted_for_display(spark):
    staging = make_staging_tables(
        spark,
        orders=[
            {PURCHASED_AT: day}
            for day in ("2024-10-01", None, "2023-12-31", "2024-02-01")
        ],
        order_items=[
            {"product_id": "a", "price": "1"},
            {"product_id": "b", "price": "2"},
            {"product_id": "c"},
        ],
        products=[
            {"product_id": name, "product_category_name": name} for name in "abc"
        ],
    )
    sections = build_report_sections(spark, build_marts_from_staging(staging))
    assert [row.order_month for row in sections["Monthly Sales"].collect()] == [
        "2023-12",
        "2024-02",
        "2024-10",
        None,
    ]
    assert [
        row.product_category for row in sections["Category Analysis"].collect()
    ] == ["c", "b", "a"]
