"""End-to-end tests of the refresh pipeline, through the Python API and the CLI, on a small synthetic dataset."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.operators.frames import literal_table
from tallyhouse.plans import queries, stages
from tallyhouse.plans.refresh import REFRESH_LOG_TABLE, RefreshError, refresh
from tallyhouse.plans.strict import STRICT
from tallyhouse.quality.catalog import CATALOG_SCHEMA
from tallyhouse.reconciliation.gates import headline_metrics
from tallyhouse.reporting.sections import SECTION_TITLES
from tallyhouse.sources.warehouse import ANALYTICS, QUALITY, Warehouse
from tallyhouse.specification import build_specification_sql
from tests.compare import assert_same_rows, get_expected_rows, updated_orders_sql

EXPORTS = {
    "customers": """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,ana,01409,porto,SP
c2,ana,01409,porto,SP
""",
    "orders": """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,\
order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2024-01-05 10:00:00,2024-01-06,2024-01-07,2024-01-09,2024-01-20
o2,c2,shipped,2024-02-05 10:00:00,2024-02-08,2024-02-07,,2024-02-20
""",
    "order_items": """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,2024-01-08,58.9,10
o1,2,p2,s1,2024-01-08,1.1,2
o2,1,p1,s1,2024-02-08,40,8
""",
    "order_payments": """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,72
o2,1,voucher,0,48
""",
    "order_reviews": """review_id,order_id,review_score,review_comment_title,review_comment_message,\
review_creation_date,review_answer_timestamp
r1,o1,4,NA,"fine,
thanks",2024-01-10,2024-01-11
""",
    "products": """product_id,product_category_name,product_name_lenght,product_description_lenght,\
product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,livros,10,100,1,300,20,2,14
p2,,,,,0,20,2,14
""",
    "sellers": "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,88000,porto,SP\n",
    "product_category_name_translation": "product_category_name,product_category_name_english\nlivros,books\n",
}

METRICS = {
    "Orders": 2,
    "Customers": 1,
    "Repeat customers": 1,
    "GMV": 100,
    "Freight": 20,
    "Merchandise + Freight": 120,
    "Items sold": 3,
    "Average Review Score": 4,
    "Payment Value": 72,
    "Timestamp anomalies": 1,
    "Missing product categories": 1,
    "Invalid payment records": 1,
    "Invalid product records": 1,
    "Total invalid records": 2,
}


def write_exports(folder: Path, **extra_rows: str) -> str:
    for name, content in EXPORTS.items():
        (folder / f"{name}.csv").write_text(content + extra_rows.get(name, ""))
    return str(folder)


def run(command: str, warehouse: Warehouse, *options: object) -> int:
    return main([command, "--warehouse", warehouse.root.path, *map(str, options)])


def statuses(warehouse: Warehouse) -> list[str]:
    return [
        row.status
        for row in sorted(warehouse.table(QUALITY, REFRESH_LOG_TABLE).read().collect())
    ]


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="module")
def first_run(spark, exports, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    refresh(exports, warehouse, expected=METRICS)
    return warehouse


@pytest.fixture
def refreshed(first_run, warehouse):
    """Return a per-test copy of the warehouse after one successful refresh."""
    shutil.copytree(first_run.root.path, warehouse.root.path)
    return warehouse


def test_valid_export_passes_all_quality_gates(first_run):
    assert statuses(first_run) == ["completed"] * 6
    assert dict(headline_metrics(first_run.read(ANALYTICS)).collect()) == METRICS
    assert all(
        check.is_match for check in first_run.read(QUALITY)["mart_checks"].collect()
    )
    store = stages.get_report_store(first_run)
    assert [
        tuple(report.sections) for report in (store.latest(), *store.archived())
    ] == [SECTION_TITLES] * 2


def test_report_is_not_published_when_reconciliation_fails(refreshed, tmp_path, capsys):
    exports = write_exports(
        tmp_path, order_items="unknown_order,1,p1,s1,2024-02-08,5,1\n"
    )
    assert run("refresh", refreshed, "--exports", exports) == 1
    assert statuses(refreshed) == [*["completed"] * 4, "failed", "skipped"]
    assert "failed checks: Monthly GMV" in capsys.readouterr().out
    store = stages.get_report_store(refreshed)
    assert [report.run_no for report in (store.latest(), *store.archived())] == [1, 1]

    assert run("investigate", refreshed) == 0
    causes = (
        refreshed.read(QUALITY)["cross_grain_causes"].where("difference <> 0").collect()
    )
    assert [(row.cause, row.difference) for row in causes] == [("unknown_order", -5)]


def test_resume_reruns_only_incomplete_stages(exports, refreshed, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(
        RefreshError, match="stage 3 .cleaning."
    ):
        patched.setattr(stages, "invalid_records", lambda staging: 1 / 0)
        refresh(exports, refreshed, expected=METRICS, resume=True)
    assert statuses(refreshed) == ["completed", "completed", "failed", *["skipped"] * 3]

    refresh(exports, refreshed, expected=METRICS, resume=True)
    assert statuses(refreshed) == ["reused", "reused", *["completed"] * 4]
    assert [
        report.run_no for report in stages.get_report_store(refreshed).archived()
    ] == [1, 2]


def test_baseline_stage_uses_provided_or_approved_metrics(exports, refreshed, tmp_path):
    stage_args = ["--exports", exports, "--only", "baseline"]
    assert run("approve", refreshed) == 0
    assert run("refresh", refreshed, *stage_args) == 0
    assert refreshed.read(QUALITY)["baseline_checks"].where(
        "status = 'PASS'"
    ).count() == len(METRICS)

    (tmp_path / "baseline.json").write_text(json.dumps(METRICS | {"GMV": 100.01}))
    assert (
        run("refresh", refreshed, *stage_args, "--baseline", tmp_path / "baseline.json")
        == 1
    )
    assert (
        run(
            "refresh",
            refreshed,
            *stage_args,
            "--baseline",
            tmp_path / "baseline.json",
            "--record-only",
        )
        == 0
    )


def test_custom_rules_run_alongside_builtin_rules(spark, exports, refreshed, tmp_path):
    rules = [
        (
            "price-cap",
            "VALIDITY",
            "order_items",
            ["price"],
            "LOW",
            None,
            None,
            None,
            50.0,
        ),
        (
            "misspelt",
            "COMPLETENESS",
            "order_items",
            ["prize"],
            "HIGH",
            None,
            None,
            None,
            None,
        ),
    ]
    literal_table(spark, rules, CATALOG_SCHEMA).write.parquet(str(tmp_path / "rules"))
    assert (
        run(
            "refresh",
            refreshed,
            "--exports",
            exports,
            "--only",
            "validation",
            "--rules",
            tmp_path / "rules",
        )
        == 0
    )
    results = {
        row.rule_id: row.status
        for row in refreshed.read(QUALITY)[stages.RULE_RESULTS_TABLE].collect()
    }
    assert (len(results), results["price-cap"], results["misspelt"]) == (
        71,
        "WARN",
        "ERROR",
    )


def test_second_refresh_publishes_to_same_views_and_report_path(
    spark, refreshed, tmp_path
):
    def read_published_metrics() -> tuple:
        summary = spark.read.csv(
            f"{refreshed.root.path}/reports/business/latest/executive_summary",
            header=True,
        )
        kpis = spark.table("own_analytics.v_order_kpis")
        items = spark.table("own_clean.order_items")
        return (
            kpis.first().gmv,
            float(summary.where("metric = 'GMV'").first().value),
            items.count(),
        )

    assert run("views", refreshed, "--prefix", "own_") == 0
    assert read_published_metrics() == (100, 100, 3)
    exports = write_exports(tmp_path, order_items="o2,2,p1,s1,2024-02-08,5,1\n")
    assert run("refresh", refreshed, "--exports", exports, "--prefix", "own_") == 0
    assert read_published_metrics() == (105, 105, 4)


def test_refresh_registers_mart_views_automatically(spark, exports, refreshed):
    refresh(exports, refreshed, only=["analytics"], view_prefix="new_")
    assert spark.table("new_analytics.v_order_kpis").first().gmv == 100
    assert not spark.catalog.databaseExists("new_staging")


def test_cli_registers_views_and_lists_superseded_versions(
    spark, exports, refreshed, capsys
):
    assert run("views", refreshed, "--prefix", "tiny_") == 0
    assert spark.sql("SELECT gmv FROM tiny_analytics.v_order_kpis").first().gmv == 100
    refresh(exports, refreshed, only=["baseline"])
    capsys.readouterr()
    assert run("superseded", refreshed) == 0
    versions = [Path(line).parts[-2:] for line in capsys.readouterr().out.splitlines()]
    assert versions == [
        ("baseline_checks", "000001-full"),
        ("refresh_log", "000001-full"),
    ]


def test_query_command_saves_result(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "mart_review_analysis",
                "--data",
                sample_dir,
                "--save",
                str(tmp_path / "scores"),
            ]
        )
        == 0
    )
    saved_rows = spark.read.parquet(str(tmp_path / "scores")).collect()
    assert_same_rows(saved_rows, get_expected_rows("mart_review_analysis", sample_dir))


def get_expected_metrics(
    data_dir: str, table_overrides: dict[str, str]
) -> dict[str, float | None]:
    return dict(get_expected_rows("headline_metrics", data_dir, table_overrides))


def test_baseline_drift_flags_metrics_changed_by_updates(spark, sample_dir):
    before = get_expected_metrics(sample_dir, {})
    after = get_expected_metrics(sample_dir, updated_orders_sql())
    status_by_metric = {
        name: "PASS" if abs(before[name] - after[name]) < 0.01 else "FAIL"
        for name in before
    }
    assert (status_by_metric["GMV"], status_by_metric["Orders"]) == ("PASS", "FAIL")
    expected = [
        (name, before[name], after[name], status)
        for name, status in status_by_metric.items()
    ]
    assert_same_rows(queries.baseline_drift(spark, sample_dir).collect(), expected)


def test_strict_refresh_reports_on_rows_retained_by_cascade(
    spark, sample_dir, warehouse
):
    kept_sql = f"SELECT row_json FROM ({build_specification_sql('cascade_fates')}) WHERE fate = 'kept'"
    tables = {
        name: f"SELECT DISTINCT * FROM raw_{name} t WHERE to_json(t)::VARCHAR IN ({kept_sql})"
        for name in EXPORTS
    }
    standard = get_expected_metrics(sample_dir, {})
    strict = get_expected_metrics(sample_dir, tables)
    result = queries.strict_refresh(spark, sample_dir, warehouse.root.path)
    assert_same_rows(
        result.collect(), [(name, standard[name], strict[name]) for name in standard]
    )
    assert warehouse.root.names() == [STRICT]
    assert len(stages.get_report_store(warehouse.annex(STRICT)).archived()) == 1
