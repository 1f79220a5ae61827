"""Format rule results as a Markdown report and a scorecard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import unpivot_exprs
from tallyhouse.quality.rules import QualityDimension, Rule
from tallyhouse.sources.location import Location

REPORT_FILE = "reports/data_quality_report.md"

# Summary label -> SQL condition selecting the rule results to count.
SUMMARY_ITEMS = {
    "Total Validation Rules": "true",
    "PASS": "status = 'PASS'",
    "WARN": "status = 'WARN'",
    "FAIL": "status = 'FAIL'",
}

# The established layout of the report.
REPORT_TEMPLATE = """\
# Data Quality Report

## 1. Executive Summary
{summary}

## 2. Validation Results

| Rule ID | Table | Column/Check | Dimension | Total | Failed | % | Status |
|---|---|---|---|---|---|---|---|
{rules}
"""


def build_report_lines(results: DataFrame) -> DataFrame:
    """Return the report's data lines, keyed by ``item``: a summary label or a rule ID."""
    summary_exprs = [
        (f"'{item}'", f"'- {item}: ' || count_if({condition})")
        for item, condition in SUMMARY_ITEMS.items()
    ]
    percentage_expr = "CAST(bround(failure_percentage, 2) AS DECIMAL(5, 2)) || '%'"
    cells = f"rule_id, table_name, column_name, quality_dimension, total_records, failed_records, {percentage_expr}, status"
    rule_lines = results.selectExpr(
        "rule_id AS item", f"'| ' || concat_ws(' | ', {cells}) || ' |' AS line"
    )
    return unpivot_exprs(results, ["item", "line"], summary_exprs).unionByName(
        rule_lines
    )


def write_report(
    results: DataFrame, rules: Sequence[Rule], output_file: Location
) -> None:
    """Write the Markdown report with one line per rule, ordered by quality dimension."""
    lines = dict(build_report_lines(results).take(len(SUMMARY_ITEMS) + len(rules)))
    sorted_rules = sorted(
        rules, key=lambda rule: list(QualityDimension).index(rule.dimension)
    )
    output_file.write_text(
        REPORT_TEMPLATE.format(
            summary="\n".join(lines[item] for item in SUMMARY_ITEMS),
            rules="\n".join(lines[rule.rule_id] for rule in sorted_rules),
        )
    )


def build_scorecard(results: DataFrame) -> DataFrame:
    """Aggregate rule results by table and quality dimension, using 'ALL' for subtotals and the grand total."""
    aggs = alias_columns(
        rule_count="count(*)",
        passed="count_if(status = 'PASS')",
        warned="count_if(status = 'WARN')",
        failed="count_if(status = 'FAIL')",
        failed_records="sum(failed_records)",
    )
    return (
        results.cube("table_name", "quality_dimension")
        .agg(*aggs)
        .fillna("ALL", ["table_name", "quality_dimension"])
        .selectExpr(
            "*",
            "CASE WHEN failed > 0 THEN 'FAIL' WHEN warned > 0 THEN 'WARN' ELSE 'PASS' END AS worst_status",
        )
    )
