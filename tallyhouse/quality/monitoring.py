"""Dataset-level monitoring: failure rate drift between loads and daily volume anomalies."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.calendar import day_of
from tallyhouse.functions.expressions import alias_columns, ratio
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.datasets import Tables

# Number of standard deviations a difference must exceed to be statistically significant.
SIGNIFICANCE_THRESHOLD = 4

# A day's baseline is the median for the same weekday over up to this many weeks before and after it.
WINDOW_RADIUS_WEEKS = 4
MIN_WEEKS = 3

# In a large table any drift is significant, so a day must also deviate by at least this factor. It is
# well below 2 because noise would otherwise mask about half of the days with doubled volume.
VOLUME_ANOMALY_FACTOR = 1.5


def rule_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare rule results from two loads and return each rule's failure rates and trend.

    A rule that fails in both loads is 'worse' or 'better' only if a two-proportion z-test is significant.
    """
    pooled_rate = ratio(
        "b.failed_records + a.failed_records", "b.total_records + a.total_records"
    )
    standard_error = f"100 * sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / b.total_records + 1 / a.total_records))"
    rate_change = "a.failure_percentage - b.failure_percentage"
    trend_expr = f"""CASE WHEN b.failed_records = 0 THEN if(a.failed_records = 0, 'stable', 'newly_failing')
                     WHEN a.failed_records = 0 THEN 'fixed'
                     WHEN abs({rate_change}) <= {SIGNIFICANCE_THRESHOLD} * {standard_error} THEN 'stable'
                     ELSE if({rate_change} > 0, 'worse', 'better') END"""
    comparison_columns = alias_columns(
        failed_before="b.failed_records",
        failed_after="a.failed_records",
        percentage_before="b.failure_percentage",
        percentage_after="a.failure_percentage",
        trend=trend_expr,
    )
    return (
        before.alias("b")
        .join(after.alias("a"), "rule_id")
        .select("rule_id", *comparison_columns)
    )


def detect_volume_anomalies(
    tables: Tables, time_columns: Mapping[str, str], as_of: date | None = None
) -> DataFrame:
    """Return days with a 'gap' or 'surge' in a table's row count, e.g. from a missing or duplicated batch.

    ``time_columns`` maps each table to its typed event time column. Each daily count is exploded to the
    same weekday in the surrounding weeks, which also fills in days with no rows. Days are evaluated up
    to ``as_of``, by default the latest day in any table, so a missing final batch is detected too.
    """
    event_days = union_all(
        tables[table].select(
            *alias_columns(table_name=f"'{table}'", day=day_of(column))
        )
        for table, column in time_columns.items()
    )
    # These windows run on aggregated data: one row per table and day.
    date_bounds = {
        "first_day": expr("min(day) OVER (PARTITION BY table_name)"),
        "last_day": expr("max(day) OVER ()") if as_of is None else lit(as_of),
    }
    baseline_weeks = f"""least(date_diff(calendar_day, first_day) DIV 7, {WINDOW_RADIUS_WEEKS})
                + least(date_diff(last_day, calendar_day) DIV 7, {WINDOW_RADIUS_WEEKS})"""
    baseline_counts = "sort_array(collect_list(count) FILTER (WHERE shift <> 0), false)"
    aggs = alias_columns(
        row_count="sum(if(shift = 0, count, 0))",
        expected_rows=f"get({baseline_counts}, int(weeks DIV 2))",
    )
    # Variance-stabilizing transform: the square root of a Poisson count has a standard deviation of about 0.5.
    is_significant = (
        f"2 * abs(sqrt(row_count) - sqrt(expected_rows)) > {SIGNIFICANCE_THRESHOLD}"
    )
    is_large_deviation = f"greatest(row_count, expected_rows) >= {VOLUME_ANOMALY_FACTOR} * least(row_count, expected_rows)"
    return (
        event_days.groupBy("table_name", "day")
        .count()
        .withColumns(date_bounds)
        .selectExpr(
            "*",
            f"explode(sequence(-{WINDOW_RADIUS_WEEKS}, {WINDOW_RADIUS_WEEKS})) AS shift",
        )
        .selectExpr("*", "date_add(day, 7 * shift) AS calendar_day")
        .where("calendar_day BETWEEN first_day AND last_day")
        .groupBy("table_name", "calendar_day", *alias_columns(weeks=baseline_weeks))
        .agg(*aggs)
        .where(f"weeks >= {MIN_WEEKS} AND {is_significant} AND {is_large_deviation}")
        .selectExpr(
            "* EXCEPT (weeks)",
            "if(row_count < expected_rows, 'gap', 'surge') AS finding",
        )
    )
