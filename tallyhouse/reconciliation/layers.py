"""Reconcile row counts and monetary totals across the staging, clean and mart layers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation

from tallyhouse.cleaning.cascade import REMOVAL_REASONS
from tallyhouse.cleaning.tables import (
    PAYMENT_ROUTES,
    PREDECESSORS,
    apply_repairs,
    validity_flag,
)
from tallyhouse.functions.expressions import (
    MONEY_TYPE,
    alias_exprs,
    cast_money,
    alias_columns,
    sum_counts,
    sum_or_zero,
)
from tallyhouse.functions.parsing import cast_columns
from tallyhouse.functions.records import count_nulls, count_chars
from tallyhouse.model import ORDER_PAYMENTS, TABLES
from tallyhouse.operators.frames import (
    literal_table,
    cross_join_aggregates,
    unpivot_exprs,
    union_all,
)
from tallyhouse.sources.datasets import Tables

MONEY_COLUMNS = {
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_value",),
}

# Totals reported for each measure: one over all staging rows and one per cleaning route.
VOLUME_TOTAL_COLUMNS = {
    "staging": "staging_total",
    "clean": "clean_total",
    "quarantine": "quarantined_total",
    "unaccounted": "unaccounted_total",
}
VOLUME_COLUMNS = ("measure", *VOLUME_TOTAL_COLUMNS.values())

# Counts per staging table. ``staging_gaps`` counts null numeric and timestamp values in rows that pass cleaning.
STAGING_COUNT_COLUMNS = ("staging_rows", "unaccounted_rows", "staging_gaps")

# Check name -> (metric from the clean tables, mart metric that should equal it).
MART_CHECKS = {
    "GMV": ("item_gmv", "gmv"),
    "Freight": ("item_freight", "total_freight"),
    "Orders": ("order_ids", "total_orders"),
    "Customers": ("persons", "total_customers"),
    "Payments": ("paid", "paid_by_type"),
    "Cat GMV": ("item_gmv", "category_gmv"),
    "Month GMV": ("item_gmv", "monthly_gmv"),
    "Mth Orders": ("order_ids", "monthly_orders"),
}


def staging_rows(staging: Tables) -> DataFrame:
    """Return the row count of each staging table. This only needs Parquet metadata."""
    return _sums_by_table(
        staging,
        [
            _select_counts(df, name, staging_rows="count(*)")
            for name, df in staging.items()
        ],
    )


def fingerprint_staging(staging: Tables) -> DataFrame:
    """Return null and character counts per staging table, to detect whether a load altered any text."""
    count_dfs = [
        _select_counts(
            df,
            name,
            null_cells=count_nulls(df.columns),
            text_chars=count_chars(df.columns),
        )
        for name, df in staging.items()
    ]
    return _sums_by_table(staging, count_dfs)


def row_accounts(
    staging_counts: DataFrame, clean: Tables, quarantine: DataFrame
) -> DataFrame:
    """Return each table's row counts by cleaning outcome and its number of nulled values.

    ``staging_counts`` comes from the ``VolumeObserver`` of the same cleaning run. Cleaning never fills
    nulls, so the number of nulled values is the difference of two null counts and needs no join.
    """
    count_dfs = [
        staging_counts,
        quarantine.selectExpr("source_table AS table_name", "1 AS quarantined_rows"),
    ]
    for name, df in clean.items():
        null_count_expr = " + ".join(
            f"count(*) - count({column})" for column in TABLES[name].typed_columns
        )
        count_dfs.append(
            _select_counts(
                df, name, clean_rows="count(*)", clean_gaps=null_count_expr or "0"
            )
        )
    nulled_columns = alias_columns(nulled_values="clean_gaps - staging_gaps")
    return _sums_by_table(clean, count_dfs).select(
        "table_name",
        "staging_rows",
        "clean_rows",
        "quarantined_rows",
        "unaccounted_rows",
        *nulled_columns,
    )


def reconcile_cascade_counts(
    staging: Tables, retained: Tables, removed_df: DataFrame
) -> DataFrame:
    """Count the rows per table that the strict cascade retained or removed, by removal reason."""
    reason_exprs = {
        f"{reason}_rows": f"int(reason = '{reason}')" for reason in REMOVAL_REASONS
    }
    count_dfs = [
        _select_counts(staging[name], name, staging_rows="1") for name in retained
    ]
    count_dfs += [
        removed_df.select(*alias_columns(table_name="source_table", **reason_exprs))
    ]
    count_dfs += [
        _select_counts(df, name, kept_rows="1") for name, df in retained.items()
    ]
    return _sums_by_table(retained, count_dfs)


def blanked_milestones(orders: DataFrame) -> DataFrame:
    """Count the timestamps that cleaning set to null for each order milestone."""
    count_exprs = [
        (f"'{milestone}'", f"count_if(NOT {validity_flag(milestone)})")
        for milestone in PREDECESSORS
    ]
    return unpivot_exprs(orders, ["milestone", "blanked_times"], count_exprs)


def volumes(staging: Tables, clean: Tables | None = None) -> DataFrame:
    """Reconcile price, freight and payment totals before and after cleaning, broken down by route.

    If ``clean`` is given, the clean totals come from the stored clean tables. Otherwise they are
    predicted from a single scan of staging.
    """
    totals_df = union_all(
        unpivot_exprs(
            cast_columns(staging[name], TABLES[name]),
            VOLUME_COLUMNS,
            _volume_sum_exprs(name),
        )
        for name in MONEY_COLUMNS
    )
    return _compare_totals(totals_df, clean)


class VolumeObserver:
    """Collects staging counts and totals while the clean tables are written, avoiding an extra scan."""

    def __init__(self) -> None:
        self._seen: dict[str, Observation] = {}

    def clean_table(self, staging_df: DataFrame, name: str) -> DataFrame:
        """Clean a staging table, observing its row counts and totals on the first action."""
        spec = TABLES[name]
        route_conditions = _routing_conditions(name)
        metric_exprs = {
            "staging_rows": "count(*)",
            "unaccounted_rows": f"count_if({route_conditions['unaccounted']})",
            "staging_gaps": sum_counts(f"if({route_conditions['clean']}, _gaps, 0)"),
        }
        for measure, (_, *sum_exprs) in zip(
            MONEY_COLUMNS.get(name, ()), _volume_sum_exprs(name), strict=True
        ):
            metric_exprs |= {
                f"{measure}_{route}": expr
                for route, expr in zip(VOLUME_TOTAL_COLUMNS, sum_exprs, strict=True)
            }
        self._seen[name] = Observation()
        typed_df = cast_columns(
            staging_df.selectExpr("*", f"{count_nulls(spec.typed_columns)} AS _gaps"),
            spec,
        )
        return apply_repairs(
            typed_df.observe(self._seen[name], *alias_columns(**metric_exprs)).drop(
                "_gaps"
            ),
            name,
        )

    def reading(self, name: str) -> dict:
        """Return a staging table's observed metrics, blocking until its clean table has been computed."""
        return self._seen[name].get

    def staging_counts(self, clean: Tables) -> DataFrame:
        """Return ``STAGING_COUNT_COLUMNS`` per table. Call after storing the ``clean_table`` results as ``clean``."""
        rows = [
            (name, *map(self.reading(name).get, STAGING_COUNT_COLUMNS))
            for name in clean
        ]
        schema = ", ".join(
            [
                "table_name STRING",
                *(f"{column} BIGINT" for column in STAGING_COUNT_COLUMNS),
            ]
        )
        return literal_table(clean[ORDER_PAYMENTS.name].sparkSession, rows, schema)

    def volumes(self, clean: Tables) -> DataFrame:
        """Compute ``volumes`` from observed metrics. Call after storing the ``clean_table`` results as ``clean``."""
        metrics_by_table = {name: self.reading(name) for name in MONEY_COLUMNS}
        rows = [
            (
                measure,
                *(
                    metrics_by_table[name][f"{measure}_{route}"]
                    for route in VOLUME_TOTAL_COLUMNS
                ),
            )
            for name, measures in MONEY_COLUMNS.items()
            for measure in measures
        ]
        schema = ", ".join(
            [
                "measure STRING",
                *(f"{column} {MONEY_TYPE}" for column in VOLUME_TOTAL_COLUMNS.values()),
            ]
        )
        return _compare_totals(
            literal_table(clean[ORDER_PAYMENTS.name].sparkSession, rows, schema), clean
        )


def mart_checks(clean: Tables, marts: Tables) -> DataFrame:
    """Compare mart totals with the underlying clean tables. Mismatches are reported, not repaired."""
    metrics_df = cross_join_aggregates(
        clean["order_items"].select(
            *alias_columns(item_gmv="sum(price)", item_freight="sum(freight_value)")
        ),
        clean["orders"].select(*alias_columns(order_ids="count(DISTINCT order_id)")),
        clean["customers"].select(
            *alias_columns(persons="count(DISTINCT customer_unique_id)")
        ),
        clean["order_payments"].select(*alias_columns(paid="sum(payment_value)")),
        marts["v_order_kpis"].select(
            "gmv", "total_freight", "total_orders", "total_customers"
        ),
        *roll_up_marts(marts),
    )
    check_exprs = [
        (f"'{name}'", cast_money(base), cast_money(mart))
        for name, (base, mart) in MART_CHECKS.items()
    ]
    comparison_df = unpivot_exprs(
        metrics_df, ["check_name", "base_value", "mart_value"], check_exprs
    )
    return comparison_df.selectExpr("*", "base_value <=> mart_value AS is_match")


def roll_up_marts(marts: Tables) -> list[DataFrame]:
    """Aggregate the payment, category and monthly marts to one row of grand totals each."""
    return [
        marts["v_payment_analysis"].select(
            *alias_columns(paid_by_type="sum(total_payment_value)")
        ),
        marts["v_category_sales"].select(*alias_columns(category_gmv="sum(gmv)")),
        marts["v_monthly_sales"].select(
            *alias_columns(monthly_gmv="sum(gmv)", monthly_orders="sum(total_orders)")
        ),
    ]


def _volume_sum_exprs(table_name: str) -> list[tuple[str, ...]]:
    """Build the ``VOLUME_COLUMNS`` SQL expressions for each monetary column of a typed table."""
    conditions = {"staging": "true", **_routing_conditions(table_name)}
    return [
        (
            f"'{measure}'",
            *(
                sum_or_zero(f"CASE WHEN {conditions[route]} THEN {measure} END")
                for route in VOLUME_TOTAL_COLUMNS
            ),
        )
        for measure in MONEY_COLUMNS.get(table_name, ())
    ]


def _compare_totals(totals_df: DataFrame, clean: Tables | None) -> DataFrame:
    """Add ``is_match``. If ``clean`` is given, its actual totals replace those predicted from staging."""
    if clean is not None:
        clean_total_dfs = [
            unpivot_exprs(
                clean[name],
                ["measure", "clean_total"],
                [(f"'{measure}'", sum_or_zero(measure)) for measure in measures],
            )
            for name, measures in MONEY_COLUMNS.items()
        ]
        totals_df = totals_df.drop("clean_total").join(
            union_all(clean_total_dfs), "measure"
        )
    return totals_df.selectExpr(
        *VOLUME_COLUMNS, "staging_total = clean_total AS is_match"
    )


def _routing_conditions(table_name: str) -> dict[str, str]:
    """Return the SQL predicate for each cleaning route. Only payment rows are ever removed."""
    if table_name == ORDER_PAYMENTS.name:
        return PAYMENT_ROUTES
    return {route: str(route == "clean") for route in PAYMENT_ROUTES}


def _select_counts(df: DataFrame, table_name: str, **count_exprs: str) -> DataFrame:
    return df.selectExpr(*alias_exprs(table_name=f"'{table_name}'", **count_exprs))


def _sums_by_table(table_names: Iterable[str], count_dfs: list[DataFrame]) -> DataFrame:
    """Sum the counts per table in a single aggregation. Empty tables still get a row."""
    table_names_df = literal_table(
        count_dfs[0].sparkSession, [[name] for name in table_names], "table_name STRING"
    )
    union_df = union_all([table_names_df, *count_dfs])
    return union_df.groupBy("table_name").agg(
        *alias_columns(
            **{column: sum_counts(column) for column in union_df.columns[1:]}
        )
    )
