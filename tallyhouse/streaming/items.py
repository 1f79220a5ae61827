"""Incremental data quality results and daily sales from a stream of order items."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning.tables import clean_table
from tallyhouse.functions.calendar import day_of
from tallyhouse.functions.expressions import alias_columns, sum_counts, total
from tallyhouse.marts.facts import product_categories, with_category
from tallyhouse.model import (
    FOREIGN_KEYS,
    ORDER_ITEMS,
    ORDERS,
    PURCHASED_AT,
    ForeignKey,
    TableSpec,
)
from tallyhouse.operators.frames import literal_table
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picking import deduplicate_and_cast
from tallyhouse.quality.builtin import BUILTIN_RULES
from tallyhouse.quality.engine import STATUS_EXPR, evaluate_rules
from tallyhouse.quality.rules import unique
from tallyhouse.session import map_in_parallel, run_in_parallel
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize_bucketed
from tallyhouse.sources.warehouse import ANALYTICS, QUALITY, Warehouse
from tallyhouse.streaming.running import (
    get_data_rows,
    with_cached_batch,
    get_key_counts,
    start,
    with_key_counts,
)

COUNT_SCHEMA = (
    "rule_id STRING, severity STRING, total_records BIGINT, failed_records BIGINT"
)
SALES_SCHEMA = """
    order_day DATE, product_category STRING, total_items BIGINT, gmv DECIMAL(38, 2), total_freight DECIMAL(38, 2)
"""


class QualityMonitor:
    """Tracks cumulative results for a table's built-in rules, updated after every micro-batch.

    Row-level and foreign key counts are additive, so each micro-batch goes through the batch rule
    engine. Only uniqueness is stateful: a key fails in the batch that contains its second occurrence.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec = ORDER_ITEMS) -> None:
        self.warehouse = warehouse
        self.spec = spec
        self.rules = [rule for rule in BUILTIN_RULES if rule.table == spec.name]
        self.results = warehouse.keyed_table(
            QUALITY, f"running_{spec.name}_results", ["rule_id", "severity"]
        )

    def start(
        self,
        stream: DataFrame,
        parent_tables: Tables,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start monitoring ``stream``, checking foreign keys against the static ``parent_tables``."""

        def materialize_parent_keys(fk: ForeignKey) -> DataFrame:
            return materialize_bucketed(
                parent_tables[fk.parent].select(fk.column).distinct(),
                fk.column,
                "parents",
            )

        fks = [fk for fk in FOREIGN_KEYS if fk.child == self.spec.name]
        parent_keys = dict(
            zip(
                fks,
                map_in_parallel(self.warehouse.spark, materialize_parent_keys, fks),
                strict=True,
            )
        )

        def write_batch(batch: DataFrame, tag: str) -> None:
            self.results.accumulate(self._counts(batch, parent_keys), tag)

        counted_df = with_key_counts(stream, self.spec.key)
        return start(
            counted_df,
            f"{self.spec.name}_monitor",
            self.warehouse,
            with_cached_batch(write_batch),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the cumulative results. Every rule passes until the first batch is processed."""
        if self.results.exists():
            counts = self.results.read()
        else:
            zero_counts = [
                (rule.rule_id, rule.severity.value, 0, 0) for rule in self.rules
            ]
            counts = literal_table(self.warehouse.spark, zero_counts, COUNT_SCHEMA)
        return counts.select(
            "rule_id",
            "total_records",
            "failed_records",
            *alias_columns(status=STATUS_EXPR),
        )

    def _counts(
        self, batch: DataFrame, parent_keys: Mapping[ForeignKey, DataFrame]
    ) -> DataFrame:
        """Compute one batch's increments to each rule's total and failed record counts."""
        data_df = get_data_rows(batch)
        uniqueness_rule = unique(self.spec.name, *self.spec.key)
        uniqueness_df = get_key_counts(batch, self.spec.key).select(
            *alias_columns(
                rule_id=f"'{uniqueness_rule.rule_id}'",
                severity=f"'{uniqueness_rule.severity}'",
                total_records=sum_counts("rows_now"),
                failed_records="count_if(rows_before <= 1 AND rows_before + rows_now > 1)",
            )
        )
        tables = {self.spec.name: data_df}
        for fk, keys_df in parent_keys.items():
            tables[fk.parent] = get_referenced_rows(data_df, keys_df, fk.column)
        additive_rules = [rule for rule in self.rules if rule != uniqueness_rule]
        return (
            evaluate_rules(batch.sparkSession, tables, additive_rules)
            .select(uniqueness_df.columns)
            .unionByName(uniqueness_df)
        )


class DailySales:
    """Aggregates sales by purchase day and category. Late-arriving items always update their purchase day.

    The stored totals are the only state. Joining per micro-batch, rather than on the stream, lets
    the join handle skewed keys and read only the orders and products that the batch references.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.sales = warehouse.keyed_table(
            ANALYTICS, "daily_sales", ["order_day", "product_category"]
        )

    def start(
        self, items: DataFrame, staging: Tables, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating the raw ``items`` stream, using a snapshot of the orders and products in ``staging``."""
        orders = deduplicate_and_cast(staging["orders"], ORDERS, PURCHASED_AT)
        dated_orders = orders.select(
            "order_id", *alias_columns(order_day=day_of(PURCHASED_AT))
        )
        order_days, categories = run_in_parallel(
            self.warehouse.spark,
            lambda: materialize_bucketed(dated_orders, "order_id", "sales"),
            lambda: materialize_bucketed(
                product_categories(staging["products"]), "product_id", "sales"
            ),
        )

        def write_batch(batch: DataFrame, tag: str) -> None:
            sales_df = with_category(
                batch, get_referenced_rows(batch, categories, "product_id")
            )
            dated_df = join_dimension(
                sales_df,
                get_referenced_rows(batch, order_days, "order_id"),
                "order_id",
                skew_from=batch,
            )
            agg_exprs = alias_columns(
                total_items="count(*)",
                gmv=total("price"),
                total_freight=total("freight_value"),
            )
            self.sales.accumulate(dated_df.groupBy(self.sales.key).agg(*agg_exprs), tag)

        clean_items = clean_table(items, ORDER_ITEMS.name).select(
            "order_id", "product_id", "price", "freight_value"
        )
        return start(
            clean_items,
            "daily_sales",
            self.warehouse,
            with_cached_batch(write_batch),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the current sales totals by day and category."""
        return self.sales.read_or_empty(SALES_SCHEMA)


def get_referenced_rows(
    batch: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Semi-join a parent table from ``materialize_bucketed`` to a batch. Only the batch's keys are shuffled."""
    return parent_df.join(batch.select(join_key).distinct(), join_key, "left_semi")
