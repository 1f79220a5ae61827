"""Payment method and installment analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import mean, alias_columns, ratio, total


def summarize_installments(payments: DataFrame) -> DataFrame:
    """Aggregate payment counts and amounts by payment type and number of installments."""
    metrics = alias_columns(
        payment_count="count(*)",
        total_payment_value=total("payment_value"),
        average_payment_value=mean("payment_value"),
    )
    share = ratio(
        "payment_count", "sum(payment_count) OVER (PARTITION BY payment_type)"
    )
    return (
        payments.groupBy("payment_type", "payment_installments")
        .agg(*metrics)
        .select("*", *alias_columns(share_of_type=share))
    )
