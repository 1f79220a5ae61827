"""SQL expression helpers for defining measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "DECIMAL(38, 2)"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{column.replace('`', '``')}`"


def alias_exprs(**expressions: str) -> list[str]:
    """Build ``selectExpr`` arguments from SQL expressions keyed by output column name."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def alias_columns(**expressions: str) -> list[Column]:
    """Build aliased ``Column`` objects from SQL expressions, for ``select``, ``groupBy`` or ``agg``."""
    return [expr(expression) for expression in alias_exprs(**expressions)]


def cast_money(amount: str) -> str:
    """Return SQL that casts an amount to the decimal type of all published totals, exact to the cent."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def total(amount: str) -> str:
    """Return SQL for the sum of a monetary amount, or null if there are no non-null values."""
    return cast_money(f"sum({amount})")


def sum_or_zero(amount: str) -> str:
    """Return SQL for the sum of a monetary amount, or 0 if there are no non-null values."""
    return cast_money(f"coalesce(sum({amount}), 0)")


def sum_counts(count: str) -> str:
    """Return SQL for the sum of partial counts, or 0 if there are no non-null values."""
    return f"coalesce(sum({count}), 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded ratio, or null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def percentage(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded percentage, or null if the denominator is 0."""
    return ratio(f"100 * ({numerator})", denominator)


def mean(amount: str) -> str:
    """Return SQL for the mean of a decimal amount. Spark's ``avg`` would limit it to six decimal places."""
    return ratio(f"sum({amount})", f"count({amount})")
