"""Weighted PageRank of products, where an edge's weight is the number of baskets containing both products.

Product-to-product edges are never enumerated. A sum over a product's neighbours equals the sum of its
baskets' totals minus its own contribution. Scores therefore propagate from products to baskets and
back, and each iteration is linear in the number of item rows regardless of basket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.joins import (
    get_hot_key_threshold,
    join_dimension,
    salt_count_expr,
)
from tallyhouse.sources.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 5

# Columns that are constant across iterations. product_salts is the number of tasks a product's edges are spread over.
PRODUCT_COLUMNS = ("product_no", "product_salts", "total_weight")


def page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return ``product_id``, ``total_weight`` and ``score`` for each product that shares a basket. Scores sum to 1."""
    product_totals = baskets.members.groupBy("product_id").agg(
        *alias_columns(orders="count(*)", total_weight="sum(size - 1)")
    )
    salt_count = salt_count_expr("orders", get_hot_key_threshold(product_totals))
    indexed_products = product_totals.select(
        "*",
        *alias_columns(
            product_no="monotonically_increasing_id()", product_salts=salt_count
        ),
    )
    products = materialize(indexed_products, "ranks")
    edges = _build_salted_edges(baskets.members, products)
    out_edges = edges.select("product_no", "product_salt", "basket_no", "basket_salts")
    in_edges = edges.select("basket_no", "basket_salt", "factor", *PRODUCT_COLUMNS)

    initial_score = 1 / max(products.count(), 1)
    scores = products.selectExpr(*PRODUCT_COLUMNS, f"{initial_score!r}D AS score")
    for iteration in range(1, iterations + 1):
        scores = (
            scores.selectExpr(
                "product_no",
                _explode_salts_expr("product"),
                "score / total_weight AS share",
            )
            .join(out_edges, ["product_no", "product_salt"])
            .groupBy("basket_no", "basket_salts")
            .agg(*alias_columns(pooled="sum(share)"))
            .selectExpr("basket_no", _explode_salts_expr("basket"), "pooled")
            .join(in_edges, ["basket_no", "basket_salt"])
            .groupBy(*PRODUCT_COLUMNS)
            .agg(
                *alias_columns(
                    score=f"{(1 - damping) * initial_score!r}D + {damping!r}D * sum(factor * pooled)"
                )
            )
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "ranks")
    return (
        products.select("product_no", "product_id")
        .join(scores, "product_no")
        .drop("product_no", "product_salts")
    )


def _build_salted_edges(members: DataFrame, products: DataFrame) -> DataFrame:
    """Build product-basket edges with precomputed salts for both endpoints.

    A product receives its own contribution back from each of its baskets. A synthetic per-product basket
    with a negative factor cancels this, so each iteration reads the scores only once.
    """
    basket_salts = salt_count_expr("size", get_hot_key_threshold(products))
    basket_edges = join_dimension(members, products, "product_id", "inner").select(
        *PRODUCT_COLUMNS,
        *alias_columns(basket_no="basket_no", basket_salts=basket_salts, factor="1L"),
    )
    correction_edges = products.select(
        *PRODUCT_COLUMNS,
        *alias_columns(basket_no="-1 - product_no", basket_salts="1", factor="-orders"),
    )
    salt_columns = alias_columns(
        product_salt="pmod(hash(basket_no), product_salts)",
        basket_salt="pmod(hash(product_no), basket_salts)",
    )
    return materialize(
        basket_edges.unionByName(correction_edges).select("*", *salt_columns), "ranks"
    )


def _explode_salts_expr(prefix: str) -> str:
    return f"explode(sequence(0, {prefix}_salts - 1)) AS {prefix}_salt"
