"""Product co-occurrence analysis that avoids enumerating every pair in a very large basket.

A bulk order of n products generates n * n / 2 pairs. However, a pair that shares k baskets must share
one outside the k - 1 largest of either product. Each product's largest bulk baskets are therefore
excluded from candidate generation and only probed for candidates found in other baskets. This is
prefix filtering, as in set-similarity joins, and all results remain exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension, salt_count_expr, with_membership
from tallyhouse.operators.picking import top_n_rows
from tallyhouse.sources.scratch import materialize

# A basket with more products than this is a bulk basket. Prefix filtering may exclude it; if it is
# still needed for candidate generation, it is joined in blocks of about this size.
LARGE_BASKET_THRESHOLD = 32

PAIR_COLUMNS = {
    "product_a": "a.product_id",
    "product_b": "b.product_id",
    "orders_a": "a.orders",
    "orders_b": "b.orders",
}

# Lookup keys to check whether each basket excluded for one product of a pair contains the other.
PAIR_LOOKUP_KEYS_EXPR = """if(size(a.aside) = 0 OR size(b.aside) = 0, array(), concat(
    transform(a.aside, basket -> struct(basket AS basket_no, b.product_id AS product_id)),
    transform(array_except(b.aside, a.aside), basket -> struct(basket AS basket_no, a.product_id AS product_id))))"""

# Lookup key to check whether a product's largest basket already contains a neighbour.
NEIGHBOUR_LOOKUP_KEY_EXPR = (
    "struct(a.largest.basket_no AS basket_no, b.product_id AS product_id)"
)

# A 128-bit fingerprint of a product's set of bulk baskets, regardless of the set's size.
BASKET_SET_FINGERPRINT_EXPR = "struct(bit_xor(xxhash64(basket_no)) AS high, bit_xor(xxhash64(basket_no, 1)) AS low)"


class Baskets:
    """The distinct products of each order, materialized once for reuse across analyses.

    ``members`` has one row of ``basket_no``, ``size`` and ``product_id`` for each product in a basket of
    at least two products.
    """

    def __init__(
        self, items: DataFrame, bulk_size: int = LARGE_BASKET_THRESHOLD
    ) -> None:
        self._bulk_size = bulk_size
        self._contents = materialize(
            items.select("order_id", "product_id").dropna().distinct(), "baskets"
        )
        basket_sizes = self._contents.groupBy("order_id").agg(
            *alias_columns(size="count(*)")
        )
        self._baskets = materialize(
            basket_sizes.selectExpr("*", "monotonically_increasing_id() AS basket_no"),
            "baskets",
        )
        members = join_dimension(
            self._contents, self._baskets.where("size > 1"), "order_id", "inner"
        )
        self.members = materialize(members.drop("order_id"), "baskets")

    def count(self) -> int:
        """Return the number of baskets, including single-product baskets."""
        return self._baskets.count()

    def frequent_pairs(self, min_together: int) -> DataFrame:
        """Return product pairs that co-occur in at least ``min_together`` baskets, with their order counts."""
        if min_together < 1:
            raise ValueError("min_together must be at least 1")
        products = self._contents.groupBy("product_id").agg(
            *alias_columns(orders="count(*)")
        )
        members = self._members_among(
            products.where(f"orders >= {min_together}"), set_aside=min_together - 1
        )
        prefix_members = members.where("NOT is_aside")
        candidates = (
            self._partners(prefix_members, prefix_members)
            .where("a.product_id < b.product_id")
            .groupBy(*alias_columns(**PAIR_COLUMNS, questions=PAIR_LOOKUP_KEYS_EXPR))
            .agg(*alias_columns(found="count(*)"))
            .where(f"found + size(questions) >= {min_together}")
            .selectExpr(*PAIR_COLUMNS, "found", "explode_outer(questions) AS question")
        )
        return (
            self._with_answers(candidates)
            .groupBy(*PAIR_COLUMNS)
            .agg(*alias_columns(orders_together="max(found) + count_if(is_held)"))
            .where(f"orders_together >= {min_together}")
        )

    def neighbour_counts(self) -> DataFrame:
        """Count each product's distinct co-occurring products, omitting products that have none.

        Products with the same set of bulk baskets share a ``profile`` fingerprint, and the union of those
        baskets is counted once per profile. Individual products are paired only within small baskets.
        """
        product_aggs = alias_columns(
            profile=BASKET_SET_FINGERPRINT_EXPR, largest="max(struct(size, basket_no))"
        )
        products = materialize(
            self._bulk_members().groupBy("product_id").agg(*product_aggs), "baskets"
        )
        profile_aggs = alias_columns(product_id="min(product_id)", products="count(*)")
        profiles = materialize(
            products.groupBy("profile", "largest").agg(*profile_aggs), "baskets"
        )
        extra_links = self._beyond_the_largest(profiles)
        partial_counts = [
            profiles.selectExpr("profile", "largest.size - 1 AS products"),
            extra_links.select("profile", "products"),
        ]
        bulk_counts = (
            union_all(partial_counts)
            .groupBy("profile")
            .agg(*alias_columns(neighbours="sum(products)"))
        )

        small_members = materialize(
            join_dimension(
                self.members.where(f"size <= {self._bulk_size}"), products, "product_id"
            ),
            "baskets",
        )
        if_both_bulk = "CASE WHEN a.profile IS NOT NULL AND b.profile IS NOT NULL THEN {} END".format
        lookup_keys = alias_columns(
            question=if_both_bulk(NEIGHBOUR_LOOKUP_KEY_EXPR),
            link=if_both_bulk("array(a.profile, b.profile)"),
        )
        small_counts = (
            self._partners(small_members, small_members)
            .where("a.product_id <> b.product_id")
            .groupBy("a.product_id", *lookup_keys)
            .agg(*alias_columns(neighbours="count(DISTINCT b.product_id)"))
        )
        flagged_counts = with_membership(
            self._with_answers(small_counts),
            "link",
            extra_links.select("link"),
            "is_beyond",
        )
        partial_counts = [
            join_dimension(products, bulk_counts, "profile"),
            flagged_counts.where("NOT is_held AND NOT is_beyond"),
        ]
        return (
            union_all(partial_counts)
            .groupBy("product_id")
            .agg(*alias_columns(neighbour_count="sum(neighbours)"))
        )

    def _beyond_the_largest(self, profiles: DataFrame) -> DataFrame:
        """Link each profile to those it co-occurs with only outside its largest basket, with their product counts."""
        representatives = join_dimension(
            self._bulk_members(), profiles, "product_id", "inner"
        )
        profile_pairs = self._partners(
            representatives.where("basket_no <> largest.basket_no"), representatives
        ).select(
            "a.profile",
            "b.products",
            *alias_columns(
                link="array(a.profile, b.profile)", question=NEIGHBOUR_LOOKUP_KEY_EXPR
            ),
        )
        return materialize(
            self._with_answers(profile_pairs.distinct()).where("NOT is_held"), "baskets"
        )

    def _members_among(self, products: DataFrame, set_aside: int) -> DataFrame:
        """Inner join members to ``products`` and list each product's ``set_aside`` largest bulk baskets in ``aside``."""
        largest_baskets = top_n_rows(
            self._bulk_members(),
            [desc("size"), desc("basket_no")],
            set_aside,
            per=["product_id"],
        )
        excluded_baskets = largest_baskets.groupBy("product_id").agg(
            *alias_columns(largest="sort_array(collect_list(basket_no))")
        )
        extra_columns = alias_columns(
            product_no="monotonically_increasing_id()",
            aside="coalesce(largest, array())",
        )
        enriched_products = products.join(
            excluded_baskets, "product_id", "left"
        ).select(*products.columns, *extra_columns)
        members = join_dimension(
            self.members,
            materialize(enriched_products, "baskets"),
            "product_id",
            "inner",
        )
        return members.selectExpr("*", "array_contains(aside, basket_no) AS is_aside")

    def _partners(self, left_members: DataFrame, right_members: DataFrame) -> DataFrame:
        """Join left members (``a``) to right members (``b``) by basket, splitting large baskets into blocks."""
        block_count = salt_count_expr("size", self._bulk_size)
        left = left_members.selectExpr(
            "*", f"explode(sequence(0, {block_count} - 1)) AS block"
        )
        right = right_members.selectExpr(
            "*", f"pmod(hash(product_id), {block_count}) AS block"
        )
        return left.alias("a").join(right.alias("b"), ["basket_no", "block"])

    def _with_answers(self, df: DataFrame) -> DataFrame:
        """Add ``is_held``: whether the (basket, product) lookup key in ``question`` matches a bulk basket member."""
        member_keys = self._bulk_members().selectExpr("struct(basket_no, product_id)")
        return with_membership(
            materialize(df, "baskets"), "question", member_keys, "is_held"
        )

    def _bulk_members(self) -> DataFrame:
        return self.members.where(f"size > {self._bulk_size}")
