"""Distinct counts across a many-to-many relationship without join fan-out.

Facts have a key and a value, and a bridge table maps each key to one or more groups: an order's
customer id maps to unique customers, and an item's product id maps to categories. If a key has many
facts *and* many groups, the join is quadratic. Instead, the facts are pre-aggregated per key, and
``distinct_overcounts`` corrects for values that a group then counts through more than one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.joins import join_dimension, with_membership
from tallyhouse.sources.scratch import materialize

# Joining facts to the bridge table stays linear as long as no key has more bridge rows than this.
MAX_LISTINGS_PER_KEY = 16

VALUES_PER_BLOCK = 64


def has_high_fanout_key(bridge: DataFrame, key: str) -> bool:
    """Check whether any key has enough bridge rows to cause excessive join fan-out.

    Only hashes are shuffled. At worst, a collision selects the high fan-out strategy unnecessarily.
    """
    key_counts = (
        bridge.where(f"{key} IS NOT NULL")
        .groupBy(*alias_columns(key_hash=f"xxhash64({key})"))
        .count()
    )
    return not key_counts.where(f"count > {MAX_LISTINGS_PER_KEY}").isEmpty()


def distinct_overcounts(
    bridge: DataFrame, facts: DataFrame, key: str, group: str, value: str
) -> DataFrame:
    """Return ``group`` and ``overcount`` rows to subtract from each group's sum of per-key distinct counts.

    ``bridge`` must be unique on key and group. Only values shared by several keys can be overcounted.
    A group's anchor is its key with the most shared values. The anchor's values are never expanded
    per group; they are only probed for the values of the group's other keys.
    """
    key_values = facts.select(key, value).dropna()
    value_flags = key_values.groupBy(value).agg(
        *alias_columns(is_shared=f"min({key}) <> max({key})")
    )
    shared_values = join_dimension(
        key_values, value_flags.where("is_shared").select(value), value, "inner"
    )
    shared_values = materialize(shared_values.distinct(), "fanout")
    shared_counts = materialize(
        shared_values.groupBy(key).agg(*alias_columns(_shared="count(*)")), "fanout"
    )

    # Wrap the group in a struct to make the join null-safe.
    candidate_keys = join_dimension(bridge, shared_counts, key, "inner")
    candidate_keys = materialize(
        candidate_keys.selectExpr(f"struct({group}) AS _group", key, "_shared"),
        "fanout",
    )
    anchors = candidate_keys.groupBy("_group").agg(
        *alias_columns(_anchor=f"max(struct(_shared, {key})).{key}")
    )
    non_anchor_keys = join_dimension(candidate_keys, anchors, "_group", "inner").where(
        f"{key} <> _anchor"
    )
    lookup_keys = alias_columns(_question=f"array(_anchor, {value})")
    non_anchor_counts = (
        _salted_block_join(
            non_anchor_keys, join_dimension(shared_values, shared_counts, key), key
        )
        .groupBy("_group", *lookup_keys)
        .count()
    )
    shared_pairs = shared_values.selectExpr(f"array({key}, {value})")
    probed = with_membership(
        materialize(non_anchor_counts, "fanout"),
        "_question",
        shared_pairs,
        "_is_under_anchor",
    )
    return probed.selectExpr(
        f"_group.{group}", "count - if(_is_under_anchor, 0, 1) AS overcount"
    )


def _salted_block_join(groups: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Join on a key that may be skewed on both sides, hashing values into blocks and replicating groups per block."""
    block_count = f"ceil(_shared / {VALUES_PER_BLOCK})"
    replicated_groups = groups.selectExpr(
        "*", f"explode(sequence(0, {block_count} - 1)) AS _block"
    )
    salted_values = values.selectExpr(
        "*", f"pmod(xxhash64(*), {block_count}) AS _block"
    )
    left, right = (
        side.select("*", *alias_columns(_tile=f"struct({key}, _block)"))
        for side in (replicated_groups, salted_values)
    )
    return join_dimension(
        materialize(left, "fanout"),
        right.drop(key, "_shared", "_block"),
        "_tile",
        "inner",
    )
