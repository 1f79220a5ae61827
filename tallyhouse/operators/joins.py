"""Skew-aware joins.

Jobs that can pre-aggregate facts by join key do so and use a regular join.
``join_dimension`` covers the remaining cases, where every fact row needs its dimension attributes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tallyhouse.functions.expressions import quoted
from tallyhouse.operators.frames import literal_table

# A key with more rows than this is distributed across several tasks.
HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# A hot join key must also exceed this fraction of an average shuffle partition, so the threshold scales with the data.
HOT_KEY_PARTITION_FRACTION = 0.25

# Hot key detection samples just enough rows to see each hot key about this many times.
SAMPLES_PER_HOT_KEY = 20

# Maximum size of the broadcast list of hot keys. Any key beyond the limit has under 0.01% of the rows
# and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planned size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that has few rows per key, broadcasting or salting to avoid skew.

    A small dimension is broadcast. Otherwise a quick job samples the facts' join key to detect hot
    keys, and a regular join is used if there are none. Fact rows with a hot key, including null, are
    salted, and only that key's dimension rows are replicated per salt. Adaptive query execution
    cannot handle this skew because it skips joins where one side ends in an aggregation.

    ``how`` is "left" or "inner". ``skew_from`` is a DataFrame with the same hot keys as the facts that
    is cheaper to scan, usually their source table. Hot key detection affects only performance,
    never the result.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)

    # Equal keys produce the same hash only if both sides have the same type.
    ((_, key_type),) = facts.select(key).union(dimension.select(key)).dtypes
    key_hash = f"xxhash64(CAST({key} AS {key_type}))"
    keys = (facts if skew_from is None else skew_from).select(key)
    hot_keys = _find_hot_keys(keys if how == "left" else keys.dropna(), key_hash)
    if not hot_keys:
        return facts.join(dimension, key, how)

    hot_keys_df = broadcast(
        literal_table(facts.sparkSession, hot_keys, "_hash BIGINT, _salts INT")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hot_keys_df, expr(f"{key_hash} = _hash"), "left").selectExpr(
            "*", f"{salt_expr} AS _salt"
        )

    salted_facts = add_salt(
        facts, f"pmod({_salt_seed_expr(facts, key)}, coalesce(_salts, 1))"
    )
    replicated_dimension = add_salt(
        dimension, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_facts.join(replicated_dimension, [key, "_salt"], how).drop(
        "_hash", "_salts", "_salt"
    )


def with_membership(
    df: DataFrame,
    key: str,
    members: DataFrame,
    flag_column: str,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``key`` occurs in the single-column DataFrame ``members``.

    Null keys never match, and duplicate members do not duplicate rows.
    """
    member_flags = (
        members.toDF(key).distinct().selectExpr(key, f"true AS {flag_column}")
    )
    joined = join_dimension(df, member_flags, key, skew_from=skew_from)
    return joined.selectExpr(
        *map(quoted, df.columns), f"{flag_column} IS NOT NULL AS {flag_column}"
    )


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table to a batch's join keys when that makes the join cheaper.

    The keys of a small batch are broadcast for a map-side semi join, so only matching rows are
    shuffled later. For a large batch the table is returned unchanged.
    """
    batch_keys = batch.select(key)
    if fits_broadcast(table) or not fits_broadcast(batch_keys):
        return table
    return table.join(broadcast(batch_keys.distinct()), key, "left_semi")


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the configured maximum number of rows per key that a single task should process."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_count_expr(row_count: str, rows_per_salt: int) -> str:
    """Build a SQL expression for the number of salts needed by a key with ``row_count`` rows."""
    return f"CAST(least(ceil({row_count} / {rows_per_salt}), {MAX_SALTS}) AS INT)"


def _salt_seed_expr(facts: DataFrame, key: str) -> str:
    """Build a salt seed expression that varies across a key's rows but is stable across task retries.

    The partition id distributes even identical rows; another id column distributes rows within a partition.
    """
    other_ids = [
        quoted(name)
        for name, sql_type in facts.dtypes
        if name != key and sql_type in ("string", "bigint")
    ]
    return f"spark_partition_id() + bigint(hash({other_ids[0] if other_ids else key}))"


def _find_hot_keys(keys: DataFrame, key_hash: str) -> list[tuple[int, int]]:
    """Detect hot keys by sampling and return their (key hash, salt count) pairs."""
    threshold = get_hot_key_threshold(keys)
    sample_threshold = min(SAMPLES_PER_HOT_KEY, threshold)
    sampled_hashes = keys.sample(
        fraction=sample_threshold / threshold, seed=0
    ).selectExpr(f"{key_hash} AS key_hash")
    counts = (
        sampled_hashes.rollup("key_hash").count().where(f"count > {sample_threshold}")
    )
    top_counts = dict(counts.orderBy(desc("count")).take(MAX_HOT_KEYS))

    # Hashes are never null, so the null entry is the rollup's grand total.
    avg_partition_samples = top_counts.pop(None, 0) / get_shuffle_partitions(keys)
    samples_per_salt = max(
        sample_threshold, HOT_KEY_PARTITION_FRACTION * avg_partition_samples
    )
    return [
        (key, math.ceil(count / samples_per_salt))
        for key, count in top_counts.items()
        if count > samples_per_salt
    ]
