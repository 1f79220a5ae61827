"""Bloom filters that isolate the few rows needing a shuffle, so that all other rows can skip it.

A filter is stored as a table of 64-bit words. It has no false negatives but may have a few false
positives. Callers apply exact logic to the matching rows, so the filter affects only shuffle volume,
never the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tallyhouse.functions.expressions import alias_columns, quoted
from tallyhouse.sources.scratch import materialize

# Caps the broadcast size. Beyond roughly ten million hashes, false positives become increasingly common.
MAX_WORDS = 1 << 20
# Offsets of six-bit fields in the hash, each of which selects one bit of its word.
HASH_BIT_OFFSETS = (32, 38, 44, 50)

MIGHT_CONTAIN_COLUMN = "_is_caught"


def hash_expr(*columns: str) -> str:
    """Build a SQL expression for a non-null 64-bit hash of the given columns."""
    return f"xxhash64({', '.join(map(quoted, columns))})"


def find_duplicate_key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``hash_expr`` value of every potentially duplicated key. Only hashes are shuffled."""
    return (
        rows.groupBy(*alias_columns(key_hash=hash_expr(*key)))
        .count()
        .where("count > 1")
        .drop("count")
    )


def build_bloom_filter(hashes: DataFrame) -> DataFrame:
    """Build and materialize a Bloom filter from a single-column DataFrame of hashes."""
    by_word = hashes.toDF("_hash").groupBy(
        *alias_columns(_word=_word_index_expr("_hash"))
    )
    return materialize(
        by_word.agg(*alias_columns(_bits=f"bit_or({_bit_mask_expr('_hash')})")), "sieve"
    )


def probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, hash_exprs: Iterable[str]
) -> DataFrame:
    """Add ``MIGHT_CONTAIN_COLUMN``: whether the filter might contain any of ``hash_exprs``. Requires no shuffle."""
    columns = list(map(quoted, rows.columns))
    flagged = rows.withColumn(MIGHT_CONTAIN_COLUMN, lit(False))
    for value in hash_exprs:
        probed = flagged.withColumn("_hash", expr(value))
        probed = probed.join(
            broadcast(bloom_filter),
            expr(f"{_word_index_expr('_hash')} = _word"),
            "left",
        )
        flagged = probed.selectExpr(
            *columns,
            f"{MIGHT_CONTAIN_COLUMN} OR ({_bit_mask_expr('_hash')} & ~_bits) <=> 0 AS {MIGHT_CONTAIN_COLUMN}",
        )
    return flagged


def _word_index_expr(value: str) -> str:
    return f"pmod({value}, {MAX_WORDS})"


def _bit_mask_expr(value: str) -> str:
    return f"({' | '.join(f'shiftleft(1L, int(shiftright({value}, {offset}) & 63))' for offset in HASH_BIT_OFFSETS)})"
