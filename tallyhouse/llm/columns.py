"""Column expressions and a lookup join shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, md5, unhex

from tallyhouse.functions.expressions import quoted
from tallyhouse.operators.joins import join_dimension

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def digest(text: Column) -> Column:
    """Return a 16-byte hash to shuffle in place of the text. An 8-byte hash would collide across billions of texts."""
    return unhex(md5(text))


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    how: str = "left",
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup_df``, which must have one row per ``key``, onto a DataFrame with arbitrary column names.

    Hot keys are salted. See ``join_dimension`` for ``how`` and ``skew_from``.
    """
    lookup_cols = [name for name in lookup_df.columns if name != "key"]
    alias_to_name = {
        f"_{index}": name
        for index, name in enumerate(df.columns)
        if name.lower() not in lookup_cols
    }
    renamed_df = df.select(
        key.alias("key"),
        *(col(quoted(name)).alias(alias) for alias, name in alias_to_name.items()),
    )
    joined_df = join_dimension(renamed_df, lookup_df, "key", how, skew_from)
    return joined_df.select(
        *(col(alias).alias(name) for alias, name in alias_to_name.items()), *lookup_cols
    )
