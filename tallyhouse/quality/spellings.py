"""Detect inconsistent label spellings that would split a single group in a mart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import unpivot_exprs, union_all
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize

# This collation ignores differences in case and Unicode normalization form.
NORMALIZED_LABEL_EXPR = "collate(trim(spelling), 'UNICODE_CI')"


def find_spelling_variants(
    tables: Tables, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Map each spelling variant to its canonical (most frequent) spelling, for use as a correction table.

    ``columns_by_table`` lists the label columns. Variants differ in case, leading or trailing spaces, or
    Unicode form. Each table is scanned once to count rows per spelling; only those counts are compared.
    """
    group_keys = ["table_name", "column_name"]
    unpivoted = union_all(
        unpivot_exprs(
            tables[table],
            [*group_keys, "spelling"],
            [(f"'{table}'", f"'{name}'", name) for name in columns],
        )
        for table, columns in columns_by_table.items()
    )
    per_spelling = (
        unpivoted.dropna()
        .groupBy(unpivoted.columns)
        .agg(*alias_columns(row_count="count(*)"))
    )
    counts = materialize(per_spelling, "spellings").select(
        "*", *alias_columns(label=NORMALIZED_LABEL_EXPR)
    )
    canonical_spellings = counts.groupBy(*group_keys, "label").agg(
        *alias_columns(
            usual_spelling="min_by(spelling, struct(-row_count, spelling))",
            usual_row_count="max(row_count)",
        )
    )
    return (
        counts.join(canonical_spellings, [*group_keys, "label"])
        .where("spelling <> usual_spelling")
        .drop("label")
    )
