"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import literal_table

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "identity",
    "size",
    "count",
    "copies",
    "node",
    "_salt",
    "_hash",
    "_0",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "word",
    " leading and trailing ",
    "two  spaces   three\n\nbreaks\r\nand\ttabs \n",
    "no-break\u00a0 wide\u3000 next\u0085 thin\u2009 \u2009spaces",
    "it's we'll 's 'll don't",
    "cafe\u0301 \u0301accent ΟΔΟΣ İstanbul 漢字 と 😀 emoji ▁ ▁low",
    "a <|endoftext|> b  <|startoftext|>c\u00a0 <|endoftext|> <s> </s> <unk>",
    "12345 3.14 1,000 \x00 nul \x1f unit",
    "x" * 3000,
]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a string of random words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` tuples with optional language and source."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return literal_table(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
