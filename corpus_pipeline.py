"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input data directory.
All stages except the last preserve the input columns. The first stage drops null and empty texts,
the second removes duplicate rows, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.llm.language import LanguageIdModel
from tallyhouse.llm.mixing import apply_mix, plan_mix
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_sequences
from tallyhouse.llm.pii import redact_pii
from tallyhouse.llm.queries import PACKING_VOCABULARY, SOURCE_WEIGHTS
from tallyhouse.llm.tokens import resolve_tokenizer_path
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently identified as a labelled language."""
    return LanguageIdModel.fit(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where it is not null."""
    length = when(col("n_chars").isNotNull(), F.length("text").cast("bigint"))
    return redact_pii(docs).withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their id."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, one row each, with token ids and document spans."""
    return pack_sequences(docs, resolve_tokenizer_path(PACKING_VOCABULARY))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
