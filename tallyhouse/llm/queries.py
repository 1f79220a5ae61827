"""Predefined reports that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.chat import ChatTemplate, format_conversations
from tallyhouse.llm.columns import sanitized_text
from tallyhouse.llm.identifiers import DETECTORS
from tallyhouse.llm.language import LanguageIdModel
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.packing import ID_BYTES, pack_sequences
from tallyhouse.llm.pii import find_pii
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.reply_trees import ReplyTrees
from tallyhouse.llm.tokens import count_tokens, resolve_tokenizer_path
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.datasets import read_table

COUNTING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
PACKING_VOCABULARY = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)

CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
DIGESTS_PER_BATCH = 4096


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    with_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_VOCABULARY),
    )
    n_bytes = octet_length(sanitized_text()).cast("bigint").alias("n_bytes")
    return with_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        *alias_columns(over_limit=f"n_tokens > {TOKEN_LIMIT}"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours among all embeddings for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's base PII spans, plus all its spans as ``kind:start:end``.

    Spans detected from context have their kind prefixed with ``likely_`` and sort after the four base kinds.
    """

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            kind = when(span["is_base"], span["kind"]).otherwise(
                concat(lit("likely_"), span["kind"])
            )
            kind_rank = array_position(lit(list(DETECTORS)), kind)
            formatted = concat_ws(":", kind, span["start"], span["end"])
            return struct(
                ~span["is_base"],
                kind_rank,
                kind,
                span["start"],
                formatted.alias("line"),
            )

        return array_join(sort_array(transform(spans, to_sortable_entry))["line"], ",")

    annotated = find_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return annotated.withColumn(
        "base", expr("filter(pii, span -> span.is_base)")
    ).select(
        "doc_id",
        *alias_columns(
            **{
                f"n_{kind}": f"bigint(size(filter(base, span -> span.kind = '{kind}')))"
                for kind in DETECTORS
            }
        ),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return build_piece_report(
        pack_sequences(
            read_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(PACKING_VOCABULARY),
        )
    )


def build_piece_report(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_sequences`` into one row per piece."""
    checksum = f"crc32(substring(input_ids, int({ID_BYTES} * offset + 1), int({ID_BYTES} * length)))"
    return sequences.select("sequence_id", "input_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        *alias_columns(ids_crc32=checksum),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = expr("crc32(CAST(string(doc_id) AS BINARY)) % 4 <=> 2")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = LanguageIdModel.fit(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix the size of the corpus."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *alias_columns(taken="size * copies"),
        "source",
        "copies",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, and whether it is kept as the cluster's representative."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id", "class_id", "class_size", *alias_columns(kept="doc_id <=> class_id")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality signals per document, marking it ``kept`` if ``quality >= 0.5`` and not too short or repetitive."""
    scored = score_quality(read_table(spark, data_dir, "documents"))
    fails_base_checks = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
    flag_cols = alias_columns(
        base_failed=fails_base_checks,
        kept=f"NOT ({fails_base_checks}) AND quality >= 0.5",
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *signal_cols, *flag_cols, "quality")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the recovered turns and the text in the loss spans."""
    prepare_workers(turns.sparkSession)
    template = ChatTemplate()
    formatted = format_conversations(ReplyTrees.chained(turns), template)
    serialized_turns = transform(
        template.read_turns(col("formatted")),
        lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
    )
    multipart = (
        formatted.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    parsed_cols = [
        "conv_id",
        serialized_turns.alias("turns"),
        template.read_learned(col("formatted"), col("loss_spans")).alias("learned"),
        length("formatted").alias("characters"),
    ]
    return union_all(
        parts.select(parsed_cols).mapInArrow(
            _compute_chat_digests, from_arrow_schema(CHAT_DIGEST_SCHEMA)
        )
        for parts in (formatted.where("parts = 1"), multipart)
    )


def _compute_chat_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally, part by part, to support conversations of any length."""

    def summarize_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update("".join(part["turns"]).encode())
            loss_hash.update(part["learned"].encode())
            n_turns += len(part["turns"])
            loss_chars += len(part["learned"])
            formatted_chars += part["characters"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(CHAT_DIGEST_SCHEMA.names, values, strict=True))

    parts = (row for batch in batches for row in batch.to_pylist())
    summaries = (
        summarize_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(summaries, DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, CHAT_DIGEST_SCHEMA)
