"""PII detection and redaction using bootstrapped context patterns.

Seeds are values of a known kind: validated email addresses, IP addresses, card and phone numbers,
values after a field name such as ``password:``, and any supplied by the caller. Patterns are induced
from the surrounding words. On the bipartite graph of patterns and the distinct values they match, each
round scores patterns by their known values, then scores unknown values by their high-confidence patterns,
as in Snowball (Agichtein and Gravano, 2000). Kinds compete with each other and with negative examples
such as dates, so a pattern that matches any number does not reach high confidence.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import slices_by_bytes
from tallyhouse.llm.columns import join_lookup, digest, sanitized_text
from tallyhouse.llm.identifiers import (
    HARMLESS,
    WORD_CHAR_PATTERN,
    Span,
    mask_spans,
    mentions,
)
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

# Pattern confidence smoothing: a pseudo-count of errors, and the error weight of each value of unknown kind.
PRIOR_ERRORS = 2
UNKNOWN_WEIGHT = 0.05

SLICE_BYTES = 1 << 20
MENTION_TYPE = pa.struct(
    {
        "value": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "label": pa.string(),
        "is_base": pa.bool_(),
        "patterns": pa.list_(pa.string()),
    }
)


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    rounds: int = 5,
) -> DataFrame:
    """Add a ``pii`` column of spans found in the full text, with ``start`` and ``end`` offsets in code points.

    Each span has a ``kind``, a ``confidence`` and an ``is_base`` flag, set if it was detected by format
    alone. Every occurrence of a discovered value is tagged, unless it overlaps a base span. ``seeds`` can
    supply additional known values as ``kind`` and ``value``. Bootstrapping stops when a round finds nothing
    new, or after ``rounds`` rounds, because each step away from the seeds is less reliable.

    Caller-supplied values can have any format and length, and are tagged unless part of a longer word.
    Other values need at least six characters. Those without a digit or ``@`` could be ordinary words, so
    they are tagged only after a field name such as ``password:``.

    Null or empty text has no spans. Ids are not used, and duplicate texts add no evidence. Ties between
    kinds are broken by name. Empty input returns no rows. An existing ``pii`` column is overwritten,
    and all other columns are preserved.
    """
    prepare_workers(docs.sparkSession)
    is_candidate = _may_contain_pii() if seeds is None else lit(True)
    candidates = docs.where(is_candidate)
    spans_by_text = _find_spans_by_text(candidates, seeds, min_confidence, rounds)
    annotated = join_lookup(candidates, digest(sanitized_text()), spans_by_text)
    all_docs = annotated.unionByName(
        docs.where(~is_candidate).withColumn("pii", lit(None))
    )
    return all_docs.withColumn("pii", coalesce("pii", array()))


def redact_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    rounds: int = 5,
) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans share one placeholder. Text without spans, including null, is left unchanged.
    """

    @arrow_udf("STRING")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def redact(text: pa.Scalar, spans: pa.Scalar) -> str | None:
            return mask_spans(
                text.as_py(),
                [
                    Span(span["kind"], span["start"], span["end"])
                    for span in spans.as_py()
                ],
            )

        return pa.array(map(redact, texts, span_lists), pa.string())

    rows = docs.select("text", struct("*").withField("text", lit("")).alias("row"))
    annotated = find_pii(rows, seeds, min_confidence, rounds)
    # Only send texts that need redaction to the Python workers.
    text = coalesce(
        redact_batch(when(size("pii") > 0, sanitized_text()), "pii"), "text"
    )
    return annotated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def expand_seeds(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, rounds: int
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for the seeds and all values bootstrapped from them.

    ``edges`` holds distinct (``pattern``, ``value``) pairs. Hot patterns and values are salted to handle skew.
    """
    kind = f"min(struct(kind = '{HARMLESS}', kind)).kind"
    known = materialize(
        seeds.dropna().groupBy("value").agg(*alias_columns(kind=kind, confidence="1D")),
        "identifiers",
    )
    for _ in range(rounds):
        graph = join_dimension(edges, known, "value")
        patterns = materialize(
            _score_patterns(graph).where(col("trust") >= min_confidence), "patterns"
        )
        unknown = graph.where("kind IS NULL").select("pattern", "value")
        # Noisy-OR: a value belongs to a kind unless every pattern predicting that kind is wrong.
        votes = join_dimension(unknown, patterns, "pattern", "inner", edges).groupBy(
            "value", "kind"
        )
        scored = votes.agg(
            *alias_columns(confidence="round(1 - exp(sum(log1p(-trust))), 9)")
        )
        best = scored.groupBy("value").agg(
            *alias_columns(best="max(struct(confidence, kind))")
        )
        new_values = materialize(best.select("value", "best.*"), "identifiers")
        if new_values.isEmpty():
            break
        known = known.unionByName(new_values)
    return known.where(col("kind") != HARMLESS)


def _score_patterns(graph: DataFrame) -> DataFrame:
    """Return each pattern's dominant ``kind`` and confidence (``trust``), excluding non-PII patterns."""
    kinds = graph.groupBy("pattern", "kind").agg(
        *alias_columns(support="round(sum(confidence), 9)", fillers="count(*)")
    )
    evidence = f"sum(support) + {UNKNOWN_WEIGHT} * (sum(fillers) - sum(support)) + {PRIOR_ERRORS}"
    scores = alias_columns(
        kind="max(struct(support, kind)).kind",
        trust=f"round(max(support) / ({evidence}), 9)",
    )
    return kinds.groupBy("pattern").agg(*scores).where(col("kind") != HARMLESS)


def _may_contain_pii() -> Column:
    """Build a prefilter so that text without a digit, ``@`` or field separator skips the UDF and the shuffle."""
    return sanitized_text().rlike("[0-9@:=]")


def _with_seed_values(texts: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Add ``sought``, the seed values whose first word occurs in the text. Uses a join to scale to large seed sets."""
    if seeds is None:
        return texts.withColumn("sought", lit(None).cast("array<string>"))
    word_regex = rf"{WORD_CHAR_PATTERN}+|\S"
    values = seeds.select(
        regexp_extract("value", word_regex, 0).alias("word"),
        col("value").cast("string"),
    ).distinct()
    words = texts.select(
        "key",
        explode(array_distinct(regexp_extract_all("text", lit(word_regex), 0))).alias(
            "word"
        ),
    )
    matches = (
        join_dimension(words, values, "word", "inner")
        .groupBy("key")
        .agg(*alias_columns(sought="collect_set(value)"))
    )
    return join_dimension(texts, materialize(matches, "seed-values"), "key")


def _find_spans_by_text(
    docs: DataFrame, seeds: DataFrame | None, min_confidence: float, rounds: int
) -> DataFrame:
    """Return the text hash (``key``) and sorted spans (``pii``) for each distinct text that contains PII."""

    @arrow_udf(from_arrow_type(pa.list_(MENTION_TYPE)))
    def extract_mentions(texts: pa.Array, seed_lists: pa.Array) -> pa.Array:
        seed_values = (seed_list.as_py() or () for seed_list in seed_lists)
        chunks = (
            map(mentions, chunk.to_pylist(), seed_values)
            for chunk in slices_by_bytes(texts, SLICE_BYTES)
        )
        return pa.concat_arrays(
            [pa.array(list(chunk), pa.list_(MENTION_TYPE)) for chunk in chunks]
        )

    texts = _with_seed_values(
        docs.select(
            digest(sanitized_text()).alias("key"), sanitized_text().alias("text")
        ),
        seeds,
    )
    scanned = texts.select("key", extract_mentions("text", "sought").alias("mentions"))
    all_mentions = materialize(
        scanned.select("key", inline("mentions")).distinct(), "mentions"
    )
    edges = materialize(
        all_mentions.select(explode("patterns").alias("pattern"), "value").distinct(),
        "pattern-graph",
    )
    labelled = all_mentions.select(col("label").alias("kind"), "value")
    all_seeds = (
        labelled if seeds is None else labelled.union(seeds.select("kind", "value"))
    )
    known = expand_seeds(edges, all_seeds, min_confidence, rounds)

    pii_mentions = join_dimension(all_mentions.drop("patterns"), known, "value").where(
        "kind IS NOT NULL"
    )
    span = "struct(start, end, if(is_base, label, kind) AS kind, confidence, is_base)"
    return materialize(
        pii_mentions.groupBy("key").agg(
            *alias_columns(pii=f"sort_array(collect_list({span}))")
        ),
        "spans",
    )
