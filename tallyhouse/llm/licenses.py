"""License detection using only DataFrame functions: TF-IDF template matching, then folder inheritance.

A file's *passages* are the lines and sentences, anywhere in its text, that contain a legal keyword.
Passages and templates are represented as sparse unigram and bigram vectors, and their cosine similarity
is computed with a join on the term. Passages are deduplicated across files before scoring. A file that
declares no license inherits from the license file in its nearest enclosing folder that has one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.columns import digest, sanitized_text
from tallyhouse.llm.license_templates import FALLBACK_LICENSE, TEMPLATES
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.[0-9])?)?(\.(txt|md|rst|lesser))?$"
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|permission|redistribut|public domain"
)
# A sentence may span multiple lines. It ends at terminal punctuation or at a line without letters or digits.
SENTENCE_END_PATTERN = r"(?<=[.!?])(?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"
TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the license of each file.

    ``files`` must have ``doc_id``, ``text`` and a ``path`` with forward slashes. Returns ``doc_id``,
    ``path``, ``license``, ``similarity`` and ``stated_in`` (the path of the file that declares the
    license). The last three columns are null if no license applies.

    Each passage is matched to its most similar template, and the passage that matches the most template
    weight determines the file's license. Ties go to the license that sorts first. A license file with no
    match is labelled ``NOASSERTION``, which is inherited in place of any license from a parent folder.

    Returns one row per input row, even with duplicate or null ids and paths. A null text declares no
    license, and a null path inherits none. Other columns are ignored, and empty input gives empty output.
    Texts are searched in full, but only their passages are shuffled. A license without a template can be
    misclassified as a similar one, such as another version, so provide templates for all relevant licenses.
    """
    text = sanitized_text()
    passages = when(text.rlike(LEGAL_KEYWORD_PATTERN), _extract_legal_passages(text))
    scanned = materialize(
        files.select("doc_id", "path", passages.alias("passages")), "passages"
    )
    scanned = scanned.withColumns(
        {
            "notice": digest(to_json("passages")),
            "folder": _get_parent_folders(col("path")),
        }
    )

    matches = _match_licenses(
        scanned, _build_template_index(files.sparkSession, templates), min_similarity
    )
    unrecognised = expr(
        f"struct(2 AS tier, 0D AS weakness, '{UNRECOGNISED}' AS license, double(NULL) AS similarity)"
    )
    finding = coalesce(
        "finding", when(col("path").rlike(LICENSE_FILE_PATTERN), unrecognised)
    )
    declared = when(finding.isNotNull(), finding.withField("stated_in", col("path")))
    labelled = join_dimension(scanned.drop("passages"), matches, "notice").select(
        "doc_id", "path", "folder", declared.alias("own")
    )
    labelled = materialize(labelled, "stated-licenses")

    resolved = join_dimension(
        labelled, _resolve_inherited_licenses(labelled), "folder"
    ).withColumn("verdict", coalesce("own", "inherited"))
    return resolved.select(
        "doc_id", "path", "verdict.license", "verdict.similarity", "verdict.stated_in"
    )


def _extract_legal_passages(text: Column) -> Column:
    segments = concat(split(text, "\n"), split(text, SENTENCE_END_PATTERN))
    return array_distinct(
        F.filter(segments, lambda segment: segment.rlike(LEGAL_KEYWORD_PATTERN))
    )


def _get_parent_folders(path: Column) -> Column:
    """Return the names of a file's parent folders, outermost first."""
    parts = split(path, "/")
    return F.filter(
        F.slice(parts, 1, size(parts) - 1), lambda part: ~part.isin("", ".")
    )


def _compute_term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in ``passage``."""
    tokenized = passages.select(
        *keys, regexp_extract_all(lower("passage"), lit(TERM_PATTERN), 0).alias("words")
    )
    bigrams = "array_compact(zip_with(words, slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b)))"
    terms = tokenized.select(
        *keys, *alias_columns(term=f"explode(concat(words, {bigrams}))")
    )
    return terms.groupBy(*keys, "term").agg(*alias_columns(tf="1 + ln(count(*))"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index from each term to its ``idf`` and its L2-normalized weight in each template.

    IDF is computed over the templates only, so a file's result does not depend on the other files scanned.
    """
    template_texts = [
        (name, text)
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    template_array = array(
        *(
            struct(lit(name).alias("license"), lit(text).alias("passage"))
            for name, text in template_texts
        )
    )
    template_rows = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "wording")
    )
    terms = _compute_term_frequencies(
        template_rows.select("template", "wording.*"), "template", "license"
    )
    with_idf = terms.withColumn(
        "idf",
        expr(f"1 + ln({len(template_texts)} / count(*) OVER (PARTITION BY term))"),
    )
    with_norm = with_idf.withColumn(
        "norm", expr("sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template))")
    )
    postings = (
        "collect_list(struct(template, license, norm, tf * idf / norm AS weight))"
    )
    return materialize(
        with_norm.groupBy("term", "idf").agg(*alias_columns(postings=postings)),
        "license-templates",
    )


def _match_licenses(
    scanned: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``finding`` for each distinct set of passages. Stronger matches sort first."""
    notices = (
        scanned.where("passages IS NOT NULL")
        .select("notice", explode("passages").alias("passage"))
        .distinct()
    )
    notices = materialize(notices.withColumn("key", digest(col("passage"))), "notices")
    terms = _compute_term_frequencies(
        notices.select("key", "passage").distinct(), "key"
    )
    # Broadcast the index, as it only covers the templates. Unknown terms, such as the owner's name, get the minimum IDF.
    weighted = terms.join(broadcast(index), "term", "left").withColumn(
        "own", expr("tf * coalesce(idf, 1)")
    )
    normalized = weighted.select(
        "key",
        "postings",
        *alias_columns(own="own / sqrt(sum(own * own) OVER (PARTITION BY key))"),
    )
    pairs = normalized.select("key", "own", inline("postings")).groupBy(
        "key", "template", "license", "norm"
    )
    similarities = pairs.agg(
        *alias_columns(similarity="round(sum(own * weight), 9)")
    ).where(f"similarity >= {min_similarity}")

    tier = f"int(license = '{FALLBACK_LICENSE}')"
    negated_score = "-round(norm * similarity, 6)"
    finding = (
        f"struct({tier} AS tier, {negated_score} AS weakness, license, similarity)"
    )
    best_matches = similarities.groupBy("key").agg(
        *alias_columns(
            finding=f"min(struct(-similarity, {finding} AS finding)).finding"
        )
    )
    matched = join_dimension(
        notices.select("notice", "key"), best_matches, "key", "inner"
    )
    return materialize(
        matched.groupBy("notice").agg(*alias_columns(finding="min(finding)")),
        "findings",
    )


def _resolve_inherited_licenses(labelled: DataFrame) -> DataFrame:
    """Return, for each folder, the finding of the nearest license file in that folder or an ancestor."""
    license_files = labelled.where(col("path").rlike(LICENSE_FILE_PATTERN))
    declared = license_files.groupBy(col("folder").alias("ancestor")).agg(
        *alias_columns(declared="min(own)")
    )
    ancestors = "explode(transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth)))"
    folders = materialize(
        labelled.where("folder IS NOT NULL").select("folder").distinct(), "folders"
    )
    candidates = join_dimension(
        folders.select("folder", *alias_columns(ancestor=ancestors)),
        declared,
        "ancestor",
        "inner",
    )
    return candidates.groupBy("folder").agg(
        *alias_columns(inherited="max_by(declared, size(ancestor))")
    )
