"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The classifier is fitted on a bounded
sample: in each epoch, tasks run FTRL on separate shards and their optimizer states are averaged.
Part of the sample is held out to calibrate the predicted probabilities with temperature scaling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, when

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.columns import sanitized_text
from tallyhouse.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from tallyhouse.llm.ngrams import NUM_FEATURES, count_ngrams
from tallyhouse.llm.workers import prepare_workers, release_memory
from tallyhouse.operators.frames import literal_table
from tallyhouse.sources.scratch import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Together with NUM_FEATURES, this limits the size of the model that is collected and broadcast.
MAX_LANGUAGES = 256
TRAINING_SHARDS = 6
CALIBRATION_SHARD = TRAINING_SHARDS
# Languages with fewer documents need all of them for training, so none are held out.
MIN_DOCS_TO_CALIBRATE = 20


@dataclass(frozen=True)
class LanguageIdModel:
    """Classifier with per-language weights over hashed n-grams, an IDF vector and a calibration temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        sample_per_language: int = 2000,
        epochs: int = 3,
        optimizer: FtrlOptimizer = FtrlOptimizer(),
    ) -> LanguageIdModel:
        """Train on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

        The sample is capped at roughly ``sample_per_language`` distinct texts per language. Sampling is
        hash-based so that results are reproducible.
        """
        prepare_workers(docs_df.sparkSession)
        labelled_df = docs_df.select(sanitized_text().alias("text"), "lang").where(
            col("lang").isNotNull() & _has_letter()
        )
        doc_counts = dict(
            labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        idf = _compute_idf(labelled_df, sum(doc_counts.values()))
        state = np.zeros((2, len(doc_counts), NUM_FEATURES), np.float32)
        if not doc_counts:
            return cls([], idf, optimizer.weights(state))

        sample_df = _sample_training_texts(labelled_df, doc_counts, sample_per_language)
        for epoch in range(epochs):
            state = _train_epoch(
                sample_df.where(f"shard <> {CALIBRATION_SHARD}"),
                state,
                idf,
                optimizer,
                epoch,
            )
        return cls(list(doc_counts), idf, optimizer.weights(state))._calibrated(
            sample_df.where(f"shard = {CALIBRATION_SHARD}")
        )

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, using only each row's full text and no shuffle.

        Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first. Duplicate rows get the same result, and empty input
        produces empty output. Input columns are preserved, but ``lang_pred`` and ``score`` are overwritten.
        """
        prediction = self._verdict(docs_df)
        return docs_df.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )

    def keep_identified(self, docs_df: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, or to rows with a letter if the model has no languages."""
        return docs_df.where(
            self._verdict(docs_df)["score"] >= min_score
            if self.languages
            else _has_letter()
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return logits of shape (texts, languages), before temperature scaling."""
        return np.concatenate(
            [
                counts.tf_idf(self.idf).times(self.weights)
                for counts in count_ngrams(texts)
            ]
        )

    def _verdict(self, docs_df: DataFrame) -> Column:
        undetermined = struct(
            lit(UNDETERMINED).alias("language"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prepare_workers(docs_df.sparkSession)
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("language STRING, score DOUBLE")
        def predict_language(texts: pa.Array) -> pa.Array:
            release_memory()
            model = broadcast_model.value
            probabilities = softmax(model.logits(texts) / model.temperature)
            predicted_languages = pa.array(model.languages).take(
                probabilities.argmax(axis=1)
            )
            return pa.StructArray.from_arrays(
                [predicted_languages, probabilities.max(axis=1)], ["language", "score"]
            )

        return when(_has_letter(), predict_language(sanitized_text())).otherwise(
            undetermined
        )

    def _calibrated(self, holdout_df: DataFrame) -> LanguageIdModel:
        broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("ARRAY<DOUBLE>")
        def compute_logits(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(broadcast_model.value.logits(texts)), pa.list_(pa.float64())
            )

        scored_table = holdout_df.select(
            "label", compute_logits("text").alias("logits")
        ).toArrow()
        logits = (
            scored_table["logits"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(scored_table), len(self.languages))
        )
        return replace(
            self, temperature=fit_temperature(logits, scored_table["label"].to_numpy())
        )


def _has_letter() -> Column:
    return sanitized_text().rlike(LETTER_PATTERN)


def _compute_idf(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    """Compute the smoothed IDF of each feature, using 0 for features that occur in no document."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        totals = np.zeros(NUM_FEATURES)
        for batch in batches:
            for counts in count_ngrams(batch["text"]):
                np.add.at(totals, counts.features, 1.0)
        yield _to_sparse_batch(totals)

    doc_freqs = _sum_sparse_vectors(
        labelled_df.select("text").mapInArrow(
            count_doc_freqs, "cell BIGINT, value DOUBLE"
        ),
        NUM_FEATURES,
    )
    return np.where(
        doc_freqs > 0, 1 + np.log((1 + num_docs) / (1 + doc_freqs)), 0
    ).astype(np.float32)


def _sample_training_texts(
    labelled_df: DataFrame, doc_counts: dict[str, int], sample_per_language: int
) -> DataFrame:
    """Sample distinct texts per language and assign each a label index and a shard."""
    rows = [
        (language, label, count)
        for label, (language, count) in enumerate(doc_counts.items())
    ]
    languages_df = broadcast(
        literal_table(
            labelled_df.sparkSession, rows, "lang STRING, label INT, docs BIGINT"
        )
    )
    sample_df = labelled_df.join(languages_df, "lang").where(
        f"pmod(xxhash64(text), docs) < {sample_per_language}"
    )
    shard_expr = (
        f"pmod(hash(text), {TRAINING_SHARDS} + int(docs >= {MIN_DOCS_TO_CALIBRATE}))"
    )
    return materialize(
        sample_df.select("text", "label", *alias_columns(shard=shard_expr)).distinct(),
        "language-sample",
    )


def _train_epoch(
    sample_df: DataFrame,
    state: np.ndarray,
    idf: np.ndarray,
    optimizer: FtrlOptimizer,
    epoch: int,
) -> np.ndarray:
    """Train on each shard in pseudorandom order, starting from ``state``, and average the resulting states."""
    broadcast_params = sample_df.sparkSession.sparkContext.broadcast((state, idf))

    def train_shard(shard: pa.Table) -> pa.Table:
        initial_state, idf = broadcast_params.value
        shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
        local_state = initial_state.copy()
        labels = shard["label"].to_numpy()
        for counts in count_ngrams(shard["text"].combine_chunks()):
            optimizer.learn(local_state, counts.tf_idf(idf), labels[: counts.size])
            labels = labels[counts.size :]
        return pa.table(_to_sparse_batch((local_state - initial_state).ravel()))

    shards = sample_df.select(
        "*", *alias_columns(turn=f"xxhash64({epoch}, text)")
    ).groupBy("shard")
    total_delta = _sum_sparse_vectors(
        shards.applyInArrow(train_shard, "cell BIGINT, value DOUBLE"), state.size
    )
    broadcast_params.unpersist()
    return state + (total_delta / TRAINING_SHARDS).astype(np.float32).reshape(
        state.shape
    )


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"cell": indices, "value": vector[indices].astype(np.float64)}
    )


def _sum_sparse_vectors(vectors_df: DataFrame, length: int) -> np.ndarray:
    """Sum the tasks' sparse vectors on the executors so that only one vector is collected to the driver."""
    sums = vectors_df.groupBy("cell").agg(*alias_columns(value="sum(value)")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["value"].to_numpy(), length)
