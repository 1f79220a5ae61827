"""Document quality scoring with weak supervision, using only built-in DataFrame functions.

Each labeling rule votes for a document, votes against it, or abstains; no rule is a hard filter.
Documents are counted by vote pattern, and expectation-maximisation (Dawid and Skene, 1979) uses those
counts to estimate each rule's vote distribution on good and bad documents, without ground-truth labels.
A document's score is the posterior probability that it is good.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.columns import WORD_PATTERN, sanitized_text
from tallyhouse.sources.scratch import materialize

WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
PLAIN_WORD_PATTERN = r"^\p{P}?[\p{L}\p{M}'’-]++\p{P}?[\"”)]?$"

# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was with as on be by this are from
    der die das und ist nicht ein eine zu den von mit sich auf für im
    le la les de des du et un une est que qui dans pour sur par avec au en
    el los las y una es por para con no se del
""".split()

AGAINST, ABSTAIN, FOR = VOTES = range(3)
MAX_ITERATIONS = 100
TOLERANCE = 1e-4
# Prior probabilities of (AGAINST, ABSTAIN, FOR) for good and bad documents.
PRIOR_GOOD = (0.02, 0.48, 0.50)
PRIOR_BAD = (0.45, 0.45, 0.10)
PRIOR_GOOD_SHARE = 0.8
# Prior weight per class, as a pseudo-count: this fraction of the corpus plus this many documents.
PRIOR_SHARE, PRIOR_DOCUMENTS = 0.05, 10


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates over the signals. ``against`` takes precedence, and the rule abstains if neither matches."""

    name: str
    against: str
    in_favour: str | None = None

    @property
    def vote(self) -> Column:
        return (
            when(expr(self.against), AGAINST)
            .when(expr(self.in_favour or "false"), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("length", "n_words < 10"),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words"),
    LabelingRule(
        "letters", "n_letters <= 0.75 * word_chars", "n_letters > 0.92 * word_chars"
    ),
    LabelingRule(
        "plain_words", "n_odd_words >= 0.3 * n_words", "n_odd_words < 0.1 * n_words"
    ),
    LabelingRule(
        "function_words",
        "n_words >= 20 AND n_function_words < 0.06 * n_words",
        "n_function_words > 0.15 * n_words",
    ),
    LabelingRule("capitals", "n_capitals > 0.5 * n_letters"),
    LabelingRule("exclamations", "n_exclamations > 0.25 * n_words"),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_phrases", "n_repeat_words > 0.2 * n_words"),
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the quality signals used by the rules, computed over the full text without a shuffle.

    All signals are 0 for null or empty text. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by any 5-gram that occurs more than once.
    """
    text = sanitized_text()
    parsed = docs.select(
        struct("*").alias("row"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # The generator acts as an optimizer barrier, so these are not recomputed for every signal that uses them.
    parsed = parsed.select(
        "row", "lines", "words", inline(array(_build_words_and_windows(col("words"))))
    )

    def count_chars(pattern: str) -> Column:
        return length("joined") - length(regexp_replace("joined", f"{pattern}+", ""))

    signals = {
        "n_words": size("words"),
        "word_chars": length("joined"),
        "n_symbols": count_chars(SYMBOL_PATTERN),
        "n_letters": length("joined") - count_chars(r"[^\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": count_chars("!"),
        "n_odd_words": size(
            F.filter("words", lambda word: ~word.rlike(PLAIN_WORD_PATTERN))
        ),
        "n_function_words": size(
            F.filter("words", lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in signals
    ]
    return parsed.select(
        *passthrough_cols,
        *(count.cast("bigint").alias(name) for name, count in signals.items()),
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the fraction of good documents, and each rule's vote probabilities per class."""

    rules: Sequence[LabelingRule]
    good_share: float
    on_good: Sequence[Sequence[float]]
    on_bad: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, signals: DataFrame, rules: Sequence[LabelingRule] = RULES
    ) -> LabelModel:
        """Fit the model with EM on all rows returned by ``with_signals``. Empty input leaves the priors unchanged."""
        votes = array(*(rule.vote for rule in rules)).alias("votes")
        patterns = materialize(signals.groupBy(votes).count(), "vote-patterns")
        model = cls(
            rules, PRIOR_GOOD_SHARE, [PRIOR_GOOD] * len(rules), [PRIOR_BAD] * len(rules)
        )
        for _ in range(MAX_ITERATIONS):
            previous_model = model
            model = model._improved(patterns)
            if math.dist(previous_model._parameters(), model._parameters()) < TOLERANCE:
                break
        return model

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        accuracy_by_rule = {}
        for rule, p_good, p_bad in zip(
            self.rules, self.on_good, self.on_bad, strict=True
        ):
            correct = (1 - self.good_share) * p_bad[AGAINST]
            incorrect = self.good_share * p_good[AGAINST]
            if rule.in_favour:
                correct = correct + self.good_share * p_good[FOR]
                incorrect = incorrect + (1 - self.good_share) * p_bad[FOR]
            accuracy_by_rule[rule.name] = correct / (correct + incorrect)
        return accuracy_by_rule

    def score(self, signals: DataFrame) -> DataFrame:
        """Add ``quality``, the probability that the document is good. Identical texts get the same score."""
        return signals.withColumn(
            "quality", self._posterior([rule.vote for rule in self.rules])
        )

    def _posterior(self, votes: Sequence[Column]) -> Column:
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for vote, p_good, p_bad in zip(votes, self.on_good, self.on_bad, strict=True):
            log_odds += lit(
                [math.log(p_good[outcome] / p_bad[outcome]) for outcome in VOTES]
            )[vote]
        return 1 / (1 + exp(-log_odds))

    def _improved(self, patterns: DataFrame) -> LabelModel:
        """Run one EM iteration: weight each vote pattern by its posterior, then re-estimate the parameters."""
        rule_indices = range(len(self.rules))
        expected_good = col("count") * self._posterior(
            [col("votes")[i] for i in rule_indices]
        )
        rule_votes = patterns.select(
            "count",
            expected_good.alias("good"),
            posexplode("votes").alias("rule", "vote"),
        )
        vote_counts = rule_votes.groupBy("rule", "vote").agg(
            F.sum("good"), expr("sum(count - good)")
        )
        good_counts, bad_counts = (
            [[0.0] * len(VOTES) for _ in rule_indices] for _ in range(2)
        )
        for rule, vote, n_good, n_bad in vote_counts.collect():
            good_counts[rule][vote], bad_counts[rule][vote] = n_good, n_bad

        n_good = sum(good_counts[0])
        n_docs = sum(good_counts[0] + bad_counts[0])
        prior_weight = PRIOR_DOCUMENTS + PRIOR_SHARE * n_docs
        return LabelModel(
            self.rules,
            (n_good + prior_weight * PRIOR_GOOD_SHARE) / (n_docs + prior_weight),
            [
                _smooth_vote_probabilities(counts, PRIOR_GOOD, prior_weight)
                for counts in good_counts
            ],
            [
                _smooth_vote_probabilities(counts, PRIOR_BAD, prior_weight)
                for counts in bad_counts
            ],
        )

    def _parameters(self) -> list[float]:
        return [
            self.good_share,
            *(
                prob
                for vote_probs in (*self.on_good, *self.on_bad)
                for prob in vote_probs
            ),
        ]


def score_quality(docs: DataFrame, rules: Sequence[LabelingRule] = RULES) -> DataFrame:
    """Return ``doc_id``, the signals and ``quality`` for every input row, including duplicates and null ids.

    Null or empty text receives only negative votes, other columns are ignored, and empty input returns no
    rows. The full text is scanned once and never shuffled. To filter complete rows without a join, apply
    ``LabelModel.score`` to ``with_signals(docs)``.
    """
    signals = materialize(
        with_signals(docs.select("doc_id", "text")).drop("text"), "signals"
    )
    return LabelModel.fit(signals, rules).score(signals)


def _smooth_vote_probabilities(
    counts: Sequence[float], prior: Sequence[float], prior_weight: float
) -> list[float]:
    return [
        (counts[vote] + prior_weight * prior[vote]) / (sum(counts) + prior_weight)
        for vote in VOTES
    ]


def _build_words_and_windows(words: Column) -> Column:
    """Build a struct of the words concatenated without whitespace (``joined``) and their 5-grams (``windows``)."""
    ngram_count = greatest(size(words) - WINDOW_WORDS + 1, lit(0))
    shifted = [
        F.slice(words, shift + 1, ngram_count).alias(f"w{shift}")
        for shift in range(WINDOW_WORDS)
    ]
    ngrams = transform(
        arrays_zip(*shifted),
        lambda ngram: concat_ws(
            " ", *(ngram[f"w{shift}"] for shift in range(WINDOW_WORDS))
        ),
    )
    return struct(array_join(words, "").alias("joined"), ngrams.alias("windows"))


def _count_words_in_repeats(ngrams: Column) -> Column:
    """Count words in duplicate n-grams by sorting to find adjacent duplicates and taking the union of their ranges."""

    def zip_with_next(
        values: Column, combine: Callable[[Column, Column], Column]
    ) -> Column:
        n_pairs = size(values) - 1
        return zip_with(
            F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        pairs = zip_with_next(
            sorted_ngrams,
            lambda a, b: when(a["run"] == b["run"], array(a["start"], b["start"])),
        )
        return sort_array(flatten(array_compact(pairs)))

    def count_covered_words(starts: Column) -> Column:
        increments = zip_with_next(starts, lambda a, b: least(b - a, lit(WINDOW_WORDS)))
        return aggregate(increments, lit(WINDOW_WORDS), lambda acc, x: acc + x)

    # Transforming a single-element array binds an expensive expression to a variable, so it is evaluated once.
    sorted_ngrams = sort_array(
        transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("run"), start.alias("start")),
        )
    )
    n_covered = transform(
        transform(array(sorted_ngrams), find_duplicate_starts), count_covered_words
    )[0]
    return when(size(array_distinct(ngrams)) < size(ngrams), n_covered).otherwise(0)
