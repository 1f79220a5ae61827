"""Infer candidate data quality rules from the data alone, for manual review.

This module is independent of the marketplace data model. Sketch-based profiling generates candidates,
the rule engine counts their failures exactly, and rules that nearly all rows pass are proposed in the
rule catalogue schema. Only per-column and per-rule statistics are collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import combinations, permutations

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.parsing import matches_format, parse_value
from tallyhouse.functions.sketches import (
    SHARD_EXPR,
    hll_sketch,
    union_theta_sketches,
    theta_sketch,
)
from tallyhouse.model import ColumnKind
from tallyhouse.operators.frames import literal_table, unpivot_exprs, union_all
from tallyhouse.quality.catalog import CATALOG_SCHEMA, evaluate_catalog
from tallyhouse.quality.rules import QualityDimension, Severity
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize

PROPOSAL_SCHEMA = (
    f"{CATALOG_SCHEMA}, total_records BIGINT, failed_records BIGINT, confidence DOUBLE"
)

# Minimum profiled ratio for a candidate to be evaluated exactly.
CANDIDATE_THRESHOLD = 0.9

# Unique and foreign keys use a lower confidence threshold because dirty data violates them most often.
STRUCTURE_CONFIDENCE = 0.8

# Minimum difference in distinct ratio for one candidate key to count as better than another.
MIN_UNIQUENESS_GAIN = 0.05

# Fraction of a column's values that a proposed range may exclude in each tail.
RANGE_TAIL_FRACTION = 0.005

# Rules with at least this confidence are proposed with high severity.
HIGH_CONFIDENCE = 0.99


@dataclass(frozen=True)
class CandidateRule:
    """A rule suggested by profiling that has not been evaluated yet."""

    quality_dimension: str
    table_name: str
    column_names: tuple[str, ...]
    parent_table: str | None = None
    parent_column: str | None = None
    min_value: float | None = None
    max_value: float | None = None

    @property
    def rule_id(self) -> str:
        parts = (
            self.quality_dimension,
            self.table_name,
            *self.column_names,
            self.parent_table,
            self.parent_column,
        )
        return "-".join(filter(None, parts))

    def entry(self, severity: Severity) -> tuple:
        """Return the candidate as a rule catalogue row."""
        dimension, table, columns, *rule_params = astuple(self)
        return (
            self.rule_id,
            str(dimension),
            table,
            list(columns),
            severity.value,
            *rule_params,
        )


def propose_rules(
    spark: SparkSession, tables: Tables, min_confidence: float = 0.95
) -> DataFrame:
    """Infer rule catalogue entries from all-string tables, with record counts and a confidence for each."""
    profile = materialize(
        union_all(_profile_columns(name, df) for name, df in tables.items()), "rules"
    )
    column_stats = profile.where("filled > 0").drop("sketch").collect()
    required_columns = [
        stats
        for stats in column_stats
        if stats.filled >= min_confidence * stats.row_count
    ]
    key_candidates = [stats for stats in column_stats if _is_key_eligible(stats)]
    parent_keys = [
        stats
        for stats in key_candidates
        if _distinct_ratio(stats)
        > _max_distinct_ratio(stats, key_candidates) - MIN_UNIQUENESS_GAIN
    ]
    composite_key_columns = [
        stats
        for stats in key_candidates
        if _max_distinct_ratio(stats, key_candidates) <= 1 - MIN_UNIQUENESS_GAIN
    ]
    composite_keys = {
        rule.table_name: rule
        for rule in _propose_composite_keys(tables, composite_key_columns)
    }
    single_column_keys = [
        stats
        for stats in parent_keys
        if stats.table_name not in composite_keys
        and _distinct_ratio(stats) >= STRUCTURE_CONFIDENCE
    ]

    candidates = [
        *(
            _make_column_candidate(stats, QualityDimension.COMPLETENESS)
            for stats in required_columns
        ),
        *(
            _make_column_candidate(stats, QualityDimension.UNIQUENESS)
            for stats in single_column_keys
        ),
        *composite_keys.values(),
        *_propose_foreign_keys(
            profile,
            key_candidates,
            [stats for stats in parent_keys if stats.table_name not in composite_keys],
        ),
        *_propose_range_rules(
            tables, [stats for stats in column_stats if _is_quantity(stats)]
        ),
        *_propose_time_order_rules(
            [
                stats
                for stats in column_stats
                if stats.times >= CANDIDATE_THRESHOLD * stats.filled
            ]
        ),
    ]
    catalog = literal_table(
        spark,
        [candidate.entry(Severity.LOW) for candidate in candidates],
        CATALOG_SCHEMA,
    )
    results = {
        result.rule_id: result
        for result in evaluate_catalog(catalog, tables).take(len(candidates))
    }
    confidences = {
        candidate: _compute_confidence(candidate, results) for candidate in candidates
    }
    thresholds = dict.fromkeys(
        (QualityDimension.UNIQUENESS, QualityDimension.REFERENTIAL),
        min(STRUCTURE_CONFIDENCE, min_confidence),
    )
    accepted_rules = [
        rule
        for rule in candidates
        if confidences[rule] >= thresholds.get(rule.quality_dimension, min_confidence)
    ]

    proposals = []
    for candidate in accepted_rules:
        if not _is_implied(candidate, accepted_rules):
            result, confidence = results[candidate.rule_id], confidences[candidate]
            severity = Severity.HIGH if confidence >= HIGH_CONFIDENCE else Severity.LOW
            proposals.append(
                (
                    *candidate.entry(severity),
                    result.total_records,
                    result.failed_records,
                    confidence,
                )
            )
    return literal_table(spark, proposals, PROPOSAL_SCHEMA)


def _profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Count numeric, zero-padded and timestamp values per column, and build a theta sketch of all its values."""
    unpivoted = unpivot_exprs(
        df, ["column_name", "value"], [(f"'{column}'", column) for column in df.columns]
    )
    count_exprs = {
        "row_count": "count(*)",
        "filled": "count(value)",
        "numbers": "count_if(is_number)",
        "fractions": "count_if(is_number AND contains(value, '.'))",
        "zero_padded": "count_if(is_number AND value >= '00' AND value < '1')",
        "times": f"count_if(contains(value, '-') AND {matches_format('value', ColumnKind.TIME)})",
    }
    return (
        unpivoted.select(
            "*", *alias_columns(is_number=matches_format("value", ColumnKind.NUMBER))
        )
        .groupBy("column_name", *alias_columns(shard=SHARD_EXPR))
        .agg(*alias_columns(**count_exprs, sketch=theta_sketch("value")))
        .groupBy(*alias_columns(table_name=f"'{table}'"), "column_name")
        .agg(
            *alias_columns(
                **{name: f"sum({name})" for name in count_exprs},
                sketch=union_theta_sketches("sketch"),
            )
        )
        .select("*", *alias_columns(distinct_values="theta_sketch_estimate(sketch)"))
    )


def _make_column_candidate(
    stats: Row, dimension: QualityDimension, **rule_params: object
) -> CandidateRule:
    return CandidateRule(
        dimension, stats.table_name, (stats.column_name,), **rule_params
    )


def _is_key_eligible(stats: Row) -> bool:
    """Check that a column is mostly non-null and not a timestamp or decimal, which can be unique by chance."""
    return (
        stats.filled >= CANDIDATE_THRESHOLD * stats.row_count
        and stats.times + stats.fractions < stats.filled / 2
    )


def _distinct_ratio(stats: Row) -> float:
    """Return the ratio of distinct to non-null values. Nulls are covered by completeness rules."""
    return stats.distinct_values / stats.filled


def _max_distinct_ratio(stats: Row, column_stats: Sequence[Row]) -> float:
    """Return the highest distinct ratio among the given columns of the same table."""
    return max(
        _distinct_ratio(other)
        for other in column_stats
        if other.table_name == stats.table_name
    )


def _is_quantity(stats: Row) -> bool:
    """Check that a column is numeric and not a zero-padded code, for which a range is meaningless."""
    return (
        stats.numbers >= CANDIDATE_THRESHOLD * stats.filled
        and stats.zero_padded < 0.01 * stats.filled
    )


def _group_columns_by_table(column_stats: Iterable[Row]) -> dict[str, list[str]]:
    columns_by_table = defaultdict(list)
    for stats in column_stats:
        columns_by_table[stats.table_name].append(stats.column_name)
    return columns_by_table


def _propose_composite_keys(
    tables: Tables, column_stats: Sequence[Row]
) -> Iterator[CandidateRule]:
    """Propose each table's most distinct column pair as a key if it clearly improves on every single column."""
    for table, names in _group_columns_by_table(column_stats).items():
        pairs = list(
            combinations([name for name in tables[table].columns if name in names], 2)
        )
        if not pairs:
            continue
        hash_exprs = [
            (str(pair_index), f"nvl2({a} || {b}, xxhash64({a}, {b}), NULL)")
            for pair_index, (a, b) in enumerate(pairs)
        ]
        best_pair_ratio, best_pair_index = (
            unpivot_exprs(tables[table], ["pair_no", "value"], hash_exprs)
            .groupBy("pair_no", *alias_columns(shard=SHARD_EXPR))
            .agg(*alias_columns(rows="count(value)", sketch=hll_sketch("value")))
            .groupBy("pair_no")
            .agg(
                *alias_columns(
                    share="hll_sketch_estimate(hll_union_agg(sketch)) / sum(rows)"
                )
            )
            .selectExpr("max(struct(share, pair_no))")
            .first()[0]
        )
        best_single_ratio = max(
            _distinct_ratio(stats)
            for stats in column_stats
            if stats.table_name == table
        )
        if (
            best_pair_ratio >= STRUCTURE_CONFIDENCE
            and best_pair_ratio - best_single_ratio
            >= max(MIN_UNIQUENESS_GAIN, (1 - best_single_ratio) / 2)
        ):
            yield CandidateRule(
                QualityDimension.UNIQUENESS, table, pairs[best_pair_index]
            )


def _propose_foreign_keys(
    profile: DataFrame, column_stats: Sequence[Row], parent_keys: Sequence[Row]
) -> list[CandidateRule]:
    """Propose foreign keys where sketches show that a column's values mostly occur in another table's key."""
    pairs = [
        (child.table_name, child.column_name, parent.table_name, parent.column_name)
        for child in column_stats
        for parent in parent_keys
        if child.table_name != parent.table_name
    ]
    schema = "table_name STRING, column_name STRING, parent_table STRING, parent_column STRING"
    parent_sketches = profile.select(
        *alias_columns(
            parent_table="table_name",
            parent_column="column_name",
            parent_sketch="sketch",
        )
    )
    # Use a lower threshold because orphans make up a larger fraction of distinct values than of rows.
    matching_pairs = (
        literal_table(profile.sparkSession, pairs, schema)
        .join(profile, ["table_name", "column_name"])
        .join(parent_sketches, ["parent_table", "parent_column"])
        .where(
            "theta_sketch_estimate(theta_intersection(sketch, parent_sketch)) >= distinct_values / 2"
        )
        .select("table_name", "column_name", "parent_table", "parent_column")
    )
    return [
        _make_column_candidate(
            pair,
            QualityDimension.REFERENTIAL,
            parent_table=pair.parent_table,
            parent_column=pair.parent_column,
        )
        for pair in matching_pairs.take(len(pairs))
    ]


def _propose_range_rules(
    tables: Tables, column_stats: Sequence[Row]
) -> list[CandidateRule]:
    """Propose range rules from a histogram whose bin edges have one significant digit, such as 5 or 3000."""
    if not column_stats:
        return []
    unpivoted = union_all(
        unpivot_exprs(
            tables[table],
            ["table_name", "column_name", "cents"],
            [
                (
                    f"'{table}'",
                    f"'{name}'",
                    f"bigint(100 * {parse_value(name, ColumnKind.NUMBER)})",
                )
                for name in names
            ],
        )
        for table, names in _group_columns_by_table(column_stats).items()
    )
    bin_width_expr = "bigint(pow(10, floor(log10(greatest(abs(cents), 1)))))"
    bin_edges = alias_columns(
        low="cents - pmod(cents, step)", high="cents + pmod(-cents, step)"
    )
    partition_clause = "PARTITION BY table_name, column_name"
    window_counts = alias_columns(
        up_to=f"sum(count) OVER ({partition_clause} ORDER BY low, high)",
        filled=f"sum(count) OVER ({partition_clause})",
    )
    bounds = (
        unpivoted.where("cents IS NOT NULL")
        .select("*", *alias_columns(step=bin_width_expr))
        .groupBy("table_name", "column_name", *bin_edges)
        .count()
        .select("*", *window_counts)
        .where(
            f"up_to > {RANGE_TAIL_FRACTION} * filled AND up_to - count < {1 - RANGE_TAIL_FRACTION} * filled"
        )
        .groupBy("table_name", "column_name")
        .agg(*alias_columns(low="min(low) / 100", high="max(high) / 100"))
        .take(len(column_stats))
    )
    return [
        _make_column_candidate(
            row, QualityDimension.VALIDITY, min_value=row.low, max_value=row.high
        )
        for row in bounds
    ]


def _propose_time_order_rules(column_stats: Sequence[Row]) -> list[CandidateRule]:
    return [
        CandidateRule(QualityDimension.CONSISTENCY, table, pair)
        for table, names in _group_columns_by_table(column_stats).items()
        for pair in permutations(names, 2)
    ]


def _compute_confidence(candidate: CandidateRule, results: dict[str, Row]) -> float:
    """Return the rule's pass rate. Time order rules only count rows that fail either the rule or its reverse."""
    failed_count = results[candidate.rule_id].failed_records
    evaluated_count = results[candidate.rule_id].total_records
    if candidate.quality_dimension == QualityDimension.CONSISTENCY:
        reverse_rule = CandidateRule(
            QualityDimension.CONSISTENCY,
            candidate.table_name,
            candidate.column_names[::-1],
        )
        evaluated_count = failed_count + results[reverse_rule.rule_id].failed_records
    return 1 - failed_count / evaluated_count if evaluated_count else 0.0


def _is_implied(
    candidate: CandidateRule, accepted_rules: Sequence[CandidateRule]
) -> bool:
    """Check whether a time order rule follows transitively from two accepted rules."""
    if candidate.quality_dimension != QualityDimension.CONSISTENCY:
        return False
    scope = (candidate.quality_dimension, candidate.table_name)
    ordered_pairs = {
        rule.column_names
        for rule in accepted_rules
        if (rule.quality_dimension, rule.table_name) == scope
    }
    earlier, later = candidate.column_names
    return any(
        start == earlier and (intermediate, later) in ordered_pairs
        for start, intermediate in ordered_pairs
    )
