"""Exact percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns

BUCKET_BITS = 16


def exact_percentiles(
    df: DataFrame, group: str, value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles of a non-null integer column for each non-null group.

    A coarse histogram identifies the buckets that contain the target ranks. Only those buckets are
    then counted per value, and each has at most ``2 ** BUCKET_BITS`` distinct values.
    """
    positions = {
        name: f"({quantile}D * (_group_rows - 1))"
        for name, quantile in quantiles.items()
    }
    contains_target_rank = " OR ".join(
        f"ceil({position}) >= _offset AND floor({position}) < _offset + count"
        for position in positions.values()
    )
    bucketed = df.selectExpr(
        group, value, f"shiftright({value}, {BUCKET_BITS}) AS _bucket"
    )
    target_buckets = (
        bucketed.groupBy(group, "_bucket")
        .count()
        .select(
            "*",
            *alias_columns(
                _offset=f"sum(count) OVER (PARTITION BY {group} ORDER BY _bucket) - count",
                _group_rows=f"sum(count) OVER (PARTITION BY {group})",
            ),
        )
        .where(contains_target_rank)
        .drop("count")
    )
    first_rank = f"_offset + sum(count) OVER (PARTITION BY {group}, _bucket ORDER BY {value}) - count"
    ranked = (
        bucketed.groupBy(group, "_bucket", value)
        .count()
        .join(target_buckets, [group, "_bucket"])
        .selectExpr("*", f"{first_rank} AS _first_rank")
    )

    def interpolate(position: str) -> str:
        lower = f"max(CASE WHEN _first_rank <= floor({position}) THEN {value} END)"
        upper = f"max(CASE WHEN _first_rank <= ceil({position}) THEN {value} END)"
        return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"

    return ranked.groupBy(group).agg(
        *alias_columns(
            **{name: interpolate(position) for name, position in positions.items()}
        )
    )
