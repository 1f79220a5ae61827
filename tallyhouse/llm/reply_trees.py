"""Select the top-ranked root-to-leaf paths in reply trees using pointer doubling.

Each round uses a self-join to double the distance of every message's ancestor pointer, so a path of n
messages takes log n rounds. This yields the path length and score for each leaf. The leaves are ranked,
and the pointers from each round are used to reconstruct only the selected paths. A tree is never
collected into a single task, and message text is excluded from these joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nanvl, struct

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.columns import sanitized_text
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.windows import SortedGroups, previous, sum_before
from tallyhouse.sources.scratch import materialize

# Wrapping the id in a struct makes the join key null-safe.
TREE_KEY = "struct(conv_id)"


@dataclass(frozen=True)
class ReplyTrees:
    """Reply trees with structure and text stored separately. Both DataFrames have ``conv_id`` and ``message_id``.

    ``links`` adds ``parent_id`` and ``score``. ``texts`` adds ``content``, a struct with ``role`` and
    ``text``. If a message has multiple rows, the maximum ``content`` is used.
    """

    links: DataFrame
    texts: DataFrame

    @classmethod
    def of(cls, messages: DataFrame) -> ReplyTrees:
        """Build trees from ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

        A null role or text defaults to an empty string, and a null score to 0. Rows with the same ids are
        deduplicated by highest score. Null ids are valid, but a null ``message_id`` cannot be a parent.
        """
        score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
            "score"
        )
        parent_id = (
            col("parent_id")
            .cast(messages.schema["message_id"].dataType)
            .alias("parent_id")
        )
        return cls(
            messages.select("conv_id", "message_id", parent_id, score),
            _message_contents(messages, score, parent_id),
        )

    @classmethod
    def chained(cls, turns: DataFrame) -> ReplyTrees:
        """Build linear trees from ``conv_id``, ``turn``, ``role`` and ``text``, linking each row to the previous one.

        All rows are kept, including duplicates. Null turns sort last, and ties are broken by role and text.
        """
        messages = _with_tie_breaker(turns).select(
            "conv_id",
            "role",
            "text",
            *alias_columns(message_id="struct(turn IS NULL AS is_last, turn, tie)"),
        )
        ids = messages.select("message_id", *alias_columns(tree=TREE_KEY))
        sorted_groups = SortedGroups.of(
            ids, "tree", ["message_id"], _max_tree_size(compute_tree_sizes(turns))
        )
        linked = sorted_groups.with_columns(parent_id=previous("message_id")).rows
        return cls(
            linked.select(
                "tree.conv_id", "message_id", "parent_id", *alias_columns(score="0D")
            ),
            _message_contents(messages),
        )

    def best_paths(self, branches: int = 1) -> DataFrame:
        """Return the messages on each tree's top paths, with ``turn`` and the path's ``branch``, ``score`` and ``length``.

        ``branch`` is the 1-based rank by mean score descending, then length descending, then leaf id. A message
        with a null or missing parent is a root. Messages in a cycle, and their descendants, are excluded.
        """
        jump_tables, path_stats = _compute_ancestor_jumps(_build_nodes(self.links))
        parents = jump_tables[0].select(col("above").alias("node")).distinct()
        leaves = path_stats.join(parents, "node", "left_anti").withColumn(
            "score", expr("total / length")
        )
        # Spark's window group limit keeps only the top rows per tree in each task before the shuffle.
        rank_expr = "row_number() OVER (PARTITION BY node.conv_id ORDER BY score DESC, length DESC, node.message_id)"
        ranked = leaves.select(
            "node",
            "score",
            "length",
            *alias_columns(branch=rank_expr, turn="length - 1"),
        )

        path_cols = ["branch", "score", "length"]
        steps = [materialize(ranked.where(f"branch <= {branches}"), "paths")]
        for level, jump_table in enumerate(jump_tables):
            ancestors = join_dimension(
                union_all(steps).where(f"turn >= {2**level}"),
                jump_table,
                "node",
                "inner",
            )
            steps.append(
                materialize(
                    ancestors.select(
                        *path_cols,
                        *alias_columns(node="above", turn=f"turn - {2**level}"),
                    ),
                    "paths",
                )
            )
        return union_all(steps).select("node.*", "turn", *path_cols)


def compute_tree_sizes(rows: DataFrame) -> DataFrame:
    """Return the row count (``size``) of each ``tree``."""
    return rows.groupBy(*alias_columns(tree=TREE_KEY)).agg(
        *alias_columns(size="count(*)")
    )


def _max_tree_size(sizes: DataFrame) -> int:
    return sizes.selectExpr("coalesce(max(size), 1)").first()[0]


def _message_contents(messages: DataFrame, *priority_cols: Column) -> DataFrame:
    content = struct(
        *priority_cols,
        coalesce("role", lit("")).alias("role"),
        sanitized_text().alias("text"),
    )
    return messages.select("conv_id", "message_id", content.alias("content"))


def _with_tie_breaker(turns: DataFrame) -> DataFrame:
    """Add a ``tie`` column that numbers rows sharing a turn. Only tied rows are sorted by text."""
    rows = turns.select(
        "conv_id", "turn", "role", "text", *alias_columns(place="struct(conv_id, turn)")
    )
    ties = materialize(
        rows.groupBy("place").agg(*alias_columns(size="count(*)")).where("size > 1"),
        "ties",
    )
    if (max_size := _max_tree_size(ties)) == 1:
        return rows.select("*", *alias_columns(tie="0L"))
    with_sizes = join_dimension(rows, ties, "place")
    tied = SortedGroups.of(
        with_sizes.where("size > 1"),
        "place",
        ["role IS NULL", "role", "coalesce(text, '')"],
        max_size,
    )
    numbered = materialize(tied.with_columns(tie=sum_before("1")).rows, "ties")
    return union_all(
        [
            with_sizes.where("size IS NULL").select("*", *alias_columns(tie="0L")),
            numbered,
        ]
    )


def _build_nodes(links: DataFrame) -> DataFrame:
    """Return one row per message with its tree ``size``. Node and parent keys are structs that include ``conv_id``."""
    deduped = links.groupBy(*alias_columns(tree=TREE_KEY), "message_id").agg(
        *alias_columns(link="max(struct(score, parent_id))")
    )
    deduped = materialize(deduped, "links")
    key_cols = alias_columns(
        node="struct(tree.conv_id, message_id)",
        above="CASE WHEN link.parent_id IS NOT NULL THEN struct(tree.conv_id, link.parent_id AS message_id) END",
    )
    sizes = materialize(compute_tree_sizes(deduped.select("tree.conv_id")), "trees")
    return materialize(
        join_dimension(deduped, sizes, "tree").select(*key_cols, "link.score", "size"),
        "messages",
    )


def _compute_ancestor_jumps(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return jump tables for ancestors 1, 2, 4, ... levels up, and each node's path ``length`` and ``total`` score."""
    state = nodes.select(
        "node", "size", "above", *alias_columns(length="1L", total="score")
    )
    jump_tables = []
    resolved = [state.where("above IS NULL")]
    # A node that has not reached a root after more hops than its tree has messages is in or below a cycle.
    for level in range(_max_tree_size(nodes).bit_length()):
        size_filter = f"size >= {2**level}"
        unresolved = state.where(f"above IS NOT NULL AND {size_filter}")
        if jump_tables and unresolved.isEmpty():
            break
        jump_tables.append(unresolved.select("node", "above"))
        ancestors = union_all([unresolved, *resolved]).where(size_filter)
        ancestors = ancestors.select(
            *alias_columns(above="node", rest="struct(above, length, total)")
        )
        updated_cols = alias_columns(
            above="rest.above",
            length="length + coalesce(rest.length, 0)",
            total="total + coalesce(rest.total, 0)",
        )
        state = materialize(
            join_dimension(unresolved, ancestors, "above").select(
                "node", "size", *updated_cols
            ),
            "ancestors",
        )
        resolved.append(state.where("above IS NULL"))
    return jump_tables, union_all(resolved).drop("above", "size")
