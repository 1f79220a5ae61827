"""Format the best branches of reply trees as training conversations with a loss mask."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split_part,
    struct,
    transform,
    when,
)

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.reply_trees import TREE_KEY, ReplyTrees, compute_tree_sizes
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

ESCAPE = "\\"
TURNS_PER_ROW = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character
    of each control token. This prevents control token injection and is fully reversible.
    ``reserved`` lists additional strings that the tokenizer treats as special tokens.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        start_chars = {ESCAPE, *(token[:1] for token in self.controls)}
        for control in self.controls:
            if (
                len(control) < 2
                or control[0] == ESCAPE
                or start_chars & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} is too short, or holds a backslash or the start of a control string"
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"another control string starts with {control!r}")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        start_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return regexp_replace(
            text, "|".join([re.escape(ESCAPE), *start_patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                self.unescape(split_part(turn, lit(self.role_end), lit(position)))
                for position in (1, 2)
            )
            return struct(role.alias("role"), text.alias("text"))

        turn_pattern = (
            f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        )
        return transform(regexp_extract_all(formatted, lit(turn_pattern)), parse_turn)

    def read_learned(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        texts = transform(
            loss_spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(array_join(texts, ""))


def format_conversations(
    messages: DataFrame | ReplyTrees,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format the best paths of each reply tree as training conversations.

    The output columns are ``conv_id``, ``branch``, ``part``, ``score``, ``formatted``, ``loss_spans`` and
    ``parts``. See ``ReplyTrees`` for the input schema and the handling of nulls, duplicates, ties and cycles.
    Loss spans cover the assistant's texts as code point offsets from ``start`` to ``end`` (exclusive).

    Each conversation is one row with ``part`` 0, unless it exceeds ``turns_per_row`` turns. It is then split
    into several ``parts`` so that no task has to hold all of it. Texts are never truncated, other columns
    are ignored, and empty input produces empty output.

    Texts are shuffled once if their tree fits in one row. For larger trees they are shuffled twice,
    by message and then by part, to distribute them across tasks.
    """
    trees = messages if isinstance(messages, ReplyTrees) else ReplyTrees.of(messages)
    part_cols = alias_columns(
        part=f"turn DIV {turns_per_row}", parts=f"ceil(length / {turns_per_row})"
    )
    step = struct("branch", "score", "turn", *part_cols).alias("step")
    combined_df = union_all(
        [trees.texts, trees.best_paths(branches).select("conv_id", "message_id", step)]
    )

    def format_small_trees(df: DataFrame) -> DataFrame:
        return _format_paths(df.repartition("conv_id"), template).withColumn(
            "parts", expr("1L")
        )

    large_trees_df = materialize(
        compute_tree_sizes(trees.texts).where(f"size > {turns_per_row}"), "trees"
    )
    if large_trees_df.isEmpty():
        return format_small_trees(combined_df)
    with_size_df = join_dimension(
        combined_df.select("*", *alias_columns(tree=TREE_KEY)), large_trees_df, "tree"
    )
    return format_small_trees(with_size_df.where("size IS NULL")).unionByName(
        _format_paths(with_size_df.where("size IS NOT NULL"), template)
    )


def _format_paths(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Attach each message's ``content`` to its ``step`` on every path, then concatenate the turns of each part.

    Uses ``groupBy`` instead of a join, because only aggregations can all reuse one partitioning by ``conv_id``.
    """
    messages_df = df.groupBy("conv_id", "message_id").agg(
        *alias_columns(content="max(content)", steps="collect_list(step)")
    )
    turns_df = messages_df.select(
        "conv_id", "content.role", "content.text", inline("steps")
    ).withColumns(
        {
            "head": concat(
                lit(template.turn_start),
                template.escape(col("role")),
                lit(template.role_end),
            ),
            "body": template.escape(col("text")),
        }
    )
    group_keys = ["conv_id", "branch", "part"]
    rendered = concat("head", "body", lit(template.turn_end))
    cumulative_window = (
        Window.partitionBy(*group_keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = (
        F.sum(length(rendered)).over(cumulative_window) - len(template.turn_end)
    ).cast("int")
    span = struct((end - length("body")).alias("start"), end.alias("end"))
    rendered_df = turns_df.withColumns(
        {"rendered": rendered, "span": when(col("role") == template.learned_role, span)}
    )

    sorted_turns = "sort_array(collect_list(struct(turn, rendered, span)))"
    parts_df = rendered_df.groupBy(*group_keys).agg(
        *alias_columns(score="max(score)", parts="max(parts)", turns=sorted_turns)
    )
    output_cols = alias_columns(
        formatted="array_join(turns.rendered, '')",
        loss_spans="array_compact(turns.span)",
    )
    return parts_df.select(*group_keys, "score", *output_cols, "parts")
