"""Test reply trees against a reference traversal, and chat templates by round trip. All turns are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import array_join, col, posexplode

from tallyhouse.llm.chat import ChatTemplate, format_conversations
from tallyhouse.llm.queries import chat_round_trip
from tallyhouse.llm.reply_trees import ReplyTrees
from tallyhouse.operators.frames import literal_table
from tests.compare import assert_matches_specification, collect_sorted_rows
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import get_query_plan

MESSAGE_SCHEMA = "conv_id BIGINT, message_id BIGINT, parent_id BIGINT, role STRING, text STRING, score DOUBLE"
TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_selects_top_branches_in_deep_and_wide_trees(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, max_parent_offset in enumerate((1, 2, 6, 100)):
        parents = [
            None,
            *(
                rng.randrange(max(0, node - max_parent_offset), node)
                for node in range(1, 70)
            ),
        ]
        scores = [float(rng.randint(0, 3)) for _ in parents]
        rows += [
            (conv_id, node, parent, "user", str(node), scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(70) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
                path,
            )
            for path in paths
        )
        for branch, (*_, path) in enumerate(ranked[:3], start=1):
            expected += [
                (conv_id, branch, turn, str(node)) for turn, node in enumerate(path)
            ]
    formatted = format_conversations(
        literal_table(spark, rows, MESSAGE_SCHEMA), branches=3
    )
    turns = posexplode(ChatTemplate().read_turns(col("formatted"))["text"]).alias(
        "turn", "text"
    )
    assert collect_sorted_rows(formatted.select("conv_id", "branch", turns)) == expected


def test_handles_duplicates_cycles_orphans_and_nulls(spark, as_if_huge):
    rows = [(1, n, 0, "assistant", f"reply {n}", float(n == 7)) for n in range(1, 30)]
    rows += [(1, 0, None, "user", "hi", 0.0)]
    rows += [
        (1, 7, 0, "assistant", "reply 7", 1.0),
        (1, 7, 0, "assistant", "worse", 0.5),
    ]
    rows += [
        (2, 1, 2, "user", "cycle", 9.0),
        (2, 2, 1, "user", "cycle", 9.0),
        (2, 3, 2, "user", "below", 9.0),
    ]
    rows += [
        (2, 4, 99, "user", "orphan", None),
        (None, 1, None, None, None, None),
        (None, None, 1, "user", "x", None),
    ]
    messages = with_conflicting_columns(
        literal_table(spark, rows, MESSAGE_SCHEMA), "above", "turn", "part"
    )
    assert collect_sorted_rows(
        format_conversations(messages).select("conv_id", "formatted", "loss_spans")
    ) == [
        (1, "[INST]user[/INST]hi</s>[INST]assistant[/INST]reply 7</s>", [(45, 52)]),
        (2, "[INST]user[/INST]orphan</s>", []),
        (None, "[INST][/INST]</s>[INST]user[/INST]x</s>", []),
    ]


def test_texts_are_shuffled_once(spark, as_if_huge):
    turns = literal_table(
        spark, [(n // 2, n % 2, "user", str(n)) for n in range(8)], TURN_SCHEMA
    )
    assert (
        len(re.findall(r"\(\d+\) Exchange", get_query_plan(chat_round_trip(turns))))
        == 1
    )


def test_splits_duplicate_turns_across_rows(spark, as_if_huge):
    rows = [
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", "b")] * 6,
        (None, 0, "user", "c"),
        (None, 0, "user", "c"),
    ]
    formatted = format_conversations(
        ReplyTrees.chained(literal_table(spark, rows, TURN_SCHEMA)), turns_per_row=3
    )
    texts = array_join(ChatTemplate().read_turns(col("formatted"))["text"], "")
    assert collect_sorted_rows(
        formatted.select("conv_id", "part", "parts", texts.alias("texts"))
    ) == [
        (1, 0, 3, "abb"),
        (1, 1, 3, "bbb"),
        (1, 2, 3, "b"),
        (None, 0, 1, "cc"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(literal_table(spark, [], TURN_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>", ())]
)
def test_escapes_control_strings_reversibly(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"\\<[/s>|$1\n😀", "INST]"]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randint(0, 12))),) for _ in range(2000)
    ]
    escaped_col = template.escape(col("text"))
    df = literal_table(spark, texts, "text STRING")
    for text, escaped, unescaped in df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in template.controls
        )


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>b", "<c>"), ("##", "<b>", "<c>"), ("<", "[b]", "[c]")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*markers)


def test_round_trip_preserves_edge_case_turns(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "ends in \\",
        "<\\/s> <",
        random_text(1, 50_000),
    ]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    rows += [
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "user", "a"),
        (2, None, "assistant", "c"),
    ]
    rows += [(2, 5, None, "d"), (None, 0, "[/INST]", "x")]
    rows += [
        (3, -turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(1100)
    ]
    turns = with_conflicting_columns(
        literal_table(spark, rows, TURN_SCHEMA), "tree", "message_id"
    )
    turns.write.parquet(str(tmp_path / "conversations.parquet"))
    assert_matches_specification(
        chat_round_trip(turns), "conversation_digests", tmp_path
    )


def test_round_trip_preserves_sample_conversations(spark, sample_dir):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    assert_matches_specification(
        chat_round_trip(turns), "conversation_digests", sample_dir
    )
