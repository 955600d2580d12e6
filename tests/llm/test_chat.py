"""Tests for conversation snapshot deduplication and rendering. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickwake.llm import queries
from clickwake.llm.chat import ChatTemplate, format_conversations
from tests.support import read_table, collect_sorted_rows

PLAIN_TEMPLATE = ChatTemplate("<", ":", ">")


@pytest.fixture
def logs(spark):
    def create_df(rows):
        turns_df = spark.createDataFrame(
            list(rows), "conv_id bigint, turn bigint, role string, text string"
        )
        conflicting_cols = ["digest", "part", "position", "high", "copies", "_chunk"]
        return turns_df.withColumns(dict.fromkeys(conflicting_cols, F.lit("extra")))

    return create_df


def brute_force_dedup(conversations: dict) -> list[tuple]:
    """Return the ID, rendered text and copy count of each distinct conversation that is not a prefix of another."""
    expected = []
    for conv_id, turns in conversations.items():
        duplicate_ids = [
            other_id
            for other_id, other_turns in conversations.items()
            if other_turns == turns
        ]
        is_prefix = any(
            other_turns[: len(turns)] == turns != other_turns
            for other_turns in conversations.values()
        )
        if conv_id == min(duplicate_ids) and not is_prefix:
            rendered = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
            )
            expected.append((conv_id, rendered, len(duplicate_ids)))
    return sorted(expected)


def test_random_snapshots_branches_and_duplicates_match_brute_force(logs):
    rng = random.Random(5)
    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(1, 4))
        ]
        for conv_id in range(200)
    }
    rows = [
        (n, i * (1 + n % 3), *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    result = format_conversations(logs(rng.sample(rows, len(rows))))
    assert collect_sorted_rows(
        result.select("conv_id", "text", "copies")
    ) == brute_force_dedup(conversations)


def test_handles_edge_case_rows(logs):
    long_text = "x" * 1_000_000
    rows = [
        *[(1, 0, "user", "héllo 😀"), (1, 1, "assistant", "hi")] * 2,
        *[(2, 5, "user", None), (2, None, None, "first")],
        *[
            (3, 0, "user", "tie"),
            (3, 0, "user", "other"),
            (4, 7, "user", "other"),
            (4, 7, "user", "tie"),
        ],
        *[
            (5, 0, "a:b", "c"),
            (6, 0, "a", "b:c"),
            (7, 0, "user", long_text),
            (None, 0, "user", "lost"),
        ],
    ]
    result = {
        row.conv_id: row
        for row in collect_sorted_rows(format_conversations(logs(rows), PLAIN_TEMPLATE))
    }
    assert list(result) == [1, 2, 3, 5, 6, 7]
    assert result[1].text == "<user:héllo 😀><assistant:hi>"
    assert [
        result[1].text[span["start"] : span["end"]]
        for span in result[1].assistant_spans
    ] == ["hi>"]
    assert result[2].text == "<unknown:first><user:>"
    assert (result[3].n_turns, result[3].copies) == (2, 2)
    assert result[7].text == f"<user:{long_text}>"


def test_long_conversation_is_deduplicated_whole_and_rendered_in_parts(logs):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, num_turns in [(1, 999), (2, 1_000)]
        for turn in range(num_turns)
    ]
    parts = collect_sorted_rows(
        format_conversations(logs(rows), PLAIN_TEMPLATE, turns_per_part=300)
    )
    assert [row[:3] for row in parts] == [
        (2, 0, 300),
        (2, 1, 300),
        (2, 2, 300),
        (2, 3, 100),
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"<user:{turn}>" for turn in range(1_000)
    )


def test_empty_input_returns_no_rows(logs):
    assert format_conversations(logs([])).collect() == []


def test_query_matches_brute_force(spark, sample_data):
    conversations = defaultdict(list)
    for row in sorted(
        read_table(sample_data, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    result = queries.maximal_conversations(spark, sample_data)
    assert collect_sorted_rows(
        result.select("conv_id", "text", "copies")
    ) == brute_force_dedup(conversations)
