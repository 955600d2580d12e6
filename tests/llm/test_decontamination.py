"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwake.llm import queries, sql
from clickwake.llm.automaton import SuffixAutomaton
from clickwake.llm.decontamination import (
    decontaminate,
    find_contamination,
    index_benchmark,
)
from tests.llm.corpus import EDGE_CASE_ROWS, run_in_duckdb, generate_text
from tests.support import assert_same_table, collect_sorted_rows

LONG_ITEM = " ".join(f"item{number}" for number in range(30))
OTHER_ITEM = " ".join(f"über{number}" for number in range(10))
BENCHMARK_ITEMS = [
    (10, LONG_ITEM),
    (10, LONG_ITEM),
    (9, LONG_ITEM[60:]),
    (2, OTHER_ITEM),
    (3, "Two words!"),
    (4, "?"),
    (5, None),
]


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(words, items, widths):
    """Return the word positions covered by matching n-grams and the indices of the matched items."""
    matched_positions, matched_items = set(), set()
    for item_index, (item, width) in enumerate(zip(items, widths)):
        ngrams = (
            {tuple(item[i : i + width]) for i in range(len(item) - width + 1)}
            if item
            else set()
        )
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_items.add(item_index)
    return matched_positions, matched_items


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


@settings(max_examples=400, deadline=None, database=None)
@given(
    items=st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=5),
    stream=st.lists(st.integers(0, 3), max_size=30),
    width=st.integers(1, 5),
)
def test_automaton_tracks_longest_matches_and_finds_all_ngrams(items, stream, width):
    widths = [min(width, len(item)) for item in items]
    automaton = SuffixAutomaton(items, widths)
    substrings = {
        tuple(item[start:end])
        for item in items
        for start in range(10)
        for end in range(10)
    } | {()}
    ends = range(1, len(stream) + 1)
    expected_lengths = [
        max(n for n in range(end + 1) if tuple(stream[end - n : end]) in substrings)
        for end in ends
    ]
    assert [
        length for _, length in automaton.matching_lengths(stream)
    ] == expected_lengths

    matches = automaton.find([(0, stream)])
    expected_positions, expected_items = brute_force_matches(stream, items, widths)
    assert [position for span in matches.spans for position in range(*span)] == sorted(
        expected_positions
    )
    assert matches.items == expected_items


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_edge_cases_match_brute_force_with_single_or_multiple_shards(
    documents, items, shard_bytes
):
    nine_words, ten_words = (" ".join(LONG_ITEM.split()[:count]) for count in (9, 10))
    injected_texts = [
        nine_words,
        f"é {ten_words.upper()}",
        f"{generate_text(7)} {LONG_ITEM.replace(' ', ' -- ')}, {OTHER_ITEM} and two\nwords",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(injected_texts, 100)]
    result = collect_sorted_rows(
        find_contamination(
            documents(rows), index_benchmark(items, shard_bytes=shard_bytes)
        )
    )

    def build_expected_row(doc_id, text):
        sequences = [tokenize_words(item) for _, item in BENCHMARK_ITEMS]
        positions, item_indices = brute_force_matches(
            tokenize_words(text), sequences, [min(10, len(item)) for item in sequences]
        )
        return (
            doc_id,
            len(tokenize_words(text)),
            len(positions),
            tuple(sorted({str(BENCHMARK_ITEMS[i][0]) for i in item_indices})),
        )

    assert Counter((*row[:3], tuple(row.item_ids)) for row in result) == Counter(
        build_expected_row(*row) for row in rows
    )
    spans = {row.doc_id: [tuple(span.values()) for span in row.spans] for row in result}
    assert spans[101] == [(1, 11, 3, 3 + len(ten_words))]
    assert [span[:2] for span in spans[102]] == [(120, 160), (161, 163)]


def test_match_requires_min_coverage_of_item(documents, items):
    rows = [(count, " ".join(OTHER_ITEM.split()[:count])) for count in (6, 7)]
    result_df = find_contamination(
        documents(rows), index_benchmark(items, min_coverage=0.7)
    )
    assert collect_sorted_rows(result_df.select("doc_id", "n_hit")) == [(6, 0), (7, 7)]


def test_removes_matches_iteratively_and_preserves_clean_rows(documents, items):
    clean_rows = [row for row in EDGE_CASE_ROWS if row[1] != "Two  WORDS"]
    prefix, suffix = OTHER_ITEM.split(" über5 ")
    nested_text = f"{generate_text(8)} {prefix} {LONG_ITEM} über5 {suffix}!"
    contaminated_texts = [
        f"{generate_text(7)} «a» {OTHER_ITEM}. End",
        nested_text,
        f"mostly {LONG_ITEM}",
    ]
    df = documents([*clean_rows, *enumerate(contaminated_texts, 100)])
    result_df = decontaminate(df, index_benchmark(items))

    assert result_df.dtypes == df.dtypes
    is_clean = "doc_id IS NULL OR doc_id < 100"
    assert collect_sorted_rows(result_df.filter(is_clean)) == collect_sorted_rows(
        df.filter(is_clean)
    )
    expected_texts = {
        100: f"{generate_text(7)} «a» . End",
        101: f"{generate_text(8)} !",
    }
    assert [
        row[:3] for row in collect_sorted_rows(result_df.filter("doc_id >= 100"))
    ] == [(*row, len(row[1])) for row in expected_texts.items()]


def test_empty_inputs(documents, items):
    assert find_contamination(documents([]), index_benchmark(items)).collect() == []
    result_df = find_contamination(
        documents([(1, LONG_ITEM)]), index_benchmark(items.limit(0))
    )
    assert collect_sorted_rows(result_df) == [(1, 30, 0, [], [])]


def test_query_matches_reference_sql(spark, sample_data):
    expected = run_in_duckdb(sql.CONTAMINATED_WORDS_SQL, sample_data)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_contamination(spark, sample_data), expected)
