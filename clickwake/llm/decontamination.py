"""Detect and remove benchmark contamination in training documents.

Texts are compared word by word. A word is a run of ASCII letters, digits and non-ASCII characters,
with A to Z lowercased. Benchmark items are compiled into a suffix automaton that each executor streams
its documents through, so documents are never shuffled.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.automaton import SuffixAutomaton
from clickwake.llm.expressions import let, running, sanitize_text
from clickwake.llm.stored import StoredRows
from clickwake.llm.texts import ALPHANUMERIC, Texts, Words, find_true_runs
from clickwake.llm.workers import map_text_batches
from clickwake.operators.projection import with_columns_evaluated_once
from clickwake.operators.running import (
    with_ordered_chunks,
    total,
    with_preceding_aggregates,
)
from clickwake.scratch import materialize, materialize_with_metric, temporary_tables

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "first_byte", "end_byte"), pa.int64())
)
_SEARCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)
_SPAN_DDL = (
    "struct<first_word bigint, end_word bigint, first_byte bigint, end_byte bigint>"
)
_SEARCH_RESULT_DDL = (
    f"struct<n_words bigint, spans array<{_SPAN_DDL}>, item_ids array<string>>"
)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Broadcast suffix automata, one per size-bounded benchmark shard. Built by :func:`index_benchmark`."""

    shards: tuple[Broadcast, ...]


def index_benchmark(
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    shard_bytes: int = 4 << 20,
) -> BenchmarkIndex:
    """Build a search index from benchmark items with ``item_id`` and ``text`` columns.

    A passage matches if it has at least ``min_words`` words or covers at least a ``min_coverage``
    fraction of the item's words. By default, an item shorter than ten words therefore only matches in
    full. Items without words never match, duplicate items are indexed once, and a null id is reported as ''.

    Each automaton holds at most ``shard_bytes`` of text plus one item, and uses about ten times that
    in memory. Each additional shard costs another pass over the documents but does not affect the results.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    spark = benchmark.sparkSession
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), sanitize_text().alias("text"), F.lit(0).alias("all")
    ).distinct()
    item_bytes = F.octet_length("item_id") + F.octet_length("text")
    with temporary_tables(spark):
        with_offsets = with_preceding_aggregates(
            with_ordered_chunks(items, ["all"], ["item_id", "text"]),
            ["all"],
            before=total(item_bytes),
        )
        sharded = with_offsets.select(
            "item_id", "text", F.floor(F.col("before") / shard_bytes).alias("shard")
        )
        sharded, shard_ids = materialize_with_metric(sharded, F.collect_set("shard"))
        tables = (
            sharded.filter(F.col("shard") == shard_id).toArrow()
            for shard_id in sorted(shard_ids) or [0]
        )
        shards = (_IndexShard(table, min_words, min_coverage) for table in tables)
        return BenchmarkIndex(tuple(map(spark.sparkContext.broadcast, shards)))


def find_contamination(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Report benchmark matches for every input row, including duplicates. A null text has zero words.

    Returns ``doc_id``; ``n_words``; ``n_hit``, the number of words in matched passages; ``spans``, the
    matches as end-exclusive word and UTF-8 byte offsets, merged where they overlap or are adjacent; and
    the sorted ``item_ids``.
    """
    scanned = _scan(documents.select("doc_id", sanitize_text().alias("text")), index)
    return scanned.select("doc_id", "n_words", "n_hit", "spans", "item_ids")


def decontaminate(
    documents: DataFrame,
    index: BenchmarkIndex,
    max_hit_share: float = 0.5,
    length_column: str = "n_chars",
) -> DataFrame:
    """Remove benchmark passages from the documents, preserving all columns.

    A document is dropped if a pass would remove more than ``max_hit_share`` of its words. Removing a
    passage can join the surrounding text into a new match, so edited texts are rescanned until they are
    clean. Their ``length_column``, if present, is recomputed. Clean rows, including those with null or
    empty text, are returned unchanged.
    """
    clean = documents.limit(0)
    while True:
        stored = StoredRows.of(documents)
        scanned = _scan(
            stored.read().withColumn("text", sanitize_text("content.text")), index
        )
        contaminated = scanned.filter("n_hit > 0").withColumn(
            "text", _remove_spans("text", "spans")
        )

        edited_row = F.col("content").withField("text", F.col("text"))
        if length_column in documents.columns:
            edited_row = edited_row.withField(
                length_column,
                F.length("text").cast(documents.schema[length_column].dataType),
            )
        edited_row = F.when(
            F.col("n_hit") <= max_hit_share * F.col("n_words"), edited_row
        )
        contaminated, rescan_count = materialize_with_metric(
            contaminated.select("locator", edited_row.alias("cut")), F.count("cut")
        )
        clean = clean.union(stored.without(contaminated))
        if not rescan_count:
            return clean
        documents = contaminated.filter("cut IS NOT NULL").select("cut.*")


def _scan(df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Search ``text`` against every shard and add the merged results as columns.

    Rows are materialized between shards so that each task holds only one automaton.
    """
    first_result, *other_results = (
        map_text_batches(partial(_search_shard, shard), "text", _SEARCH_RESULT_DDL)
        for shard in index.shards
    )
    df = df.withColumn("found", first_result)
    for shard_result in other_results:
        df = (
            materialize(df)
            .withColumn("more", shard_result)
            .withColumn("found", _merge_search_results("found", "more"))
            .drop("more")
        )
    result = F.col("found")
    hit_count = F.aggregate(
        result.spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return with_columns_evaluated_once(
        df,
        {name: result[name] for name in _SEARCH_RESULT_TYPE.names}
        | {"n_hit": hit_count},
    )


def _search_shard(shard: Broadcast, texts: pa.Array) -> pa.Array:
    return shard.value.search(texts)


def _merge_search_results(left_column: str, right_column: str) -> Column:
    """Merge two shards' results for the same text into the result a single combined shard would give."""
    left = F.col(left_column)
    right = F.col(right_column)

    def merge_spans(spans: Column, running_max: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return F.coalesce(
                F.get(spans, i).first_word > F.get(running_max, i - 1).end_word,
                F.lit(True),
            )

        group_starts = F.filter(spans, lambda _, i: is_group_start(i))
        group_ends = F.filter(running_max, lambda _, i: is_group_start(i + 1))
        return F.zip_with(
            group_starts,
            group_ends,
            lambda first, last: first.withField("end_word", last.end_word).withField(
                "end_byte", last.end_byte
            ),
        )

    def max_by_end(earlier: Column, later: Column) -> Column:
        return F.when(earlier.end_word > later.end_word, earlier).otherwise(later)

    spans = let(
        F.array_sort(F.concat(left.spans, right.spans)),
        lambda sorted_spans: let(
            running(sorted_spans, max_by_end),
            lambda running_max: merge_spans(sorted_spans, running_max),
        ),
    )
    item_ids = F.array_sort(F.array_union(left.item_ids, right.item_ids))
    return F.struct(
        left.n_words.alias("n_words"), spans.alias("spans"), item_ids.alias("item_ids")
    )


def _remove_spans(text_column: str, spans_column: str) -> Column:
    """Remove the spans from the text. Spans align with word boundaries, so this never joins two words."""
    starts = F.array_prepend(F.col(spans_column).end_byte, F.lit(0).cast("bigint"))
    ends = F.array_append(
        F.col(spans_column).first_byte, F.octet_length(text_column).cast("bigint")
    )

    def extract_unmatched(text_bytes: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.array_join(let(F.col(text_column).cast("binary"), extract_unmatched), "")


class _IndexShard:
    """The vocabulary and suffix automaton for one shard of benchmark items."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = _split_words(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_counts = np.diff(words.offsets)
        window_sizes = np.minimum(
            min_words, np.ceil(np.round(word_counts * min_coverage, 9))
        ).astype(np.int64)
        sequences = [
            word_ids[start:end].tolist()
            for start, end in zip(words.offsets, words.offsets[1:])
        ]
        self._automaton = SuffixAutomaton(sequences, window_sizes.tolist())
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        # Per word, the smallest window size of any item containing it. The last entry is for out-of-vocabulary words.
        self._least_run = np.full(len(self._vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self._least_run, word_ids, np.repeat(window_sizes, word_counts))

    def search(self, texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        results = [(count, [], []) for count in np.diff(words.offsets).tolist()]
        for text_index, runs in self._promising_runs(words).items():
            matches = self._automaton.find(runs)
            word_offset = words.offsets[text_index]
            byte_offset = words.text_offsets[text_index]
            _, spans, item_ids = results[text_index]
            for start, end in matches.spans:
                spans.append(
                    (
                        start - word_offset,
                        end - word_offset,
                        words.starts[start] - byte_offset,
                        words.ends[end - 1] - byte_offset,
                    )
                )
            item_ids += sorted({self._item_ids[item] for item in matches.items})
        return pa.array(results, _SEARCH_RESULT_TYPE)

    def _promising_runs(self, words: Words) -> dict[int, list[tuple[int, list[int]]]]:
        """Return the runs of in-vocabulary words that are long enough to match, keyed by text index.

        Every matching window lies within a single run.
        """
        word_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        is_candidate = word_ids >= 0
        starts, ends = find_true_runs(is_candidate, words.offsets)
        is_candidate[np.flatnonzero(is_candidate)] = (
            np.repeat(ends - starts, ends - starts)
            >= self._least_run[word_ids[is_candidate]]
        )
        starts, ends = find_true_runs(is_candidate, words.offsets)
        runs = defaultdict(list)
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        for text_index, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            runs[text_index].append((start, word_ids[start:end].tolist()))
        return runs


def _split_words(texts: pa.Array) -> Words:
    return Texts.of(texts).lower().words(ALPHANUMERIC)
