"""Test streaming deduplication against grouping by full text, across batches, failures and hash collisions."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickwake.llm import queries, sql
from clickwake.llm.exact_dedup import deduplicate_stream, drop_exact_duplicates, sha256
from clickwake.llm.stored import StoredRows
from tests.llm.corpus import EDGE_CASE_ROWS, run_in_duckdb, write_documents
from tests.support import assert_same_table, collect_sorted_rows
from tests.test_restarts import delete_last_commits


def brute_force_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
        for ids in groups.values()
    ]
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids)
    )


def colliding(text):
    return (F.length(text) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_incremental_files_and_replayed_batch_match_single_pass(
    spark, tmp_path, digest
):
    source_dir = tmp_path / "in box"
    output_dir = tmp_path / "output"

    def run_stream(**files):
        for name, rows in files.items():
            write_documents(source_dir / f"{name} 100%.parquet", rows)
        result_df = deduplicate_stream(
            spark, str(source_dir), str(output_dir), files_per_batch=1, digest=digest
        )
        return Counter(
            map(
                tuple,
                result_df.select("doc_id", "keep_id", "group_size", "kept").collect(),
            )
        )

    new_rows = [
        (-9, "Two\t\nWORDS"),
        (60, "Two WORDS "),
        (61, "Two\u00a0WORDS"),
        (62, "\x0b"),
        (63, "one"),
    ]
    assert run_stream(first=EDGE_CASE_ROWS) == brute_force_dedup(EDGE_CASE_ROWS)
    delete_last_commits(output_dir)
    assert run_stream(second=new_rows[:2], third=new_rows[2:]) == brute_force_dedup(
        [*EDGE_CASE_ROWS, *new_rows]
    )

    state_df = spark.read.format("statestore").load(f"{output_dir}/_checkpoints/main")
    assert (
        "locator" in state_df.schema.simpleString()
        and "text" not in state_df.schema.simpleString()
    )
    assert "RocksDB" in (output_dir / "_checkpoints/main/offsets/0").read_text()


def test_keeps_one_row_per_text_with_all_columns(documents):
    df = documents(EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert set(collect_sorted_rows(deduped_df)) <= set(collect_sorted_rows(df))
    expected_ids = Counter(
        doc_id
        for doc_id, _, _, is_kept in brute_force_dedup(EDGE_CASE_ROWS).elements()
        if is_kept
    )
    assert (
        Counter(row.doc_id for row in collect_sorted_rows(deduped_df)) == expected_ids
    )


def test_fetches_and_excludes_rows_when_bitmaps_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("clickwake.llm.stored._MOST_BITMAPS_BROADCAST", 0)
    stored_rows = StoredRows.of(spark.range(20_000, numPartitions=2).toDF("doc_id"))
    selected_df = stored_rows.read().filter("content.doc_id % 63 = 0")
    assert collect_sorted_rows(
        stored_rows.fetch(selected_df).select("content.doc_id")
    ) == [(n,) for n in range(0, 20_000, 63)]
    assert collect_sorted_rows(stored_rows.without(selected_df)) == [
        (n,) for n in range(20_000) if n % 63
    ]


def test_copies_input_only_when_not_a_plain_file_scan(documents):
    df = documents([(1, "a"), (2, "b")])
    assert set(StoredRows.of(df).read().inputFiles()) == set(df.inputFiles())
    assert collect_sorted_rows(
        drop_exact_duplicates(df.withColumn("text", F.lit("same"))).select("doc_id")
    ) == [(1,)]


def test_empty_input(documents):
    assert drop_exact_duplicates(documents([])).collect() == []


def test_query_matches_reference_sql(spark, sample_data):
    assert_same_table(
        queries.exact_duplicates(spark, sample_data),
        run_in_duckdb(sql.EXACT_DUPLICATE_GROUPS_SQL, sample_data),
    )
