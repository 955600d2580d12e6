"""Tests for writing, reading and maintaining the archive."""

import re
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickwake.files import SharedPath
from clickwake.operators.messages import parse_tracker_events
from clickwake.plans.archive.maintenance import run_archive_merge, run_archive_refile
from clickwake.plans.archive.text_files import run_archive_landing, run_archive_scan
from clickwake.plans.traffic.apps import run_app_traffic_backfill
from clickwake.schemas import TRACKER_FIELDS
from clickwake.sinks import archive_table
from clickwake.sinks.archive_table import ArchiveTable
from clickwake.sources.tables import (
    load_archive,
    load_messages,
    load_table,
    get_table_path,
)
from clickwake.sources.text_archive import (
    write_lines_idempotently,
    read_lines,
    write_lines,
)
from tests.support import (
    Inbox,
    assert_same_table,
    make_event,
    read_table,
    collect_sorted_rows,
    count_shuffled_bytes,
    run_reference_sql,
    collect_reference_rows,
)
from tests.test_restarts import delete_last_commits


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


@pytest.fixture
def delivery(spark, odd_data, tmp_path) -> str:
    root = str(tmp_path / "delivery")
    write_lines(load_table(spark, odd_data, "archive_lines"), root)
    return root


def test_landed_events_round_trip_except_for_tabs_and_line_breaks(
    spark, odd_data, tmp_path
):
    inbox = Inbox(tmp_path)
    root = str(tmp_path / "archive")
    messages = read_table(odd_data, "tracker_messages")
    for batch in (messages[::2], messages[1::2], []):
        inbox.deliver(*batch)
        run_archive_landing(spark, inbox.feed, f"{tmp_path}/output", archive_root=root)

    events = collect_sorted_rows(
        parse_tracker_events(
            load_messages(spark, odd_data), fields=TRACKER_FIELDS
        ).select(*TRACKER_FIELDS)
    )
    expected = [
        tuple(value and re.sub("[\t\n\r]", " ", value) for value in event)
        for event in events
    ]
    scanned_rows = map(
        tuple,
        collect_sorted_rows(run_archive_scan(spark, root).select(*TRACKER_FIELDS)),
    )
    assert sorted(scanned_rows, key=repr) == sorted(expected, key=repr)
    assert spark.read.parquet(f"{tmp_path}/output/quarantine").count() == len(
        messages
    ) - len(events)


def test_jobs_sharing_a_root_preserve_history_and_replay_idempotently(
    spark, odd_data, delivery, tmp_path
):
    historical_rows = collect_reference_rows("archive/scanned_lines", odd_data)
    inbox = Inbox(tmp_path)
    for seconds in range(3):
        inbox.deliver(make_event(seconds, ip="landed"))
    for job in ("first", "second", "second"):
        run_archive_landing(
            spark, inbox.feed, f"{tmp_path}/{job}", archive_root=delivery
        )
        delete_last_commits(tmp_path / job)

    scanned_rows = collect_sorted_rows(run_archive_scan(spark, delivery))
    assert [row for row in scanned_rows if row.ip != "landed"] == historical_rows
    assert len(scanned_rows) == len(historical_rows) + 6
    assert (
        len(list(Path(delivery, "days=20240517/hours=12/ten_min=00").glob("part-*")))
        == 2
    )


def test_retry_completes_partially_failed_write(spark, odd_data, tmp_path, monkeypatch):
    lines_df = load_table(spark, odd_data, "archive_lines")
    original_rename = SharedPath.rename
    rename_calls = []

    def fail_on_third_rename(source, target):
        rename_calls.append(source)
        if len(rename_calls) == 3:
            raise OSError("made-up failure")
        original_rename(source, target)

    monkeypatch.setattr(SharedPath, "rename", fail_on_third_rename)
    with pytest.raises(OSError, match="made-up"):
        write_lines_idempotently(lines_df, str(tmp_path), "delivery")
    write_lines_idempotently(lines_df, str(tmp_path), "delivery")
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == collect_sorted_rows(
        lines_df
    )


def test_deduplication_and_partitioning_share_one_shuffle(
    spark, odd_data, tmp_path, capsys
):
    ArchiveTable(spark, str(tmp_path)).missing(load_archive(spark, odd_data)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_deduplication_shuffles_fewer_bytes_than_plain_distinct(
    spark, sample_data, tmp_path
):
    hits_df = load_archive(spark, sample_data)
    missing_df = ArchiveTable(spark, str(tmp_path)).missing(hits_df)
    baseline_df = hits_df.repartition("days").distinct()
    assert collect_sorted_rows(missing_df) == collect_sorted_rows(baseline_df)
    assert (
        0 < count_shuffled_bytes(missing_df) < 0.6 * count_shuffled_bytes(baseline_df)
    )


def test_edge_case_strings_are_deduplicated_and_preserved_byte_for_byte(
    spark, tmp_path
):
    # Synthetic values: delimiters, null markers and invalid UTF-8, including bytes that are valid only when concatenated.
    values = [
        None,
        b"",
        b"a",
        b"\x1f",
        b"a\x1f",
        b"\x1fa",
        b"\x1e",
        b"\\N",
        b"\t\n\x00",
        "é店🛒".encode(),
    ]
    pairs = list(
        product([*values, b"\xff", b"\xc3", b"\xa9", b"\xed\xa0\x80"], repeat=2)
    )
    partition_exprs = ["'20240516' AS days", "'12' AS hours", "'' AS ten_min"]
    df = spark.createDataFrame(pairs * 2, "ip binary, guid binary")
    df = df.selectExpr("string(ip) AS ip", "string(guid) AS guid", *partition_exprs)
    table = ArchiveTable(
        spark,
        str(tmp_path),
        "ip string, guid string, days string, hours string, ten_min string",
    )
    for batch_df in (df.limit(0), df.filter("ip < guid"), df):
        table.add_missing(batch_df)

    stored_rows = map(
        tuple,
        collect_sorted_rows(
            table.read().selectExpr("binary(ip) AS ip", "binary(guid) AS guid")
        ),
    )
    assert sorted(stored_rows, key=repr) == sorted(pairs, key=repr)


def make_numbered_lines(spark, num_rows: int, hours_expr: str):
    """Build a single-partition DataFrame of distinct lines for one day."""
    columns = [
        "string(id) AS line",
        "'20240516' AS days",
        f"{hours_expr} AS hours",
        "'00' AS ten_min",
    ]
    return spark.range(num_rows, numPartitions=1).selectExpr(*columns)


@pytest.mark.parametrize("hours", ["'12'", "string(nullif(id % 24, 0))"])
def test_copy_splits_large_partition_into_small_sorted_files(
    spark, tmp_path, monkeypatch, hours
):
    monkeypatch.setattr(archive_table, "_ROWS_PER_BUCKET", 100)
    lines_df = make_numbered_lines(spark, 3_000, hours).union(
        make_numbered_lines(spark, 10, hours)
    )
    table = ArchiveTable(spark, str(tmp_path), lines_df.schema.toDDL())
    table.copy_from(lines_df)

    hours_per_file = [
        pq.ParquetFile(file).read()["hours"].fill_null("").to_pylist()
        for file in get_data_file_mtimes(tmp_path)
    ]
    assert max(map(len, hours_per_file)) < 600
    assert all(file_hours == sorted(file_hours) for file_hours in hours_per_file)
    assert collect_sorted_rows(
        table.read().select(*lines_df.columns)
    ) == collect_sorted_rows(lines_df)


def test_appended_rows_are_sorted_by_time_partition_within_each_file(spark, tmp_path):
    lines_df = make_numbered_lines(spark, 3_000, "string(id % 24)")
    ArchiveTable(spark, str(tmp_path), lines_df.schema.toDDL()).add_missing(lines_df)
    (hours,) = [
        pq.ParquetFile(file).read()["hours"].to_pylist()
        for file in get_data_file_mtimes(tmp_path)
    ]
    assert hours == sorted(row.hours for row in collect_sorted_rows(lines_df))


def test_small_batch_is_deduplicated_against_large_partition_in_many_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive_table, "_ROWS_PER_BUCKET", 100)
    lines_df = make_numbered_lines(spark, 3_000, "'12'")
    table = ArchiveTable(spark, str(tmp_path), lines_df.schema.toDDL())
    table.copy_from(lines_df.filter("line >= 80"))

    missing_df = table.missing(lines_df.filter("line < 100"))
    assert missing_df.selectExpr("spark_partition_id()").distinct().count() > 10
    assert collect_sorted_rows(missing_df) == collect_sorted_rows(
        lines_df.filter("line < 80")
    )


def test_scan_prunes_partitions_outside_range(spark, odd_data, delivery):
    # These deliberately corrupt files would fail the scan if it opened them.
    for partition_dir in (
        "days=20240515/hours=23/ten_min=40",
        "days=20240516/hours=01/ten_min=00",
    ):
        Path(delivery, partition_dir).mkdir(parents=True, exist_ok=True)
        Path(delivery, partition_dir, "broken.txt.gz").write_text("not compressed")

    scanned_rows = collect_sorted_rows(
        run_archive_scan(spark, delivery, first="20240515/23/50", last="20240516/00")
    )
    expected = collect_reference_rows("archive/scanned_lines", odd_data)
    assert scanned_rows == [
        row
        for row in expected
        if ("20240515", "23", "50") <= row[-3:] <= ("20240516", "00", "50")
    ]
    assert scanned_rows


def test_scan_raises_on_missing_archive(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_archive_scan(spark, f"{tmp_path}/absent")


def test_merge_is_idempotent_and_append_only(spark, odd_data, delivery, tmp_path):
    target = tmp_path / "archive"
    quarantine = str(tmp_path / "quarantine")
    ArchiveTable(spark, str(target)).copy_from(load_archive(spark, odd_data))
    mtimes_before = get_data_file_mtimes(target)

    first_run_df = run_archive_merge(
        spark, delivery, str(target), quarantine=quarantine
    )
    assert_same_table(first_run_df, run_reference_sql("archive/merge_counts", odd_data))
    mtimes_after = get_data_file_mtimes(target)
    rerun_rows = collect_sorted_rows(
        run_archive_merge(spark, delivery, str(target), quarantine=quarantine)
    )

    assert mtimes_before.items() < mtimes_after.items()
    assert get_data_file_mtimes(target) == mtimes_after
    assert not any(row.inserted for row in rerun_rows)
    assert sum(row.copies for row in spark.read.parquet(quarantine).collect()) == sum(
        row.rejected for row in rerun_rows
    )


def test_refile_resumes_after_interruption_and_is_idempotent(spark, odd_data, tmp_path):
    source = get_table_path(odd_data, "tracker_archive")
    target = tmp_path / "repaired"
    run_archive_refile(spark, source, str(target))
    max(get_data_file_mtimes(target)).unlink()
    assert_same_table(
        run_archive_refile(spark, source, str(target)),
        run_reference_sql("archive/refile_counts", odd_data),
    )

    rerun_rows = collect_sorted_rows(
        run_archive_refile(spark, str(target), f"{tmp_path}/again")
    )
    assert all(
        row.rows_before == row.rows_after and row.moved_out == row.dropped == 0
        for row in rerun_rows
    )


def test_traffic_backfill_overwrites_previous_output(
    spark, sample_data, odd_data, tmp_path
):
    for data_dir in (sample_data, odd_data):
        result_df = run_app_traffic_backfill(
            spark, get_table_path(data_dir, "tracker_archive"), str(tmp_path)
        )
    assert_same_table(
        result_df, run_reference_sql("traffic/app_traffic_rollups", odd_data)
    )
