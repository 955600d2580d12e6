"""Tests for window finalization, late data handling and streaming sources. Corrupted payloads are synthetic."""

import os
import statistics
import threading
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwake import schemas
from clickwake.operators.statements import find_referenced_columns
from clickwake.plans.risk.address_streams import run_attack_episodes, run_ip_traffic
from clickwake.plans.risk.blocking import run_ip_blocking
from clickwake.plans.sensors.sensor_sql import run_sensor_sql
from clickwake.plans.sensors.silence import run_sensor_silence
from clickwake.plans.sensors.temperatures import run_sensor_average
from clickwake.plans.tracker.cleaning import run_drop_resends, run_quarantine
from clickwake.plans.tracker.stream_sql import NETWORK_MIX_STATEMENTS, run_stream_sql
from clickwake.plans.traffic.apps import run_app_traffic
from clickwake.plans.traffic.lateness import (
    count_dropped_events,
    run_bounded_lateness,
    run_late_message_audit,
    stream_bounded_lateness,
)
from clickwake.plans.traffic.live_clock import live_clock_windows
from clickwake.plans.words.counts import run_token_rate, run_word_count
from clickwake.sinks.folder_table import FolderTable
from clickwake.sources.feeds import TableFeed, TextFeed, TopicDumpFeed, TopicFeed
from clickwake.sources.tables import load_messages
from clickwake.streaming.job import StreamJob
from clickwake.streaming.options import CATCH_UP, DRAIN, Clock, Mode, RunOptions
from clickwake.streaming.replay import replay_in_order
from tests.support import (
    START_MS,
    Inbox,
    at,
    make_event,
    line,
    make_message,
    collect_sorted_rows,
    collect_reference_rows,
)

YEAR_MS = 365 * 86_400_000


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def script(spark, tmp_path, output):
    """Return a factory for runners that append input rows, run a job and return its sorted result rows."""

    def make_runner(job, table="tracker_messages", **job_kwargs):
        inbox = Inbox(tmp_path, table)

        def run_job(*rows, options=CATCH_UP):
            inbox.deliver(*rows)
            return collect_sorted_rows(
                job(spark, inbox.feed, output, options=options, **job_kwargs)
            )

        return run_job

    return make_runner


def test_window_is_emitted_once_when_event_time_passes_its_end(script):
    run_job = script(run_app_traffic)
    assert run_job(make_event(1), make_event(29.999)) == []
    assert run_job(make_event(30)) == [(1, at(30), 2)]
    assert run_job(make_event(31, client_ms=2_000), options=DRAIN) == [
        (1, at(30), 2),
        (1, at(60), 1),
    ]


def test_invalid_and_future_dated_events_do_not_close_windows(spark, script, output):
    run_job = script(run_app_traffic)
    assert (
        run_job(
            make_event(1),
            make_event(100, appid="0"),
            make_message(100, "{cut"),
            make_event(2, client_ms=YEAR_MS),
        )
        == []
    )
    assert run_job(make_event(3), options=DRAIN) == [
        (1, at(30), 2),
        (1, at(YEAR_MS / 1000 + 30), 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine").select("reason")
    ) == [("bad_appid",), ("not_object",)]


def test_bounded_lateness_applies_exact_watermark_delay_and_counts_dropped_events(
    spark, script, output
):
    run_job = script(run_bounded_lateness)
    assert run_job(make_event(1), make_event(33.499)) == []
    assert run_job(
        make_event(34, client_ms=2_000), make_event(34, client_ms=33_500)
    ) == [(1, at(30), 2)]
    assert run_job(*(make_event(35, client_ms=3_000) for _ in range(3))) == [
        (1, at(30), 2)
    ]
    assert collect_sorted_rows(count_dropped_events(spark, output)) == [(1, at(30), 3)]


def test_bounded_lateness_keeps_all_on_time_events(spark, data_dir):
    hits_by_window = {
        row[:2]: row.hits
        for row in collect_sorted_rows(stream_bounded_lateness(spark, data_dir))
    }
    expected_bounds = collect_reference_rows(
        "traffic/on_time_and_full_counts", data_dir
    )
    assert hits_by_window.keys() <= {row[:2] for row in expected_bounds}
    assert all(
        row.on_time <= hits_by_window.get(row[:2], 0) <= row.offered
        for row in expected_bounds
    )
    assert sum(hits_by_window.values()) < sum(row.offered for row in expected_bounds)


def test_hits_and_dropped_events_sum_to_input_count(spark, odd_data, tmp_path, output):
    input_dir = str(tmp_path / "inbox")
    for options in replay_in_order(
        load_messages(spark, odd_data), input_dir, deliveries=4
    ):
        traffic_df = run_bounded_lateness(
            spark, TableFeed(input_dir), output, options=options
        )
    totals_df = (
        traffic_df.union(count_dropped_events(spark, output))
        .groupBy("appid", "window_end")
        .sum("hits")
    )
    expected = collect_reference_rows("traffic/on_time_and_full_counts", odd_data)
    assert collect_sorted_rows(totals_df) == [
        (*row[:2], row.offered) for row in expected
    ]


def test_late_message_audit_retains_payloads_for_reprocessing(spark, tmp_path, output):
    inbox = Inbox(tmp_path)
    late_event = make_event(32, client_ms=29_999)
    inbox.deliver(make_event(1), make_event(31), late_event, late_event)
    audit_df = run_late_message_audit(spark, str(inbox.folder), output)
    assert collect_sorted_rows(audit_df.select("payload", "copies", "late_ms")) == [
        (late_event["payload"], 2, 1_000)
    ]


def test_draining_rate_limited_feed_waits_for_last_file(spark, tmp_path, output):
    inbox = Inbox(tmp_path, batch_limit=1, disorder_seconds=600)
    for seconds in (70, 10, 20):
        inbox.deliver(make_event(seconds, ip="a"))
    assert collect_sorted_rows(
        run_ip_traffic(spark, inbox.feed, output, options=DRAIN)
    ) == [("a", at(60), 2), ("a", at(120), 1)]


def test_each_row_is_either_counted_or_written_to_late_output(spark, script, output):
    run_job = script(run_ip_traffic)
    run_job(make_event(10, ip="a"), make_event(70, ip="a"))
    late_event = make_event(59.999, ip="a")
    out_of_order_event = make_event(60, ip="a")
    run_job(late_event, out_of_order_event)
    assert run_job(late_event, options=DRAIN) == [("a", at(60), 1), ("a", at(120), 2)]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/late"))
        == [tuple(late_event.values())] * 2
    )


def test_quarantine_and_result_share_single_source_scan(spark, tmp_path, output):
    inbox = Inbox(tmp_path)
    read_count = spark.sparkContext.accumulator(0)
    inbox.deliver(make_event(1), make_event(2), make_message(3, "{cut"))

    class CountingFeed(TableFeed):
        def stream(self, spark):
            count_reads_udf = F.udf(
                lambda payload: read_count.add(1) or payload
            ).asNondeterministic()
            return (
                super().stream(spark).withColumn("payload", count_reads_udf("payload"))
            )

    assert collect_sorted_rows(
        run_app_traffic(spark, CountingFeed(str(inbox.folder)), output, options=DRAIN)
    ) == [(1, at(30), 2)]
    assert spark.read.parquet(f"{output}/quarantine").count() == 1
    assert read_count.value == 3


@pytest.mark.parametrize("job, kept", [(run_ip_blocking, 4), (run_drop_resends, 5)])
def test_initial_backlog_is_read_once_and_late_rows_are_retained_after_restart(
    spark, script, output, monkeypatch, job, kept
):
    progress_updates = []
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress_updates.extend(query.recentProgress)
        or original_stop(query),
    )
    run_job = script(job)
    duplicate_event = make_event(1, ip="a")
    late_event = make_event(9, ip="b")
    backlog = [
        duplicate_event,
        duplicate_event,
        make_event(2, ip=""),
        make_event(3, ip=None),
        make_message(4, None),
        make_message(5, ""),
        make_message(6, "{cut"),
    ]

    result = run_job(*backlog, options=DRAIN)
    assert len(result) == kept
    assert sum(
        progress.sources[0].numInputRows for progress in progress_updates
    ) == len(backlog)
    assert run_job(late_event, options=DRAIN) == result
    assert collect_sorted_rows(spark.read.parquet(f"{output}/late")) == [
        tuple(late_event.values())
    ]


def test_rejects_table_written_with_different_checkpoint(spark, tmp_path):
    inbox = Inbox(tmp_path)
    raw_output_path = f"{tmp_path}/copy"
    inbox.deliver(make_event(1))
    run_token_rate(spark, inbox.feed, f"{tmp_path}/first", raw_output=raw_output_path)
    with pytest.raises(ValueError, match="another checkpoint"):
        run_token_rate(
            spark, inbox.feed, f"{tmp_path}/second", raw_output=raw_output_path
        )
    (tmp_path / "first/_checkpoints").rename(tmp_path / "old_checkpoints")
    with pytest.raises(ValueError, match="another checkpoint"):
        run_token_rate(spark, inbox.feed, f"{tmp_path}/first")


def test_live_clock_trigger_interval_divides_window_duration(
    spark, tmp_path, monkeypatch
):
    trigger_intervals = []
    live_options = RunOptions(Mode.LIVE, Clock.LIVE)
    monkeypatch.setattr(
        "clickwake.streaming.job.run_queries",
        lambda *args: trigger_intervals.append(args[-1]),
    )
    message_feed = Inbox(tmp_path).feed
    line_feed = Inbox(tmp_path, "text_lines").feed
    run_token_rate(spark, message_feed, f"{tmp_path}/a", options=live_options)
    run_word_count(spark, line_feed, f"{tmp_path}/b", options=live_options)
    run_ip_traffic(spark, message_feed, f"{tmp_path}/c", options=live_options)
    run_word_count(spark, line_feed, f"{tmp_path}/d", options=RunOptions(Mode.LIVE))
    assert trigger_intervals == [1, 5, 20, 20]
    with pytest.raises(ValueError, match="must divide"):
        run_word_count(
            spark,
            line_feed,
            f"{tmp_path}/e",
            options=RunOptions(Mode.LIVE, Clock.LIVE, interval_seconds=20),
        )


def test_live_clock_with_default_trigger_reports_rate_of_constant_feed(spark, output):
    class ConstantRateFeed(TableFeed):
        def stream(self, spark):
            rate_df = (
                spark.readStream.format("rate")
                .options(rowsPerSecond=10, numPartitions=1)
                .load()
            )
            return rate_df.selectExpr("timestamp AS arrived_at", "'tick' AS line")

    threading.Timer(
        32, lambda: [query.stop() for query in spark.streams.active]
    ).start()
    windows = collect_sorted_rows(
        run_word_count(
            spark,
            ConstantRateFeed(""),
            output,
            options=RunOptions(Mode.LIVE, Clock.LIVE),
        )
    )
    assert statistics.median(count for *_, count in windows) == pytest.approx(
        50, abs=10
    )


def test_drained_job_cannot_resume(script):
    run_job = script(run_word_count, "text_lines")
    assert (
        run_job(line(0, "a"), options=DRAIN)
        == run_job(options=DRAIN)
        == [("a", at(5), 1)]
    )
    with pytest.raises(ValueError, match="drained"):
        run_job(line(9, "b"))


def test_sink_failure_stops_all_queries(spark, tmp_path, output):
    inbox = Inbox(tmp_path)
    inbox.deliver(make_event(0))
    original_conf = spark.conf.getAll
    job = StreamJob(
        spark, inbox.feed, output, RunOptions(Mode.LIVE, interval_seconds=0.1)
    )
    job.copy("copy", job.input())
    job.each_batch("broken", job.input(), lambda batch_df, batch_id: 1 / 0)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        job.run()
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_live_clock_closes_windows_while_feed_is_idle(spark, odd_data):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    rows = collect_sorted_rows(live_clock_windows(spark, odd_data))
    totals, expected = Counter(), Counter()
    for metric, key, _, total in rows:
        totals[metric, key] += total
    reference_queries = {
        "ip": "risk/ip_traffic",
        "token": "words/token_rates",
        "word": "words/word_counts",
    }
    for metric, query_name in reference_queries.items():
        for key, _, total in collect_reference_rows(query_name, odd_data):
            expected[metric, key] += total
    assert totals == expected
    assert all(
        started_at < row.window_end < datetime.now(UTC).replace(tzinfo=None)
        for row in rows
    )


def test_open_attack_episode_persists_across_restarts(script):
    run_job = script(run_attack_episodes, rate_limit=2)

    def make_hits(minute, count):
        return [make_event(minute * 60, ip="a") for _ in range(count)]

    assert run_job(*make_hits(0, 2), *make_hits(1, 1)) == []
    assert run_job(*make_hits(1, 2), *make_hits(2, 1)) == []
    assert run_job(*make_hits(3, 2)) == [("a", at(0), at(120), 5, 3)]
    assert run_job(options=DRAIN)[1:] == [("a", at(180), at(240), 2, 2)]


def test_only_unexpired_counts_are_saved_to_state_and_still_trigger_blocking(
    spark, script, output
):
    run_job = script(run_ip_blocking, rate_limit=2)
    old_events = [make_event(0, ip="old"), make_event(0, ip=""), make_event(0, ip=None)]
    later_events = [
        make_event(60, ip="old"),
        make_event(60, ip=""),
        make_event(60, ip=None),
        make_event(599, ip="quiet"),
    ]
    run_job(
        *old_events * 2,
        *later_events,
        *[make_event(600, ip="recent")] * 2,
        make_message(1_201, None),
    )
    state_history_df = spark.read.parquet(f"{output}/minutes/rows-*/part=*/*.parquet")
    assert collect_sorted_rows(state_history_df.select("ip", "hits")) == [("recent", 2)]

    block_decisions = run_job(
        make_event(1_259, ip="recent"), make_event(1_260, ip="recent"), options=DRAIN
    )
    assert len(block_decisions) == 14
    assert [
        (row.arrived_at, row.ip, row.blocked_until)
        for row in block_decisions
        if row.blocked
    ] == [
        (at(60), "old", at(660)),
        (at(1_259), "recent", at(1_260)),
    ]


def test_minute_window_split_by_restart_still_reaches_rate_limit(script):
    run_job = script(run_ip_blocking, rate_limit=2, block_seconds=30)
    assert len(run_job(make_event(0, ip="a"), make_message(10, None))) == 1
    block_decisions = run_job(
        make_event(59, ip="a"),
        make_event(89, ip="a"),
        make_event(90, ip="a"),
        options=DRAIN,
    )
    assert [row.blocked_until for row in block_decisions] == [None, None, at(90), None]


def test_duplicate_at_ttl_boundary_is_dropped_after_restart(script):
    run_job = script(run_drop_resends)
    run_job(make_message(0, "a"), make_message(600, "b"))
    run_job(make_message(600, "a"), make_message(1_200, "a"))
    deduplicated_rows = run_job(make_message(1_800.001, "a"), options=DRAIN)
    assert [row[2:] for row in deduplicated_rows] == [
        (at(0), "a"),
        (at(600), "b"),
        (at(1_800.001), "a"),
    ]


def test_new_payload_is_emitted_immediately_and_evicted_from_state_after_ttl(
    spark, script, output
):
    run_job = script(run_drop_resends)
    assert [
        row.payload for row in run_job(make_message(0, "a"), make_message(20, None))
    ] == ["a"]
    state_table = FolderTable.find(spark, f"{output}/seen")
    assert collect_sorted_rows(state_table.read().select("last_at")) == [(at(0),)]
    run_job(make_message(1_220, None))
    assert state_table.read().isEmpty()


def test_only_unexpired_digests_are_saved_to_state_and_still_deduplicate(
    spark, script, output
):
    run_job = script(run_drop_resends)
    old_messages = [make_message(0, "old"), make_message(1, ""), make_message(2, None)]
    run_job(
        *old_messages * 2,
        make_message(599.999, "old"),
        make_message(600, "edge"),
        make_message(1_199, "recent"),
        make_message(1_220, None),
    )
    state_history_df = spark.read.parquet(f"{output}/seen/rows-*/part=*/*.parquet")
    assert collect_sorted_rows(state_history_df.select("last_at")) == [
        (at(600),),
        (at(1_199),),
    ]

    deduplicated_rows = run_job(
        make_message(1_221, "old"), make_message(1_799, "recent"), options=DRAIN
    )
    assert [row.payload for row in deduplicated_rows] == [
        "old",
        "",
        "edge",
        "recent",
        "old",
    ]


def test_sensor_silence_is_reported_while_open_and_updated_when_readings_resume(script):
    run_job = script(run_sensor_silence, "sensor_lines")
    hall_readings = [line(seconds, "hall,20") for seconds in range(0, 301, 30)]
    assert (
        run_job(line(0, "cellar,20"), line(50, "cellar,NaN"), *hall_readings[:4]) == []
    )
    assert run_job(hall_readings[4]) == [("cellar", at(0), None, 90_000)]
    assert run_job(line(130, "cellar,20"), hall_readings[5]) == [
        ("cellar", at(0), at(130), 130_000)
    ]


def test_sql_filters_do_not_keep_windows_open(script):
    statements = {
        "ios": "SELECT arrived_at FROM tracker_stream WHERE platform RLIKE '0{1}3' AND year(arrived_at) = 2024;",
        "load": "SELECT window.end, count(*) AS hits FROM ios GROUP BY window(arrived_at, '10 seconds')",
    }
    run_job = script(run_stream_sql, statements=statements, fields=["platform"])
    assert run_job(make_event(1, platform="03"), make_event(11, platform="04")) == [
        (at(10), 1)
    ]
    assert run_job(make_event(12, platform="03"), options=DRAIN) == [
        (at(10), 1),
        (at(20), 1),
    ]


def test_sql_decodes_only_referenced_fields():
    assert find_referenced_columns(NETWORK_MIX_STATEMENTS, schemas.TRACKER_FIELDS) == [
        "ip",
        "platform",
        "nettype",
    ]
    assert (
        len(
            find_referenced_columns(
                {"all": "SELECT t.* FROM tracker_stream t"}, schemas.TRACKER_FIELDS
            )
        )
        == 31
    )


def test_stateless_sensor_query_does_not_require_window(script):
    run_job = script(
        run_sensor_sql,
        "sensor_lines",
        statements={"hot": "SELECT * FROM sensors WHERE temperature > 30"},
    )
    assert run_job(line(1, "hall,31"), line(2, "hall,30"), line(3, "hall")) == [
        ("hall", 31.0, at(1))
    ]


def test_side_outputs_account_for_every_message(spark, odd_data, tmp_path):
    feed = TableFeed.of(odd_data, "tracker_messages")
    messages = collect_sorted_rows(load_messages(spark, odd_data))
    quarantined_df = run_quarantine(spark, feed, f"{tmp_path}/screen")
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/screen/clean").union(
                quarantined_df.drop("reason")
            )
        )
        == messages
    )
    run_token_rate(spark, feed, f"{tmp_path}/tokens", raw_output=f"{tmp_path}/copy")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/copy")) == messages


def test_text_feed_uses_file_modification_time_as_arrival_time(spark, tmp_path, output):
    (input_dir := tmp_path / "lines").mkdir()
    (input_dir / "first.txt").write_text("hall,20\n\nhall,23\n")
    os.utime(input_dir / "first.txt", (START_MS / 1000 + 3,) * 2)
    assert collect_sorted_rows(
        run_sensor_average(spark, TextFeed(str(input_dir)), output, options=DRAIN)
    ) == [("hall", at(10), 21.5)]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine")) == [
        (at(3), "", "empty")
    ]


def test_kafka_records_are_decoded_into_messages(spark, tmp_path, output):
    records_df = spark.createDataFrame(
        [(None, 3, 7), (b"caf\xc3\xa9 \xff", 3, 8)],
        "value binary, partition int, offset bigint",
    )
    records_df.selectExpr(
        "*", f"timestamp_millis({START_MS}) AS timestamp"
    ).write.parquet(f"{tmp_path}/dump")
    assert collect_sorted_rows(
        run_quarantine(spark, TopicDumpFeed(f"{tmp_path}/dump"), output)
    ) == [
        (3, 7, at(0), "empty", None),
        (3, 8, at(0), "not_object", "café \N{REPLACEMENT CHARACTER}"),
    ]


def test_topic_feed_starts_from_latest_offsets(spark):
    feed = TopicFeed(
        "broker.example:9092",
        "hits",
        batch_limit=500,
        extra_options={"kafka.security.protocol": "SSL"},
    )
    assert feed.options(spark) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "hits",
        "startingOffsets": "latest",
        "minPartitions": "4",
        "maxOffsetsPerTrigger": "500",
    }
