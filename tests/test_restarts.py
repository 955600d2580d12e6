"""Streaming jobs must produce the same tables regardless of batch boundaries, restarts and crashes."""

from pathlib import Path

import pytest

from clickwake.plans import catalog
from clickwake.plans.archive.text_files import compute_partition_sizes
from clickwake.plans.sensors import sensor_sql
from clickwake.plans.tracker import stream_sql
from clickwake.sources.tables import get_table_path
from clickwake.streaming.options import CATCH_UP, DRAIN
from tests.support import (
    Inbox,
    assert_same_table,
    make_event,
    read_table,
    collect_sorted_rows,
    run_reference_sql,
)

JOBS = catalog.discover_jobs()

LOOKUPS = {
    "profiles": "member_profiles",
    "stores": "store_locations",
    "updates": "profile_updates",
}

# Job name -> (input table, reference SQL statement, *lookup parameter names).
CASES = {
    "ip_traffic": ("tracker_messages", "risk/ip_traffic"),
    "busiest_ip": ("tracker_messages", "risk/busiest_ip"),
    "attack_episodes": ("tracker_messages", "risk/attack_episodes"),
    "ip_blocking": ("tracker_messages", "risk/blocked_events"),
    "abandoned_carts": ("tracker_messages", "journeys/abandoned_carts", "profiles"),
    "token_rate": ("tracker_messages", "words/token_rates"),
    "quarantine": ("tracker_messages", "tracker/quarantined_messages"),
    "drop_resends": ("tracker_messages", "tracker/messages_without_resends"),
    "platform_events": ("tracker_messages", "tracker/platform_events"),
    "stream_sql": ("tracker_messages", "tracker/network_mix"),
    "archive_landing": ("tracker_messages", "archive/landed_folder_sizes"),
    "member_throttle": ("tracker_messages", "presence/accepted_sightings"),
    "last_seen": ("tracker_messages", "presence/last_seen"),
    "member_presence": (
        "tracker_messages",
        "presence/member_presence",
        "profiles",
        "stores",
    ),
    "store_presence": (
        "tracker_messages",
        "presence/store_summary",
        "profiles",
        "stores",
    ),
    "store_visits": ("tracker_messages", "presence/store_visits", "profiles", "stores"),
    "members_online": ("tracker_messages", "presence/members_online", "profiles"),
    "live_profiles": (
        "tracker_messages",
        "presence/profiles_on_arrival",
        "profiles",
        "updates",
    ),
    "profile_merge": ("profile_updates", "presence/merged_profiles", "profiles"),
    "sensor_average": ("sensor_lines", "sensors/room_averages"),
    "sensor_sql": ("sensor_lines", "sensors/room_readings"),
    "sensor_statistics": ("sensor_lines", "sensors/room_statistics"),
    "sensor_silence": ("sensor_lines", "sensors/silences"),
    "word_count": ("text_lines", "words/word_counts"),
    "trending_words": ("text_lines", "words/trending_words"),
}

STATEMENTS = {
    "stream_sql": stream_sql.NETWORK_MIX_STATEMENTS,
    "event_time_sql": stream_sql.APP_ADDRESS_STATEMENTS,
    "sensor_sql": sensor_sql.ROOM_STATEMENTS,
}

# Jobs whose windows close on client event time, with their input tables and reference SQL statements.
EVENT_TIME_CASES = {
    "app_traffic": ("tracker_messages", "traffic/app_traffic"),
    "total_hits": ("tracker_messages", "traffic/total_hits"),
    "event_time_sql": ("tracker_messages", "tracker/app_address_hits"),
}


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", [*EVENT_TIME_CASES, "bounded_lateness", "app_visitors"])
def test_on_time_events_survive_restarts_and_batch_replay(
    spark, tmp_path_factory, side_by_side, job
):
    def check(job):
        rows = [
            make_event(
                7 * n, appid=str(1 + n % 3), ip=f"10.0.0.{n % 40}", guid=f"g{n % 9}"
            )
            for n in range(300)
        ]
        inbox, run_job = make_inbox_and_runner(
            spark, "", tmp_path_factory.mktemp(job), job
        )
        inbox.deliver(*rows)
        interrupted_result = run_with_interruptions(
            rows, *make_inbox_and_runner(spark, "", tmp_path_factory.mktemp(job), job)
        )
        assert collect_sorted_rows(interrupted_result) == collect_sorted_rows(
            run_job(DRAIN)
        )
        assert sum(row.hits for row in collect_sorted_rows(interrupted_result)) == len(
            rows
        )

    side_by_side(check)


def assert_restarts_match_sql(spark, data_dir: str, work_dir: Path, job: str) -> None:
    table, statement, *_ = CASES[job]
    # Batch boundaries fall inside windows and between rows with equal timestamps. Profile updates stay out of order.
    rows = sorted(read_table(data_dir, table), key=lambda row: row.get("arrived_at", 0))
    result = run_with_interruptions(
        rows, *make_inbox_and_runner(spark, data_dir, work_dir, job)
    )
    assert_same_table(
        compute_partition_sizes(result) if job == "archive_landing" else result,
        run_reference_sql(statement, data_dir),
    )


def make_inbox_and_runner(
    spark, data_dir: str, work_dir: Path, job: str, **feed_settings
):
    """Return an inbox and a function that runs the job on it with the given options."""
    table, _, *lookups = CASES.get(job, ("tracker_messages", None))
    inbox = Inbox(work_dir, table, **feed_settings)
    job_kwargs = {name: get_table_path(data_dir, LOOKUPS[name]) for name in lookups}
    if job in STATEMENTS:
        job_kwargs["statements"] = STATEMENTS[job]
    return inbox, lambda options: JOBS[job](
        spark, inbox.feed, f"{work_dir}/output", options=options, **job_kwargs
    )


def run_with_interruptions(rows: list[dict], inbox: Inbox, run_job):
    first_split = len(rows) * 2 // 5
    second_split = len(rows) * 3 // 5
    inbox.deliver(*rows[:first_split])
    run_job(CATCH_UP)
    inbox.deliver(*rows[first_split:second_split])
    run_job(CATCH_UP)
    delete_last_commits(inbox.folder.parent / "output")
    inbox.deliver(*rows[second_split:])
    return run_job(DRAIN)
