"""Tests for the state, lookup tables and sinks of the presence jobs across multiple batches."""

from datetime import date

import pytest

from clickwake.plans.presence.daily import (
    get_lookup_paths,
    run_member_presence,
    run_presence_backfill,
)
from clickwake.plans.presence.dashboards import run_store_presence
from clickwake.plans.presence.profiles import run_live_profiles, run_profile_merge
from clickwake.plans.presence.sightings import (
    run_last_seen,
    run_member_throttle,
    stream_member_throttle,
)
from clickwake.plans.presence.tuning import throttle_gap_sweep
from clickwake.plans.presence.visits import run_store_visits
from clickwake.sinks.folder_table import FolderTable
from clickwake.sources.feeds import TableFeed
from clickwake.sources.tables import get_table_path
from clickwake.streaming.options import CATCH_UP, DRAIN
from tests.support import (
    MEMBER_ID,
    START_MS,
    Inbox,
    at,
    make_event,
    make_message,
    collect_sorted_rows,
    collect_reference_rows,
    write_tables,
)

DAY_SECONDS = 86_400
OTHER_MEMBER_ID = "7000000002"
NEAR, FAR = "32.01,118", "33,118"


def sighting(seconds, client_ms=None, userid=MEMBER_ID, **fields):
    return make_event(seconds, client_ms, userid=userid, **fields)


def update(update_id, seconds, **profile):
    return {
        "update_id": update_id,
        "updated_at": at(seconds),
        "removed": not profile,
        "userid": MEMBER_ID,
        **profile,
    }


@pytest.fixture
def lookups(tmp_path):
    profiles = [{"userid": MEMBER_ID, "storeid": "0001", "fsbabyage": "12"}]
    stores = [{"storeid": "0001", "latitude": "32", "longitude": "118"}]
    return get_lookup_paths(
        write_tables(
            tmp_path / "data", member_profiles=profiles, store_locations=stores
        )
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes input messages, runs a job and collects its sorted result rows."""
    inbox = Inbox(tmp_path)

    def run_job(job, *rows, options=CATCH_UP, **job_kwargs):
        inbox.deliver(*rows)
        return collect_sorted_rows(
            job(spark, inbox.feed, f"{tmp_path}/output", options=options, **job_kwargs)
        )

    return run_job


def test_throttle_measures_gap_from_last_accepted_sighting(deliver):
    deliver(run_member_throttle, sighting(0, 1))
    deliver(run_member_throttle, sighting(19, 5_000), sighting(20, 305_000))
    accepted = deliver(
        run_member_throttle, sighting(40, 305_001), sighting(41, 6_000), options=DRAIN
    )
    assert [(row.slot_end, row.fronttime - START_MS) for row in accepted] == [
        (at(20), 5_000),
        (at(60), 305_001),
    ]


def test_throttle_matches_reference_when_days_span_many_chunks(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr("clickwake.operators.running._CHUNK_BITS", 3)
    monkeypatch.setattr("clickwake.operators.throttle._STEPS_PER_UNION", 3)
    assert collect_sorted_rows(
        stream_member_throttle(spark, odd_data)
    ) == collect_reference_rows("presence/accepted_sightings", odd_data)
    assert collect_sorted_rows(
        throttle_gap_sweep(spark, odd_data)
    ) == collect_reference_rows("presence/throttle_costs", odd_data)


def test_throttle_evicts_state_for_past_days(spark, deliver, tmp_path):
    def read_state_keys():
        return collect_sorted_rows(
            FolderTable.find(spark, f"{tmp_path}/output/throttle_state")
            .read()
            .select("dt", "userid")
        )

    deliver(run_member_throttle, sighting(0), sighting(60))
    assert read_state_keys() == [("2024-05-17", MEMBER_ID)]
    deliver(
        run_member_throttle,
        sighting(DAY_SECONDS - 60, userid=OTHER_MEMBER_ID),
        sighting(DAY_SECONDS, userid=OTHER_MEMBER_ID),
    )
    assert read_state_keys() == [("2024-05-18", OTHER_MEMBER_ID)]


def test_guest_events_alone_trigger_member_output_and_state_expiry_by_default(
    spark, lookups, tmp_path
):
    inbox = Inbox(tmp_path)
    output_dir = f"{tmp_path}/output"

    def online_members_after(*rows):
        inbox.deliver(*rows)
        presence = run_member_presence(
            spark, TableFeed(inbox.feed.path), output_dir, **lookups
        )
        return [row.userid for row in collect_sorted_rows(presence)]

    assert online_members_after(sighting(0), make_event(619)) == []
    assert online_members_after(make_event(620)) == [MEMBER_ID]
    state = FolderTable.find(spark, f"{output_dir}/throttle_state")
    assert state.read().count() == 1
    assert online_members_after(make_event(DAY_SECONDS)) == [MEMBER_ID]
    assert state.read().isEmpty()


def test_store_change_removes_member_from_previous_summary_group(
    deliver, lookups, tmp_path
):
    assert [
        row.storeid
        for row in deliver(run_store_presence, sighting(0), make_event(20), **lookups)
    ] == ["0001"]
    updated_lookups = get_lookup_paths(
        write_tables(tmp_path / "later", member_profiles=[{"userid": MEMBER_ID}])
    )
    assert deliver(
        run_store_presence, sighting(400), make_event(420), **updated_lookups
    ) == [("2024-05-17", None, "4", 1, 0, 0)]


def test_last_seen_is_monotonic_and_evicts_expired_state(spark, deliver, tmp_path):
    deliver(run_last_seen, sighting(0, 9_000))
    assert deliver(run_last_seen, sighting(5, 8_000)) == [
        (f"CURT_20240517_{MEMBER_ID}", START_MS + 9_000, at(0), False)
    ]
    assert [
        row.expired for row in deliver(run_last_seen, sighting(2 * DAY_SECONDS))
    ] == [True, False]
    assert (
        spark.read.format("statestore")
        .load(f"{tmp_path}/output/_checkpoints/main")
        .count()
        == 1
    )


def test_presence_quarantines_only_unparseable_payloads_and_invalid_member_events(
    spark, deliver, lookups, tmp_path
):
    # The truncated payload is synthetic.
    invalid_messages = [make_message(0, '{"userid":'), sighting(1, fronttime="soon")]
    invalid_guest_event = make_event(2, userid="guest", fronttime="soon")
    assert (
        deliver(
            run_member_presence,
            *invalid_messages,
            invalid_guest_event,
            options=DRAIN,
            **lookups,
        )
        == []
    )
    quarantine = spark.read.parquet(f"{tmp_path}/output/quarantine")
    assert collect_sorted_rows(quarantine.select("arrived_at", "reason")) == [
        (at(0), "not_object"),
        (at(1), "bad_fronttime"),
    ]


def test_presence_uses_latest_profiles_from_merge_job(
    spark, deliver, lookups, tmp_path
):
    updates = Inbox(tmp_path, "profile_updates")

    def presence_after(profile_update, seconds):
        updates.deliver(profile_update)
        run_profile_merge(
            spark, updates.feed, f"{tmp_path}/cache", profiles=lookups["profiles"]
        )
        sightings = [sighting(seconds, coordinate=NEAR), sighting(seconds + 60)]
        [row] = deliver(
            run_member_presence,
            *sightings,
            **lookups | {"profiles": f"{tmp_path}/cache/profiles"},
        )
        return row.storeid, row.usertyper, row.isornot

    assert presence_after(update(1, 0, storeid="0001", fsbabyage="13"), 0) == (
        "0001",
        "2",
        1,
    )
    assert presence_after(update(2, 500), 1_000) == ("0000", "4", 0)
    assert presence_after(update(3, 499, storeid="0001"), 2_000) == ("0000", "4", 0)


def test_later_profile_updates_never_change_earlier_sightings(
    deliver, lookups, tmp_path
):
    updates = Inbox(tmp_path, "profile_updates")
    table_paths = {"profiles": lookups["profiles"], "updates": str(updates.folder)}
    deliver(run_live_profiles, sighting(0), sighting(60), **table_paths)
    updates.deliver(update(1, 1_000, storeid="0002"), update(2, 1_001))
    rows = deliver(run_live_profiles, sighting(1_000), options=DRAIN, **table_paths)
    assert [(row.update_id, row.storeid) for row in rows] == [
        (None, "0001"),
        (1, "0002"),
    ]


def test_visits_are_emitted_on_close_with_stable_visit_numbers(deliver, lookups):
    def visits_after(*events, **job_kwargs):
        rows = [
            sighting(seconds, userid=userid, coordinate=coordinate)
            for seconds, coordinate, userid in events
        ]
        return [
            (row.visit_no, *row[3:])
            for row in deliver(run_store_visits, *rows, **lookups, **job_kwargs)
        ]

    assert (
        visits_after((0, NEAR, MEMBER_ID), (10, NEAR, MEMBER_ID), (20, NEAR, MEMBER_ID))
        == []
    )
    assert visits_after(
        (20, NEAR, MEMBER_ID), (30, FAR, MEMBER_ID), (40, FAR, MEMBER_ID)
    ) == [(1, at(0), at(20), 4)]
    assert visits_after((50, NEAR, MEMBER_ID), (60, FAR, OTHER_MEMBER_ID))[1:] == []
    assert visits_after((1_851, FAR, OTHER_MEMBER_ID), (1_860, FAR, OTHER_MEMBER_ID))[
        1:
    ] == [(2, at(50), at(50), 1)]
    assert visits_after((1_900, NEAR, MEMBER_ID), options=DRAIN)[2:] == [
        (3, at(1_900), at(1_900), 1)
    ]
    assert len(visits_after(options=DRAIN)) == 3


def test_backfill_overwrites_only_its_date_range(spark, odd_data, empty_data, tmp_path):
    def backfill(data_dir, **date_range):
        archive_path = get_table_path(data_dir, "tracker_archive")
        return collect_sorted_rows(
            run_presence_backfill(
                spark,
                archive_path,
                str(tmp_path),
                **get_lookup_paths(odd_data),
                **date_range,
            )
        )

    day = date(2024, 5, 15)
    expected = collect_reference_rows("presence/archived_presence", odd_data)
    assert backfill(odd_data, last_day=day) == [
        row for row in expected if row.dt <= str(day)
    ]
    assert backfill(odd_data, first_day=day) == expected
    assert backfill(empty_data, first_day=day, last_day=day) == [
        row for row in expected if row.dt != str(day)
    ]
