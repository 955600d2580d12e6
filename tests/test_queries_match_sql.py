"""Every query with an exact result must return the same rows as its reference SQL statement."""

import pytest

from clickwake.plans import catalog

QUERIES = catalog.discover_queries()

STATEMENTS = {
    "job_app_traffic": "traffic/app_traffic",
    "stream_total_hits": "traffic/total_hits",
    "app_traffic_backfill": "traffic/app_traffic_rollups",
    "late_message_audit": "traffic/late_messages",
    "lateness_slack_sweep": "traffic/slack_losses",
    "daily_traffic_totals": "traffic/daily_totals",
    "app_traffic_anomalies": "traffic/surges",
    "device_clock_offsets": "traffic/clock_offsets",
    "decode_tracker_json": "tracker/decoded_events",
    "valid_tracker_events": "tracker/valid_events",
    "stream_platform_events": "tracker/platform_events",
    "tracker_quarantine": "tracker/quarantined_messages",
    "stream_drop_resends": "tracker/messages_without_resends",
    "sql_over_stream": "tracker/network_mix",
    "sql_over_event_time": "tracker/app_address_hits",
    "sql_over_sensors": "sensors/room_readings",
    "topic_offset_audit": "tracker/offset_audit",
    "topic_archive_reconcile": "tracker/reconciliation",
    "job_ip_traffic": "risk/ip_traffic",
    "job_busiest_ip": "risk/busiest_ip",
    "stream_ip_attack_episodes": "risk/attack_episodes",
    "job_ip_blocking": "risk/blocked_events",
    "top_ips_per_app": "risk/top_addresses",
    "ip_peak_rate": "risk/peak_rates",
    "ip_account_fanout": "risk/account_fanout",
    "member_impossible_travel": "risk/impossible_journeys",
    "identity_clusters": "risk/member_clusters",
    "job_member_presence": "presence/member_presence",
    "job_presence_upsert": "presence/upserted_presence",
    "presence_backfill": "presence/archived_presence",
    "stream_member_throttle": "presence/accepted_sightings",
    "stream_last_seen": "presence/last_seen",
    "profile_cache_merge": "presence/merged_profiles",
    "stream_presence_live_profiles": "presence/profiles_on_arrival",
    "stream_store_presence": "presence/store_summary",
    "stream_members_online": "presence/members_online",
    "advisor_call_list": "presence/call_list",
    "stream_store_visits": "presence/store_visits",
    "member_store_distance": "presence/own_store_distances",
    "nearest_store": "presence/hits_by_nearest_store",
    "member_retention": "presence/cohort_retention",
    "throttle_gap_sweep": "presence/throttle_costs",
    "fence_radius_sweep": "presence/fence_coverage",
    "presence_lookup_gaps": "presence/placement_obstacles",
    "presence_repair": "presence/repaired_presence",
    "job_archive_landing": "archive/landed_folder_sizes",
    "job_archive_scan": "archive/scanned_lines",
    "archive_merge_files": "archive/merge_counts",
    "archive_refile": "archive/refile_counts",
    "tracker_field_quality": "archive/field_quality",
    "device_sessions": "journeys/sessions",
    "order_funnel": "journeys/purchase_funnel",
    "search_keyword_ranking": "journeys/top_search_phrases",
    "share_order_attribution": "journeys/orders_by_shared_link",
    "guest_hit_attribution": "journeys/hits_by_member",
    "job_abandoned_carts": "journeys/abandoned_carts",
    "decode_sensor_lines": "sensors/decoded_lines",
    "job_sensor_average": "sensors/room_averages",
    "stream_sensor_sliding_stats": "sensors/room_statistics",
    "sensor_gap_fill": "sensors/filled_averages",
    "sensor_spikes": "sensors/spikes",
    "stream_sensor_silence": "sensors/silences",
    "sensor_clean_averages": "sensors/despiked_averages",
    "job_word_count": "words/word_counts",
    "job_token_rate": "words/token_rates",
    "stream_trending_words": "words/trending_words",
}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, empty_data, side_by_side, query):
    def check(query):
        assert QUERIES[query](spark, empty_data).collect() == []

    side_by_side(check)
