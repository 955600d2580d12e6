"""Tests for approximate queries: sketches are checked against exact counts, models against holdout labels."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwake.plans.journeys.browsing import page_importance
from clickwake.plans.presence import places, retention
from clickwake.plans.risk import address_reports, links, scoring
from clickwake.plans.traffic import audience, forecast, monitoring
from clickwake.sources.tables import load_archive, load_table, get_table_path
from tests import brute_force
from tests.support import (
    read_table,
    collect_sorted_rows,
    collect_reference_rows,
    write_tables,
)

DAY = date(2024, 5, 16)


def assert_close_counts(
    estimated: list[tuple], exact: list[tuple], exact_columns: int
) -> None:
    assert [row[:exact_columns] for row in estimated] == [
        row[:exact_columns] for row in exact
    ]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(
            estimated_row[exact_columns:], exact_row[exact_columns:]
        ):
            assert abs(estimate - count) <= max(0.05 * count, 2)
            assert (estimate == 0) == (count == 0)


def test_visitor_estimates(spark, data_dir):
    estimated = collect_sorted_rows(
        audience.stream_approx_app_visitors(spark, data_dir)
    )
    assert_close_counts(
        estimated,
        collect_reference_rows("traffic/exact_app_visitors", data_dir),
        exact_columns=3,
    )


def test_rolling_member_estimates(spark, data_dir):
    estimated = collect_sorted_rows(audience.approx_rolling_members(spark, data_dir))
    assert_close_counts(
        estimated,
        collect_reference_rows("traffic/exact_rolling_members", data_dir),
        exact_columns=2,
    )


def test_sketches_from_separate_runs_merge_over_date_range(spark, large_data, tmp_path):
    archive_path = get_table_path(large_data, "tracker_archive")
    audience.run_member_sketches(
        spark, archive_path, str(tmp_path), last_day=date(2024, 5, 13)
    )
    sketches_df = audience.run_member_sketches(
        spark, archive_path, str(tmp_path), first_day=date(2024, 5, 12)
    )
    rolling_counts = collect_reference_rows("traffic/exact_rolling_members", large_data)
    exact = [
        (row.appid, row.weekly_members) for row in rolling_counts if row.day == DAY
    ]
    assert_close_counts(
        collect_sorted_rows(
            audience.estimate_distinct_members(sketches_df, DAY - timedelta(6), DAY)
        ),
        exact,
        exact_columns=1,
    )


def assert_heavy_hitters(reported: list[tuple], exact_counts: dict[tuple, int]) -> None:
    daily_totals = Counter()
    for (day, _), hits in exact_counts.items():
        daily_totals[day] += hits
    assert {
        key
        for key, hits in exact_counts.items()
        if hits >= 0.002 * daily_totals[key[0]]
    } <= {row[:2] for row in reported}
    for day, ip, estimate, day_hits in reported:
        assert day_hits == daily_totals[day]
        assert exact_counts[day, ip] >= 0.001 * day_hits
        assert abs(estimate - exact_counts[day, ip]) <= 0.001 * day_hits


def test_heavy_hitter_ips(spark, data_dir):
    exact_counts = {
        (day, ip): hits
        for day, ip, hits in collect_reference_rows("risk/daily_address_hits", data_dir)
    }
    assert_heavy_hitters(
        collect_sorted_rows(address_reports.approx_heavy_ips(spark, data_dir)),
        exact_counts,
    )


def test_heavy_hitter_ips_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "if(id % 3 = 0, concat('busy ', floor(sqrt(pmod(hash(id), 40000)))), string(id)) AS ip"
    archive_df = spark.range(600_000).selectExpr(
        ip_expr, "'2024-05-16 00:00:00' AS servertime"
    )
    exact_counts = {
        (DAY, ip): hits for ip, hits in archive_df.groupBy("ip").count().collect()
    }
    assert_heavy_hitters(
        collect_sorted_rows(address_reports.find_heavy_hitter_ips(archive_df)),
        exact_counts,
    )


def test_clock_lag_quantiles(spark, data_dir):
    estimated = collect_sorted_rows(
        monitoring.approx_clock_lag_quantiles(spark, data_dir)
    )
    exact = collect_reference_rows("traffic/sorted_clock_lags", data_dir)
    assert [row[:3] for row in estimated] == [
        (day, platform, len(lags)) for day, platform, lags in exact
    ]
    for row, (_, _, lags) in zip(estimated, exact):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = floor((quantile - 0.002) * row.hits)
            max_rank = ceil((quantile + 0.002) * row.hits)
            assert estimate in lags[max(min_rank - 1, 0) : max_rank]


def test_page_importance(spark, data_dir):
    views = [
        hit
        for hit in read_table(data_dir, "tracker_archive")
        if hit["logtype"] == "view"
    ]
    page_pairs = [
        tuple(
            re.split("[?#]", hit[url_field] or "")[0]
            for url_field in ("referurl", "curpageurl")
        )
        for hit in views
    ]
    transitions = [(src, dst) for src, dst in page_pairs if src and dst and src != dst]
    ranked_pages = collect_sorted_rows(page_importance(spark, data_dir))
    assert {row.page: row.score for row in ranked_pages} == pytest.approx(
        brute_force.page_rank(Counter(transitions)), rel=1e-3
    )
    assert {
        row.page: row.moves_in for row in ranked_pages if row.moves_in != 0
    } == Counter(dst for _, dst in transitions)
    assert sum(row.score for row in ranked_pages) == pytest.approx(1, abs=1e-12)


def test_abuse_proximity(spark, data_dir):
    edges = set()
    for hit in read_table(data_dir, "tracker_archive"):
        if (hit["guid"] or "").strip("0"):
            if hit["ip"]:
                edges.add((("device", hit["guid"]), ("ip", hit["ip"])))
            if len(hit["userid"] or "") >= 10:
                edges.add((("device", hit["guid"]), ("member", hit["userid"])))
    sources = [
        ("ip", label["ip"])
        for label in read_table(data_dir, "ip_verdicts")
        if label["abusive"]
    ]
    expected = [
        (*node, hops, ip)
        for node, (hops, (_, ip)) in brute_force.nearest_sources(edges, sources).items()
    ]
    assert collect_sorted_rows(links.abuse_proximity(spark, data_dir)) == sorted(
        expected
    )


def test_hotspot_clusters_are_compact_and_count_nearest_points(spark, data_dir):
    points = np.array(
        [
            row[1:]
            for row in collect_reference_rows("presence/member_positions", data_dir)
        ]
    )
    clusters = collect_sorted_rows(places.learn_member_hotspots(spark, data_dir))
    centroids = [(cluster.latitude, cluster.longitude) for cluster in clusters]
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    assert [cluster.area_no for cluster in clusters] == list(
        range(1, len(clusters) + 1)
    )
    assert len(clusters) <= 20
    assert centroids == sorted(centroids)
    assert [cluster.points for cluster in clusters] == np.bincount(
        squared_distances.argmin(axis=1)
    ).tolist()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.01 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_abuse_scores_meet_auc_threshold_on_holdout_ips(spark, large_data):
    scores = {
        row.ip: row
        for row in collect_sorted_rows(scoring.learn_abusive_ips(spark, large_data))
    }
    hits_by_ip = Counter(
        hit["ip"]
        for hit in read_table(large_data, "tracker_archive", "ip")
        if hit["ip"]
    )
    holdout_labels = [
        row
        for row in read_table(large_data, "ip_verdicts")
        if row["holdout"] and row["ip"] in scores
    ]

    assert {ip: row.hits for ip, row in scores.items()} == hits_by_ip
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert (
        brute_force.roc_auc(
            [(scores[row["ip"]].score, row["abusive"]) for row in holdout_labels]
        )
        >= 0.85
    )


def test_abuse_scores_ignore_holdout_labels_and_ip_strings(spark, sample_data):
    archive_df = load_archive(spark, sample_data)
    labels_df = load_table(spark, sample_data, "ip_verdicts")
    scores = {
        row.ip: row.score
        for row in scoring.compute_abuse_scores(archive_df, labels_df).collect()
    }

    flipped_labels_df = labels_df.withColumn(
        "abusive", F.expr("if(holdout, 1 - abusive, abusive)")
    )
    reversed_ip_dfs = [
        df.withColumn("ip", F.reverse("ip")) for df in (archive_df, flipped_labels_df)
    ]
    assert {
        row.ip[::-1]: row.score
        for row in scoring.compute_abuse_scores(*reversed_ip_dfs).collect()
    } == pytest.approx(scores)


def test_behaviour_features_are_computed_in_one_scan(spark, tmp_path, capsys):
    fields = ("ip", "guid", "servertime", "userid", "logtype")
    hits = [
        ("a", "one", "2024-05-16 10:00:00", "7000000001", "click"),
        ("a", "one", "2024-05-16 10:00:59", "7000000001", "click"),
        ("a", "two", "2024-05-16 10:00:30", "7000000002", "click"),
        ("a", "", "2024-05-16 10:01:00", "guest", None),
        ("", "one", "2024-05-16 10:01:00", "7000000003", "click"),
    ]
    archive_df = load_archive(
        spark,
        write_tables(
            tmp_path, tracker_archive=[dict(zip(fields, hit)) for hit in hits]
        ),
    )
    features_df = scoring.build_behaviour_features(
        scoring.count_hits_by_key_pairs(
            archive_df, scoring.get_required_key_pairs("ip", "guid")
        ),
        "ip",
        "guid",
    )
    features_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1

    (row,) = features_df.collect()
    expected_counts = {
        "volume": 4,
        "active_minutes": 2,
        "pace": 2,
        "burst": 3,
        "accounts": 2,
        "partners": 2,
        "pages": 0,
    }
    assert {name: np.expm1(row[name]) for name in expected_counts} == pytest.approx(
        expected_counts
    )
    assert (row.ip, row.hits, row.clicking, row.anonymous) == ("a", 4, 3 / 9, 1 / 9)


def test_device_anomaly_scores_predict_ip_and_device_abuse_labels(spark, large_data):
    ip_labels = {
        row["ip"]: row["abusive"] for row in read_table(large_data, "ip_verdicts")
    }
    ip_labels_by_device = defaultdict(list)
    for hit in read_table(large_data, "tracker_archive", "guid", "ip"):
        if hit["guid"] and hit["ip"] in ip_labels:
            ip_labels_by_device[hit["guid"]].append(ip_labels[hit["ip"]])
    scores = {
        row.guid: row.score
        for row in scoring.learn_unusual_devices(spark, large_data).collect()
    }
    assert (
        brute_force.roc_auc(
            [
                (scores[guid], np.mean(labels) > 0.5)
                for guid, labels in ip_labels_by_device.items()
            ]
        )
        >= 0.85
    )
    device_labels = [
        row
        for row in read_table(large_data, "device_verdicts")
        if row["guid"] in scores
    ]
    assert (
        brute_force.roc_auc(
            [(scores[row["guid"]], row["abusive"]) for row in device_labels]
        )
        >= 0.85
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_data):
    hourly_hits = Counter(
        {
            (app, window_end): hits
            for app, window_end, hits in collect_reference_rows(
                "traffic/hourly_hits", large_data
            )
        }
    )
    forecasts = collect_sorted_rows(forecast.learn_traffic_forecast(spark, large_data))
    window_ends = [
        datetime(2024, 5, 16) + timedelta(hours=hour + 1) for hour in range(24)
    ]

    assert [row[:2] for row in forecasts] == [
        (app, window_end)
        for app in sorted({app for app, _ in hourly_hits})
        for window_end in window_ends
    ]
    assert all(
        row.actual == hourly_hits[row[:2]] and row.forecast >= 0 for row in forecasts
    )
    naive_error = sum(
        abs(hourly_hits[row.appid, row.window_end - timedelta(1)] - row.actual)
        for row in forecasts
    )
    assert sum(abs(row.forecast - row.actual) for row in forecasts) <= naive_error


def test_forecast_uses_full_sixty_day_history(spark, tmp_path):
    def forecast_noon_hits(old_hits: int) -> float:
        hits = [
            {"appid": "1", "servertime": f"{DAY - timedelta(days_ago)} 12:30:00"}
            for days_ago in range(1, 61)
            for _ in range(old_hits if days_ago > 28 else 2)
        ]
        archive_df = load_archive(
            spark, write_tables(tmp_path / str(old_hits), tracker_archive=hits)
        )
        return collect_sorted_rows(forecast.forecast_hourly_hits(archive_df, DAY))[
            12
        ].forecast

    assert forecast_noon_hits(2) == pytest.approx(2)
    assert 9 < forecast_noon_hits(10) < 10


def test_member_return_scores_meet_auc_threshold_on_target_day(spark, large_data):
    days_by_member = defaultdict(set)
    for userid, day in collect_reference_rows("presence/member_days", large_data):
        days_by_member[userid].add(day)
    scores = collect_sorted_rows(retention.learn_member_return(spark, large_data))

    assert {row.userid: (row.active_days, row.returned) for row in scores} == {
        userid: (sum(day < DAY for day in active_days), DAY in active_days)
        for userid, active_days in days_by_member.items()
        if min(active_days) < DAY
    }
    assert brute_force.roc_auc([(row.score, row.returned) for row in scores]) >= 0.67


def test_predictions_do_not_leak_future_data(spark, data_dir):
    archive_df = load_archive(spark, data_dir)
    profiles_df = load_table(spark, data_dir, "member_profiles")

    def collect_predictions(hits_df):
        return_scores = {
            row.userid: row.score
            for row in retention.predict_member_return(
                hits_df, profiles_df, DAY
            ).collect()
        }
        return return_scores | {
            row[:2]: row.forecast
            for row in forecast.forecast_hourly_hits(hits_df, DAY).collect()
        }

    assert collect_predictions(archive_df) == pytest.approx(
        collect_predictions(archive_df.filter(f"servertime < '{DAY}'"))
    )
