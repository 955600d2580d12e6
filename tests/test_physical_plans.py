"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from clickwake.operators.readings import parse_sensor_readings
from clickwake.plans import catalog
from clickwake.plans.sensors.temperatures import with_spike_flag
from clickwake.plans.traffic.lateness import late_messages
from clickwake.sources.tables import DECODE_TASKS_CONFIG_KEY, load_messages, load_table
from tests.support import count_shuffled_rows

QUERIES = catalog.discover_queries()


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(query: str) -> str:
        QUERIES[query](spark, sample_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", ["decode_tracker_json", "valid_tracker_events", "member_store_distance"]
)
def test_payload_is_parsed_once_without_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_ranking_prunes_columns_and_limits_rows_before_shuffle(plan_of):
    plan = plan_of("top_ips_per_app")
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<servertime:string,ip:string,appid:string>"
    }
    assert "IsNotNull(servertime)" in plan
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "query",
    ["member_store_distance", "nearest_store", "ip_account_fanout", "sensor_spikes"],
)
def test_plan_has_no_forced_broadcast_or_cartesian_product(spark, plan_of, query):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not re.search("Broadcast|CartesianProduct", plan_of(query))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_messages_are_repartitioned_only_when_configured(spark, plan_of):
    assert "Exchange" not in plan_of("decode_tracker_json")
    spark.conf.set(DECODE_TASKS_CONFIG_KEY, "3")
    try:
        assert "RoundRobinPartitioning(3)" in plan_of("decode_tracker_json")
    finally:
        spark.conf.unset(DECODE_TASKS_CONFIG_KEY)


def test_only_late_payloads_are_shuffled(spark, sample_data):
    late = late_messages(load_messages(spark, sample_data))
    assert 0 < len(late.collect()) == count_shuffled_rows(late)


def test_medians_are_computed_only_for_spike_candidates(spark, sample_data):
    flagged = with_spike_flag(
        parse_sensor_readings(load_table(spark, sample_data, "sensor_lines"))
    )
    assert 0 < flagged.filter("median IS NOT NULL").count() < flagged.count() / 2
