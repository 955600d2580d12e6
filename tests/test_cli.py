"""Tests for the command-line interface."""

import json

import pytest

from clickwake.cli import main
from clickwake.sources.tables import get_table_path
from tests.support import assert_same_table, run_reference_sql


def test_query_saves_result_as_parquet(spark, odd_data, tmp_path):
    main(
        [
            "query",
            "advisor_call_list",
            "--data-dir",
            odd_data,
            "--save-to",
            f"{tmp_path}/calls",
        ]
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/calls"),
        run_reference_sql("presence/call_list", odd_data),
    )


def test_job_reads_source_and_parameters_from_flags(spark, odd_data, tmp_path):
    source_args = [
        "--source",
        get_table_path(odd_data, "sensor_lines"),
        "--source-format",
        "lines",
    ]
    main(
        [
            "job",
            "sensor_average",
            *source_args,
            "--output",
            str(tmp_path),
            "--window-seconds",
            "10",
            "--mode",
            "drain",
        ]
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/averages"),
        run_reference_sql("sensors/room_averages", odd_data),
    )


def test_statements_flag_accepts_json(spark, odd_data, tmp_path, capsys):
    statements = json.dumps(
        {"shout": "SELECT upper(ip) AS loud FROM tracker_stream WHERE ip LIKE '2001%'"}
    )
    source_args = [
        "--source",
        get_table_path(odd_data, "tracker_messages"),
        "--source-format",
        "messages",
    ]
    main(
        [
            "job",
            "stream_sql",
            *source_args,
            "--output",
            str(tmp_path),
            "--statements",
            statements,
            "--fields",
            "ip,os",
        ]
    )
    assert "2001:DB8::1" in capsys.readouterr().out


@pytest.mark.parametrize(
    "kind, name", [("query", "approx_heavy_ips"), ("job", "member_presence")]
)
def test_help_lists_available_queries_and_jobs(capsys, kind, name):
    with pytest.raises(SystemExit):
        main([kind, "--help"])
    assert name in capsys.readouterr().out
