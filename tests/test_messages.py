"""Tests for tracker payload parsing. All payloads, including the malformed ones, are synthetic."""

import random

import pytest

from clickwake.operators.messages import validate_messages, parse_tracker_events
from tests.support import make_event, make_message, collect_sorted_rows, write_table

INVALID_JSON_OBJECTS = [
    '{"ip":"a"} trailing',
    '{"ip":"a"}{"ip":"b"}',
    '{"ip":"a"},{"ip":"b"}',
    '{"ip":"a"}}',
    '{"ip":"a"}]}',
    '{"ip":"a"},{"_seal":0}]}',
    '{"ip":"a","_seal":"0"} }',
    '{"ip":"a","sdk":{"v":1}',
    '{"ip":"a}',
    '{"ip":"a\\}',
    "{}{}",
    "{,}",
    "}",
    '{"ip":"a",}',
    '{"ip":"a',
    '{"ip":"a\n}',
    '{"other":"raw\ttab"}',
    '{"other":"\\x"}',
    '{"ip":NaN}',
    '{"ip":01}',
    "{'ip':'a'}",
    '[{"ip":"a"}]',
    "null",
    "17",
    '""',
    "\f",
]

EXPECTED_IP_BY_PAYLOAD = {
    "{}": None,
    " {\t}\n": None,
    '{"ip":"中文"}': "中文",
    ' {\n"ip" : " a "}\r\n': " a ",
    '{"ip":""}': "",
    '{"ip":"a","ip":"b"}': "b",
    '{"ip":"a","ip":null}': None,
    '{"IP":"a","sdk":{"ip":"b"}}': None,
    '{"\\u0069p":"\\u4e2d\\n"}': "中\n",
    '{"ip":123456789012345678901234567890}': "123456789012345678901234567890",
    '{"ip":true}': "true",
    '{"ip":12345678.0}': "12345678.0",
    '{"ip" : 1e400 }': "1e400",
    '{"ip":-0}': "-0",
    '{"ip":"1.50","os":[1.50]}': "1.50",
    '{"ip":1.10,"sdk":{"ip":2.20},"\\u0069p":0.12345678901234567890123}': "0.12345678901234567890123",
    '{"os":",\\"ip\\":[","ip":{ "a" : [1.0, "\\u4e2d\\\\", {}] },"z":[[]]}': '{ "a" : [1.0, "\\u4e2d\\\\", {}] }',
    '{"ip":{"v":[4,"}"]}}': '{"v":[4,"}"]}',
    '{"ip":"a","_seal":"text","_malformed":1}': "a",
}


@pytest.fixture
def table(spark, tmp_path):
    return lambda rows: spark.read.parquet(
        write_table(tmp_path / "messages.parquet", "tracker_messages", rows)
    )


def test_parser_accepts_only_single_json_objects(table):
    messages = table(
        [
            make_message(0, payload)
            for payload in [*INVALID_JSON_OBJECTS, *EXPECTED_IP_BY_PAYLOAD, "", None]
        ]
    )
    events = parse_tracker_events(messages, fields=["ip"])
    assert (
        dict(collect_sorted_rows(events.select("payload", "ip")))
        == EXPECTED_IP_BY_PAYLOAD
    )


def test_non_string_values_preserve_raw_json_text(table):
    rng = random.Random(1)
    scalars = ["0", "-0", "-0.0", "7", "1.50", "1E+2", "2e-999", "true", "false"]
    strings = ['"a"', '"😀"', r'"\u4e2d\/"', r'"\":[{,\\"', '" "', '"null"']

    def pad_randomly(text: str) -> str:
        return (
            rng.choice(["", "", "", " ", "\n"]) + text + rng.choice(["", "", "", "\t"])
        )

    def random_json(depth: int) -> str:
        elements = [
            pad_randomly(rng.choice([random_json(depth - 1), *strings, "null"]))
            for _ in range(rng.randrange(depth + 1))
        ]
        members = (f"{rng.choice(strings)}:{element}" for element in elements)
        return rng.choice(
            [rng.choice(scalars), f"[{','.join(elements)}]", f"{{{','.join(members)}}}"]
        )

    key = '"ip"'
    raw_values = [random_json(3) for _ in range(500)]
    payloads = {
        f'{{"os":{random_json(2)},{pad_randomly(key)}:{pad_randomly(text)},"z":{random_json(1)}}}': text
        for text in raw_values
    }
    events = parse_tracker_events(
        table([make_message(0, payload) for payload in payloads]), fields=["ip"]
    )
    assert dict(collect_sorted_rows(events.select("payload", "ip"))) == payloads


def test_validation_reports_first_failed_check(table):
    cases = [
        (make_message(0, None), "empty"),
        (make_message(0, " \t\r\n"), "empty"),
        (make_message(0, "\u00a0"), "not_object"),
        (make_message(0, "{}"), "bad_fronttime"),
        (make_event(0, appid="0", servertime="soon"), "bad_appid"),
        (make_event(0, servertime="soon"), "bad_servertime"),
        (make_event(0), None),
    ]
    validated = validate_messages(
        table([row for row, _ in cases]), "client_ms", "app", "server_time"
    )
    assert collect_sorted_rows(validated.select("msg_offset", "reason")) == [
        (row["msg_offset"], reason) for row, reason in cases
    ]
