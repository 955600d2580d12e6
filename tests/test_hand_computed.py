"""Small boundary cases for each query, with expected results computed by hand rather than by reference SQL."""

from datetime import date
from typing import NamedTuple

import pytest

from clickwake.plans import catalog
from tests.support import (
    MEMBER_ID,
    START_MS,
    at,
    make_event,
    line,
    make_message,
    collect_sorted_rows,
    write_tables,
)

QUERIES = catalog.discover_queries()

DAY = 86_400
TODAY = date(2024, 5, 17)
TOMORROW = date(2024, 5, 18)
OTHER_MEMBER_ID = "7000000002"
KM_PER_DEGREE = 111.19508023353292
STORES = [
    {"storeid": f"000{n}", "latitude": lat, "longitude": "118"}
    for n, lat in enumerate(["x", "32", "32"])
]


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


def make_hit(seconds: float = 0, client_ms: int = 0, **fields) -> dict:
    """Build an archive row with a default device, IP and app, and a server time ``seconds`` after noon."""
    partition_values = {"days": "20240517", "hours": "12", "ten_min": "00"}
    timestamps = {
        "servertime": f"{at(seconds):%Y-%m-%d %H:%M:%S}",
        "fronttime": str(START_MS + client_ms),
    }
    return (
        partition_values | timestamps | {"appid": "1", "guid": "g", "ip": "a"} | fields
    )


def with_message_id(row: dict, offset: int, partition: int = 0) -> dict:
    return row | {"partition_id": partition, "msg_offset": offset}


def presence(userid: str, points: str | None, time: str, advisor: str = "ann") -> dict:
    return {
        "dt": "2024-05-17",
        "userid": userid,
        "fmanager": advisor,
        "fcostscoreaccountpoints": points,
        "time": time,
    }


def make_archive_case(
    rows: list[dict], expected: list[tuple], where: str = "true", **tables
) -> Case:
    return Case({"tracker_archive": rows} | tables, expected, where)


def on_topic(
    rows: list[dict], expected: list[tuple], where: str = "true", **tables
) -> Case:
    return Case({"tracker_messages": rows} | tables, expected, where)


def steps(guid: str, *funnel_steps: tuple[str, int]) -> list[dict]:
    return [
        make_hit(client_ms=time, guid=guid, pagelevelid=level)
        for level, time in funnel_steps
    ]


CASES = {
    "order_funnel": make_archive_case(
        steps("in order", ("3", 1), ("4", 2), ("5", 3))
        + steps("cart at the same moment", ("3", 1), ("4", 1), ("5", 2))
        + steps("order at the same moment", ("4", 0), ("3", 1), ("4", 2), ("5", 2))
        + steps("never viewed", ("4", 1), ("5", 2)),
        [(TODAY, 1, 3, 2, 1)],
    ),
    "device_sessions": make_archive_case(
        [
            make_hit(curpageurl="p"),
            make_hit(client_ms=1_800_000, curpageurl="p", userid=MEMBER_ID),
            make_hit(client_ms=3_600_001),
        ],
        [
            ("g", at(0), at(1_800), 2, 1, 1),
            ("g", at(3_600.001), at(3_600.001), 1, 0, 0),
        ],
    ),
    "ip_peak_rate": make_archive_case(
        [make_hit(second) for second in (0, 30, 59, 60, 89, 90)],
        [("a", 6, 4, at(89), 3)],
    ),
    "app_traffic_anomalies": make_archive_case(
        [make_hit(appid="9")]
        + [make_hit(35 * 600, appid="3")] * 20
        + [make_hit(36 * 600)] * 20
        + [make_hit(36 * 600, appid="2")] * 19,
        [(1, at(37 * 600), 20, 0.0, 0.0)],
    ),
    "top_ips_per_app": make_archive_case(
        [make_hit(ip=ip) for ip in "zzabcdefghij"] + [make_hit(ip="")],
        [(1, TODAY, 1, "z", 2, 2 / 12), (1, TODAY, 10, "i", 1, 1 / 12)],
        where="place NOT BETWEEN 2 AND 9",
    ),
    "ip_account_fanout": make_archive_case(
        [make_hit(599, userid=f"700000000{n}") for n in (1, 1, 2, 3, 4, 5)]
        + [
            make_hit(600, userid=userid)
            for userid in (
                MEMBER_ID,
                OTHER_MEMBER_ID,
                "7000000003",
                "7000000004",
                "guest",
            )
        ],
        [("a", at(600), 5, 4, 1, 6)],
        member_profiles=[{"userid": MEMBER_ID}],
    ),
    # Travelling one degree of latitude takes 444.8 seconds at 900 km/h.
    "member_impossible_travel": make_archive_case(
        [
            make_hit(s, userid=MEMBER_ID, coordinate=f"{lat},118")
            for s, lat in [(0, 30), (445, 31), (889, 32), (889, 32.5)]
        ],
        [(MEMBER_ID, 3, at(445), at(889), KM_PER_DEGREE)],
    ),
    "search_keyword_ranking": make_archive_case(
        [
            make_hit(keyword=" Baby\u3000 MILK\n"),
            make_hit(keyword="baby milk", guid="h"),
            make_hit(keyword=" "),
        ]
        + [make_hit(keyword="x")] * 3,
        [(TODAY, 1, "baby milk", 2, 2), (TODAY, 2, "x", 1, 3)],
    ),
    "share_order_attribution": make_archive_case(
        [make_hit(hserecomkey="b"), make_hit(hserecomkey="a", chansource="chat")]
        + [
            make_hit(client_ms=time, pagelevelid="5", logtype="view")
            for time in (-1, 0, 0, DAY * 1000, DAY * 1000 + 1)
        ],
        [("a", "chat", 1, 2), ("b", "", 1, 0)],
    ),
    "guest_hit_attribution": make_archive_case(
        [
            make_hit(userid=OTHER_MEMBER_ID),
            make_hit(userid=MEMBER_ID),
            *(make_hit(client_ms=time) for time in (-1_800_001, -1_800_000, 0, 1)),
        ],
        [(MEMBER_ID, 1, 2), (OTHER_MEMBER_ID, 1, 0)],
    ),
    "member_retention": make_archive_case(
        [
            make_hit(userid=MEMBER_ID),
            make_hit(userid=OTHER_MEMBER_ID),
            make_hit(2 * DAY, userid=MEMBER_ID),
            make_hit(DAY / 2, userid="7000000003"),
        ],
        [(TODAY, 0, 2, 2, 1.0), (TODAY, 2, 1, 2, 0.5), (TOMORROW, 0, 1, 1, 1.0)],
    ),
    "daily_traffic_totals": make_archive_case(
        [
            make_hit(platform="03", userid=MEMBER_ID),
            make_hit(platform="6", appid="0", ip=""),
        ],
        [
            (TODAY, -1, 0, 1, 1, 0, 0),
            (TODAY, 1, 3, 1, 1, 1, 1),
            (TODAY, None, None, 2, 1, 1, 1),
        ],
        where="isnull(appid) = isnull(platform)",
    ),
    "tracker_field_quality": make_archive_case(
        [
            make_hit(platform=platform)
            for platform in (None, "", "05", "6", " ", "😀😀😀")
        ],
        [("20240517", "os", 6, 6, 0, 0, None), ("20240517", "platform", 6, 1, 1, 3, 3)],
        where="field IN ('os', 'platform')",
    ),
    "identity_clusters": make_archive_case(
        [
            make_hit(userid=f"700000000{n}", guid=guid)
            for n, guid in [(1, "x"), (2, "x"), (2, "y"), (2, "000"), (3, "000")]
        ],
        [
            (MEMBER_ID, MEMBER_ID, 2, 2),
            (OTHER_MEMBER_ID, MEMBER_ID, 2, 2),
            ("7000000003", "7000000003", 1, 0),
        ],
    ),
    "nearest_store": make_archive_case(
        [
            make_hit(userid=MEMBER_ID, coordinate=f"{lat},118")
            for lat in (32, 32.0449, 32.045)
        ],
        [(MEMBER_ID, "0001", 3, 1, 0.0, False)],
        store_locations=STORES,
        member_profiles=[{"userid": MEMBER_ID, "storeid": "0002"}],
    ),
    "throttle_gap_sweep": make_archive_case(
        [
            make_hit(20 * i, client_ms, userid=MEMBER_ID)
            for i, client_ms in enumerate([0, 60_000, 60_001, 300_001])
        ],
        [
            ("2024-05-17", gap, 1, writes, writes)
            for gap, writes in [(60, 3), (300, 2), (900, 1), (3_600, 1)]
        ],
    ),
    "fence_radius_sweep": make_archive_case(
        [
            make_hit(userid=MEMBER_ID, coordinate="32,118"),
            make_hit(userid=OTHER_MEMBER_ID, coordinate="32.009,118"),
        ],
        [
            ("0001", 200, 2, 0),
            ("0001", 1_000, 2, 0),
            ("0001", 5_000, 2, 1),
            ("0001", 20_000, 2, 1),
        ],
        store_locations=STORES,
        member_profiles=[
            {"userid": userid, "storeid": "0001"}
            for userid in (MEMBER_ID, OTHER_MEMBER_ID)
        ],
    ),
    "presence_lookup_gaps": make_archive_case(
        [make_hit(userid=f"700000000{n}") for n in range(6)]
        + [make_hit(userid="7000000004", coordinate="1,1")],
        [
            (TODAY, failure_reason, 1)
            for failure_reason in "member_not_located no_profile no_store none store_not_located unknown_store".split()
        ],
        store_locations=STORES,
        member_profiles=[
            {"userid": f"700000000{n}", "storeid": store}
            for n, store in enumerate(["", "9", "0000", "0001", "0001"])
        ],
    ),
    "device_clock_offsets": make_archive_case(
        [make_hit(1, time) for time in (0, 0, 999, 5_000)], [("g", 4, 500.5)]
    ),
    "presence_repair": Case(
        {
            "presence_details": [
                presence("a", "1", "9"),
                presence("a", "0", "10"),
                presence("a", "2", "late"),
            ]
        },
        [
            (
                "a",
                "ann",
                None,
                None,
                None,
                "0",
                None,
                "10",
                None,
                None,
                None,
                None,
                "2024-05-17",
                None,
            )
        ],
    ),
    "topic_archive_reconcile": on_topic(
        [
            make_event(5, 0, guid="g"),
            make_event(5, 0, guid="g"),
            make_event(6, 0),
            make_event(8, 0, guid="g"),
        ],
        [(at(600), 1, 1, 1)],
        tracker_archive=[make_hit(4), make_hit(5), make_hit(6, guid="")],
    ),
    "topic_offset_audit": on_topic(
        [with_message_id(make_message(0, None), offset) for offset in (3, 3, 4, 6, 10)]
        + [with_message_id(make_message(0, None), 5, partition=1)],
        [(0, 3, 10, 5, 1, 2, 4, 3), (1, 5, 5, 1, 0, 0, 0, 0)],
    ),
    "job_busiest_ip": on_topic(
        [
            make_event(0, ip="b"),
            make_event(1),
            make_event(3, ip="b", servertime=""),
            make_event(59.999, ip="a"),
            make_event(60, ip=""),
        ],
        [(at(60), "a", 1, 2), (at(120), "", 1, 1)],
    ),
    "job_ip_blocking": on_topic(
        [make_event(0, ip="a")] * 20
        + [make_event(0, ip="b")] * 19
        + [make_event(0, ip="")] * 20
        + [
            with_message_id(make_event(time, ip="a"), n, partition=1)
            for n, time in enumerate([59.999, 60, 659.999, 660])
        ]
        + [
            with_message_id(make_event(60, ip=ip), n, partition=2)
            for n, ip in enumerate(["b", ""])
        ],
        [(1, 1, at(60), "a", True, at(660)), (1, 2, at(659.999), "a", True, at(660))],
        where="blocked",
    ),
    "job_abandoned_carts": on_topic(
        [
            make_event(time, userid=MEMBER_ID, pagelevelid=level)
            for time, level in [(0, "4"), (1_800, "5"), (1_800, "4")]
        ]
        + [
            make_event(1_801, userid=OTHER_MEMBER_ID, pagelevelid="4"),
            make_message(3_601, None),
        ],
        [(MEMBER_ID, at(1_800), at(3_600), None, "0000")],
    ),
    "stream_total_hits": on_topic(
        [make_event(0, ip=""), make_event(19.999, ip=""), make_event(20)],
        [(at(20), 2), (at(40), 0)],
    ),
    "sql_over_stream": on_topic(
        [
            make_event(0, platform="3", ip=""),
            make_event(59.999, platform=3),
            make_event(60, platform="03"),
        ],
        [("03", None, at(120), 1, 0), ("3", None, at(60), 2, 1)],
    ),
    "sql_over_event_time": on_topic(
        [
            make_event(99, 29_999, ip=""),
            make_event(0, 30_000, appid="+01"),
            make_event(0, appid="0"),
        ],
        [(1, at(30), 1, 1), (1, at(60), 1, 0)],
    ),
    "stream_platform_events": on_topic(
        [
            make_event(0, platform="003", servertime="soon"),
            *(make_event(0, platform=code) for code in (3, 3.0, " 3")),
        ],
        [(None, None, None, None, "003", None), (None, None, None, None, "3", at(0))],
    ),
    "valid_tracker_events": on_topic(
        [
            make_event(0, 7, appid="+5", guid=" g"),
            make_event(0, appid="5.0"),
            make_event(0, fronttime=10**13),
            make_event(0, fronttime=0),
        ],
        [(5, *[None] * 7, "2024-05-17 12:00:00", at(0.007), " g")],
    ),
    "lateness_slack_sweep": on_topic(
        [make_event(13.5, 33_500), make_event(14, 34_001), make_event(15, 29_999)],
        [(1, 0, 2, 1, 1, 0.5), (1, 3_500, 2, 1, 1, 0.5), (1, 20_000, 2, 0, 0, 0.0)],
        where="slack_ms <= 20000",
    ),
    "stream_members_online": on_topic(
        [
            make_event(0, userid=MEMBER_ID),
            make_event(59.999, userid=MEMBER_ID),
            make_event(60, userid=OTHER_MEMBER_ID),
            make_event(0, userid="guest"),
        ],
        [
            ("0000", at(60 * minute), members)
            for minute, members in enumerate([1, 2, 2, 2, 2, 1], 1)
        ],
    ),
    "member_store_distance": on_topic(
        [
            with_message_id(make_event(0, userid=MEMBER_ID, coordinate=text), n)
            for n, text in enumerate(["32,118", "32.01,118,", "1,a"])
        ],
        [
            (0, 0, MEMBER_ID, "32,118", "0001", 0.0, 0),
            (0, 1, MEMBER_ID, "32.01,118,", "0001", KM_PER_DEGREE / 100, 1),
            (0, 2, MEMBER_ID, "", "0001", None, 0),
        ],
        store_locations=STORES,
        member_profiles=[{"userid": MEMBER_ID, "storeid": "0001"}],
    ),
    "advisor_call_list": Case(
        {
            "presence_details": [
                *(
                    presence(*entry)
                    for entry in [
                        ("a", "9", "1"),
                        ("a", "120.00", "7"),
                        ("b", "10", "x"),
                    ]
                ),
                *(
                    presence(*entry)
                    for entry in [
                        ("d", None, "5"),
                        ("c", None, "5"),
                        ("e", "99", "1", ""),
                    ]
                ),
            ]
        },
        [
            ("2024-05-17", "ann", *entry)
            for entry in [(1, "b", 10, None), (2, "a", 9, 7), (3, "c", None, 5)]
        ],
    ),
    "sensor_gap_fill": Case(
        {
            "sensor_lines": [
                line(9.999, "hall,20"),
                line(70, "hall,27"),
                line(150, "hall,0"),
            ]
        },
        [
            *(("hall", at(10 + 10 * n), 20.0 + n, 0 < n < 7) for n in range(8)),
            ("hall", at(160), 0.0, False),
        ],
    ),
    "stream_sensor_sliding_stats": Case(
        {"sensor_lines": [line(0, "hall,20"), line(59.999, "hall,24")]},
        [("hall", at(60), 2, 20.0, 24.0, 22.0, 2.0)],
        where="readings > 1",
    ),
    "sensor_spikes": Case(
        {
            "sensor_lines": [
                line(n, f"hall,{temp}") | {"line_id": -n}
                for n, temp in enumerate([20, 20, 20, 30, 9.5])
            ]
            + [line(n, f"too few,{value}") for n, value in enumerate([20, 20, 20, 85])]
        },
        [(-4, "hall", at(4), 9.5, 20.0)],
    ),
    "sensor_clean_averages": Case(
        {
            "sensor_lines": [
                line(3 * n, f"hall,{value}")
                for n, value in enumerate([20, 20, 20, 80, -127])
            ]
        },
        [("hall", at(10), 35.0, 20.0, 1), ("hall", at(20), -127.0, None, 1)],
    ),
    "decode_sensor_lines": Case(
        {
            "sensor_lines": [
                line(0, text) | {"line_id": n}
                for n, text in enumerate([None, " ", "a,NaN", ", .5E1 ,x"])
            ]
        },
        [
            (n, at(0), status, None, None)
            for n, status in enumerate(["empty", "no_comma", "bad_temperature"])
        ]
        + [(3, at(0), "ok", "", 5.0)],
    ),
    "stream_trending_words": Case(
        {"text_lines": [line(59.999, "b A"), line(60, "a b-B中c"), line(180, "b")]},
        [
            (at(60), 1, "a", 1, 0),
            (at(60), 2, "b", 1, 0),
            (at(120), 1, "b", 2, 1),
            (at(120), 2, "c", 1, 0),
        ]
        + [(at(240), 1, "b", 1, 0)],
    ),
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_result(
    spark, tmp_path_factory, side_by_side, query
):
    def check(query):
        tables, expected, where = CASES[query]
        result_df = QUERIES[query](
            spark, write_tables(tmp_path_factory.mktemp(query), **tables)
        )
        approx_expected = [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in expected
        ]
        assert collect_sorted_rows(result_df.filter(where)) == approx_expected

    side_by_side(check)
