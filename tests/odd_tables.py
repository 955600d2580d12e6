"""Generate small random tables with low-cardinality values, so that ties and edge cases are frequent.

All data is synthetic, including the deliberately malformed payloads and lines.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from clickwake.schemas import PROFILE_COLUMNS, TRACKER_FIELDS

_MIDNIGHT = datetime(2024, 5, 16)

_MEMBERS = [f"700000000{digit}" for digit in range(8)] + [
    "会员" * 5,
    " 700000001",
    "😀" * 10,
    "\uffee" * 10,
]
_GUESTS = [None, "", "guest", "123456789", "😀" * 5]
_ADDRESSES = ["10.0.0.1", "10.0.0.2", "10.0.0.10", "2001:db8::1", " 10.0.0.1", "", None]
_DEVICES = ["aa", "bb", "cc", "dd", "ee", "0000", _MEMBERS[1], "", None]
_STORES = ["0001", "0002", "0003", "0004", "0005", "9999", " 0001", "", None]

# Sampling is skewed: about half of the hits use the first value of each field.
_FIELD_VALUES = {
    "ip": _ADDRESSES,
    "guid": _DEVICES,
    "userid": _MEMBERS + _GUESTS,
    "appid": [
        "1",
        "+1",
        "002",
        "5000000017",
        "0",
        "-4",
        " 1",
        "1.0",
        "9" * 20,
        "",
        None,
    ],
    "platform": ["3", "03", "+3", "1", "5", "6", " 3", "3.0", "ios", "", None],
    "logtype": ["view", "click", "VIEW", None],
    "pagelevelid": ["3", "4", "5", "4", "5", "6", "03", None],
    "referurl": [
        "/",
        "/a",
        "/a?x=1",
        "/b#top?",
        "https://search.example/",
        "?x",
        "",
        None,
    ],
    "curpageurl": ["/a", "/", "/b", "/b?y#z", "/dead-end", "#", "", None],
    "nettype": ["wifi", "WIFI", "", None],
    "hserecomkey": ["", "", "", None, "s1", "s2"],
    "chansource": ["chat", "", None],
    "keyword": [
        "",
        "Milk  Powder",
        "\tmilk\u3000powder\n",
        "奶粉",
        "CAFÉ",
        "a\u00a0b",
        " ",
        None,
    ],
    "viewparam": ["", '{"sku":"1"}', '"', "a\\tb", None],
    "coordinate": [
        *(
            "32.01,118.0",
            "32.0,118.0",
            "32.044,118",
            "32.046,118,,",
            " 3.201E1 , +118. ",
            "40,116",
        ),
        *(
            "-16.5,-179.99",
            "89.9,0",
            "0,0",
            "0,.5",
            "118,32",
            "1,2,3",
            "a1,b2",
            "NaN,NaN",
            ",32,118",
            "",
            None,
        ),
    ],
}
_BAD_SERVER_TIMES = [
    None,
    "",
    "2024-02-30 00:00:00",
    "2024-5-16 0:0:0",
    "2024-05-16T00:00:00",
    "0000-00-00 00:00:00",
]
_EDGE_CASE_CLIENT_TIMES = [
    None,
    "",
    "0",
    "-1",
    "1",
    "9999999999999",
    "10000000000000",
    "1715817600",
    " 1715817600000",
]
_CLOCK_SKEWS_MS = [
    0,
    0,
    0,
    1,
    -1,
    -3_500,
    20_000,
    20_001,
    -30_000,
    -300_000,
    300_001,
    -1_800_000,
    -86_400_000,
]
_BAD_PAYLOADS = [
    None,
    "",
    " \t\n",
    "null",
    "17",
    '[{"appid":1}]',
    '{"appid":1',
    "timed out",
    '{"appid":1} x',
    "{}",
]
_TEMPERATURES = [
    "20",
    "20.5",
    " 21. ",
    "2.2E1",
    "30.5",
    "30.6",
    "-127",
    "85,x",
    "NaN",
    "",
    "21°C",
    "1e999",
    "5d",
]
_TEXTS = [
    None,
    "",
    " ",
    "a  b ",
    " a",
    "A\tb\x0bc\fd\r\n",
    "a\u00a0b\u3000",
    "é_1 中文-9",
    "b b b",
    "k l m n o p q r s",
]


def build_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    messages = _make_messages(rng)
    archive_rows = _add_duplicates(rng, [_make_archive_row(rng) for _ in range(1_200)])
    return {
        "tracker_messages": _add_duplicates(rng, messages),
        "tracker_archive": archive_rows,
        "archive_lines": _add_duplicates(rng, _make_archive_lines(rng, archive_rows)),
        "member_profiles": [_make_profile(rng, userid) for userid in _MEMBERS[1:-2]]
        + [_make_profile(rng, _MEMBERS[0]) | {"storeid": "0002"}],
        "profile_updates": _add_duplicates(
            rng, [_make_profile_update(rng, update_id) for update_id in range(40)]
        ),
        "store_locations": _make_stores(),
        "presence_details": _add_duplicates(
            rng, [_make_presence_row(rng) for _ in range(60)]
        ),
        "ip_verdicts": [
            {"ip": "10.0.0.2", "abusive": 1, "holdout": False},
            {"ip": "10.0.0.10", "abusive": 1, "holdout": True},
            {"ip": "192.0.2.1", "abusive": 1, "holdout": False},
            {"ip": "10.0.0.1", "abusive": 0, "holdout": False},
        ],
        "sensor_lines": _make_lines(rng, 500, lambda: _make_sensor_text(rng)),
        "text_lines": _make_lines(rng, 150, lambda: rng.choice(_TEXTS)),
    }


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 0.45 else rng.choice(values)


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a coarse-grained timestamp within minutes, hours or days of midnight, most often within minutes."""
    step_seconds, max_steps = rng.choice([(10, 18), (10, 18), (300, 24), (21_600, 8)])
    return _MIDNIGHT + timedelta(
        seconds=step_seconds * rng.randint(-max_steps, max_steps)
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _make_hit(rng: random.Random, event_time: datetime) -> dict:
    hit = dict.fromkeys(TRACKER_FIELDS, "") | {
        name: _skewed_choice(rng, values) for name, values in _FIELD_VALUES.items()
    }
    client_ms = int(event_time.replace(tzinfo=UTC).timestamp()) * 1000 + rng.choice(
        _CLOCK_SKEWS_MS
    )
    hit["servertime"] = (
        f"{event_time:%Y-%m-%d %H:%M:%S}"
        if rng.random() < 0.9
        else rng.choice(_BAD_SERVER_TIMES)
    )
    hit["fronttime"] = (
        str(client_ms) if rng.random() < 0.95 else rng.choice(_EDGE_CASE_CLIENT_TIMES)
    )
    return hit | {"hseepread": None}


def _make_messages(rng: random.Random) -> list[dict]:
    offsets = [0, 4_300_000_000, 60]
    messages = []
    for _ in range(900):
        event_time = _random_timestamp(rng)
        partition = _skewed_choice(rng, [0, 1, 2])
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 5, 130])
        payload = json.dumps(
            _make_hit(rng, event_time), ensure_ascii=rng.random() < 0.5
        )
        messages.append(
            {
                "partition_id": partition,
                "msg_offset": offsets[partition],
                "arrived_at": event_time
                + timedelta(microseconds=rng.choice([0, 0, 0, 1, 1_000])),
                "payload": (
                    payload if rng.random() < 0.85 else rng.choice(_BAD_PAYLOADS)
                ),
            }
        )
    return messages


def _make_archive_row(rng: random.Random) -> dict:
    event_time = _random_timestamp(rng) + timedelta(seconds=rng.choice([0, 0, 59]))
    partition_time = event_time + timedelta(minutes=rng.choice([0, 0, 0, 10]))
    return _make_hit(rng, event_time) | {
        "days": f"{partition_time:%Y%m%d}",
        "hours": f"{partition_time:%H}",
        "ten_min": f"{partition_time.minute // 10}0",
    }


def _make_archive_lines(rng: random.Random, archive_rows: list[dict]) -> list[dict]:
    lines = []
    for hit in rng.sample(archive_rows, 25) + [
        _make_archive_row(rng) for _ in range(25)
    ]:
        text = "\t".join(
            "\\N" if hit[name] is None else hit[name] for name in TRACKER_FIELDS
        ).replace("\n", " ")
        text = _skewed_choice(
            rng, [text, text, "", text[:30], text + "\textra", '"' + text]
        )
        lines.append(
            {
                "line": text,
                "days": hit["days"],
                "hours": hit["hours"],
                "ten_min": hit["ten_min"],
            }
        )
    return lines


def _make_profile(rng: random.Random, userid: str) -> dict:
    return dict.fromkeys(PROFILE_COLUMNS, rng.choice(["x", "", None])) | {
        "userid": userid,
        "storeid": _skewed_choice(rng, _STORES),
        "fmanager": rng.choice(["adv1", "adv1", "adv2", "", None]),
        "fsbabyage": rng.choice(
            [
                "0",
                "10",
                "11",
                "+12",
                "13",
                "036",
                "37",
                "168",
                "169",
                "-1",
                " 5",
                "1.5",
                None,
            ]
        ),
        "fcostscoreaccountpoints": rng.choice(
            ["120", "120", "-5", "+900", "120.00", "", None]
        ),
    }


def _make_profile_update(rng: random.Random, update_id: int) -> dict:
    userid = _skewed_choice(rng, _MEMBERS[:-1])
    removed = rng.random() < 0.3
    profile = {"userid": userid} if removed else _make_profile(rng, userid)
    return {
        "update_id": update_id,
        "updated_at": _random_timestamp(rng),
        "removed": removed,
    } | profile


def _make_presence_row(rng: random.Random) -> dict:
    return _make_profile(rng, rng.choice(_MEMBERS)) | {
        "dt": rng.choice(["2024-05-01", "2024-05-15", "2024-05-16", "", "5/16 a=b"]),
        "time": rng.choice(["1715817600000", "1715817600001", "soon", None]),
        "isornot": 0,
        "state": 1,
        "usertyper": "4",
    }


def _make_stores() -> list[dict]:
    coordinates = {
        "0001": ("32.0", "118.0"),
        "0002": (" 32.00 ", "118"),
        "0003": ("-16.5", "179.99"),
        "0004": ("0", "0"),
        "0005": (None, "118"),
        "0006": ("118", "32"),
        "0007": ("32.08", "118"),
        "": ("32.01", "118.0"),
    }
    return [
        {"storeid": storeid, "latitude": lat, "longitude": lng}
        for storeid, (lat, lng) in coordinates.items()
    ]


def _make_sensor_text(rng: random.Random) -> str | None:
    room = _skewed_choice(rng, ["cellar", "CELLAR", " cellar", "", "库房"])
    return (
        f"{room},{_skewed_choice(rng, _TEMPERATURES)}"
        if rng.random() < 0.9
        else rng.choice([None, "", room])
    )


def _make_lines(rng: random.Random, num_lines: int, make_text) -> list[dict]:
    def random_arrival_time() -> datetime:
        return _MIDNIGHT + timedelta(
            seconds=10 * rng.randint(-60, 60), microseconds=rng.choice([0, 0, 0, 500])
        )

    return [
        {"line_id": line_id, "arrived_at": random_arrival_time(), "line": make_text()}
        for line_id in range(num_lines)
    ]
