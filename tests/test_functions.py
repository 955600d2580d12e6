"""Edge-case tests for the column expressions. The malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickwake.functions import geo, identities, pages, scalars, text, times
from tests.support import collect_sorted_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_cases(column_fn, cases: dict) -> None:
        input_df = spark.range(1).select(
            F.posexplode(F.lit(list(cases)).cast("array<string>"))
        )
        output_rows = collect_sorted_rows(
            input_df.select("pos", column_fn(F.col("col")).alias("value"))
        )
        assert dict(zip(cases, (row.value for row in output_rows))) == cases

    return assert_cases


def test_parse_integer_accepts_only_ascii_integers_without_whitespace(check):
    valid = {
        "7": 7,
        "+5": 5,
        "005": 5,
        "-0": 0,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid = [" 5", "5\n", "5.0", "1e3", "", "+", "５", str(2**63), None]
    check(scalars.parse_integer, valid | dict.fromkeys(invalid))
    check(
        lambda value: scalars.parse_integer(value, default=-1),
        valid | dict.fromkeys(invalid, -1),
    )


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {"5.": 5.0, ".5": 0.5, " -2.75E1 ": -27.5, "+1e-2": 0.01}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x1p3",
        "\t5",
        "1 2",
        ".",
        "e5",
        "",
        None,
    ]
    check(scalars.parse_number, valid | dict.fromkeys(invalid))


def test_parse_server_time_requires_exact_format_and_valid_datetime(check):
    invalid = [
        *(
            "2023-02-29 00:00:00",
            "2024-13-01 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 00:00:60",
        ),
        *(
            "2024-1-1 0:0:0",
            "2024-01-01 00:00:00.123",
            "2024-01-01 00:00:00\n",
            "0000-01-01 00:00:00",
            "junk",
            None,
        ),
    ]
    check(
        times.parse_server_time,
        {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
        | dict.fromkeys(invalid),
    )


def test_parse_client_millis_accepts_positive_values_up_to_thirteen_digits(check):
    check(
        times.parse_client_millis,
        {"1": 1, "9" * 13: 10**13 - 1, "0": None, "-1": None, "1" + "0" * 13: None},
    )


def test_windows_and_partitions_use_utc_before_and_after_epoch(check):
    def build_partition_path(value):
        return F.concat_ws(
            "/",
            *times.archive_partition_values(times.parse_server_time(value)).values()
        )

    check(
        build_partition_path,
        {
            "2024-05-03 07:09:59": "20240503/07/00",
            "1969-12-31 23:59:59": "19691231/23/50",
        },
    )
    check(
        lambda value: times.window_end(times.parse_server_time(value), 30),
        {
            "2024-05-03 07:00:00": datetime(2024, 5, 3, 7, 0, 30),
            "1969-12-31 23:59:59": datetime(1970, 1, 1),
        },
    )


def test_clean_coordinate_requires_two_parts_that_each_contain_a_digit(check):
    valid = ["32.1,118.7", "a1,b2", "1,2,", "1\n,2"]
    invalid = ["1", "1,", ",1,2", "1,2,3", "a,b", "1,,2", None]
    check(
        geo.clean_coordinate,
        {value: value for value in valid} | dict.fromkeys(invalid, ""),
    )


def test_parse_position_validates_latitude_and_longitude(check):
    valid = {
        "-90, 180,,": {"lat": -90.0, "lng": 180.0},
        "0,1": {"lat": 0.0, "lng": 1.0},
    }
    check(
        geo.parse_position,
        valid
        | dict.fromkeys(
            ["0,-0.0", "91,0", "0,181", "1,2,3", "NaN,1", "1d,2", "1", None]
        ),
    )


def test_geofence_excludes_centre_and_boundary(check):
    def km_from_centre(value):
        return geo.distance_km(
            geo.parse_position(value), geo.parse_position(F.lit("32,118"))
        )

    check(
        lambda value: F.bround(km_from_centre(value), 3),
        {"32.01,118": 1.112, "-32,-62": 20015.114, "junk": None},
    )
    check(
        lambda value: geo.is_within_geofence(km_from_centre(value)),
        {
            "32,118": False,
            "32.01,118": True,
            "32.044,118": True,
            "32.046,118": False,
            None: False,
        },
    )


def test_age_bands(check):
    bands = {
        "0": "0",
        "10": "0",
        "11": "1",
        "12": "1",
        "13": "2",
        "36": "2",
        "37": "3",
        "168": "3",
    }
    check(
        identities.age_band,
        bands | dict.fromkeys(["169", "-99999", "", " 5", "x", None], "4"),
    )


def test_member_id_requires_at_least_ten_code_points(check):
    check(
        identities.member_id,
        {"1234567890": "1234567890", "123456789": None, "😀" * 9: None, None: None},
    )


def test_only_empty_or_all_zero_device_ids_are_placeholders(check):
    check(
        identities.identifying_device,
        {"000": None, "": None, "00-0": "00-0", "\n": "\n"},
    )


def test_whitespace_tokens_drop_only_trailing_empty_tokens(check):
    cases = {
        "a  b ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        " \t": None,
        "A\x0bb\u3000c": ["A", "b\u3000c"],
    }
    check(text.whitespace_tokens, cases | {None: None})


def test_word_tokens_are_ascii_after_lowercasing(check):
    check(
        text.word_tokens,
        {
            "A_b 中文-9": ["a_b", "9"],
            "café": ["caf"],
            "\N{KELVIN SIGN}m": ["km"],
            "": [],
        },
    )
    check(
        text.word_token_count,
        {"A_b 中文-9": 2, "a\N{KELVIN SIGN}m": 1, "İx": 2, "--": 0, "": 0, None: None},
    )


def test_search_phrases_and_page_urls_are_normalized(check):
    check(
        text.search_phrase,
        {"\tMilk\u3000 POWDER\n": "milk powder", "a\u00a0É": "a\u00a0é"},
    )
    check(pages.page_of, {"/a?x#y": "/a", "/a#y?x": "/a", "?x": "", "/A": "/A"})
