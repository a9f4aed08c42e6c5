"""Unit tests for column expressions."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, parse_json, when

from placetally.functions import answers, file_names, measures, times
from tests.support import evaluate_expression, epoch_nanos, collect_rows, table, utc


def test_extract_count(spark):
    expected = {
        '{"count": "42"}': 42,
        '{"count": 42}': 42,
        '{"count": "0"}': 0,
        '{"count": "-3"}': -3,
        '{"count": " +7 "}': 7,
        '{"count": "\\t7\\n\\r\\f\\u000b"}': 7,
        '{"count": "\\u0037"}': 7,
        '{"count": "000000000000000000000007"}': 7,
        '{"count": "1_000"}': 1000,
        '{"count": 12.0}': 12,
        '{"count": 1e3}': 1000,
        '{"count": 1.25e10}': 12_500_000_000,
        '{"count": 1200e-2}': 12,
        '{"count": -0.0}': 0,
        '{"count": 9223372036854775807}': 2**63 - 1,
        '{"count": "-9223372036854775808"}': -(2**63),
        '{"insights": [{"count": "5"}, {"count": "6"}]}': 5,
    }
    invalid_responses = [
        *(
            f'{{"count": {value}}}'
            for value in (
                "12.5",
                "1e-30",
                "1.23456785e7",
                "1e19",
                "1e999",
                "true",
                "[4]",
                "{}",
            )
        ),
        *(f'{{"count": {value}}}' for value in (2**63, -(2**63) - 1, 10**40)),
        *(
            json.dumps({"count": text})
            for text in (
                "12.0",
                "1e3",
                "",
                "+",
                "1__0",
                "_1",
                "1_",
                "0x10",
                "1 2",
                "- 1",
            )
        ),
        *(
            json.dumps({"count": text})
            for text in ("\u0667", "\u00a07", "\x7f7", "\\n7", '"7"', str(2**63))
        ),
        '{"count": "x", "insights": [{"count": 5}]}',
        '{"count": null, "insights": [{"count": 5}]}',
        '{"insights": [{}, {"count": "6"}]}',
        '{"insights": {"count": 6}}',
        '{"insights": []}',
        '{"Count": 1}',
        "{}",
        '"42"',
    ]
    expected |= dict.fromkeys(invalid_responses)
    assert (
        evaluate_expression(
            spark, "string", expected, answers.extract_count(parse_json("x"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "minimum, tail",
    [(4.5, ',"ratingFilter":{"minRating":4.5}}}'), (0.0, "}}"), (None, "}}")],
)
def test_request_body_includes_rating_filter_only_for_nonzero_minimum(
    spark, minimum, tail
):
    body = answers.request_body(lit('p"é'), lit("cafe"), col("x"))
    assert evaluate_expression(spark, "double", [minimum], body)[minimum] == (
        '{"insights":["INSIGHT_COUNT"],"filter":{"locationFilter":{"region":{"place":"places/p\\"é"}},'
        '"typeFilter":{"includedTypes":["cafe"]}' + tail
    )


def test_access_keys_are_redacted_from_error_messages(spark):
    # These are dummy access keys.
    text = "why? GET /a?key=MADE-UP_1&b=2 and /c?d&key=k2. ?key= ?KEY=3"
    assert evaluate_expression(
        spark, "string", [text], answers.strip_query_strings(col("x"))
    ) == {text: "why? GET /a and /c  "}
    masked = "why? GET /a?key=***&b=2 and /c?d&key=***. ?key= ?KEY=3"
    assert evaluate_expression(
        spark, "string", [text], answers.mask_access_keys(col("x"))
    ) == {text: masked}
    extracted_keys = evaluate_expression(
        spark, "string", [text, masked], answers.access_keys(col("x"))
    )
    assert extracted_keys == {text: ["MADE-UP_1", "k2"], masked: []}


def test_failure_cause(spark):
    expected = {
        "504 timed out": "504",
        "Read Timed OUT": "timeout",
        "42": "other",
        "": "other",
        None: None,
    }
    assert (
        evaluate_expression(spark, "string", expected, answers.failure_cause(col("x")))
        == expected
    )


def test_snapshot_sort_key(spark):
    expected = {
        "a/maps_data/2025-08-02/maps_data.json": "20250802_000000",
        "a_b/cafe_restaurant_data_20250801_143022.json": "20250801_143022",
        "a/cafe_restaurant_data_20250801_143022 (1).json.json": "20250801_143022 (1)",
        "a/cafe_restaurant_data_backup.json": "data_backup",
        "a/maps_data/latest/maps_data.json": "00000000_000000",
        "2025-08-03/maps_data.json": "00000000_000000",
        "a/maps_data/2025-08-02/other.json": None,
        "a/maps_data/2025-08-02/maps_data.json.tmp": None,
        "a/maps_data/2025-08-02/MAPS_DATA.json": None,
    }
    sort_key = when(
        file_names.is_snapshot_name(col("x")), file_names.snapshot_sort_key(col("x"))
    )
    assert evaluate_expression(spark, "string", expected, sort_key) == expected


def test_sort_key_to_timestamp_parses_only_valid_timestamps(spark):
    invalid_keys = [
        "20250230_000000",
        "20250101_240000",
        "20250101_000060",
        "00000000_000000",
        "20250101_000000 (1)",
    ]
    expected = {"20240229_235959": utc("2024-02-29T23:59:59")} | dict.fromkeys(
        [*invalid_keys, "data_backup"]
    )
    assert (
        evaluate_expression(
            spark, "string", expected, file_names.sort_key_to_timestamp(col("x"))
        )
        == expected
    )


def test_snapshot_paths_use_utc_and_truncate_fractional_seconds(spark):
    path = file_names.snapshot_path(
        lit("a"), lit(utc("2025-08-01T23:04:05.999")), col("x")
    )
    expected = {
        "dated": "a/maps_data/2025-08-01/maps_data.json",
        "legacy": "a/cafe_restaurant_data_20250801_230405.json",
    }
    assert evaluate_expression(spark, "string", expected, path) == expected


def test_pattern_prefix():
    expected = {"": "", "a/*/b*.json": "a/", "a/b.json": "a/b", "a.json*": "a.json"}
    assert {
        pattern: file_names.pattern_prefix(pattern) for pattern in expected
    } == expected


def test_percentage_divides_before_rounding(spark):
    expected = {160: 14.37, 800: 2.88, 23: 100.0, 2: 1150.0, 0: 0.0, -5: 0.0}
    assert (
        evaluate_expression(
            spark, "long", expected, measures.excellence_percentage(lit(23), col("x"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "values, mean",
    [([10.1, 10.2], 10.2), ([-10.1, -10.2], -10.2), ([0.14], 0.1), ([None], None)],
)
def test_mean_percentage_rounds_half_away_from_zero(spark, values, mean):
    df = table(spark, "x double", zip(values))
    assert collect_rows(df, measures.percentage_mean_to_tenths(col("x"))) == [(mean,)]


def test_place_type_labels(spark):
    expected = {
        "cafe": "Cafes",
        "restaurant": "Restaurants",
        "CAFE": "Cafe",
        "coffee_shop": "Coffee_Shop",
        " tea-ROOM\tbar  o'clock": " Tea-Room\tBar  O'clock",
        "épicerie_24h": "Épicerie_24h",
        "": "",
        None: None,
    }
    assert (
        evaluate_expression(
            spark, "string", expected, measures.place_type_display(col("x"))
        )
        == expected
    )


def test_is_jump_requires_change_of_at_least_five_and_over_50_percent(spark):
    expected = {15: False, 16: True, 5: False, 4: True, -(2**63): True}
    assert (
        evaluate_expression(
            spark, "long", expected, measures.is_jump(col("x"), lit(10))
        )
        == expected
    )
    assert evaluate_expression(
        spark, "long", [4, 5], measures.is_jump(col("x"), lit(0))
    ) == {4: False, 5: True}
    assert evaluate_expression(
        spark, "long", [-16, -17], measures.is_jump(col("x"), lit(-11))
    ) == {-16: False, -17: True}
    max_long_cases = {2**63 - 1: False, 2**62: False, 2**62 - 1: True}
    assert (
        evaluate_expression(
            spark, "long", max_long_cases, measures.is_jump(col("x"), lit(2**63 - 1))
        )
        == max_long_cases
    )


def test_fingerprint_is_sensitive_to_duplicates_and_nulls_but_not_row_order(spark):
    x, y = ("x", None), (None, "x")
    groups = [[x, y], [y, x], [x], [y], [x, x], [y, y], [x, x, x]]
    df = table(
        spark,
        "id int, a string, b string",
        ((n, *row) for n, rows in enumerate(groups) for row in rows),
    )
    fingerprints_df = (
        df.groupBy("id")
        .agg(measures.content_fingerprint("a", "b").cast("string"))
        .orderBy("id")
    )
    first, *others = (fingerprint for _, fingerprint in collect_rows(fingerprints_df))
    assert first == others[0] and len(set(others)) == len(others)


def test_readable_timestamp_rounds_half_up(spark):
    noon = epoch_nanos("2025-08-02T12:00")
    expected = {
        noon + 499_999: utc("2025-08-02T12:00"),
        noon + 500_000: utc("2025-08-02T12:00:00.001"),
        -500_000: utc("1970-01-01"),
        -500_001: utc("1969-12-31T23:59:59.999"),
    }
    assert (
        evaluate_expression(spark, "long", expected, times.readable_timestamp(col("x")))
        == expected
    )


def test_load_dates_change_exactly_at_utc_midnight(spark):
    midnight = epoch_nanos("2025-08-02")
    expected = {
        midnight: date(2025, 8, 2),
        midnight - 1: date(2025, 8, 1),
        -1: date(1969, 12, 31),
    }
    assert (
        evaluate_expression(spark, "long", expected, times.nanos_to_date(col("x")))
        == expected
    )
