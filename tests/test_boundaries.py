"""Boundary tests for business rules, with hand-computed expected results."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from placetally import schemas
from placetally.functions.times import NANOS_PER_DAY, NANOS_PER_HOUR
from placetally.operators import calls, collection, history_quality, trends
from tests.support import assert_same_rows, epoch_nanos, table, utc

START_NANOS = epoch_nanos("2025-03-01T06:00")
NOON = utc("2025-08-01T12:00")


def _make_daily_history_df(spark, **totals_by_city: list[int]) -> DataFrame:
    rows = [
        (START_NANOS + day * NANOS_PER_DAY, city, "cafe", None, total)
        for city, totals in totals_by_city.items()
        for day, total in enumerate(totals)
    ]
    return table(spark, schemas.HISTORY, rows)


def test_level_shift_requires_seven_days_per_side_three_venues_and_fifteen_percent(
    spark,
):
    history = _make_daily_history_df(
        spark,
        just_enough=[20] * 7 + [23] * 7,
        too_few_percent=[21] * 7 + [24] * 7,
        too_few_venues=[2] * 7 + [4] * 7,
        too_short=[10] * 7 + [90] * 6,
        tied=[10] * 7 + [50] + [90] * 7,
        huge=[2**61] * 8 + [2**62] * 7,
    )
    assert_same_rows(
        trends.detect_level_shifts(history).select(
            "city", "shift_date", "days_before", "days_after"
        ),
        [
            ("just_enough", date(2025, 3, 8), 7, 7),
            ("tied", date(2025, 3, 8), 7, 8),
            ("huge", date(2025, 3, 9), 8, 7),
        ],
    )


def test_anomaly_baseline_requires_seven_prior_loads_and_is_robust_to_one_outlier(
    spark,
):
    history = _make_daily_history_df(spark, Holm=[20] * 6 + [900, 30, 31, 9])
    anomalies = history_quality.count_anomalies(history).select(
        "count", "baseline", "direction"
    )
    assert_same_rows(anomalies, [(31, 20, "spike"), (9, 20, "drop")])


def test_duplicate_load_requires_same_rows_and_multiplicities_within_one_hour(spark):
    hour = NANOS_PER_HOUR
    times = [0, hour, 2 * hour + 1, 2 * hour + 2, 2 * hour + 2]
    history = table(
        spark, schemas.HISTORY, ((time, "Holm", "cafe", None, 1) for time in times)
    )
    assert_same_rows(history_quality.double_loads(history), [(hour, 0, 1, 1)])


def test_outage_session_ends_only_when_gap_exceeds_thirty_minutes(spark):
    timestamps = [
        NOON,
        NOON + timedelta(minutes=30),
        NOON + timedelta(minutes=60, microseconds=1),
    ]
    rows = [
        ("a", run_id, "Holm", "cafes", timestamp)
        for run_id, timestamp in enumerate(timestamps)
    ] * 2
    failures = table(
        spark,
        "collector string, run_id long, city string, category string, requested_at timestamp",
        rows,
    )
    expected = [
        ("a", timestamps[0], timestamps[1], 2, 1, 2),
        ("a", timestamps[2], timestamps[2], 1, 1, 1),
    ]
    assert_same_rows(calls.sessionize_outages(failures), expected)


def test_city_is_retried_unless_recovered_or_error_is_non_retryable(spark):
    errors = {
        "quota": [None, "429"],
        "slow": ["timed out"],
        "recovered": ["503", None],
        "wrong": ["503", "404"],
    }
    attempts = (
        (run_id, city, error)
        for city, outcomes in errors.items()
        for run_id, error in enumerate(outcomes)
    )
    responses = table(
        spark,
        schemas.RESPONSES,
        ((run, city, "cafes", NOON, None, e) for run, city, e in attempts),
    )
    regions = table(spark, schemas.REGIONS, ((city, "p", "a") for city in errors))
    retries = calls.cities_to_retry(responses, regions).select("city", "cause")
    assert_same_rows(retries, [("quota", "429"), ("slow", "timeout")])


def test_main_city_of_shared_region_is_first_by_code_point(spark):
    regions = table(
        spark,
        schemas.REGIONS,
        [("holm", "p", "a"), ("Holm", "p", "b"), ("Sund", "q", "a")],
    )
    region_stats = collection.with_shared_region_stats(regions).select(
        "city", "same_place", "main_city"
    )
    assert_same_rows(
        region_stats, [("holm", 2, "Holm"), ("Holm", 2, "Holm"), ("Sund", 1, "Sund")]
    )


def test_control_totals_count_duplicates_and_keep_null_groups(spark):
    history = table(
        spark,
        schemas.HISTORY,
        [*((time, "Holm", "cafe", 4.5, 2) for time in (1, 1, 5)), (None,) * 5],
    )
    assert_same_rows(
        history_quality.control_totals_by_city(history),
        [("Holm", 3, 2, 6, 5), (None, 1, 0, 0, None)],
    )
    expected_by_category = [("cafe", 4.5, 3, 6, 1, 5), (None, None, 1, 0, None, None)]
    assert_same_rows(
        history_quality.control_totals_by_category(history), expected_by_category
    )
