"""Test the built-in queries on small boundary, tie and null cases against hand-calculated results."""

import hashlib
import json
import math
from datetime import date, timedelta

import pytest

from placetally.categories import DEFAULT_CATEGORIES
from placetally.queries import all_queries
from placetally.sources.tables import TABLE_SCHEMAS
from tests.support import assert_same_rows, epoch_nanos, utc, write_parquet

ONE_MICROSECOND = timedelta(microseconds=1)
NULL_KEY_ROWS = [
    (None, "A", "cafe", None, 99),
    (epoch_nanos("2030-01-01"), None, "cafe", None, 99),
]
REGIONS = [("A", "p", "north"), ("a", "p", "north"), ("B", "q", "south")]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, **tables: list[tuple]):
        for table, rows in ({"categories": DEFAULT_CATEGORIES} | tables).items():
            write_parquet(tmp_path / f"{table}.parquet", TABLE_SCHEMAS[table], rows)
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def _date_for_day(day: int) -> date:
    return date(2025, 3, 1) + timedelta(days=day - 1)


def _start(day: int) -> int:
    return epoch_nanos(_date_for_day(day).isoformat())


def _build_load_rows(
    load_ts: int,
    city: str,
    total: int | None,
    excellent: int = 0,
    place_type: str | None = "cafe",
) -> list[tuple]:
    return [
        (load_ts, city, place_type, None, total),
        (load_ts, city, place_type, 4.5, excellent),
    ]


def _build_history_rows(*loads: tuple) -> list[tuple]:
    return [*NULL_KEY_ROWS, *(row for load in loads for row in _build_load_rows(*load))]


def _build_cafe_rows(
    day: int, place_id: str | None, ratings: dict[int, float | None]
) -> list[tuple]:
    return [
        (_date_for_day(day), venue_id, place_id, ["cafe"], rating)
        for venue_id, rating in ratings.items()
    ]


def test_schedule_adherence_allows_30_minute_delay_and_excludes_manual_runs(answer):
    start_times = [
        utc("2025-08-01T06:30"),
        utc("2025-08-02T06:30") + ONE_MICROSECOND,
        utc("2025-08-04T05:00"),
        utc("2025-08-04T23:00"),
    ]
    runs = [
        (run_id, "a", start_time, "dated", None)
        for run_id, start_time in enumerate(start_times)
    ]
    runs += [
        (8, "b", utc("2025-08-05T06:00"), "dated", None),
        (9, "a", utc("2025-08-09T06:00"), "legacy", None),
    ]
    assert_same_rows(
        answer("schedule_adherence", collector_runs=runs),
        [("a", 5, 2, 1, 1, 1), ("b", 1, 0, 0, 0, 0)],
    )


def test_redundant_calls_counts_calls_strictly_after_first_success_per_day_and_region(
    answer,
):
    noon = utc("2025-03-01T12:00")
    calls = [
        ("A", noon - ONE_MICROSECOND, ""),
        ("A", noon, None),
        ("a", noon, None),
        ("a", noon + ONE_MICROSECOND, "500"),
    ]
    calls += [
        ("B", noon + ONE_MICROSECOND, None),
        ("A", utc("2025-03-02"), None),
        ("unknown", noon + ONE_MICROSECOND, None),
    ]
    responses = [
        (run_id, city, "cafes", ts, None, error)
        for run_id, (city, ts, error) in enumerate(calls)
    ]
    expected = [
        (_date_for_day(1), "north", 4, 1),
        (_date_for_day(1), "south", 1, 0),
        (_date_for_day(2), "north", 1, 0),
    ]
    assert_same_rows(
        answer("redundant_calls", responses=responses * 2, regions=REGIONS), expected
    )


def test_leaked_key_exposure_counts_occurrences_files_and_collectors(answer):
    # These are dummy access keys, not real credentials.
    bodies = {
        "a/1": "?key=ONE&x=1&key=ONE",
        "a/2": "?key=ONE ?monkey=NO ?key=",
        "b/1": '"?key=one" ?key=ONE',
    }
    snapshots = [
        (path, body, utc(f"2025-03-0{day}"))
        for day, (path, body) in enumerate(bodies.items(), 1)
    ]
    upper_key_hash, lower_key_hash = (
        hashlib.sha256(key).hexdigest() for key in (b"ONE", b"one")
    )
    first_seen = utc("2025-03-01")
    last_seen = utc("2025-03-03")
    expected = [
        (upper_key_hash, 4, 3, 2, first_seen, last_seen),
        (lower_key_hash, 1, 1, 1, last_seen, last_seen),
    ]
    assert_same_rows(answer("leaked_key_exposure", snapshots=snapshots), expected)


def test_canonical_city_spelling_is_chosen_by_catalog_then_frequency_then_code_point(
    answer,
):
    cities = [
        "holm ",
        "holm ",
        "sund",
        "sund",
        "SUND",
        "\u00c5by",
        "A\u030aby",
        "Aby",
        None,
    ]
    history = [(1, city, "cafe", None, 1) for city in cities]
    assert_same_rows(
        answer(
            "city_spelling_variants",
            raw_maps_data=history,
            regions=[("Holm", "p", "a")],
        ),
        [
            *[("Holm", True, 0, "Holm", 2), ("holm ", False, 2, "Holm", 2)],
            *[("sund", False, 2, "sund", 2), ("SUND", False, 1, "sund", 2)],
            *[
                ("\u00c5by", False, 1, "A\u030aby", 2),
                ("A\u030aby", False, 1, "A\u030aby", 2),
            ],
        ],
    )


def test_daily_metrics_use_latest_load_and_deltas_skip_days_without_venues(answer):
    end_of_day_ts = _start(2) - 1
    history = _build_history_rows(
        *[
            (_start(1), "A", 77, 7),
            (end_of_day_ts, "A", 5, 1),
            (end_of_day_ts, "A", 5, 1),
        ],
        *[(_start(1), "B", 5, 1), (_start(1), "C", 6, 1), (_start(1), "C", 3, 4, None)],
        *[(_start(2), "A", 0, 0), (_start(3), "A", 8, 4)],
    )
    assert_same_rows(
        answer("daily_metrics", raw_maps_data=history).select(
            *(
                "city",
                "load_date",
                "place_type",
                "total_count",
                "excellence_percentage",
                "excellence_rank",
            ),
            *("previous_date", "total_change", "excellent_change"),
        ),
        [
            ("A", _date_for_day(1), "cafe", 10, 20.0, 1, None, None, None),
            ("B", _date_for_day(1), "cafe", 5, 20.0, 1, None, None, None),
            ("C", _date_for_day(1), "cafe", 6, 16.67, 3, None, None, None),
            ("C", _date_for_day(1), None, 3, 133.33, 1, None, None, None),
            ("A", _date_for_day(3), "cafe", 8, 50.0, 1, _date_for_day(1), -2, 2),
        ],
    )


def test_month_end_rankings_forward_fill_months_without_loads(answer):
    may_ts = epoch_nanos("2025-05-01")
    history = _build_history_rows(
        (_start(32) - 1, "A", 10, 5),
        (_start(1), "B", 10, 1),
        (may_ts, "B", 10, 9),
        (may_ts, "C", 10, 9),
    )
    rankings_df = answer("month_end_rankings", raw_maps_data=history)
    assert_same_rows(
        rankings_df.selectExpr(
            "month(month_start)",
            "city",
            "excellence_rank",
            "carried_over",
            "places_gained",
        ),
        [
            *[
                (3, "A", 1, False, None),
                (3, "B", 2, False, None),
                (4, "A", 1, True, 0),
                (4, "B", 2, True, 0),
            ],
            *[(5, "A", 3, True, -2), (5, "B", 1, False, 1), (5, "C", 1, False, None)],
        ],
    )


def test_filled_daily_series_forward_fills_all_columns_from_a_single_load(answer):
    history = _build_history_rows(
        (_start(1), "A", 5, 1),
        (_start(3), "A", None, 2, "restaurant"),
        (_start(4), "B", 0, 0),
    )
    assert_same_rows(
        answer("filled_daily_series", raw_maps_data=history).select(
            "city",
            "as_of_date",
            "age_days",
            "cafes",
            "excellent_cafes",
            "restaurants",
            "excellent_restaurants",
        ),
        [
            *[
                ("A", _date_for_day(1), 0, 5, 1, None, None),
                ("A", _date_for_day(2), 1, 5, 1, None, None),
            ],
            *[
                ("A", _date_for_day(3), 0, None, None, None, 2),
                ("A", _date_for_day(4), 1, None, None, None, 2),
            ],
            ("B", _date_for_day(4), 0, 0, 0, None, None),
        ],
    )


def test_kpi_history_includes_stale_cities_and_averages_rounded_percentages(answer):
    history = _build_history_rows(
        (_start(1), "A", 3, 1),
        (_start(1), "B", 100, 0),
        (_start(3), "A", 0),
        (_start(4), "B", 1, 1, "bar"),
    )
    assert_same_rows(
        answer("kpi_history", raw_maps_data=history),
        [
            *[
                (_date_for_day(1), 2, 0, 103, 0, 16.665, None),
                (_date_for_day(2), 2, 2, 103, 0, 16.665, None),
            ],
            *[
                (_date_for_day(3), 1, 1, 100, 0, 0.0, None),
                (_date_for_day(4), 1, 0, 0, 0, None, None),
            ],
        ],
    )


def test_rolling_excellence_uses_7_and_28_day_windows_including_current_day(answer):
    counts_by_day = {1: (10, 10), 7: (30, 0), 8: (10, 0), 28: (50, 0), 29: (10, 6)}
    history = _build_history_rows(
        *((_start(day), "A", *counts, None) for day, counts in counts_by_day.items())
    )
    assert_same_rows(
        answer("rolling_excellence", raw_maps_data=history).drop("city", "place_type"),
        [
            *[
                (_date_for_day(1), 1, 100.0, 1, 100.0),
                (_date_for_day(7), 2, 25.0, 2, 25.0),
                (_date_for_day(8), 2, 0.0, 3, 20.0),
            ],
            *[
                (_date_for_day(28), 1, 0.0, 4, 10.0),
                (_date_for_day(29), 2, 10.0, 4, 6.0),
            ],
        ],
    )


def test_top_movers_limits_to_10_and_requires_20_venues_and_four_week_old_baseline(
    answer,
):
    baseline_ts = _start(1)
    latest_ts = _start(29)
    tied_cities = [*"ABCDEFGHIJ", "a"]
    loads = [
        load
        for city in tied_cities
        for load in ((baseline_ts, city, 20, 5), (latest_ts, city, 20, 10))
    ]
    loads += [
        (baseline_ts, "small", 19, 0),
        (latest_ts, "small", 20, 20),
        (baseline_ts + 1, "recent", 20, 0),
        (latest_ts, "recent", 20, 20),
    ]
    loads += [
        (baseline_ts, "same", 20, 5),
        (baseline_ts, "falls", 40, 40),
        (latest_ts, "falls", 20, 10),
    ]
    assert_same_rows(
        answer("top_movers", raw_maps_data=_build_history_rows(*loads)).select(
            "direction", "position", "city", "change"
        ),
        [
            ("down", 1, "falls", -50.0),
            *(
                ("up", position, city, 25.0)
                for position, city in enumerate(tied_cities[:10], 1)
            ),
        ],
    )


def test_city_freshness_counts_calendar_days_and_prioritizes_not_in_catalog_status(
    answer,
):
    history = _build_history_rows(
        (_start(2) - 1, "A", 1),
        (_start(1), "B", 1),
        (_start(2), "B", None),
        (_start(1), "retired", 1),
    )
    freshness_df = answer("city_freshness", raw_maps_data=history, regions=REGIONS)
    assert_same_rows(
        freshness_df.select("city", "loads", "days_behind", "status"),
        [
            *[("A", 1, 1, "stale"), ("B", 2, 0, "fresh")],
            *[("a", 0, None, "never_loaded"), ("retired", 1, 1, "not_in_catalog")],
        ],
    )


def test_load_gaps_reports_missing_calendar_days_after_first_load_per_city(answer):
    history = _build_history_rows(
        (_start(1), "A", 1),
        (_start(3) - 1, "A", None),
        (_start(5), "A", 1),
        (_start(6), "B", 1),
    )
    expected = [
        ("A", _date_for_day(3), _date_for_day(4), 2, False),
        ("A", _date_for_day(6), _date_for_day(6), 1, True),
    ]
    assert_same_rows(answer("load_gaps", raw_maps_data=history), expected)


def test_dropped_metrics_reports_each_drop_reason(answer):
    history = _build_history_rows(
        *[
            (1, "A", 4, 0, None),
            (1, "A", 4, 0, None),
            (2, "A", 0, 0, None),
            (3, "A", 1),
        ],
        *[(1, "B", 1), (2, "B", None), (1, "C", 2), (1, "C", -2)],
    )
    assert_same_rows(
        answer("dropped_metrics", raw_maps_data=history),
        [
            ("A", None, "not_in_newest_load", 1, 8),
            ("B", "cafe", "no_total", 1, 1),
            ("C", "cafe", "total_not_positive", None, None),
        ],
    )


def test_filter_venues_requires_exact_type_and_min_rating_on_same_row(answer):
    venues = [
        *_build_cafe_rows(1, "p", {1: 4.5, 2: 4.4, 3: None}),
        *_build_cafe_rows(1, "q", {4: 4.6}),
        *_build_cafe_rows(1, "q", {4: 4.7}),
    ]
    venues += [
        (_date_for_day(1), 2, "p", ["Cafe", None], 5.0),
        (_date_for_day(1), 4, "q", None, 5.0),
        *_build_cafe_rows(1, None, {5: 5.0}),
    ]
    filtered_df = answer("filter_venues", venues=venues, regions=REGIONS).select(
        "city", "venue_id", "rating"
    )
    assert_same_rows(filtered_df, [("A", 1, 4.5), ("a", 1, 4.5), ("B", 4, 4.7)])


def test_all_type_metrics_ranks_every_type_and_includes_unrated_venues_in_total(answer):
    venues = [
        (_date_for_day(1), 1, "p", ["cafe", "cafe", None], 4.5),
        (_date_for_day(1), 4, "q", ["cafe", "wine_bar"], 4.4),
    ]
    metrics_df = answer(
        "all_type_metrics",
        venues=[*venues, *_build_cafe_rows(1, "p", {1: 1.0, 2: None, 3: 4.4})],
        regions=REGIONS,
    )
    assert_same_rows(
        metrics_df.select(
            "city",
            "place_type_display",
            "total_count",
            "excellence_percentage",
            "excellence_rank",
        ),
        [
            *[("A", "Cafes", 3, 33.33, 1), ("a", "Cafes", 3, 33.33, 1)],
            *[("B", "Cafes", 1, 0.0, 3), ("B", "Wine_Bar", 1, 0.0, 1)],
        ],
    )


def test_threshold_sweep_uses_inclusive_thresholds_and_ranks_per_threshold(answer):
    venues = [
        *_build_cafe_rows(1, "p", {1: 4.5, 2: None}),
        *_build_cafe_rows(1, "q", {3: 3.5}),
    ] * 2
    sweep_df = answer("threshold_sweep", venues=venues, regions=REGIONS[1:])
    assert_same_rows(
        sweep_df.select(
            "city", "threshold", "percentage", "city_rank", "places_gained"
        ),
        [
            *(
                row
                for threshold in (3.0, 3.5)
                for row in [
                    ("a", threshold, 50.0, 2, -1),
                    ("B", threshold, 100.0, 1, 1),
                ]
            ),
            *(
                row
                for threshold in (4.0, 4.5)
                for row in [("a", threshold, 50.0, 1, 0), ("B", threshold, 0.0, 2, 0)]
            ),
            *[("a", 5.0, 0.0, 1, 0), ("B", 5.0, 0.0, 1, 1)],
        ],
    )


def test_venue_totals_rollup_counts_distinct_venues_per_level(answer):
    venues = [
        *_build_cafe_rows(1, "p", {1: 4.4, 2: None}),
        (_date_for_day(1), 1, "q", ["restaurant"], 4.5),
    ]
    venues += [
        (_date_for_day(1), 3, "q", ["bar"], 5.0),
        *_build_cafe_rows(1, "x", {4: 5.0}),
    ]
    assert_same_rows(
        answer("venue_totals_rollup", venues=venues, regions=REGIONS).select(
            "level",
            "collector",
            "city",
            "venues",
            "cafes",
            "restaurants",
            "both_types",
            "top_rated",
        ),
        [
            *[
                ("city", "north", "A", 2, 2, 0, 0, 0),
                ("city", "north", "a", 2, 2, 0, 0, 0),
            ],
            *[
                ("city", "south", "B", 1, 0, 1, 0, 1),
                ("collector", "south", None, 1, 0, 1, 0, 1),
            ],
            *[
                ("collector", "north", None, 2, 2, 0, 0, 0),
                ("all", None, None, 2, 2, 1, 1, 1),
            ],
        ],
    )


def test_venue_turnover_compares_each_snapshot_with_previous_table_wide_snapshot(
    answer,
):
    venues = [
        *_build_cafe_rows(1, "p", {1: 4.4, 2: 4.5, 3: 5.0, 4: None}),
        *_build_cafe_rows(8, "p", {1: 4.5, 2: None, 4: 4.5, 5: 5.0}),
    ]
    assert_same_rows(
        answer(
            "venue_turnover",
            venues=[*venues, *venues, *_build_cafe_rows(9, None, {1: 5.0})],
        ),
        [
            (_date_for_day(8), "p", "cafe", 1, 1, 3, 2, 1, 1),
            (_date_for_day(9), "p", "cafe", 0, 4, 0, 0, 0, -3),
        ],
    )


def test_rating_quartiles_are_discrete_over_max_venue_ratings_and_null_if_all_unrated(
    answer,
):
    venues = [
        *_build_cafe_rows(1, "p", {1: 1.0, 2: 2.0, 3: 4.0, 4: 1.0, 5: None}),
        *_build_cafe_rows(1, "p", {4: 5.0, 1: None}),
    ]
    assert_same_rows(
        answer(
            "rating_distribution",
            venues=[*venues, *_build_cafe_rows(1, "q", {6: None})],
        ).drop("snapshot_date", "place_type"),
        [("p", 5, 1, 3.0, 1.0, 2.0, 4.0), ("q", 1, 1, None, None, None, None)],
    )


def test_frequent_type_sets_min_support_is_half_a_percent_of_rows_with_types(answer):
    type_lists = (
        [["cafe"]] * 986
        + [["restaurant", None, "cafe", "cafe"]] * 5
        + [["bar", "Cafe"]] * 6
        + [["rare"]] * 3
    )
    venues = [
        (_date_for_day(1), 1, None, types, None)
        for types in [*type_lists, *[None, [], [None]] * 400]
    ]
    expected = [("cafe", 986, 1), ("cafe,restaurant", 5, 2), ("Cafe,bar", 6, 0)]
    assert_same_rows(answer("frequent_type_sets", venues=venues), expected)


@pytest.mark.parametrize(
    "counts, expected",
    [
        (
            [(1, 0), (2, 0), (6, 6)],
            (3, 9 / math.sqrt(84), math.sqrt(3) / 2, 150 / 7, -650 / 21),
        ),
        ([(2, 1), (4, 2)], (2, None, None, 0.0, 50.0)),
        ([(2, 1), (2, 2)], (2, None, None, None, None)),
    ],
    ids=["tied shares", "constant share", "constant size"],
)
def test_correlations_average_tied_ranks_and_are_null_for_zero_variance(
    answer, counts, expected
):
    history = _build_history_rows(
        *(
            (1, f"city {index}", *city_counts)
            for index, city_counts in enumerate(counts)
        )
    )
    assert_same_rows(
        answer("quality_size_correlation", raw_maps_data=history), [expected]
    )


def test_count_reconciliation_compares_snapshot_with_latest_valid_same_day_response(
    answer,
):
    end_of_day = utc("2025-03-02") - ONE_MICROSECOND
    next_day_start = utc("2025-03-02")
    calls = [
        *(("cafes", end_of_day, count, None) for count in (7, 2, "x")),
        ("cafes", next_day_start, 9, None),
    ]
    calls += [
        ("excellent_cafes", end_of_day, 0, None),
        ("restaurants", end_of_day, 1, None),
    ]
    calls += [("excellent_restaurants", end_of_day, 0, "")]
    responses = [
        (run_id, "B", category, ts, json.dumps({"count": count}), error)
        for run_id, (category, ts, count, error) in enumerate(calls)
    ]
    tables = {
        "venues": _build_cafe_rows(1, "q", {1: 4.5, 2: None}),
        "regions": REGIONS[2:],
        "responses": responses,
    }
    assert_same_rows(
        answer("count_reconciliation", **tables).select(
            "category", "difference", "status"
        ),
        [
            *[("cafes", 0, "equal"), ("excellent_cafes", -1, "service_lower")],
            *[
                ("restaurants", 1, "service_higher"),
                ("excellent_restaurants", None, "no_answer"),
            ],
        ],
    )


def test_rewritten_snapshots_matches_processed_files_to_history_by_path_date(answer):
    body = json.dumps({city: {"cafes": {"count": 5}} for city in "ABCD"})
    bodies = {
        "a/x/2025-03-01/maps_data.json": body,
        "b/x/2025-03-01/maps_data.json": "[]",
        "c/maps_data.json": body,
    }
    snapshots = [
        (*file, utc("2025-03-09"))
        for file in [*bodies.items(), ("d/x/2025-03-01/maps_data.json", body)]
    ]
    history = _build_history_rows(
        (_start(1), "A", 5),
        (_start(1), "A", 6),
        (_start(2) - 1, "B", None, 5),
        (_start(2), "C", 5),
    )
    tables = {
        "snapshots": snapshots,
        "processed_files": [*zip(bodies)],
        "raw_maps_data": history * 2,
    }
    expected = [
        ("a/x/2025-03-01/maps_data.json", 4, 1, 1, 2),
        ("b/x/2025-03-01/maps_data.json", 0, 0, 0, 0),
    ]
    assert_same_rows(answer("rewritten_snapshots", **tables), expected)


def test_failure_causes_prioritizes_status_code_over_timeout_and_counts_empty_errors(
    answer,
):
    errors = [
        (1, "504 timed out"),
        (2, "5041"),
        (1, "Read TIMED OUT"),
        (2, ""),
        (2, "50 x"),
        *[(1, None)] * 5,
    ]
    responses = [
        (
            run_id,
            f"city {index}",
            "cafes",
            utc("2025-03-02") - ONE_MICROSECOND,
            None,
            error,
        )
        for index, (run_id, error) in enumerate(errors)
    ]
    assert_same_rows(
        answer(
            "failure_causes",
            responses=responses * 2,
            collector_runs=[(1, "a", utc("2025-03-01"), "dated", None)],
        ),
        [
            (_date_for_day(1), "504", 2, 2, 1, 0.2),
            (_date_for_day(1), "timeout", 1, 1, 1, 0.1),
            (_date_for_day(1), "other", 2, 2, 0, 0.2),
        ],
    )
