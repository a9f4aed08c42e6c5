"""End-to-end tests that ingest two snapshots and check the dashboard against hand-computed results."""

import logging
from dataclasses import replace

import pytest

from placetally import schemas
from placetally.plans import publish
from placetally.plans.ingest import ingest_latest
from placetally.settings import Settings
from placetally.sources.history import read_rejects
from placetally.sources.warehouse import read_serving, with_stored_position
from tests.support import assert_same_rows, land, collect_rows, utc


def _build_city_payload(*counts) -> dict:
    names = ("cafes", "excellent_cafes", "restaurants", "excellent_restaurants")
    return {
        name: count if isinstance(count, dict) else {"count": count}
        for name, count in zip(names, counts)
    }


FIRST_LOAD = {
    "Holm": _build_city_payload("100", "20", "200", "50"),
    "Berg": _build_city_payload(160, 23, 400, 100),
    "Lund": _build_city_payload(900, 90, 1000, 300),
}
SECOND_LOAD = {
    "Holm": _build_city_payload(
        "120", 30, {"insights": [{"count": "300"}, {"count": "999"}]}, 100
    )
    | {"bars": {"count": "9"}},
    "Sund": _build_city_payload("200", "50", "10000", "3333"),
    "Cove": _build_city_payload("80", {}, "0", "0"),
    "Berg": {"error": "429 Too Many Requests"},
    "Lund": _build_city_payload(
        "1000", "125", "n/a", {"count": None, "insights": [{"count": "7"}]}
    ),
    "Alby": {"excellent_cafes": {"count": "5"}},
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Settings:
    settings = Settings.under(
        str(tmp_path_factory.mktemp("two_loads")),
        database="two_loads",
        single_collector=True,
    )
    land(settings.landing, "cafe_restaurant_data_20250801_143022.json", FIRST_LOAD)
    ingest_latest(spark, settings, utc("2025-08-01T14:30:22"))
    land(settings.landing, "maps_data/2025-08-02/maps_data.json", SECOND_LOAD)
    ingest_latest(spark, settings, utc("2025-08-02T06:00:00.123756"))
    publish.publish(spark, settings)
    return settings


def test_export_contains_latest_load_per_city_in_serving_order(spark, published):
    old_ts = utc("2025-08-01T14:30:22")
    new_ts = utc("2025-08-02T06:00:00.124")
    export = with_stored_position(read_serving(spark, published.serving)).orderBy(
        "position"
    )
    assert collect_rows(export, *schemas.SERVING.names[:-1]) == [
        ("Holm", "cafe", "Cafes", 120, 30, 25.0, 1, new_ts),
        ("Sund", "cafe", "Cafes", 200, 50, 25.0, 1, new_ts),
        ("Berg", "cafe", "Cafes", 160, 23, 14.37, 3, old_ts),
        ("Lund", "cafe", "Cafes", 1000, 125, 12.5, 4, new_ts),
        ("Cove", "cafe", "Cafes", 80, 0, 0.0, 5, new_ts),
        ("Holm", "restaurant", "Restaurants", 300, 100, 33.33, 1, new_ts),
        ("Sund", "restaurant", "Restaurants", 10000, 3333, 33.33, 2, new_ts),
        ("Berg", "restaurant", "Restaurants", 400, 100, 25.0, 3, old_ts),
    ]


def test_rejected_records_include_reason(spark, published):
    assert_same_rows(
        read_rejects(spark, published.rejects).drop("file_name"),
        [
            ("Berg", None, "city_error"),
            ("Holm", "bars", "unknown_category"),
            ("Cove", "excellent_cafes", "no_count"),
            ("Lund", "restaurants", "no_count"),
            ("Lund", "excellent_restaurants", "no_count"),
        ],
    )


def test_refresh_dashboard_overwrites_tables_and_cards(spark, published):
    publish.refresh_dashboard(spark, published)
    assert dict(collect_rows(publish.refresh_dashboard(spark, published))) == {
        "total_cities": "5",
        "total_cafes": "1,560",
        "total_restaurants": "10,700",
        "avg_cafe_top_rated": "15.4%",
        "avg_restaurant_top_rated": "30.6%",
        "last_updated_formatted": "2025-08-02",
    }
    expected_shares = [
        ("Berg", 560, 19.685),
        ("Cove", 80, 0.0),
        ("Holm", 420, 29.165),
        ("Lund", 1000, 12.5),
    ]
    assert collect_rows(spark.table("two_loads.quality_share_analysis")) == [
        *expected_shares,
        ("Sund", 10200, 29.165),
    ]
    chart_rows = collect_rows(spark.table("two_loads.venue_scale_comparison"))
    assert chart_rows[:3] == [
        ("Berg", "Cafes", 160),
        ("Berg", "Restaurants", 400),
        ("Cove", "Cafes", 80),
    ]
    assert (
        chart_rows == sorted(chart_rows)
        and len(chart_rows) == spark.table("two_loads.dashboard_data").count() == 8
    )


def test_load_table_overwrites_table_and_logs_row_count(spark, published, caplog):
    with caplog.at_level(logging.INFO, "placetally"):
        assert publish.load_table(spark, published).count() == 26
    assert "loaded 26 rows into two_loads.raw_maps_data" in caplog.messages


def test_load_table_recreates_dropped_table(spark, published):
    spark.sql("DROP TABLE two_loads.raw_maps_data")
    assert publish.load_table(spark, published).count() == 26


def test_excellent_count_requires_rating_filter_equal_to_threshold(spark, published):
    settings = replace(published, database="other_threshold", threshold=4.0)
    metrics = publish.materialize_metrics(
        publish.read_full_history(spark, settings), settings
    )
    assert set(collect_rows(metrics, "excellent_count", "excellence_rank")) == {(0, 1)}
