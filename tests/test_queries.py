"""Tests that compare each built-in query with its DuckDB reference SQL."""

import inspect
import shutil

import pytest

from placetally.queries import all_queries
from placetally.queries.snapshots import SNAPSHOT_FILES_SQL
from tests.support import assert_matches_sql, collect_rows

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
APPROXIMATE_QUERIES = sorted(name for name, sql in SQL_BY_QUERY.items() if sql is None)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY.keys() - APPROXIMATE_QUERIES))
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize(
    "name",
    [
        "count_anomalies",
        "count_validity_periods",
        "failure_streaks",
        "stream_count_alerts",
    ],
)
def test_slicing_long_series_preserves_results(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr("placetally.operators.series.ONE_SLICE_POINTS", 1)
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SQL_BY_QUERY[name])


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert APPROXIMATE_QUERIES == [
        "approx_distinct_venues",
        "approx_share_quantiles",
        "city_peer_clusters",
        "count_forecast",
        "mix_adjusted_ratings",
        "shrunk_excellence_rank",
        "top_rated_prediction",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "catalog_sync",
        "daily_refresh",
        "daily_refresh_from_venues",
        "dashboard_report",
        "export_serving",
        "export_summary",
        "history_cleanup",
        "history_validation",
        "metrics_upsert",
        "overlapping_region_groups",
        "quality_size_correlation",
        "stream_count_alerts",
        "stream_dashboard_refresh",
        "venue_current_upsert",
    ],
)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_handles_empty_tables(spark, empty_dir, name):
    expected = [(None, 0, 0)] if name == "approx_distinct_venues" else []
    assert collect_rows(QUERIES[name](spark, empty_dir)) == expected


def test_all_snapshots_are_unprocessed_without_ledger(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/snapshots.parquet", tmp_path)
    unprocessed_df = QUERIES["unprocessed_files"](spark, str(tmp_path))
    assert_matches_sql(
        unprocessed_df.select("file_name"),
        odd_dir,
        f"SELECT file_name FROM ({SNAPSHOT_FILES_SQL})",
    )
