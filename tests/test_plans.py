"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, lag, lit, spark_partition_id

from placetally import schemas
from placetally.categories import DEFAULT_CATEGORIES
from placetally.functions.file_names import DATED
from placetally.models.rating_effects import aggregate_ratings
from placetally.operators import collection, metrics, venue_counts
from placetally.operators.joins import with_group_aggregates
from placetally.operators.known_venues import deduplicate_listings, merge_venues
from placetally.operators.ranking import with_rank
from placetally.operators.series import Series, find_streaks, with_lookback
from placetally.plans import publish
from placetally.plans.maintenance import sync_with_catalog
from placetally.queries import all_queries
from placetally.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    count_shuffled_rows,
    collect_stage_metrics,
    table,
    utc,
)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def cluster_like(spark):
    """Return a session with AQE and auto-broadcast disabled, so small tables shuffle like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def _max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in collect_rows(
            df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "name",
    [
        "all_type_metrics",
        "area_counts",
        "count_anomalies",
        "count_validity_periods",
        "daily_metrics",
        "double_loads",
        "fetch_counts",
        "filled_daily_series",
        "kpi_history",
        "month_end_rankings",
        "quality_size_correlation",
        "rewritten_snapshots",
        "threshold_sweep",
        "venue_turnover",
    ],
)
def test_query_plan_has_no_broadcast_cross_join_or_python_udf(
    cluster_like, small_dir, plan, name
):
    plan_text = plan(all_queries()[name](cluster_like, small_dir))
    assert not re.findall(
        r"Broadcast\w+|CartesianProduct|\w+Python|\w+InPandas|\w+InArrow", plan_text
    )


def test_flattening_has_one_parse_one_fallback_and_no_shuffle(spark, small_dir, plan):
    plan_text = plan(all_queries()["normalize_snapshots"](spark, small_dir))
    assert plan_text.count("from_json(") == 2 and not re.search(
        "Exchange|Python", plan_text
    )


def test_metrics_scan_history_once_and_apply_group_limit_before_shuffle(
    cluster_like, small_dir, plan
):
    plan_text = plan(metrics.dashboard_metrics(Tables(cluster_like, small_dir).history))
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)
    assert plan_nodes.count("Scan") == 1 and plan_nodes.index(
        "WindowGroupLimit"
    ) < plan_nodes.index("Exchange")


def test_predicate_pushdown_and_column_pruning(spark, small_dir, plan):
    assert "GreaterThanOrEqual(rating,4.5)" in plan(
        all_queries()["filter_venues"](spark, small_dir)
    )
    assert "body" not in plan(all_queries()["unprocessed_files"](spark, small_dir))


def test_duplicate_history_rows_do_not_skew_partitions(cluster_like):
    duplicates_df = cluster_like.range(6400, numPartitions=64).selectExpr(
        "1L AS ingestion_timestamp", "'Holm' AS city"
    )
    assert _max_partition_fraction(metrics.drop_superseded(duplicates_df)) < 0.2


def test_large_collector_does_not_skew_request_partitions(cluster_like):
    regions_df = cluster_like.range(5000).selectExpr(
        "string(id) AS city", "'p' AS place_id", "'huge' AS collector"
    )
    runs_df = collection.start_runs(regions_df, utc("2025-08-01"), DATED)
    assert (
        _max_partition_fraction(
            collection.plan_requests(runs_df, regions_df, DEFAULT_CATEGORIES)
        )
        < 0.1
    )


def test_large_region_does_not_skew_venue_partitions(cluster_like):
    venues_df = cluster_like.range(5000).selectExpr(
        "DATE '2025-08-01' AS snapshot_date",
        "id DIV 2 AS venue_id",
        "'p' AS place_id",
        "array('cafe') AS types",
    )
    assert (
        _max_partition_fraction(
            venue_counts.get_venue_ratings(venues_df.withColumn("rating", lit(4.0)))
        )
        < 0.1
    )


def test_long_series_does_not_skew_partitions(cluster_like):
    points_df = cluster_like.range(20_000).selectExpr(
        "'Holm' AS city", "id AS time", "id % 2 AS value"
    )
    series = Series(
        points_df.withColumn("_slice", floor(col("time") / 100)), ["city"], ["time"]
    )
    assert (
        _max_partition_fraction(with_lookback(series, "previous", lag("value").over))
        < 0.15
    )
    assert _max_partition_fraction(find_streaks(series, "value")) < 0.15


@pytest.mark.parametrize(
    "name", ["count_anomalies", "count_validity_periods", "failure_streaks"]
)
def test_series_query_planning_triggers_no_spark_jobs(spark, small_dir, name):
    spark.sparkContext.setJobGroup(name, "planning")
    all_queries()[name](spark, small_dir)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_aggregates(df, ["city"], count("*")),
        lambda df: with_rank(df, "rank", ["place_type"], col("city").cast("double")),
        metrics.latest_per_city,
    ],
    ids=["group totals", "rank", "newest rows"],
)
def test_aqe_applies_skew_join_to_hot_key(cluster_like, plan, operator):
    cluster_like.conf.set("spark.sql.adaptive.enabled", "true")
    # Scale down all three size thresholds to match the test data.
    cluster_like.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    columns = (
        "string(if(id % 5 > 0, 0, id)) AS city",
        "'cafe' AS place_type",
        "id DIV 99999 AS ingestion_timestamp",
    )
    result_df = operator(
        cluster_like.range(40_000, numPartitions=8).selectExpr(
            *columns, "xxhash64(id) AS count"
        )
    )
    assert len(result_df.collect()) == 40_000 and "skew=true" in plan(result_df)


def _make_listings_df(spark) -> DataFrame:
    """Build two daily listing snapshots of 200 regions with ten venues each."""
    return spark.range(4000).selectExpr(
        "DATE '2025-08-01' + int(id % 2) AS snapshot_date",
        "id DIV 2 AS venue_id",
        "string(id DIV 20) AS place_id",
        "array('cafe', 'bar') AS types",
        "4.0D + id % 2 AS rating",
    )


def _extract_shuffle_keys(plan_text: str) -> list[str]:
    return re.findall(
        r"^\(\d+\) Exchange\n.*\nArguments: (.*)", plan_text, re.MULTILINE
    )


def test_listing_deduplication_and_merge_each_shuffle_once(cluster_like, plan):
    deduplicated_df = deduplicate_listings(_make_listings_df(cluster_like))
    checkpointed_df = deduplicated_df.localCheckpoint()
    merged_df = merge_venues(
        checkpointed_df.where("venue_id < 1500"),
        checkpointed_df.where("venue_id >= 500"),
    )
    assert (
        len(_extract_shuffle_keys(plan(deduplicated_df)))
        == len(_extract_shuffle_keys(plan(merged_df)))
        == 1
    )
    assert (
        sorted(collect_rows(merged_df)) == sorted(collect_rows(deduplicated_df))
        and merged_df.count() == 2000
    )


def test_rollup_avoids_expand_and_shuffle_by_city_and_venue(cluster_like, plan):
    regions_df = cluster_like.range(400).selectExpr(
        "string(id) AS city",
        "string(id % 200) AS place_id",
        "string(id % 100) AS collector",
    )
    totals_df = venue_counts.venue_totals_rollup(
        _make_listings_df(cluster_like), regions_df
    )
    plan_text = plan(totals_df)
    assert "Expand" not in plan_text and not any(
        "venue_id" in keys and "city" in keys
        for keys in _extract_shuffle_keys(plan_text)
    )
    assert set(collect_rows(totals_df, "level", "venues")) == {
        ("city", 10),
        ("collector", 20),
        ("all", 2000),
    }


def test_small_region_venues_are_deduplicated_in_one_partition(cluster_like, plan):
    ratings_df = venue_counts.get_venue_ratings(_make_listings_df(cluster_like), None)
    assert len(set(collect_rows(ratings_df, "place_id", spark_partition_id()))) == 200
    assert (
        len(_extract_shuffle_keys(plan(ratings_df))) == 1 and ratings_df.count() == 8000
    )


def test_ratings_are_shuffled_before_exploding_types(cluster_like, plan):
    aggregated_df = aggregate_ratings(_make_listings_df(cluster_like))
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", plan(aggregated_df), re.MULTILINE)
    assert (
        plan_nodes.index("Exchange") < plan_nodes.index("Generate")
        and plan_nodes.count("Exchange") == 2
    )
    assert collect_rows(aggregated_df, "n", "total") == [(10, 50.0)] * 400


def _make_long_history_df(spark) -> DataFrame:
    """Build a history of 500 loads with 40 cities each."""
    columns = (
        "string(id % 40) AS city",
        "'cafe' AS place_type",
        "double(NULL) AS rating_filter",
        "id + 1 AS count",
    )
    return spark.range(20_000, numPartitions=4).selectExpr(
        "id DIV 40 AS ingestion_timestamp", *columns
    )


def test_catalog_sync_shuffles_history_once(cluster_like, settings, tmp_path):
    _make_long_history_df(cluster_like).write.parquet(settings.history)
    regions_df = cluster_like.range(40).selectExpr(
        "string(id) AS city", "string(id % 39) AS place_id", "'a' AS collector"
    )
    shuffled_rows = count_shuffled_rows(
        cluster_like,
        lambda: sync_with_catalog(regions_df, settings, str(tmp_path / "synced")),
    )
    assert 20_000 <= shuffled_rows < 30_000


def test_publish_does_not_sort_unpartitioned_history_or_superseded_loads(
    cluster_like, settings, monkeypatch
):
    latest_rows = [
        *[(7, "Holm", "cafe", None, 3)] * 2,
        (7, "Holm", None, None, 1),
        (9, "", "cafe", None, None),
    ]
    excluded_rows = [
        (6, "Holm", "bar", None, 1),
        (7, "", "cafe", None, 1),
        (None, "Berg", "cafe", None, 1),
        (7, *[None] * 4),
    ]
    history_df = _make_long_history_df(cluster_like).union(
        table(cluster_like, schemas.HISTORY, latest_rows + excluded_rows)
    )
    history_df.write.parquet(settings.history)
    input_counts = []

    def spy_dashboard_metrics(df: DataFrame, threshold: float) -> DataFrame:
        input_counts.append(df.count())
        return metrics.dashboard_metrics(df, threshold)

    stages = collect_stage_metrics(
        cluster_like, lambda: publish.load_table(cluster_like, settings)
    )
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0]

    monkeypatch.setattr(publish, "dashboard_metrics", spy_dashboard_metrics)
    export_df = publish.publish(cluster_like, settings)
    assert input_counts == [40 + len(latest_rows)]
    assert_same_rows(
        export_df,
        collect_rows(metrics.dashboard_metrics(history_df), *export_df.columns),
    )
