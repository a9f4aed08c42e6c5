"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from placetally.operators.dashboard import city_shares
from placetally.queries.collection import LOGGED_CALLS_SQL
from placetally.queries.dashboard import CITY_SHARES_SQL, DASHBOARD_METRICS_SQL
from placetally.queries.loading import BACKFILLED_METRICS_SQL
from placetally.queries.venues import AREA_COUNTS_SQL
from placetally.queries.workspace import create_workspace_with_history
from placetally.sources.landing import LandingArchive
from placetally.sources.storage import Scratch
from placetally.sources.tables import Tables
from placetally.streaming import listings, loading, monitoring


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the history, metrics and export as snapshots arrive, and return the exported shares per city."""
    tables = Tables(spark, data_dir)
    archive = LandingArchive(spark, tables.path("snapshots"))
    return city_shares(
        loading.build_dashboard_refresh_job(
            spark, create_workspace_with_history(tables), archive
        ).catch_up()
    )


STREAM_DASHBOARD_REFRESH_SQL = f"""
    SELECT {CITY_SHARES_SQL}, max(readable_timestamp) AS last_updated FROM ({BACKFILLED_METRICS_SQL}) GROUP BY city
"""


def stream_dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the metrics table from a stream of history rows that may arrive out of order."""
    history_stream = Tables(spark, data_dir).stream("raw_maps_data")
    return loading.dashboard_metrics(history_stream, Scratch(spark).folder).catch_up()


STREAM_DASHBOARD_METRICS_SQL = DASHBOARD_METRICS_SQL


def stream_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each city's nonzero venue counts from a listing stream with duplicate and late-arriving rows."""
    tables = Tables(spark, data_dir)
    job = listings.area_counts(
        tables.stream("venues"),
        tables.regions,
        tables.categories,
        Scratch(spark).folder,
    )
    return job.catch_up()


STREAM_AREA_COUNTS_SQL = f"FROM ({AREA_COUNTS_SQL}) WHERE count > 0"


def stream_city_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the API response stream into one result per run and city."""
    tables = Tables(spark, data_dir)
    return monitoring.city_results(
        tables.stream("responses"), tables.categories, Scratch(spark).folder
    ).catch_up()


STREAM_CITY_RESULTS_SQL = f"""
    SELECT run_id, city,
           CASE WHEN count(error) > 0 THEN 'failed'
                WHEN count(*) = (SELECT count(*) FROM categories) THEN 'complete' ELSE 'incomplete' END AS status,
           count(*) AS calls, arg_min(category, ordinal) FILTER (error IS NOT NULL) AS failed_category,
           max(count) FILTER (complete AND category = 'cafes') AS cafes,
           max(count) FILTER (complete AND category = 'excellent_cafes') AS excellent_cafes,
           max(count) FILTER (complete AND category = 'restaurants') AS restaurants,
           max(count) FILTER (complete AND category = 'excellent_restaurants') AS excellent_restaurants
    FROM (
        SELECT *, count(*) FILTER (error IS NULL) OVER (PARTITION BY run_id, city)
                  = (SELECT count(*) FROM categories) AS complete
        FROM ({LOGGED_CALLS_SQL}) JOIN categories USING (category)
    )
    GROUP BY run_id, city
"""


def stream_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API calls, failures and quota errors per collector over one-hour sliding windows."""
    tables = Tables(spark, data_dir)
    return monitoring.call_windows(
        tables.stream("responses"), tables.runs, Scratch(spark).folder
    ).catch_up()


STREAM_CALL_WINDOWS_SQL = """
    SELECT collector,
           time_bucket(INTERVAL 30 MINUTES, timezone('UTC', requested_at)) - to_minutes(back) AS window_start,
           count(*) AS calls, count(error) AS failed_calls, count(*) FILTER (error LIKE '429%') AS quota_errors
    FROM (SELECT DISTINCT *, unnest([0, 30]) AS back FROM responses) LEFT JOIN collector_runs USING (run_id)
    GROUP BY ALL
"""


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track API calls per run from the run and response streams, flagging slow runs and runs with no calls."""
    tables = Tables(spark, data_dir)
    job = monitoring.run_progress(
        tables.stream("collector_runs"),
        tables.stream("responses"),
        Scratch(spark).folder,
    )
    return job.catch_up()


STREAM_RUN_PROGRESS_SQL = """
    SELECT run.run_id, count(requested_at) AS calls, count(error) AS failed_calls,
           timezone('UTC', max(requested_at)) AS last_call_at,
           CASE WHEN calls = 0 THEN 'silent' WHEN max(requested_at) > started_at + INTERVAL 60 SECONDS THEN 'slow'
                ELSE 'ok' END AS status
    FROM collector_runs run LEFT JOIN (SELECT DISTINCT * FROM responses) call
      ON call.run_id = run.run_id AND requested_at BETWEEN started_at AND started_at + INTERVAL 1 HOUR
    GROUP BY run.run_id, started_at
"""


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each collector's stream of failed API calls into outages."""
    tables = Tables(spark, data_dir)
    return monitoring.outage_sessions(
        tables.stream("responses"), tables.runs, Scratch(spark).folder
    ).catch_up()


STREAM_OUTAGE_SESSIONS_SQL = """
    WITH failures AS (
        SELECT collector, run_id, call.city, timezone('UTC', requested_at) AS moment,
               moment > lag(moment) OVER (PARTITION BY collector ORDER BY moment) + INTERVAL 30 MINUTES AS starts
        FROM (SELECT DISTINCT * FROM responses WHERE error IS NOT NULL) call JOIN collector_runs USING (run_id)
    )
    SELECT collector, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS failed_calls,
           count(DISTINCT city) AS cities, count(DISTINCT run_id) AS runs
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY collector ORDER BY moment) AS incident FROM failures)
    GROUP BY collector, incident
"""


def stream_count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streamed counts that differ sharply from the previous response for the same city and category."""
    response_stream = Tables(spark, data_dir).stream("responses")
    return monitoring.count_alerts(response_stream, Scratch(spark).folder).catch_up()


STREAM_COUNT_ALERTS_SQL = f"""
    SELECT run_id, city, category, timezone('UTC', requested_at) AS requested_at, count,
           lag(count) OVER (PARTITION BY city, category ORDER BY requested_at, run_id) AS previous_count
    FROM ({LOGGED_CALLS_SQL}) WHERE error IS NULL AND count IS NOT NULL
    QUALIFY abs(count - previous_count) >= 5 AND 2 * abs(count - previous_count) > abs(previous_count)
"""
