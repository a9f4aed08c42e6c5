"""Data quality checks and maintenance jobs for the history table."""

from pyspark.sql import DataFrame, SparkSession

from placetally import schemas
from placetally.operators import history_quality
from placetally.operators.joins import null_safe_join
from placetally.operators.metrics import dashboard_metrics
from placetally.plans import maintenance
from placetally.queries.dashboard import (
    DASHBOARD_METRICS_SQL,
    LOADED_ROWS_SQL,
    METRICS_TEMPLATE,
)
from placetally.queries.workspace import create_empty_workspace
from placetally.sources.history import read_history
from placetally.sources.storage import Scratch
from placetally.sources.tables import Tables

SERIES_POINTS_SQL = f"""
    SELECT city, place_type, rating_filter, ingestion_timestamp, sum(count)::BIGINT AS count
    FROM ({LOADED_ROWS_SQL} AND count IS NOT NULL) GROUP BY ALL
"""
_SERIES_ORDER_SQL = (
    "PARTITION BY city, place_type, rating_filter ORDER BY ingestion_timestamp"
)


def history_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history by load date, dropping duplicate and invalid rows, and return daily row counts."""
    source_path = Tables(spark, data_dir).path("raw_maps_data")
    return maintenance.clean_history(spark, [source_path], Scratch(spark).folder)


HISTORY_CLEANUP_SQL = """
    WITH different AS (
        SELECT *, count(*) AS copies,
               ingestion_timestamp IS NULL OR city IS NULL OR place_type IS NULL OR coalesce(count < 0, true) AS bad
        FROM raw_maps_data GROUP BY ALL
    )
    SELECT DATE '1970-01-01' + (ingestion_timestamp // 86400000000000)::INT AS load_date,
           sum(copies)::BIGINT AS rows_in,
           sum(if(bad, copies, 0))::BIGINT AS quarantined,
           sum(if(bad, 0, copies - 1))::BIGINT AS repeats_dropped,
           count(*) FILTER (NOT bad) AS rows_kept,
           sum(if(bad, 0, count))::BIGINT AS count_sum
    FROM different GROUP BY load_date
"""


def history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the history against its schema and the catalog, write the violations and count them per rule."""
    tables = Tables(spark, data_dir)
    return maintenance.validate_history(
        tables.history, tables.regions, tables.categories, Scratch(spark).folder
    )


HISTORY_VALIDATION_SQL = """
    WITH flagged AS (
        SELECT *,
               EXISTS (
                   FROM categories c
                   WHERE c.place_type = h.place_type AND c.rating_filter IS NOT DISTINCT FROM h.rating_filter
               ) AS known,
               row_number() OVER (PARTITION BY ingestion_timestamp, city, place_type, rating_filter) AS nth
        FROM raw_maps_data h
    ),
    counted AS (
        SELECT count(*) AS checked,
               count(*) FILTER (ingestion_timestamp IS NULL) AS null_timestamp,
               count(*) FILTER (city IS NULL) AS null_city,
               count(*) FILTER (count IS NULL) AS null_count,
               count(*) FILTER (count < 0) AS negative_count,
               count(city) FILTER (city NOT IN (SELECT city FROM regions)) AS unknown_city,
               count(*) FILTER (NOT known) AS unknown_category,
               count(*) FILTER (nth > 1) AS repeated_key
        FROM flagged
    ),
    sums AS (
        SELECT sum(count) FILTER (rating_filter = 4.5) > sum(count) FILTER (rating_filter IS NULL) AS above
        FROM raw_maps_data WHERE ingestion_timestamp IS NOT NULL AND city IS NOT NULL AND place_type IS NOT NULL
        GROUP BY ingestion_timestamp, city, place_type
    )
    SELECT rule, violations, checked FROM counted UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE checked)))
    UNION ALL SELECT 'excellent_above_total', count(*) FILTER (above), count(above) FROM sums
"""


def count_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive unchanged counts into validity periods (SCD Type 2)."""
    return history_quality.count_validity_periods(Tables(spark, data_dir).history)


COUNT_VALIDITY_PERIODS_SQL = f"""
    WITH changes AS (
        SELECT *, row_number() OVER series AS nth,
               count(*) OVER (PARTITION BY city, place_type, rating_filter) AS points
        FROM ({SERIES_POINTS_SQL}) WINDOW series AS ({_SERIES_ORDER_SQL})
        QUALIFY count IS DISTINCT FROM lag(count) OVER series
    )
    SELECT city, place_type, rating_filter, ingestion_timestamp AS valid_from,
           lead(ingestion_timestamp) OVER periods AS valid_to, count,
           coalesce(lead(nth) OVER periods, points + 1) - nth AS loads
    FROM changes WINDOW periods AS ({_SERIES_ORDER_SQL})
"""


def count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counts that deviate sharply from the median of the previous seven loads."""
    return history_quality.count_anomalies(Tables(spark, data_dir).history)


COUNT_ANOMALIES_SQL = f"""
    SELECT *, quantile_disc(count, 0.5) OVER earlier AS baseline, if(count > baseline, 'spike', 'drop') AS direction
    FROM ({SERIES_POINTS_SQL})
    WINDOW earlier AS ({_SERIES_ORDER_SQL} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 7 AND abs(count - baseline) >= 5 AND 2 * abs(count - baseline) > abs(baseline)
"""


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness per city and flag cities missing from the catalog or the history."""
    tables = Tables(spark, data_dir)
    return history_quality.city_freshness(tables.history, tables.regions)


CITY_FRESHNESS_SQL = f"""
    SELECT city, collector, count(DISTINCT ingestion_timestamp) AS loads, max(load_date) AS last_load_date,
           (max(last_load_date) OVER () - last_load_date)::INT AS days_behind,
           CASE WHEN collector IS NULL THEN 'not_in_catalog' WHEN loads = 0 THEN 'never_loaded'
                WHEN days_behind > 0 THEN 'stale' ELSE 'fresh' END AS status
    FROM regions FULL JOIN ({LOADED_ROWS_SQL}) USING (city) GROUP BY city, collector
"""


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no loads for each city."""
    return history_quality.load_gaps(Tables(spark, data_dir).history)


LOAD_GAPS_SQL = f"""
    WITH days AS (
        SELECT city, load_date, max(load_date) OVER () AS last_day,
               lead(load_date) OVER (PARTITION BY city ORDER BY load_date) AS next_day
        FROM (SELECT DISTINCT city, load_date FROM ({LOADED_ROWS_SQL}))
    )
    SELECT city, load_date + 1 AS gap_start, coalesce(next_day - 1, last_day) AS gap_end,
           (gap_end - load_date)::INT AS missing_days, next_day IS NULL AS ongoing
    FROM days WHERE missing_days > 0
"""


def double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that duplicate the content of an earlier load within one hour."""
    return history_quality.double_loads(Tables(spark, data_dir).history)


DOUBLE_LOADS_SQL = """
    WITH loads AS (
        SELECT ingestion_timestamp, count(*) AS row_count, count(DISTINCT city) AS cities,
               list_sort(list(json_array(city, place_type, rating_filter, count)::VARCHAR)) AS content
        FROM raw_maps_data WHERE ingestion_timestamp IS NOT NULL GROUP BY ingestion_timestamp
    )
    SELECT ingestion_timestamp,
           lag(ingestion_timestamp) OVER (PARTITION BY content ORDER BY ingestion_timestamp) AS earlier_timestamp,
           row_count, cities
    FROM loads QUALIFY ingestion_timestamp - earlier_timestamp <= 3600000000000
"""


def dropped_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (city, place type) pairs silently dropped from the metrics table, with their last positive total."""
    return history_quality.dropped_metrics(Tables(spark, data_dir).history)


DROPPED_METRICS_SQL = f"""
    WITH totals AS (
        SELECT city, place_type, ingestion_timestamp, sum(count) FILTER (rating_filter IS NULL)::BIGINT AS total,
               ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY city) AS newest
        FROM ({LOADED_ROWS_SQL}) GROUP BY city, place_type, ingestion_timestamp
    )
    SELECT city, place_type,
           CASE WHEN NOT bool_or(newest) THEN 'not_in_newest_load'
                WHEN count(total) FILTER (newest) = 0 THEN 'no_total' ELSE 'total_not_positive' END AS reason,
           max(ingestion_timestamp) FILTER (total > 0) AS last_good_timestamp,
           arg_max(total, ingestion_timestamp) FILTER (total > 0) AS last_good_total
    FROM totals t ANTI JOIN ({DASHBOARD_METRICS_SQL}) m
      ON m.city = t.city AND m.place_type IS NOT DISTINCT FROM t.place_type
    GROUP BY city, place_type
"""


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city keys whose spelling variants appear as duplicates on the dashboard."""
    tables = Tables(spark, data_dir)
    return history_quality.city_spelling_variants(tables.history, tables.regions)


CITY_SPELLING_VARIANTS_SQL = """
    SELECT city, collector IS NOT NULL AS in_catalog, coalesce(loaded, 0) AS history_rows,
           first(city) OVER (same_name ORDER BY in_catalog DESC, history_rows DESC, city) AS main_city,
           count(*) OVER same_name AS spellings
    FROM regions
    FULL JOIN (SELECT city, count(*) AS loaded FROM raw_maps_data WHERE city IS NOT NULL GROUP BY city) USING (city)
    WINDOW same_name AS (PARTITION BY lower(nfc_normalize(trim(city, ' ')))) QUALIFY spellings > 1
"""


def catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the history with the catalog and return the export with previous ranks and per-city history row counts."""
    tables = Tables(spark, data_dir)
    output_dir = Scratch(spark).folder
    settings = create_empty_workspace(tables, history=tables.path("raw_maps_data"))
    export_df = maintenance.sync_with_catalog(tables.regions, settings, output_dir)
    old_ranks_df = dashboard_metrics(tables.history).selectExpr(
        "city", "place_type", "excellence_rank AS old_rank"
    )
    row_counts_df = (
        read_history(spark, f"{output_dir}/history")
        .groupBy("city")
        .count()
        .withColumnRenamed("count", "history_rows")
    )
    ranked_df = null_safe_join(export_df, old_ranks_df, ["city", "place_type"], "left")
    return ranked_df.join(row_counts_df, "city").select(
        *_SYNCED_METRIC_COLUMNS, "old_rank", "history_rows"
    )


_SYNCED_METRIC_COLUMNS = [
    name
    for name in schemas.METRICS.names
    if name not in ("readable_timestamp", "place_type_display")
]
CATALOG_SYNC_SQL = f"""
    WITH synced AS (
        SELECT history.* REPLACE (main_city AS city)
        FROM raw_maps_data history
        JOIN (SELECT city, min(city) OVER (PARTITION BY place_id) AS main_city FROM regions) USING (city)
        WHERE ingestion_timestamp IS NOT NULL
        QUALIFY history.city = min(history.city) OVER (PARTITION BY main_city, ingestion_timestamp)
    )
    SELECT new.* EXCLUDE (readable_timestamp, place_type_display), old.excellence_rank AS old_rank,
           (SELECT count(*) FROM synced WHERE synced.city = new.city) AS history_rows
    FROM ({METRICS_TEMPLATE.format(history="synced")}) new LEFT JOIN ({DASHBOARD_METRICS_SQL}) old
      ON old.city = new.city AND old.place_type IS NOT DISTINCT FROM new.place_type
"""
