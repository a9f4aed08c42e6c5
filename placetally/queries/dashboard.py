"""Queries for the metrics table and the dashboard datasets derived from it."""

from pyspark.sql import DataFrame, SparkSession

from placetally.operators import dashboard, metrics
from placetally.plans import publish
from placetally.queries.workspace import create_empty_workspace
from placetally.settings import Settings
from placetally.sources.tables import Tables
from placetally.sources.warehouse import with_stored_position

# Shared SQL fragments. Templates are parameterized by an input relation or expression.
LOADED_ROWS_SQL = """
    SELECT *, DATE '1970-01-01' + (ingestion_timestamp // 86400000000000)::INT AS load_date
    FROM raw_maps_data WHERE city IS NOT NULL AND ingestion_timestamp IS NOT NULL
"""
SUMS_SQL = """
    coalesce(sum(count) FILTER (rating_filter IS NULL), 0)::BIGINT AS total_count,
    coalesce(sum(count) FILTER (rating_filter = 4.5), 0)::BIGINT AS excellent_count
"""
PERCENTAGE_SQL = "round(((excellent_count / total_count) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"
TYPE_LABEL_SQL = r"""
    CASE place_type WHEN 'cafe' THEN 'Cafes' WHEN 'restaurant' THEN 'Restaurants' ELSE array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(place_type, '[^\s_-]*[\s_-]?')], ''
    ) END
"""
METRICS_TEMPLATE = f"""
    SELECT city, place_type, ingestion_timestamp, total_count, excellent_count,
           {PERCENTAGE_SQL} AS excellence_percentage,
           epoch_ms((ingestion_timestamp + 500000) // 1000000) AS readable_timestamp,
           {TYPE_LABEL_SQL} AS place_type_display,
           rank() OVER (PARTITION BY place_type ORDER BY excellent_count / total_count DESC) AS excellence_rank
    FROM (
        SELECT city, place_type, ingestion_timestamp, {SUMS_SQL}
        FROM (
            SELECT * FROM {{history}} WHERE city IS NOT NULL
            QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY city)
        )
        GROUP BY city, place_type, ingestion_timestamp
    )
    WHERE total_count > 0
"""


def _compute_current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.unranked_metrics(Tables(spark, data_dir).history)


def _create_metrics_workspace(spark: SparkSession, data_dir: str) -> Settings:
    tables = Tables(spark, data_dir)
    settings = create_empty_workspace(tables)
    publish.materialize_metrics(tables.history, settings)
    return settings


def load_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history table twice and return it. The second load overwrites the first."""
    tables = Tables(spark, data_dir)
    settings = create_empty_workspace(tables, history=tables.path("raw_maps_data"))
    publish.load_table(spark, settings)
    return publish.load_table(spark, settings)


LOAD_HISTORY_TABLE_SQL = "SELECT ingestion_timestamp, city, place_type, rating_filter, count FROM raw_maps_data"


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows from each city's latest load, including those excluded from the metrics."""
    return metrics.latest_per_city(Tables(spark, data_dir).history)


LATEST_PER_CITY_SQL = f"""
    {LOAD_HISTORY_TABLE_SQL} WHERE city IS NOT NULL
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY city)
"""


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the total and top-rated counts by city, place type and load."""
    return metrics.aggregate_counts_by_load(Tables(spark, data_dir).history)


CONDITIONAL_COUNTS_SQL = f"""
    SELECT city, place_type, ingestion_timestamp, {SUMS_SQL} FROM ({LOADED_ROWS_SQL}) GROUP BY ALL
"""


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the metrics table: each city's latest totals, top-rated share and rank per place type."""
    tables = Tables(spark, data_dir)
    return publish.materialize_metrics(tables.history, create_empty_workspace(tables))


DASHBOARD_METRICS_SQL = METRICS_TEMPLATE.format(history="raw_maps_data")


def export_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving export of the metrics table, with each row's position in the stored order."""
    return with_stored_position(
        publish.export_metrics(spark, _create_metrics_workspace(spark, data_dir))
    )


SERVING_COLUMNS_SQL = """
    city, place_type, place_type_display, total_count, excellent_count, excellence_percentage,
    excellence_rank, readable_timestamp, ingestion_timestamp
"""
EXPORT_SERVING_SQL = f"""
    SELECT {SERVING_COLUMNS_SQL}, row_number() OVER (
        ORDER BY place_type NULLS FIRST, excellence_percentage DESC, excellence_rank, city
    ) AS position
    FROM ({DASHBOARD_METRICS_SQL})
"""


def export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct cities and distinct place types in the serving export."""
    return dashboard.export_summary(_compute_current_metrics(spark, data_dir))


EXPORT_SUMMARY_SQL = f"""
    SELECT count(*) AS row_count, count(DISTINCT city) AS cities, count(DISTINCT place_type) AS place_types
    FROM ({DASHBOARD_METRICS_SQL})
"""


def kpi_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs: city, cafe and restaurant totals, mean top-rated shares and the last update date."""
    return dashboard.kpi_metrics(_compute_current_metrics(spark, data_dir))


KPI_METRICS_SQL = f"""
    WITH shown AS ({DASHBOARD_METRICS_SQL}),
    per_type AS (
        SELECT place_type, sum(total_count) AS venues,
               round(sum(round(excellence_percentage * 100)) / (10 * count(*))) / 10 AS mean_share
        FROM shown GROUP BY place_type
    )
    SELECT (SELECT count(DISTINCT city) FROM shown) AS total_cities,
           sum(if(place_type = 'cafe', venues, 0))::BIGINT AS total_cafes,
           sum(if(place_type = 'restaurant', venues, 0))::BIGINT AS total_restaurants,
           max(mean_share) FILTER (place_type = 'cafe') AS avg_cafe_top_rated,
           max(mean_share) FILTER (place_type = 'restaurant') AS avg_restaurant_top_rated,
           (SELECT max(readable_timestamp)::DATE::VARCHAR FROM shown) AS last_updated_formatted
    FROM per_type
"""


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard datasets from a fresh export and return the six KPI cards."""
    settings = _create_metrics_workspace(spark, data_dir)
    publish.export_metrics(spark, settings)
    return publish.refresh_dashboard(spark, settings)


DASHBOARD_REPORT_SQL = f"""
    SELECT card, value FROM (
        SELECT total_cities::VARCHAR AS total_cities,
               format('{{:,}}', total_cafes) AS total_cafes,
               format('{{:,}}', total_restaurants) AS total_restaurants,
               format('{{:,.1f}}%', avg_cafe_top_rated) AS avg_cafe_top_rated,
               format('{{:,.1f}}%', avg_restaurant_top_rated) AS avg_restaurant_top_rated,
               last_updated_formatted
        FROM ({KPI_METRICS_SQL})
    ) UNPIVOT INCLUDE NULLS (value FOR card IN (COLUMNS(*)))
"""


def venue_scale_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venue counts by city and venue type, sorted for the grouped bar chart."""
    return dashboard.venue_scale_comparison(_compute_current_metrics(spark, data_dir))


VENUE_SCALE_COMPARISON_SQL = f"""
    SELECT city, place_type_display AS venue_type, total_count AS count FROM ({DASHBOARD_METRICS_SQL})
"""


def quality_share_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's total venue count and mean top-rated share, ordered by city."""
    return dashboard.quality_share_analysis(_compute_current_metrics(spark, data_dir))


CITY_SHARES_SQL = "city, sum(total_count)::BIGINT AS total_venues, avg(excellence_percentage) AS top_rated"
QUALITY_SHARE_ANALYSIS_SQL = (
    f"SELECT {CITY_SHARES_SQL} FROM ({DASHBOARD_METRICS_SQL}) GROUP BY city"
)


def quality_size_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and linear fit between top-rated share and venue count across cities."""
    return dashboard.quality_size_correlation(_compute_current_metrics(spark, data_dir))


QUALITY_SIZE_CORRELATION_SQL = f"""
    WITH points AS (
        SELECT total_venues AS x, top_rated AS y, round(top_rated, 6) AS y6 FROM ({QUALITY_SHARE_ANALYSIS_SQL})
    ),
    ranked AS (
        SELECT x, y,
               rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
               rank() OVER (ORDER BY y6) + (count(*) OVER (PARTITION BY y6) - 1) / 2 AS y_rank
        FROM points
    )
    SELECT count(*) AS cities,
           nullif(corr(x, y), 'NaN') AS pearson, nullif(corr(x_rank, y_rank), 'NaN') AS spearman,
           nullif(regr_slope(y, x), 'NaN') AS slope, regr_intercept(y, x) AS intercept
    FROM ranked
"""
