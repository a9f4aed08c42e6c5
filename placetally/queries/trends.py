"""Time series queries over the metrics."""

from pyspark.sql import DataFrame, SparkSession

from placetally.operators import trends
from placetally.queries.dashboard import (
    DASHBOARD_METRICS_SQL,
    LOADED_ROWS_SQL,
    METRICS_TEMPLATE,
    PERCENTAGE_SQL,
    SUMS_SQL,
)
from placetally.sources.tables import Tables

DAILY_COUNTS_SQL = f"""
    SELECT city, load_date, place_type, {SUMS_SQL}
    FROM ({LOADED_ROWS_SQL} QUALIFY rank() OVER (PARTITION BY city, load_date ORDER BY ingestion_timestamp DESC) = 1)
    GROUP BY city, load_date, place_type HAVING total_count > 0
"""

# Rows from each city's latest load as of the end of each day.
ROWS_AS_OF_DAY_SQL = f"""
    WITH loaded AS ({LOADED_ROWS_SQL}),
    days AS (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS day FROM loaded),
    newest AS (
        SELECT city, day AS as_of_date, max(stamp) AS ingestion_timestamp
        FROM (SELECT city, load_date, max(ingestion_timestamp) AS stamp FROM loaded GROUP BY ALL)
        JOIN days ON load_date <= day GROUP BY ALL
    )
    SELECT * FROM newest JOIN loaded USING (city, ingestion_timestamp)
"""
COUNTS_AS_OF_DAY_SQL = f"""
    SELECT as_of_date, city, place_type, load_date, {SUMS_SQL} FROM ({ROWS_AS_OF_DAY_SQL})
    GROUP BY as_of_date, city, place_type, load_date
"""


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals, top-rated share and rank per city and place type, with changes between load dates."""
    return trends.daily_metrics(Tables(spark, data_dir).history)


DAILY_METRICS_SQL = f"""
    SELECT *, {PERCENTAGE_SQL} AS excellence_percentage,
           rank() OVER (
               PARTITION BY load_date, place_type ORDER BY excellent_count / total_count DESC
           ) AS excellence_rank,
           lag(load_date) OVER series AS previous_date,
           total_count - lag(total_count) OVER series AS total_change,
           excellent_count - lag(excellent_count) OVER series AS excellent_change
    FROM ({DAILY_COUNTS_SQL}) WINDOW series AS (PARTITION BY city, place_type ORDER BY load_date)
"""


def month_end_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rankings as of each month end, with month-over-month rank changes."""
    return trends.month_end_rankings(Tables(spark, data_dir).history)


MONTH_END_RANKINGS_SQL = f"""
    WITH month_ends AS (
        SELECT *, date_trunc('month', as_of_date)::DATE AS month_start FROM ({COUNTS_AS_OF_DAY_SQL})
        QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY month_start)
    ),
    ranked AS (
        SELECT month_start, city, place_type, total_count, excellent_count,
               {PERCENTAGE_SQL} AS excellence_percentage,
               rank() OVER (
                   PARTITION BY month_start, place_type ORDER BY excellent_count / total_count DESC
               ) AS excellence_rank,
               load_date < month_start AS carried_over
        FROM month_ends WHERE total_count > 0
    )
    SELECT now.*, earlier.excellence_rank - now.excellence_rank AS places_gained
    FROM ranked now LEFT JOIN ranked earlier
      ON earlier.city = now.city AND earlier.place_type IS NOT DISTINCT FROM now.place_type
     AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
"""


def filled_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per city and calendar day, forward-filling days with no load."""
    return trends.filled_daily_series(Tables(spark, data_dir).history)


FILLED_DAILY_SERIES_SQL = f"""
    SELECT city, as_of_date, ingestion_timestamp, (as_of_date - load_date)::INT AS age_days,
           sum(count) FILTER (place_type = 'cafe' AND rating_filter IS NULL)::BIGINT AS cafes,
           sum(count) FILTER (place_type = 'cafe' AND rating_filter = 4.5)::BIGINT AS excellent_cafes,
           sum(count) FILTER (place_type = 'restaurant' AND rating_filter IS NULL)::BIGINT AS restaurants,
           sum(count) FILTER (place_type = 'restaurant' AND rating_filter = 4.5)::BIGINT AS excellent_restaurants
    FROM ({ROWS_AS_OF_DAY_SQL}) GROUP BY ALL
"""


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as of the end of each day."""
    return trends.kpi_history(Tables(spark, data_dir).history)


KPI_HISTORY_SQL = f"""
    SELECT as_of_date,
           count(DISTINCT city) FILTER (shown) AS total_cities,
           count(DISTINCT city) FILTER (shown AND load_date < as_of_date) AS stale_cities,
           sum(if(shown AND place_type = 'cafe', total_count, 0))::BIGINT AS total_cafes,
           sum(if(shown AND place_type = 'restaurant', total_count, 0))::BIGINT AS total_restaurants,
           avg(share) FILTER (place_type = 'cafe') AS avg_cafe_top_rated,
           avg(share) FILTER (place_type = 'restaurant') AS avg_restaurant_top_rated
    FROM (SELECT *, total_count > 0 AS shown, if(shown, {PERCENTAGE_SQL}, NULL) AS share FROM ({COUNTS_AS_OF_DAY_SQL}))
    GROUP BY as_of_date
"""


def rolling_excellence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's top-rated share over rolling windows of 7 and 28 calendar days."""
    return trends.rolling_excellence(Tables(spark, data_dir).history)


ROLLING_EXCELLENCE_SQL = f"""
    SELECT city, place_type, load_date,
           count(*) OVER one_week AS days_7,
           100 * sum(excellent_count) OVER one_week / sum(total_count) OVER one_week AS percentage_7,
           count(*) OVER four_weeks AS days_28,
           100 * sum(excellent_count) OVER four_weeks / sum(total_count) OVER four_weeks AS percentage_28
    FROM ({DAILY_COUNTS_SQL})
    WINDOW one_week AS (PARTITION BY city, place_type ORDER BY load_date RANGE INTERVAL 6 DAYS PRECEDING),
           four_weeks AS (PARTITION BY city, place_type ORDER BY load_date RANGE INTERVAL 27 DAYS PRECEDING)
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities with the ten largest four-week gains and drops in top-rated share, per place type."""
    return trends.top_movers(Tables(spark, data_dir).history)


_ROWS_FOUR_WEEKS_AGO_SQL = f"""(
    {LOADED_ROWS_SQL} QUALIFY ingestion_timestamp <= max(ingestion_timestamp) OVER () - 28 * 86400000000000
)"""
TOP_MOVERS_SQL = f"""
    WITH moves AS (
        SELECT place_type, city,
               (old.excellent_count / old.total_count) * 100 AS old_percentage,
               (new.excellent_count / new.total_count) * 100 AS new_percentage,
               new_percentage - old_percentage AS change, if(change > 0, 'up', 'down') AS direction
        FROM ({DASHBOARD_METRICS_SQL}) new
        JOIN ({METRICS_TEMPLATE.format(history=_ROWS_FOUR_WEEKS_AGO_SQL)}) old USING (city, place_type)
        WHERE place_type IN ('cafe', 'restaurant') AND least(old.total_count, new.total_count) >= 20
    )
    SELECT place_type, direction,
           (row_number() OVER (PARTITION BY place_type, direction ORDER BY abs(change) DESC, city))::INT AS position,
           city, old_percentage, new_percentage, change
    FROM moves WHERE change <> 0 QUALIFY position <= 10
"""


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date of a sustained level shift in a city's venue total, e.g. after a region boundary change."""
    return trends.detect_level_shifts(Tables(spark, data_dir).history)


LEVEL_SHIFTS_SQL = f"""
    WITH cuts AS (
        SELECT city, place_type, load_date AS shift_date,
               row_number() OVER so_far - 1 AS k, count(*) OVER series - k AS m,
               sum(total_count) OVER so_far - total_count AS a, sum(total_count) OVER series - a AS b,
               abs(a * m - b * k) AS gap
        FROM ({DAILY_COUNTS_SQL}) WHERE place_type IN ('cafe', 'restaurant')
        WINDOW series AS (PARTITION BY city, place_type), so_far AS (PARTITION BY city, place_type ORDER BY load_date)
    ),
    best AS (
        SELECT * FROM cuts WHERE k >= 7 AND m >= 7
        QUALIFY row_number() OVER (
            PARTITION BY city, place_type ORDER BY gap * gap // (k * m) DESC, gap * gap % (k * m) / (k * m) DESC, k
        ) = 1
    )
    SELECT city, place_type, shift_date, k AS days_before, m AS days_after,
           a / k AS mean_before, b / m AS mean_after
    FROM best WHERE gap >= 3 * k * m AND 100 * gap >= 15 * a * m
"""


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of city size and top-rated share for benchmarking individual cities."""
    return trends.approx_share_quantiles(Tables(spark, data_dir).history)
