"""Analytical queries over the venue listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placetally.categories import TOP_RATED
from placetally.operators import region_groups, venue_counts
from placetally.plans.upserts import upsert_venues
from placetally.queries.dashboard import PERCENTAGE_SQL, TYPE_LABEL_SQL
from placetally.sources.storage import Scratch, replace_parquet
from placetally.sources.tables import Tables

VENUE_RATINGS_SQL = """
    SELECT snapshot_date, place_id, place_type, venue_id, max(rating) AS rating
    FROM (SELECT *, unnest(types) AS place_type FROM venues)
    WHERE place_id IS NOT NULL AND place_type IS NOT NULL GROUP BY ALL
"""
_CAFE_AND_RESTAURANT_RATINGS_SQL = (
    f"FROM ({VENUE_RATINGS_SQL}) WHERE place_type IN ('cafe', 'restaurant')"
)


def filter_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated cafes included in each city's count."""
    tables = Tables(spark, data_dir)
    return venue_counts.filter_venues(tables.venues, tables.regions, "cafe", TOP_RATED)


FILTER_VENUES_SQL = """
    SELECT snapshot_date, city, venue_id, max(rating) AS rating FROM venues JOIN regions USING (place_id)
    WHERE list_contains(types, 'cafe') AND rating >= 4.5 GROUP BY ALL
"""


def area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and top-rated cafes and restaurants per city and snapshot."""
    tables = Tables(spark, data_dir)
    return venue_counts.area_counts(tables.venues, tables.regions, tables.categories)


AREA_COUNTS_SQL = f"""
    SELECT snapshot_date, city, category,
           count(venue_id) FILTER (coalesce(rating_filter, 0) = 0 OR rating >= rating_filter) AS count
    FROM (FROM (SELECT DISTINCT snapshot_date FROM venues), regions, categories)
    LEFT JOIN ({VENUE_RATINGS_SQL}) USING (snapshot_date, place_id, place_type)
    GROUP BY ALL
"""


def all_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by top-rated share for every venue type in the listings."""
    tables = Tables(spark, data_dir)
    return venue_counts.all_type_metrics(tables.venues, tables.regions)


ALL_TYPE_METRICS_SQL = f"""
    SELECT snapshot_date, city, place_type, {TYPE_LABEL_SQL} AS place_type_display, total_count, excellent_count,
           {PERCENTAGE_SQL} AS excellence_percentage,
           rank() OVER (
               PARTITION BY snapshot_date, place_type ORDER BY excellent_count / total_count DESC
           ) AS excellence_rank
    FROM (
        SELECT snapshot_date, city, place_type, count(*) AS total_count,
               count(*) FILTER (rating >= 4.5) AS excellent_count
        FROM ({VENUE_RATINGS_SQL}) JOIN regions USING (place_id) GROUP BY ALL
    )
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's top-rated share and rank across rating thresholds."""
    tables = Tables(spark, data_dir)
    return venue_counts.threshold_sweep(tables.venues, tables.regions)


THRESHOLD_SWEEP_SQL = f"""
    WITH ranked AS (
        SELECT snapshot_date, city, place_type, threshold, count(*) AS total_count,
               count(*) FILTER (rating >= threshold) AS passing_count,
               100 * passing_count / total_count AS percentage,
               rank() OVER (
                   PARTITION BY snapshot_date, place_type, threshold ORDER BY passing_count / total_count DESC
               ) AS city_rank
        FROM (SELECT *, unnest([3.0, 3.5, 4.0, 4.5, 5.0])::DOUBLE AS threshold {_CAFE_AND_RESTAURANT_RATINGS_SQL})
        JOIN regions USING (place_id) GROUP BY snapshot_date, city, place_type, threshold
    )
    SELECT *, max(if(threshold = 4.5, city_rank, NULL)) OVER (PARTITION BY snapshot_date, city, place_type)
              - city_rank AS places_gained
    FROM ranked
"""


def venue_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct venues by city, by collector and overall."""
    tables = Tables(spark, data_dir)
    return venue_counts.venue_totals_rollup(tables.venues, tables.regions)


VENUE_TOTALS_ROLLUP_SQL = """
    SELECT snapshot_date,
           CASE grouping(collector, city) WHEN 0 THEN 'city' WHEN 1 THEN 'collector' ELSE 'all' END AS level,
           collector, city, count(DISTINCT venue_id) AS venues,
           count(DISTINCT venue_id) FILTER (list_contains(types, 'cafe')) AS cafes,
           count(DISTINCT venue_id) FILTER (list_contains(types, 'restaurant')) AS restaurants,
           cafes + restaurants - count(DISTINCT venue_id) AS both_types,
           count(DISTINCT venue_id) FILTER (rating >= 4.5) AS top_rated
    FROM venues JOIN regions USING (place_id) WHERE list_has_any(types, ['cafe', 'restaurant'])
    GROUP BY snapshot_date, ROLLUP (collector, city)
"""


def venue_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count venues per region that appeared, disappeared or crossed the top-rated threshold between snapshots."""
    return venue_counts.venue_turnover(Tables(spark, data_dir).venues)


VENUE_TURNOVER_SQL = f"""
    WITH present AS (SELECT *, coalesce(rating >= 4.5, false) AS top {_CAFE_AND_RESTAURANT_RATINGS_SQL}),
    steps AS (
        SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
        FROM (SELECT DISTINCT snapshot_date FROM venues) QUALIFY earlier IS NOT NULL
    )
    SELECT later AS snapshot_date, place_id, place_type,
           count(*) FILTER (old.top IS NULL) AS appeared, count(*) FILTER (new.top IS NULL) AS disappeared,
           count(old.top = new.top) AS stayed,
           count(*) FILTER (new.top > old.top) AS promoted, count(*) FILTER (new.top < old.top) AS demoted,
           count(*) FILTER (new.top) - count(*) FILTER (old.top) AS excellent_change
    FROM (FROM present JOIN steps ON snapshot_date = later) new
    FULL JOIN (FROM present JOIN steps ON snapshot_date = earlier) old USING (later, place_id, place_type, venue_id)
    GROUP BY ALL
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each region's ratings: unrated venue count, mean and quartiles."""
    return venue_counts.rating_distribution(Tables(spark, data_dir).venues)


RATING_DISTRIBUTION_SQL = f"""
    SELECT snapshot_date, place_id, place_type, count(*) AS venues, count(*) - count(rating) AS unrated,
           avg(rating) AS mean_rating, quantile_disc(rating, 0.25) AS p25, quantile_disc(rating, 0.5) AS p50,
           quantile_disc(rating, 0.75) AS p75
    {_CAFE_AND_RESTAURANT_RATINGS_SQL} GROUP BY ALL
"""


def venue_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current venues table from earlier snapshots, then upsert the latest snapshot."""
    venues = Tables(spark, data_dir).venues
    is_latest = col("snapshot_date") == venues.agg(F.max("snapshot_date")).first()[0]
    table_path = Scratch(spark).folder
    upsert_venues(venues.filter(~is_latest), table_path)
    return upsert_venues(venues.filter(is_latest), table_path)


VENUE_CURRENT_UPSERT_SQL = """
    WITH newest AS (
        SELECT *, min(snapshot_date) OVER venue AS first_seen FROM venues WHERE place_id IS NOT NULL
        WINDOW venue AS (PARTITION BY venue_id, place_id) QUALIFY snapshot_date = max(snapshot_date) OVER venue
    )
    SELECT venue_id, place_id, first_seen, snapshot_date AS last_seen, max(rating) AS rating,
           coalesce(array_to_string(list_sort(list_distinct(flatten(list(types)))), ','), '') AS types,
           snapshot_date = (SELECT max(snapshot_date) FROM venues) AS active
    FROM newest GROUP BY venue_id, place_id, first_seen, snapshot_date
"""


def frequent_type_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent venue type combinations and how many times the dashboard counts a venue with each."""
    return venue_counts.frequent_type_sets(Tables(spark, data_dir).venues)


FREQUENT_TYPE_SETS_SQL = """
    SELECT array_to_string(members, ',') AS type_set, count(*) AS row_count,
           len(list_intersect(members, ['cafe', 'restaurant']))::INT AS counted_as
    FROM (SELECT list_sort(list_distinct(types)) AS members FROM venues) WHERE len(members) > 0
    GROUP BY members QUALIFY 200 * row_count >= sum(row_count) OVER ()
"""


def approx_distinct_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct venues ever listed and ever top-rated from sketches stored per snapshot and region."""
    sketches = venue_counts.build_venue_sketches(Tables(spark, data_dir).venues)
    return venue_counts.approx_distinct_venues(
        replace_parquet(sketches, f"{Scratch(spark).folder}/sketches")
    )


def overlapping_region_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regions connected by shared venues, so group totals can be summed without double counting."""
    return region_groups.overlapping_region_groups(
        Tables(spark, data_dir).venues, Scratch(spark).keep
    )


OVERLAPPING_REGION_GROUPS_SQL = """
    WITH RECURSIVE listed AS (SELECT DISTINCT venue_id, place_id FROM venues WHERE place_id IS NOT NULL),
    links AS (SELECT DISTINCT a.place_id, b.place_id AS other FROM listed a JOIN listed b USING (venue_id)),
    reach AS (
        FROM links UNION SELECT reach.place_id, links.other FROM reach JOIN links ON links.place_id = reach.other
    ),
    labels AS (SELECT place_id, min(other) AS group_id, count(*) AS group_regions FROM reach GROUP BY place_id)
    SELECT place_id, group_id, neighbours, group_regions, group_venues
    FROM labels
    JOIN (SELECT place_id, count(*) - 1 AS neighbours FROM links GROUP BY place_id) USING (place_id)
    JOIN (
        SELECT group_id, count(DISTINCT venue_id) AS group_venues
        FROM labels JOIN listed USING (place_id) GROUP BY group_id
    ) USING (group_id)
"""
