"""Maintain the latest state of every venue that has appeared in a listing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    explode_outer,
    least,
    sort_array,
    struct,
    when,
)

from placetally.operators.partitioning import (
    LOT,
    repartition_by_group,
    repartition_listings_by_region,
)

_VENUE_KEYS = ("venue_id", "place_id")
# Region precedes venue so that any sort on these keys keeps a region's venues contiguous.
_PARTITIONED_VENUE_KEYS = (LOT, "place_id", "venue_id")


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings to one row per venue and region.

    Rating and types come from the latest date. Ties are merged using the highest rating and the union of types.
    """
    window = Window.partitionBy(*_PARTITIONED_VENUE_KEYS)
    return (
        repartition_listings_by_region(listings)
        # Pre-aggregate duplicates and unchanged weekly snapshots so the window processes each venue state only once.
        .groupBy(*_PARTITIONED_VENUE_KEYS, "rating", "types")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
        .withColumns(
            {
                "first_seen": F.min("first_seen").over(window),
                "newest": F.max("last_seen").over(window),
            }
        )
        .filter("last_seen = newest")
        .withColumn("type", explode_outer("types"))
        .groupBy(*_PARTITIONED_VENUE_KEYS, "first_seen", "last_seen")
        .agg(
            F.max("rating").alias("rating"),
            sort_array(collect_set("type")).alias("types"),
        )
        .select(*_VENUE_KEYS, "first_seen", "last_seen", "rating", "types")
    )


def merge_venues(
    known_venues: DataFrame,
    updates: DataFrame,
    bucket: Column | int = 0,
    buckets: int = 1,
) -> DataFrame:
    """Upsert ``updates`` into ``known_venues`` using the same rules as ``deduplicate_listings``.

    Unmatched venues on either side are unchanged. The merge is idempotent and order-independent, so late-arriving
    rows need no special handling. Given each venue's ``bucket`` number, every task receives only one of the
    ``buckets`` and can write it directly.
    """
    state = struct("last_seen", "rating", "types", "first_seen")
    states = known_venues.unionByName(updates).select(
        *_VENUE_KEYS, state.alias("state")
    )
    older, newer = col("older"), col("newer")
    merged_types = when(
        older.last_seen == newer.last_seen,
        sort_array(array_union(older.types, newer.types)),
    )
    return (
        repartition_by_group(
            states, "place_id", "venue_id", bucket=bucket, buckets=buckets
        )
        .groupBy(*_PARTITIONED_VENUE_KEYS)
        .agg(F.min("state").alias("older"), F.max("state").alias("newer"))
        .select(
            *_VENUE_KEYS,
            least(older.first_seen, newer.first_seen).alias("first_seen"),
            newer.last_seen.alias("last_seen"),
            newer.rating.alias("rating"),
            coalesce(merged_types, newer.types).alias("types"),
        )
    )


def current_venues(known_venues: DataFrame) -> DataFrame:
    """Return known venues with comma-separated types, flagged ``active`` if they appear in the latest listing."""
    latest_listing_date = known_venues.agg(F.max("last_seen")).scalar()
    return known_venues.withColumns(
        {
            "types": array_join("types", ","),
            "active": col("last_seen") == latest_listing_date,
        }
    )
