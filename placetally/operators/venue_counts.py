"""Venue counts computed from the listings rather than fetched from the count service.

Venues are deduplicated within their region's partition; only very large regions are split across partitions.
Counts are aggregated per region before the join to the city catalog.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from placetally.categories import PLACE_TYPES, TOP_RATED, Categories, category_array
from placetally.functions.measures import (
    meets_min_rating,
    place_type_display,
    sum_or_zero,
)
from placetally.operators.metrics import excellence_rank, with_percentage
from placetally.operators.partitioning import (
    LOT,
    repartition_by_group,
    repartition_listings_by_region,
    estimate_num_partitions,
)
from placetally.operators.ranking import with_rank

_LISTING_PLACE_TYPE_KEYS = ("snapshot_date", "place_id", "place_type")


def listing_dates(venues: DataFrame) -> Column:
    """Return the sorted listing dates as a scalar subquery. The array holds at most one element per day."""
    dates = venues.select("snapshot_date").distinct()
    return dates.agg(sort_array(collect_list("snapshot_date"))).scalar()


def _join_cities(df: DataFrame, regions: DataFrame) -> DataFrame:
    return df.join(regions.select("place_id", "city"), "place_id")


def filter_venues(
    venues: DataFrame,
    regions: DataFrame,
    place_type: str,
    min_rating: float | None = None,
) -> DataFrame:
    """Return the venues matching a type and minimum rating per listing and city, with their highest matching rating."""
    matching = venues.filter(
        array_contains("types", place_type)
        & meets_min_rating(col("rating"), lit(min_rating))
    )
    max_ratings = matching.groupBy("snapshot_date", "place_id", "venue_id").agg(
        F.max("rating").alias("rating")
    )
    return _join_cities(max_ratings, regions).select(
        "snapshot_date", "city", "venue_id", "rating"
    )


def _explode_place_types(
    venues: DataFrame, place_types: Iterable[str] | None
) -> DataFrame:
    # Use explode_outer because explode would evaluate the types again just to check that the array is non-empty.
    exploded = venues.filter("place_id IS NOT NULL").withColumn(
        "place_type", explode_outer("types")
    )
    type_filter = (
        isnotnull("place_type")
        if place_types is None
        else col("place_type").isin(*place_types)
    )
    return exploded.filter(type_filter)


def get_venue_ratings(
    venues: DataFrame, place_types: Iterable[str] | None = PLACE_TYPES
) -> DataFrame:
    """Deduplicate venues per listing, region and type, keeping the highest rating. ``None`` selects all types."""
    sizes = venues.filter("place_id IS NOT NULL").select(
        "place_id", lit(1).alias("count")
    )
    if place_types is not None:
        place_types = list(place_types)
        venues = venues.filter(
            arrays_overlap("types", lit(place_types).cast("array<string>"))
        )
    exploded = _explode_place_types(
        repartition_listings_by_region(venues, sizes), place_types
    )
    return (
        exploded.groupBy(LOT, *_LISTING_PLACE_TYPE_KEYS, "venue_id")
        .agg(F.max("rating").alias("rating"))
        .drop(LOT)
    )


def match_categories(venues: DataFrame, categories: Categories) -> DataFrame:
    """Return one row per listing row and matching category, without deduplicating."""
    return (
        venues.filter("place_id IS NOT NULL")
        .select("*", inline(category_array(categories)))
        .filter(array_contains("types", col("place_type")))
        .filter(meets_min_rating(col("rating"), col("rating_filter")))
        .select("snapshot_date", "place_id", "category", "venue_id")
    )


def count_venues_by_region(venues: DataFrame, categories: Categories) -> DataFrame:
    """Count distinct venues per listing, region and category, omitting zero counts."""
    return (
        get_venue_ratings(
            venues, sorted({category.place_type for category in categories})
        )
        .withColumn("asked", explode(category_array(categories)))
        .filter(col("asked.place_type") == col("place_type"))
        .filter(meets_min_rating(col("rating"), col("asked.rating_filter")))
        .groupBy("snapshot_date", "place_id", "asked.category")
        .count()
    )


def area_counts(
    venues: DataFrame, regions: DataFrame, categories: Categories
) -> DataFrame:
    """Count venues for every listing, city and category, including zero counts."""
    combinations = (
        regions.withColumn("dates", listing_dates(venues))
        .withColumn("snapshot_date", explode("dates"))
        .withColumn("category", explode(category_array(categories).category))
    )
    counts = combinations.join(
        count_venues_by_region(venues, categories),
        ["snapshot_date", "place_id", "category"],
        "left",
    )
    return counts.select(
        "snapshot_date", "city", "category", coalesce("count", lit(0)).alias("count")
    )


def all_type_metrics(
    venues: DataFrame, regions: DataFrame, threshold: float = TOP_RATED
) -> DataFrame:
    """Rank cities by top-rated share for every venue type in every listing."""
    counts = (
        get_venue_ratings(venues, None)
        .groupBy(*_LISTING_PLACE_TYPE_KEYS)
        .agg(
            count("*").alias("total_count"),
            count_if(col("rating") >= threshold).alias("excellent_count"),
        )
    )
    ranked = excellence_rank(
        _join_cities(counts, regions), ["snapshot_date", "place_type"]
    )
    return with_percentage(ranked).select(
        "snapshot_date",
        "city",
        "place_type",
        place_type_display(col("place_type")).alias("place_type_display"),
        "total_count",
        "excellent_count",
        "excellence_percentage",
        "excellence_rank",
    )


def threshold_sweep(
    venues: DataFrame,
    regions: DataFrame,
    thresholds: Sequence[float] = (3.0, 3.5, 4.0, 4.5, 5.0),
) -> DataFrame:
    """Compute each city's share and rank per rating threshold, and its rank change from the ``TOP_RATED`` baseline."""
    threshold_counts = [
        struct(
            lit(float(t)).alias("threshold"),
            count_if(col("rating") >= t).alias("passing_count"),
        )
        for t in sorted({*thresholds, TOP_RATED})
    ]
    counts = (
        get_venue_ratings(venues)
        .groupBy(*_LISTING_PLACE_TYPE_KEYS)
        .agg(count("*").alias("total_count"), array(*threshold_counts).alias("steps"))
    )
    ranked = with_rank(
        _join_cities(counts, regions).select("*", inline("steps")).drop("steps"),
        "city_rank",
        ["snapshot_date", "place_type", "threshold"],
        col("passing_count") / col("total_count"),
    )
    baseline_rank = F.max(when(col("threshold") == TOP_RATED, col("city_rank"))).over(
        Window.partitionBy("snapshot_date", "city", "place_type")
    )
    return ranked.select(
        "snapshot_date",
        "city",
        "place_type",
        "threshold",
        "total_count",
        "passing_count",
        (100.0 * col("passing_count") / col("total_count")).alias("percentage"),
        "city_rank",
        (baseline_rank - col("city_rank")).alias("places_gained"),
    )


def venue_totals_rollup(venues: DataFrame, regions: DataFrame) -> DataFrame:
    """Count distinct cafes and restaurants per city, per collector and overall, for each listing.

    Regions overlap, so counts are not additive and venues are deduplicated separately at each level.
    The city and collector levels share one shuffle, and the overall level shuffles no city or collector names.
    """
    flags = {
        "cafe": array_contains("types", "cafe").eqNullSafe(True),
        "restaurant": array_contains("types", "restaurant").eqNullSafe(True),
        "top": col("rating") >= TOP_RATED,
    }
    venue_keys = ["snapshot_date", "venue_id"]
    level = (
        when(isnull("collector"), "all")
        .when(isnull("city"), "collector")
        .otherwise("city")
    )
    flagged = (
        venues.withColumns(flags)
        .filter("cafe OR restaurant")
        .select(*venue_keys, "place_id", *flags)
    )
    # Use a shuffle hash join because sorting the listings for a sort-merge join would spill to disk.
    joined = flagged.join(regions.hint("shuffle_hash"), "place_id")
    sizes = venues.groupBy("place_id").count().join(regions, "place_id")

    def deduplicate(df: DataFrame, *group_keys: str) -> DataFrame:
        return df.groupBy(*group_keys, *venue_keys).agg(
            *(bool_or(name).alias(name) for name in flags)
        )

    city_venues = deduplicate(
        repartition_by_group(joined, "collector", "venue_id", sizes),
        LOT,
        "collector",
        "city",
    )
    all_venues = deduplicate(
        joined.repartition(
            estimate_num_partitions(venues.sparkSession, venues.count()), *venue_keys
        )
    )
    return (
        city_venues.unionByName(
            deduplicate(city_venues, LOT, "collector"), allowMissingColumns=True
        )
        .unionByName(all_venues, allowMissingColumns=True)
        .groupBy("snapshot_date", level.alias("level"), "collector", "city")
        .agg(
            count("*").alias("venues"),
            count_if("cafe").alias("cafes"),
            count_if("restaurant").alias("restaurants"),
            count_if(col("cafe") & col("restaurant")).alias("both_types"),
            count_if("top").alias("top_rated"),
        )
    )


def venue_turnover(venues: DataFrame) -> DataFrame:
    """Break down each region's change since the previous listing into added, removed and rerated venues.

    To avoid a self-join, each row is emitted as the current state of its listing and the previous state of the next.
    """
    position = array_position("dates", col("snapshot_date")).cast("int")
    comparison_dates = array(
        when(position > 1, col("snapshot_date")), get("dates", position)
    )
    is_top_rated = (col("rating") >= TOP_RATED).eqNullSafe(True)
    top_now = col("top_now")
    top_before = col("top_before")
    return (
        _explode_place_types(venues, PLACE_TYPES)
        .withColumn("dates", listing_dates(venues))
        .select(
            "place_id",
            "place_type",
            "venue_id",
            "rating",
            posexplode(comparison_dates).alias("role", "date"),
        )
        .filter("date IS NOT NULL")
        .groupBy(
            col("date").alias("snapshot_date"), "place_id", "place_type", "venue_id"
        )
        .agg(
            bool_or(when(col("role") == 0, is_top_rated)).alias("top_now"),
            bool_or(when(col("role") == 1, is_top_rated)).alias("top_before"),
        )
        .groupBy(*_LISTING_PLACE_TYPE_KEYS)
        .agg(
            count_if(top_before.isNull()).alias("appeared"),
            count_if(top_now.isNull()).alias("disappeared"),
            count_if(top_before.isNotNull() & top_now.isNotNull()).alias("stayed"),
            count_if(top_now & ~top_before).alias("promoted"),
            count_if(top_before & ~top_now).alias("demoted"),
            (count_if(top_now) - count_if(top_before)).alias("excellent_change"),
        )
    )


def rating_distribution(venues: DataFrame) -> DataFrame:
    """Compute the unrated venue count, mean rating and exact quartiles per listing, region and type.

    Ratings have one decimal place, so the quartiles are computed from a histogram of a few dozen rows per group.
    """
    window = Window.partitionBy(*_LISTING_PLACE_TYPE_KEYS)
    rated_count = F.sum(when(isnotnull("rating"), col("count")))
    quartiles = (
        F.min(when(col("reached") * 100 >= col("rated") * p, col("rating"))).alias(
            f"p{p}"
        )
        for p in (25, 50, 75)
    )
    return (
        get_venue_ratings(venues)
        .groupBy(*_LISTING_PLACE_TYPE_KEYS, "rating")
        .count()
        .withColumns(
            {
                "reached": rated_count.over(window.orderBy("rating")),
                "rated": rated_count.over(window),
            }
        )
        .groupBy(*_LISTING_PLACE_TYPE_KEYS)
        .agg(
            F.sum("count").alias("venues"),
            sum_or_zero(when(isnull("rating"), col("count"))).alias("unrated"),
            (F.sum(col("rating") * col("count")) / rated_count).alias("mean_rating"),
            *quartiles,
        )
    )


def frequent_type_sets(venues: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return exact counts of the type combinations that make up at least ``min_share`` of the rows with a type."""
    types = sort_array(array_distinct("types"))
    place_type_count = sum(
        array_contains("types", name).eqNullSafe(True).cast("int")
        for name in PLACE_TYPES
    )
    venues_with_types = venues.filter(array_max("types").isNotNull())
    type_sets = venues_with_types.groupBy(array_join(types, ",").alias("type_set")).agg(
        count("*").alias("row_count"), F.max(place_type_count).alias("counted_as")
    )
    return type_sets.filter(
        col("row_count") / venues_with_types.agg(count("*")).scalar() >= min_share
    )


def build_venue_sketches(venues: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """Build mergeable HyperLogLog sketches of all venues and top-rated venues per listing and region (1% error)."""
    top_rated_id = when(col("rating") >= TOP_RATED, col("venue_id"))
    return (
        venues.filter("place_id IS NOT NULL")
        .groupBy("snapshot_date", "place_id")
        .agg(
            hll_sketch_agg("venue_id", log2_buckets).alias("venues"),
            hll_sketch_agg(top_rated_id, log2_buckets).alias("top_rated_venues"),
        )
    )


def approx_distinct_venues(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct venues ever listed and ever top-rated per region. A null region marks the grand total."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("venues", "top_rated_venues")
    ]
    # Unlike a rollup, a global aggregate returns a row even when the input is empty.
    return (
        sketches.groupBy("place_id")
        .agg(*estimates)
        .unionByName(sketches.agg(*estimates), allowMissingColumns=True)
    )
