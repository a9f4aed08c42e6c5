"""Group regions that are connected by shared venues, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from placetally.functions.measures import content_fingerprint, sum_or_zero
from placetally.operators import Materialize
from placetally.operators.components import connected_components
from placetally.operators.joins import with_group_aggregates


def overlapping_region_groups(venues: DataFrame, materialize: Materialize) -> DataFrame:
    """Return each region's connected component and neighbour count, with the component's region and venue counts.

    ``materialize`` writes an intermediate result to durable storage, truncating lineage between iterations.
    """
    venue_regions = (
        venues.filter("place_id IS NOT NULL").select("venue_id", "place_id").distinct()
    )
    # A span is the set of regions that list a venue. Venues with the same span are aggregated to one row per region.
    aggs = (
        content_fingerprint("place_id").alias("span"),
        F.min("place_id").alias("home"),
        count("*").alias("width"),
    )
    venue_spans = with_group_aggregates(venue_regions, ["venue_id"], *aggs)
    members = materialize(
        venue_spans.groupBy("span", "home", "width", "place_id").count()
    )

    # Edges to a span's lowest place_id connect all of its regions. Each venue is counted once, under that region.
    components = connected_components(
        members.select("place_id", "home"), materialize
    ).toDF("place_id", "group_id")
    regions = materialize(
        members.groupBy("place_id")
        .agg(
            sum_or_zero(when(col("place_id") == col("home"), col("count"))).alias(
                "own_venues"
            ),
            max_by("span", struct("width", "span")).alias("widest"),
            F.max("width").alias("width"),
            content_fingerprint("span").alias("spans"),
        )
        .join(components, "place_id", "left")
        .withColumn("group_id", coalesce("group_id", "place_id"))
    )
    group_totals = count("*").alias("group_regions"), F.sum("own_venues").alias(
        "group_venues"
    )
    return (
        with_group_aggregates(regions, ["group_id"], *group_totals)
        .join(_count_outside_widest_span(members, regions), "spans", "left")
        .withColumn("neighbours", col("width") - 1 + coalesce("outside", lit(0)))
        .select("place_id", "group_id", "neighbours", "group_regions", "group_venues")
    )


def _count_outside_widest_span(members: DataFrame, regions: DataFrame) -> DataFrame:
    """For each distinct set of ``spans``, count the regions that are in those spans but not in the widest one.

    The widest span is counted by its size instead of being expanded, and regions with the same spans share one count.
    """
    neighbours = members.select("span", col("place_id").alias("other"))
    representatives = regions.groupBy("spans", "widest").agg(
        F.min("place_id").alias("place_id")
    )
    other_spans = (
        representatives.join(members, "place_id")
        .filter("span != widest")
        .select("spans", "widest", "span")
    )
    outside = other_spans.select("widest", "span").distinct().join(neighbours, "span")
    outside = outside.join(
        neighbours.withColumnRenamed("span", "widest"), ["widest", "other"], "left_anti"
    )
    return (
        other_spans.join(outside, ["widest", "span"])
        .groupBy("spans")
        .agg(count_distinct("other").alias("outside"))
    )
