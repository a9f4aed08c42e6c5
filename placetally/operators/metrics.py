"""Compute each city's current totals, top-rated ratio and rank from the load history."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from placetally import schemas
from placetally.categories import TOP_RATED
from placetally.functions.measures import excellence_percentage, place_type_display
from placetally.functions.times import nanos_to_date, readable_timestamp
from placetally.operators.joins import null_safe_join
from placetally.operators.ranking import keep_first_with_ties, with_rank

_LOAD_METRIC_COLUMNS = ("ingestion_timestamp", "total_count", "excellent_count")


def filter_attributable_rows(history: DataFrame) -> DataFrame:
    """Return the history rows with a non-null city and ingestion timestamp."""
    return history.filter("city IS NOT NULL AND ingestion_timestamp IS NOT NULL")


def union_history(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Union two history DataFrames by column name, keeping duplicates."""
    return existing.unionByName(new, allowMissingColumns=True).select(
        *schemas.HISTORY.names
    )


def load_date() -> Column:
    """Return the UTC date of a row's ingestion timestamp."""
    return nanos_to_date(col("ingestion_timestamp"))


def last_load_date(history: DataFrame) -> Column:
    """Return the UTC date of the latest load across all cities, as a scalar subquery."""
    return (
        filter_attributable_rows(history)
        .agg(nanos_to_date(F.max("ingestion_timestamp")))
        .scalar()
    )


def newest_loads(loads: DataFrame, *periods: str) -> DataFrame:
    """Keep each city's latest load, overall or per period. Place types missing from that load are dropped."""
    return keep_first_with_ties(loads, ["city", *periods], desc("ingestion_timestamp"))


def drop_superseded(history: DataFrame, *periods: str) -> DataFrame:
    """Keep each city's latest load within each input partition to reduce shuffle volume.

    The partition ID is part of the key, so a heavily duplicated load does not end up in a single task. Each city's
    overall latest load is fully preserved under any partitioning, but the caller still has to filter for it.
    """
    df = filter_attributable_rows(history).withColumn(
        "_partition", spark_partition_id()
    )
    return newest_loads(df, "_partition", *periods).drop("_partition")


def latest_per_city(history: DataFrame) -> DataFrame:
    """Return all raw rows of each city's latest load, unchanged.

    Uses a join because Spark can split a join skewed by a heavily duplicated load, but not a window partition.
    """
    latest = (
        filter_attributable_rows(history)
        .groupBy("city")
        .agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"))
    )
    return (
        drop_superseded(history)
        .join(latest, latest.columns, "left_semi")
        .select(*history.columns)
    )


def get_latest_load_rows(
    history: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of each city's latest load, using semi joins to avoid sorting whole input partitions.

    Cities share load timestamps, so joining on the few distinct timestamps prunes most rows before the join on city.
    ``materialize`` stores both lookup tables so that Spark can choose each join strategy from their actual sizes.
    """
    ts_col = "ingestion_timestamp"
    latest = materialize(
        filter_attributable_rows(history)
        .groupBy("city")
        .agg(F.max(ts_col).alias(ts_col))
    )
    candidates = history.join(
        materialize(latest.select(ts_col).distinct()), ts_col, "left_semi"
    )
    return candidates.join(latest, latest.columns, "left_semi").select(*history.columns)


def sum_counts_for_filter(
    rating_filter: float | None, where: Column | bool = True
) -> Column:
    """Build an aggregate that sums the counts with exactly this rating filter, or is null if none match."""
    return F.sum(
        when(col("rating_filter").eqNullSafe(rating_filter) & where, col("count"))
    )


def total_and_excellent_aggs(
    threshold: float = TOP_RATED, where: Column | bool = True
) -> list[Column]:
    """Build the ``total_count`` and ``excellent_count`` aggregates, which default to 0 if no counts match."""
    filters = {"total_count": None, "excellent_count": threshold}
    return [
        coalesce(sum_counts_for_filter(rating, where), lit(0)).alias(name)
        for name, rating in filters.items()
    ]


def aggregate_counts_by_load(
    history: DataFrame, threshold: float = TOP_RATED
) -> DataFrame:
    """Compute ``total_count`` and ``excellent_count`` per city, place type and load. Duplicate rows are summed.

    The load timestamp is part of the grouping key, so a frequently polled city is distributed across the cluster.
    Partial aggregation combines duplicates before the shuffle.
    """
    loads = filter_attributable_rows(history).groupBy(
        "city", "place_type", "ingestion_timestamp"
    )
    return loads.agg(*total_and_excellent_aggs(threshold))


def get_latest_counts(history: DataFrame, threshold: float = TOP_RATED) -> DataFrame:
    """Return ``total_count`` and ``excellent_count`` per place type for each city's latest load."""
    return newest_loads(aggregate_counts_by_load(drop_superseded(history), threshold))


def filter_positive_totals(counts: DataFrame) -> DataFrame:
    """Drop rows with no venues, whose top-rated ratio is undefined."""
    return counts.filter("total_count > 0")


def top_rated_ratio() -> Column:
    """Return the unrounded ratio of top-rated venues, between 0 and 1 for valid data."""
    return try_divide("excellent_count", "total_count")


def with_percentage(counts: DataFrame) -> DataFrame:
    """Add ``excellence_percentage``."""
    percentage = excellence_percentage(col("excellent_count"), col("total_count"))
    return counts.withColumn("excellence_percentage", percentage)


def excellence_rank(
    counts: DataFrame, group_cols: Sequence[str] = ("place_type",)
) -> DataFrame:
    """Add ``excellence_rank`` based on the unrounded top-rated ratio. Rows with no venues rank last."""
    return with_rank(
        counts,
        "excellence_rank",
        group_cols,
        when(col("total_count") > 0, top_rated_ratio()),
    )


def _with_display_columns(counts: DataFrame) -> DataFrame:
    return with_percentage(counts).withColumns(
        {
            "readable_timestamp": readable_timestamp(col("ingestion_timestamp")),
            "place_type_display": place_type_display(col("place_type")),
        }
    )


def unranked_metrics(history: DataFrame, threshold: float = TOP_RATED) -> DataFrame:
    """Build the metrics table without ranks, avoiding the cost of ranking for callers that do not need it."""
    return _with_display_columns(
        filter_positive_totals(get_latest_counts(history, threshold))
    )


def dashboard_metrics(history: DataFrame, threshold: float = TOP_RATED) -> DataFrame:
    """Build the metrics table: totals, top-rated percentage and rank per place type from each city's latest load."""
    return excellence_rank(unranked_metrics(history, threshold)).select(
        *schemas.METRICS.names
    )


def merge_loads(
    current: DataFrame, records: DataFrame, threshold: float = TOP_RATED
) -> DataFrame:
    """Merge history records into the result of a previous merge and recompute all ranks.

    A newer load replaces all rows for its city, one with the same timestamp is added to the existing counts, and an
    older one is ignored. Rows with no venues are kept as tombstones, so a late-arriving load cannot restore a city
    that is now empty. Apply ``filter_positive_totals`` to the result to get the metrics table.
    """
    incoming = aggregate_counts_by_load(drop_superseded(records), threshold)
    loads = (
        current.select(*incoming.columns)
        .unionByName(incoming)
        .transform(newest_loads)
        .groupBy("city", "place_type", "ingestion_timestamp")
        .agg(
            F.sum("total_count").alias("total_count"),
            F.sum("excellent_count").alias("excellent_count"),
        )
    )
    return excellence_rank(_with_display_columns(loads)).select(*schemas.METRICS.names)


def diff_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two metrics tables and label each row as inserted, deleted, updated or unchanged."""
    join_keys = ["city", "place_type"]
    previous = before.select(
        *join_keys,
        struct(*_LOAD_METRIC_COLUMNS).alias("old"),
        col("excellence_rank").alias("old_rank")
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("ingestion_timestamp"), "deleted")
        .when(col("old") == struct(*_LOAD_METRIC_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return null_safe_join(after, previous, join_keys, "full").select(
        *join_keys,
        action.alias("action"),
        *_LOAD_METRIC_COLUMNS,
        "excellence_rank",
        "old_rank"
    )
