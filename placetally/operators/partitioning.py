"""Repartition data into bounded-size partitions before steps that keep nearly every row, such as deduplication.

By default, Spark aggregates on both sides of a shuffle and sizes tasks by compressed bytes. Listings and counts
compress to a few bytes per row, so a task would hold and spill many millions of keys for almost no reduction.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    least,
    lit,
    pmod,
    split,
    when,
    xxhash64,
)

from placetally.session import get_parallelism

ROWS_PER_TASK = 1_000_000
# Column holding each row's assigned partition ID. Aggregations and windows keyed on it need no further shuffle.
LOT = "_lot"

_GROUPS_PER_TASK = 4


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the number of partitions to use for the given row count."""
    return max(get_parallelism(spark), -(-rows // ROWS_PER_TASK))


def repartition_by_group(
    rows: DataFrame,
    group_col: str,
    salt_col: str,
    sizes: DataFrame | None = None,
    bucket: Column | int = 0,
    buckets: int = 1,
) -> DataFrame:
    """Repartition by ``group_col`` and add ``LOT``. Skewed groups are split across partitions by ``salt_col``.

    A co-located group is aggregated in one task, and its key compresses well in shuffles and files. One job computes
    the group sizes first; pass ``sizes`` (the group column and a ``count``) if that is cheaper than scanning ``rows``.
    Only the hot keys, at most four per task, are collected to the driver. They never affect results.

    For output stored in ``buckets`` buckets, ``bucket`` is the zero-based bucket ID. Each partition holds one bucket.
    """
    spark = rows.sparkSession
    key = F.hash(group_col)
    count = col("count")
    sizes = rows.withColumn("count", lit(1)) if sizes is None else sizes
    sizes = sizes.groupBy(key.alias("key")).agg(F.sum(count).alias("count"))
    threshold = (
        least(col("total") / get_parallelism(spark), lit(ROWS_PER_TASK))
        / _GROUPS_PER_TASK
    )
    stats = sizes.withColumn("total", sizes.agg(F.sum(count)).scalar())
    total_rows, hot_keys = stats.agg(
        F.sum(count), collect_list(when(count > threshold, col("key")))
    ).first()
    tasks_per_bucket = -(-estimate_num_partitions(spark, total_rows or 0) // buckets)
    partition_id = (
        pmod(
            when(key.isin(hot_keys), F.hash(salt_col)).otherwise(key),
            lit(tasks_per_bucket),
        )
        * buckets
        + bucket
    )
    return rows.select(partition_id.cast("int").alias(LOT), "*").repartitionById(
        tasks_per_bucket * buckets, LOT
    )


def repartition_listings_by_region(
    listings: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Repartition listings by region, dropping rows without one.

    To reduce shuffle size, ``types`` is serialized to a comma-separated string whenever the round trip is lossless.
    """
    types_csv = array_join("types", ",")
    serialized = (
        listings.filter("place_id IS NOT NULL")
        .withColumn("_text", when(split(types_csv, ",") == col("types"), types_csv))
        .withColumn("types", when(isnull("_text"), col("types")))
        .select("snapshot_date", "place_id", "types", "venue_id", "rating", "_text")
    )
    repartitioned = repartition_by_group(serialized, "place_id", "venue_id", sizes)
    return repartitioned.withColumn(
        "types", coalesce("types", split("_text", ","))
    ).drop("_text")


def repartition_for_write(rows: DataFrame, folder: str) -> DataFrame:
    """Repartition for a write partitioned by ``folder``, using as few tasks per directory as needed, and add ``LOT``.

    Duplicate rows are co-located. The input is scanned three times, so it must not change between scans. The
    ``folder`` column must be non-null and of low enough cardinality to be a table partition column.
    """
    total_rows, size = rows.count(), col("_size")
    num_partitions = estimate_num_partitions(rows.sparkSession, total_rows)
    rows_per_partition = total_rows // num_partitions + 1
    first_partition = floor(
        (F.sum(size).over(Window.orderBy(folder)) - size) / rows_per_partition
    )
    sizes = rows.groupBy(folder).agg(F.count("*").alias("_size"))
    ranges = sizes.select(
        folder,
        first_partition.alias("_first"),
        ceil(size / rows_per_partition).alias("_tasks"),
    )
    partition_id = col("_first") + pmod(xxhash64(*rows.columns), col("_tasks"))
    assigned = rows.join(broadcast(ranges), folder).select(
        *rows.columns, partition_id.cast("int").alias(LOT)
    )
    return assigned.repartitionById(num_partitions, LOT)
