"""Streaming aggregation of venue listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64

from placetally.categories import Categories
from placetally.operators.partitioning import LOT, repartition_by_group
from placetally.operators.venue_counts import match_categories
from placetally.sources.incremental import (
    PART,
    AppendOnlyTable,
    BatchLog,
    collect_partition_names,
)
from placetally.sources.storage import Scratch, get_or_create_layout_setting
from placetally.streaming.job import StreamJob

_COUNT_KEYS = ["snapshot_date", "place_id", "category"]


def area_counts(
    venues: DataFrame,
    regions: DataFrame,
    categories: Categories,
    folder: str,
    buckets: int = 8,
) -> StreamJob:
    """Build a job that maintains nonzero venue counts per city from a stream with duplicate or late listings.

    There is no watermark, so the deduplication state retains every counted venue. It is stored in Parquet, partitioned
    by snapshot date and venue ID hash bucket; the number of ``buckets`` is fixed by the first run. Each batch reads
    only the affected buckets and logs count deltas for venues not seen in earlier batches, so nothing is recounted
    and replays are idempotent.
    """
    spark = venues.sparkSession
    matches = match_categories(venues, categories)
    bucket = pmod(
        xxhash64("venue_id"),
        lit(get_or_create_layout_setting(spark, folder, "buckets", buckets)),
    )
    seen = AppendOnlyTable(
        spark, f"{folder}/seen", matches.withColumn("batch", lit(0).cast("long")).schema
    )
    count_deltas = BatchLog(
        spark, f"{folder}/increases", matches.groupBy(*_COUNT_KEYS).count().schema
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        partition = concat_ws("-", "snapshot_date", bucket)
        seen_df = seen.read(
            collect_partition_names(df.withColumn(PART, partition))
        ).filter(col("batch") < batch_id)
        combined_df = df.withColumn("batch", lit(batch_id).cast("long")).unionByName(
            seen_df
        )
        by_region = repartition_by_group(combined_df, "place_id", "venue_id")
        first_seen = by_region.groupBy(LOT, *df.columns).agg(
            F.min("batch").alias("batch")
        )
        with Scratch(spark) as scratch:
            new_df = scratch.keep(
                first_seen.filter(col("batch") == batch_id)
                .drop(LOT)
                .sortWithinPartitions(*df.columns)
            )
            count_deltas.write(new_df.groupBy(*_COUNT_KEYS).count(), batch_id)
            seen.append_stored(new_df.withColumn(PART, partition))

    def read_counts() -> DataFrame:
        counts = (
            count_deltas.read().groupBy(*_COUNT_KEYS).agg(F.sum("count").alias("count"))
        )
        return counts.join(regions, "place_id").select(
            "snapshot_date", "city", "category", "count"
        )

    return StreamJob(matches, folder, process_batch, read_counts)
