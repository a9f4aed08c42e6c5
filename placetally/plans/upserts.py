"""Update the metrics and known venues tables with incremental upserts instead of full rebuilds."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, lit, pmod, xxhash64

from placetally import schemas
from placetally.categories import TOP_RATED
from placetally.operators.known_venues import (
    current_venues,
    deduplicate_listings,
    merge_venues,
)
from placetally.operators.metrics import merge_loads, filter_positive_totals
from placetally.settings import Settings
from placetally.sources.history import get_partition_paths
from placetally.sources.incremental import (
    PART,
    PartitionedTable,
    VersionedTable,
    collect_partition_names,
)
from placetally.sources.storage import (
    Scratch,
    list_data_files,
    get_or_create_layout_setting,
    read_parquet,
)


def read_stored_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the metrics table that ``upsert_metrics`` maintains at ``path``."""
    return filter_positive_totals(VersionedTable(spark, path, schemas.METRICS).read())


def upsert_metrics(
    records_df: DataFrame, path: str, batch: int, threshold: float = TOP_RATED
) -> DataFrame:
    """Merge a batch of history records into the stored metrics table and return the table.

    Records from the same load are summed, so a replayed batch cannot be detected from its contents. Idempotency
    relies on batch numbers instead: they increase from 0, and reapplying a batch number is a no-op.
    """
    table = VersionedTable(records_df.sparkSession, path, schemas.METRICS)
    return filter_positive_totals(
        table.revise(
            lambda current_df: merge_loads(current_df, records_df, threshold), batch
        )
    )


def refresh_metrics_incrementally(
    spark: SparkSession,
    settings: Settings,
    state_dir: str,
    dates: Collection[str] | None = None,
) -> DataFrame:
    """Merge new history files into the metrics table in ``state_dir`` and return the metrics for the full history.

    If ``dates`` is given, the caller guarantees that only those partitions have changed since the last call. The
    table is fully rebuilt if it is new, if a merged file was modified or deleted, or if an interrupted run left it
    ahead of its manifest of merged files.
    """
    table = VersionedTable(
        spark, f"{state_dir}/metrics_at_{settings.threshold}", schemas.METRICS
    )
    manifest = VersionedTable(spark, f"{table.path}/merged_files", schemas.DATA_FILES)
    history_paths = (settings.history, *settings.inherited_history)
    batch = table.last_batch() + 1
    is_in_sync = batch > 0 and manifest.last_batch() == batch - 1
    files_df = list_data_files(
        spark,
        *(
            history_paths
            if dates is None or not is_in_sync
            else get_partition_paths(settings.history, dates)
        ),
    )
    if not is_in_sync or (
        dates is None and not manifest.read().subtract(files_df).isEmpty()
    ):
        history_df = read_parquet(spark, schemas.HISTORY, *history_paths)
        table.revise(
            lambda current_df: merge_loads(
                current_df.limit(0), history_df, settings.threshold
            ),
            batch,
        )
        manifest.revise(lambda _: files_df, batch)
    elif new_paths := [
        row.path for row in files_df.subtract(manifest.read()).select("path").collect()
    ]:
        upsert_metrics(
            read_parquet(spark, schemas.HISTORY, *new_paths),
            table.path,
            batch,
            settings.threshold,
        )
        manifest.revise(lambda current_df: current_df.union(files_df).distinct(), batch)
    return filter_positive_totals(table.read())


def upsert_venues(listings_df: DataFrame, path: str, buckets: int = 16) -> DataFrame:
    """Upsert new, late-arriving or duplicate listing rows into the stored venue table and return the table.

    The table is hash-partitioned by venue ID into ``buckets`` partitions, and only those containing an incoming
    venue are read and overwritten. The first merge fixes the bucket count, so choose a value that yields a few
    hundred megabytes per bucket.
    """
    spark = listings_df.sparkSession
    table = PartitionedTable(spark, path, schemas.KNOWN_VENUES)
    bucket_col = pmod(
        xxhash64("venue_id"),
        lit(get_or_create_layout_setting(spark, path, "buckets", buckets)),
    ).cast("string")
    with Scratch(spark) as scratch:
        deduplicated_df = scratch.keep(deduplicate_listings(listings_df))
        if affected_partitions := sorted(
            collect_partition_names(deduplicated_df.withColumn(PART, bucket_col))
        ):
            partition_index = array_position(lit(affected_partitions), bucket_col) - 1
            merged_df = merge_venues(
                table.read(affected_partitions),
                deduplicated_df,
                partition_index,
                len(affected_partitions),
            )
            table.replace(merged_df.withColumn(PART, bucket_col), affected_partitions)
    return current_venues(table.read())
