"""Select the snapshot files to load by file name, without reading their contents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, desc, isnotnull, isnull, lit, when

from placetally.functions.file_names import (
    extract_collector,
    is_snapshot_name,
    snapshot_sort_key,
    sort_key_to_timestamp,
)
from placetally.functions.times import epoch_nanos, utc_date
from placetally.operators.ranking import keep_first_with_ties


def filter_snapshot_files(files: DataFrame, pattern: str = "") -> DataFrame:
    """Keep only snapshot files and add ``collector``, ``sort_key`` and ``name_time``, parsed from the file name."""
    file_name = col("file_name")
    return (
        files.filter(is_snapshot_name(file_name, pattern))
        .withColumns(
            {
                "collector": extract_collector(file_name),
                "sort_key": snapshot_sort_key(file_name),
            }
        )
        .withColumn("name_time", sort_key_to_timestamp(col("sort_key")))
    )


def with_processed_flag(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``processed`` flag that is true if the ledger contains the exact file name."""
    processed_files = (
        ledger.select("file_name").distinct().withColumn("processed", lit(True))
    )
    return files.join(processed_files, "file_name", "left").fillna({"processed": False})


def get_latest_snapshots(
    files: DataFrame, pattern: str = "", per_collector: bool = True
) -> DataFrame:
    """Return each collector's latest snapshot, with a null ``file_name`` if none of its files is a snapshot.

    If ``per_collector`` is false, all files in the landing folder belong to a single collector with an empty name.
    """
    file_name = col("file_name")
    is_snapshot = is_snapshot_name(file_name, pattern)
    candidates = files.select(
        (extract_collector(file_name) if per_collector else lit("")).alias("collector"),
        "file_name",
        when(is_snapshot, snapshot_sort_key(file_name)).alias("sort_key"),
    )
    if per_collector:
        latest = keep_first_with_ties(
            candidates, ["collector"], desc("sort_key"), "file_name"
        )
    else:
        latest = candidates.orderBy(desc("sort_key"), "file_name").limit(1)
    return latest.withColumn("file_name", when(isnotnull("sort_key"), file_name))


def unprocessed_files(
    files: DataFrame, ledger: DataFrame, pattern: str = ""
) -> DataFrame:
    """Return the snapshots missing from the ledger, with their arrival delay and whether they are superseded."""
    latest = get_latest_snapshots(files, pattern).select(
        "file_name", lit(True).alias("newest")
    )
    return (
        filter_snapshot_files(files, pattern)
        .join(ledger, "file_name", "left_anti")
        .join(latest, "file_name", "left")
        .select(
            "file_name",
            "collector",
            isnull("newest").alias("passed_over"),
            datediff(utc_date(col("landed_at")), utc_date(col("name_time"))).alias(
                "days_late"
            ),
        )
    )


def classify_backlog(
    files: DataFrame, ledger: DataFrame, pattern: str = "", per_collector: bool = True
) -> DataFrame:
    """Give each snapshot the ``status`` that rules out loading it, or null, and its ``ingestion_timestamp``.

    Files with the same collector and sort key are twins: deliveries of one snapshot. Only the first to land is
    loaded, and none if one of them is marked already. The timestamp is the time in the name, so a late file never
    displaces a newer one.
    """
    snapshots = with_processed_flag(filter_snapshot_files(files, pattern), ledger)
    dedup_keys = ["collector", "sort_key"] if per_collector else ["sort_key"]
    deduplicated = keep_first_with_ties(
        snapshots, dedup_keys, desc("processed"), "landed_at", "file_name"
    )
    status = (
        when(col("processed"), "already_processed")
        .when(isnull("ingestion_timestamp"), "bad_name")
        .when(isnull("original"), "copy")
    )
    return (
        snapshots.join(
            deduplicated.select("file_name", lit(True).alias("original")),
            "file_name",
            "left",
        )
        .withColumn("ingestion_timestamp", epoch_nanos(col("name_time")))
        .select("file_name", status.alias("status"), "ingestion_timestamp")
    )
