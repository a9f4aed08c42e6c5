"""The append-only Parquet history, the ledger of processed files and the rejects table.

All three are partitioned by the date in the snapshot file name, so a load reads only the affected partitions.
"""

import posixpath
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from placetally import schemas
from placetally.functions.file_names import extract_snapshot_date
from placetally.operators.joins import null_safe_join
from placetally.operators.metrics import union_history
from placetally.sources.storage import glob, is_file, read_parquet

_PARTITION_COLUMN = "snapshot_date"


def read_history(spark: SparkSession, *paths: str) -> DataFrame:
    """Read history files into one DataFrame. Missing paths read as empty, and schema drift cannot change the types.

    The explicit schema reads nanosecond timestamps as integers and untyped columns as nulls.
    """
    return reduce(
        union_history, (read_parquet(spark, schemas.HISTORY, path) for path in paths)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the history with each row's source ``file_name``, which is null for rows written by other tools."""
    return read_parquet(spark, schemas.RECORDS, path)


def collect_file_name_dates(files: DataFrame) -> list[str]:
    """Collect the distinct snapshot dates from the ``file_name`` column."""
    return [
        row[0]
        for row in files.select(extract_snapshot_date(col("file_name")))
        .distinct()
        .collect()
    ]


def get_partition_paths(path: str, dates: Collection[str]) -> list[str]:
    """Return a table's partition paths for the given dates."""
    return [f"{path}/{_PARTITION_COLUMN}={date}" for date in dates]


def _read_date_partitions(
    spark: SparkSession, schema: StructType, path: str, dates: Collection[str]
) -> DataFrame:
    """Read the given date partitions, plus any unpartitioned data written by other tools."""
    entries = [path] if is_file(spark, path) else glob(spark, f"{path}/[!_.]*")
    partitions = {f"{_PARTITION_COLUMN}={date}" for date in dates}
    names = ((entry, posixpath.basename(entry)) for entry in entries)
    return read_parquet(
        spark,
        schema,
        *(
            e
            for e, name in names
            if name in partitions or not name.startswith(_PARTITION_COLUMN)
        ),
    )


def _append_by_date(df: DataFrame, path: str) -> None:
    dated_df = df.withColumn(_PARTITION_COLUMN, extract_snapshot_date(col("file_name")))
    dated_df.hint("rebalance", _PARTITION_COLUMN).write.parquet(
        path, "append", _PARTITION_COLUMN
    )


def append_history(records: DataFrame, path: str, dates: Collection[str]) -> None:
    """Append records from snapshot files that are not yet in the history.

    Rows keep their source file name, and ``dates`` must cover the dates in those names. A restarted job finds its
    earlier writes by reading only these partitions, regardless of the current time. All records of a snapshot go
    into the same Parquet file, so even an interrupted commit never leaves a partial snapshot.
    """
    spark = records.sparkSession
    if is_file(spark, path):
        raise ValueError(
            f"{path} is a single file; give it as inherited history, and name a folder for new loads"
        )
    loaded_files = read_parquet(
        spark, schemas.LEDGER, *get_partition_paths(path, dates)
    )
    new_df = records.select(*schemas.RECORDS.names).join(
        loaded_files.distinct(), "file_name", "left_anti"
    )
    writer = (
        new_df.repartition("file_name")
        .withColumn(_PARTITION_COLUMN, extract_snapshot_date(col("file_name")))
        .write
    )
    writer.option("maxRecordsPerFile", 0).parquet(path, "append", _PARTITION_COLUMN)


def read_ledger(
    spark: SparkSession, *paths: str, dates: Collection[str] | None = None
) -> DataFrame:
    """Read processed file names, pruning partitions outside ``dates`` if given. A missing ledger reads as empty."""
    if dates is None:
        return read_parquet(spark, schemas.LEDGER, *paths)
    return reduce(
        DataFrame.union,
        (_read_date_partitions(spark, schemas.LEDGER, path, dates) for path in paths),
    )


def mark_processed(
    files: DataFrame, path: str, dates: Collection[str] | None = None
) -> None:
    """Append file names that are not yet in the ledger. If given, ``dates`` must cover all of the files."""
    processed_files = read_ledger(files.sparkSession, path, dates=dates)
    _append_by_date(
        files.select("file_name").join(processed_files, "file_name", "left_anti"), path
    )


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejection reasons recorded by all loads."""
    return read_parquet(spark, schemas.REJECTS, path)


def append_rejects(rejects: DataFrame, path: str, dates: Collection[str]) -> None:
    """Append rejects for the given snapshot dates, skipping recorded ones because every run retries invalid files."""
    existing_df = _read_date_partitions(
        rejects.sparkSession, schemas.REJECTS, path, dates
    )
    _append_by_date(
        null_safe_join(rejects, existing_df, schemas.REJECTS.names, "left_anti"), path
    )
