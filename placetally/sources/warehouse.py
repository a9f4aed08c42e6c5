"""Catalog tables and the dashboard's serving export."""

import json
import logging
import posixpath
import re
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, right, substr, substring_index, when

from placetally import schemas
from placetally.functions.measures import content_fingerprint
from placetally.operators.dashboard import export_summary, order_metrics
from placetally.sources.incremental import PART, PartitionedTable, VersionedTable
from placetally.sources.storage import (
    list_data_files,
    glob,
    read_parquet,
    replace_parquet,
    touch,
)

log = logging.getLogger(__name__)

METRICS_TABLE = "dashboard_metrics"

_UNDATED_PARTITION = "undated"


def quote_table_name(*parts: str) -> str:
    """Return a backtick-quoted multi-part identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _ensure_database_location(
    spark: SparkSession, database: str, location: str | None
) -> str:
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)" + (
        " LOCATION :path" if location else ""
    )
    spark.sql(statement, {"name": quote_table_name(database), "path": location})
    return unquote(spark.catalog.getDatabase(quote_table_name(database)).locationUri)


def replace_table(
    df: DataFrame, database: str, table: str, location: str | None = None
) -> DataFrame:
    """Overwrite a table with ``df``, creating its database at ``location`` if it is missing.

    Writes alternate between two folders, and the table location is switched only after the write completes.
    Readers see the previous data until then, and it remains available if the job fails.
    """
    spark = df.sparkSession
    name = quote_table_name(database, table)
    database_path = _ensure_database_location(spark, database, location)
    first_folder = f"{table}.1"
    second_folder = f"{table}.2"
    active_folder = _get_table_folder_name(spark, name)
    target_path = f"{database_path}/{second_folder if active_folder == first_folder else first_folder}"
    written_df = replace_parquet(df, target_path)
    if (
        active_folder in (first_folder, second_folder)
        and spark.table(name).schema == written_df.schema
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": target_path})
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, target_path, "parquet", written_df.schema)
    return spark.table(name)


def mirror_history(
    spark: SparkSession,
    paths: Sequence[str],
    database: str,
    table: str,
    location: str | None = None,
) -> DataFrame:
    """Incrementally sync a table to match the history files at ``paths``, copying only changed partitions.

    The table has one ``part`` partition per history date folder, plus one for all other files. A partition is
    rewritten if a file was added, removed or modified in either the history or the mirror. The catalog is updated
    only after all partitions are written.
    """
    name = quote_table_name(database, table)
    mirror = PartitionedTable(
        spark,
        f"{_ensure_database_location(spark, database, location)}/{table}.parts",
        schemas.HISTORY,
    )

    def get_expected_markers() -> dict[str, str]:
        """Return each partition's sync marker path, which encodes the current source and mirror fingerprints."""
        commits = mirror.parts()
        mirror_hashes = _compute_partition_fingerprints(
            spark, [commit.folder for commit in commits.values()], depth=2
        )
        return {
            part: f"{commits[part].folder}/_copy_{source_hashes[part]}_{mirror_hashes.get(part)}"
            for part in commits.keys() & source_hashes
        }

    source_hashes = _compute_partition_fingerprints(spark, paths)
    existing_markers = set(glob(spark, f"{mirror.path}/*/*/_copy_*"))
    stale = source_hashes.keys() - {
        part
        for part, marker in get_expected_markers().items()
        if marker in existing_markers
    }
    if stale:
        df = read_parquet(spark, schemas.HISTORY, *paths).withColumn(
            PART, _partition_from_path(col("_metadata.file_path"))
        )
        stale_dates = stale - {_UNDATED_PARTITION}
        mirror.replace(df.filter(col(PART).isin(stale_dates)), stale_dates)
        # Write undated data separately: it can span years, and a multi-partition write sorts each task's whole input.
        if _UNDATED_PARTITION in stale:
            mirror.replace_part(
                df.filter(col(PART) == _UNDATED_PARTITION), _UNDATED_PARTITION
            )
        for marker in set(get_expected_markers().values()) - existing_markers:
            touch(spark, marker)
    _register_partitions(mirror, name, set(source_hashes))
    return spark.table(name).drop(PART)


def _partition_from_path(path: Column, depth: int = 1) -> Column:
    """Extract the date from the ``<column>=<date>`` folder ``depth`` levels above a file, defaulting to ``undated``."""
    suffix = right(
        substring_index(substring_index(path, "/", -depth - 1), "/", 1), lit(11)
    )
    return when(suffix.like("=____-__-__"), substr(suffix, lit(2))).otherwise(
        _UNDATED_PARTITION
    )


def _compute_partition_fingerprints(
    spark: SparkSession, paths: Sequence[str], depth: int = 1
) -> dict[str, str]:
    """Return a hash of the file paths, sizes and modification times in each partition."""
    if not paths:
        return {}
    digest = md5(content_fingerprint(*schemas.DATA_FILES.names).cast("string"))
    return dict(
        list_data_files(spark, *paths)
        .groupBy(_partition_from_path(col("path"), depth))
        .agg(digest)
        .collect()
    )


def _register_partitions(
    mirror: PartitionedTable, name: str, partitions: set[str]
) -> None:
    """Update the catalog table to contain exactly the given partitions, at their current locations."""
    spark = mirror.spark
    if _get_table_folder_name(spark, name) != posixpath.basename(mirror.path):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        table_ddl = (
            f"({schemas.HISTORY.toDDL()}) USING parquet PARTITIONED BY ({PART} string)"
        )
        spark.sql(
            f"CREATE TABLE {name} {table_ddl} LOCATION :path", {"path": mirror.path}
        )
    registered = {
        row[0].removeprefix(f"{PART}=")
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    active_slots = {
        unquote(posixpath.dirname(path)).rpartition(f"/{PART}=")[2]
        for path in spark.table(name).inputFiles()
    }
    commits = mirror.parts()
    for part in registered - partitions:
        spark.sql(f"ALTER TABLE {name} DROP PARTITION ({PART} = :part)", {"part": part})
    for part in (
        part
        for part in partitions & registered
        if f"{part}/slot={commits[part].slot}" not in active_slots
    ):
        spark.sql(
            f"ALTER TABLE {name} PARTITION ({PART} = ?) SET LOCATION ?",
            [part, commits[part].folder],
        )
    if new_partitions := sorted(partitions - registered):
        clauses = " ".join(
            f"PARTITION ({PART} = :part_{n}) LOCATION :path_{n}"
            for n in range(len(new_partitions))
        )
        params = {f"part_{n}": part for n, part in enumerate(new_partitions)}
        params |= {
            f"path_{n}": commits[part].folder for n, part in enumerate(new_partitions)
        }
        spark.sql(f"ALTER TABLE {name} ADD {clauses}", params)
    spark.catalog.refreshTable(name)


def _get_table_folder_name(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    description = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    return posixpath.basename(description.get("location", ""))


def _get_export_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/{METRICS_TABLE}", schemas.SERVING)


def export_serving(metrics: DataFrame, folder: str) -> DataFrame:
    """Replace the export in the serving folder with the sorted metrics, and return it.

    The new version is written alongside the previous one, which stays current until the write succeeds. An empty
    export preserves its schema. Other files in the folder are not modified.
    """
    export = _get_export_table(metrics.sparkSession, folder).revise(
        lambda _: order_metrics(metrics)
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "exported %d rows of %d cities and %d place types",
            *export_summary(export).first(),
        )
    return export


def read_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete export in the serving folder. Raises ``FileNotFoundError`` if there is none."""
    export = _get_export_table(spark, folder)
    if export.last_batch() < 0:
        raise FileNotFoundError(f"no export in {folder}")
    return export.read()


def with_stored_position(export: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` column in storage order. ``export`` must be a freshly read, sorted export.

    The position is the row's index in its file offset by the row counts of preceding files, which avoids another sort.
    Only one row count per file is collected to the driver.
    """
    df = export.select("*", "_metadata.file_name", "_metadata.row_index")
    row_counts = dict(df.groupBy("file_name").count().collect())
    file_names = sorted(
        row_counts,
        key=lambda name: [int(number) for number in re.findall(r"\d+", name)],
    )
    offsets = list(accumulate((row_counts[name] for name in file_names), initial=1))[
        :-1
    ]
    file_offsets = pa.table(
        {
            "file_name": pa.array(file_names, pa.string()),
            "start": pa.array(offsets, pa.int64()),
        }
    )
    position = (col("start") + col("row_index")).alias("position")
    return df.join(
        export.sparkSession.createDataFrame(file_offsets), "file_name"
    ).select(*export.columns, position)
