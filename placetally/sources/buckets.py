"""Legacy bucket layout: each bucket has one catalog file, snapshots with no collector directory, and marker files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    instr,
    length,
    lit,
    substr,
    substring,
    when,
)

from placetally.functions.file_names import extract_collector
from placetally.sources.catalog import parse_catalogs
from placetally.sources.text_files import (
    list_files,
    list_in_subfolders,
    read_files,
    write_files,
    write_json_objects,
)

CATALOG_FILE = "catalog.json"
# A file counts as processed if its bucket contains the empty marker processed_files/<name>.processed.
MARKER_FOLDER = "processed_files/"
MARKER_SUFFIX = ".processed"


def bucket_relative_name(file_name: Column) -> Column:
    """Strip the collector prefix from ``<collector>/<name>``."""
    return substr(file_name, instr(file_name, "/") + 1)


def qualified_file_name(name: Column) -> Column:
    """Build ``<collector>/<name>``, which identifies a bucket's file in the history."""
    return concat_ws("/", "collector", name).alias("file_name")


@dataclass(frozen=True)
class Buckets:
    """A directory with one bucket per collector, or a single collector's bucket if ``collector`` is set.

    Files are represented as rows of ``collector`` and ``name``, the bucket-relative path.
    """

    spark: SparkSession
    root: str
    collector: str | None = None

    def _located(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "file_name",
            col("name") if self.collector else qualified_file_name(col("name")),
        )

    def files(self) -> DataFrame:
        """List every name that exists as a file or has a marker, with ``present`` and ``marked`` flags."""
        return _aggregate_file_flags(self._flagged(list_files(self.spark, self.root)))

    def files_after(
        self, existing: DataFrame, written: DataFrame, marked: DataFrame
    ) -> DataFrame:
        """Merge newly written and marked files into an earlier ``files`` result without listing storage again."""
        added = self._located(
            written.select("collector", "name").union(_to_marker_files(marked))
        )
        return _aggregate_file_flags(existing.unionByName(self._flagged(added)))

    def _flagged(self, paths: DataFrame) -> DataFrame:
        """Map root-relative paths to file names, setting ``present`` for a file and ``marked`` for its marker."""
        path, name = col("file_name"), col("name")
        parts = (
            (lit(self.collector), path)
            if self.collector
            else (extract_collector(path), bucket_relative_name(path))
        )
        bucket_paths = paths.filter(path.contains("/") | bool(self.collector))
        is_marker = name.startswith(MARKER_FOLDER) & name.endswith(MARKER_SUFFIX)
        target_name = substring(
            name,
            len(MARKER_FOLDER) + 1,
            length(name) - len(MARKER_FOLDER + MARKER_SUFFIX),
        )
        return (
            bucket_paths.select(*parts)
            .toDF("collector", "name")
            .select(
                "collector",
                when(is_marker, target_name).otherwise(name),
                ~is_marker,
                is_marker,
            )
            .toDF("collector", "name", "present", "marked")
        )

    def read(self, files: DataFrame) -> DataFrame:
        """Add each file's ``body`` and collector-qualified ``file_name``."""
        return read_files(self._located(files), self.root).withColumn(
            "file_name", qualified_file_name(col("name"))
        )

    def regions(self, catalog: str = CATALOG_FILE) -> DataFrame:
        """Read regions from each bucket's ``catalog`` file without listing snapshot or marker directories."""
        path = col("file_name")
        if self.collector:
            files = list_files(self.spark, self.root, catalog).filter(path == catalog)
            collector = lit(self.collector)
        else:
            files = list_in_subfolders(self.spark, self.root, catalog)
            collector = extract_collector(path)
        return parse_catalogs(
            self.read(
                files.select(collector.alias("collector"), lit(catalog).alias("name"))
            )
        )

    def write_documents(self, members: DataFrame) -> None:
        """Write one JSON object per file from its ``member`` strings."""
        write_json_objects(self._located(members), self.root)

    def mark(self, files: DataFrame) -> None:
        """Write a processed marker for each file."""
        write_files(
            self._located(_to_marker_files(files).withColumn("text", lit(""))),
            self.root,
        )


def _to_marker_files(files: DataFrame) -> DataFrame:
    return files.select(
        "collector",
        concat(lit(MARKER_FOLDER), "name", lit(MARKER_SUFFIX)).alias("name"),
    )


def _aggregate_file_flags(files: DataFrame) -> DataFrame:
    return files.groupBy("collector", "name").agg(
        *(bool_or(flag).alias(flag) for flag in ("present", "marked"))
    )
