"""Snapshot landing zones: a directory of JSON files, or a Parquet archive of such a directory."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placetally import schemas
from placetally.functions.file_names import (
    is_snapshot_name,
    extract_snapshot_date,
    pattern_prefix,
)
from placetally.operators.snapshot_files import filter_snapshot_files
from placetally.sources.incremental import PART, AppendOnlyTable
from placetally.sources.storage import make_folder, read_parquet, require_disjoint_paths
from placetally.sources.tables import stream_parquet
from placetally.sources.text_files import list_files, read_files, write_files


@dataclass(frozen=True)
class LandingStream:
    """A streaming view of a landing zone.

    Attributes:
        stream: Emits each file's ``file_name`` and ``landed_at`` once.
        known: Returns the same two columns for all known files with the given snapshot dates, emitted or not.
        with_bodies: Adds the ``body`` column to rows from the stream.
        look: Polls for new files and adds them to the stream, for sources where Spark cannot discover them itself.
    """

    stream: DataFrame
    known: Callable[[Collection[str]], DataFrame]
    with_bodies: Callable[[DataFrame], DataFrame]
    look: Callable[[], None] | None = None


class LandingZone(Protocol):
    """The interface that loaders use to access a landing zone."""

    def files(self, pattern: str = "") -> DataFrame:
        """List ``file_name`` and ``landed_at`` for files matching the pattern's prefix, including non-snapshots."""

    def read(self, files: DataFrame) -> DataFrame:
        """Add a ``body`` column with the contents of each row's ``file_name``."""

    def watch(
        self, state_dir: str, files_per_batch: int | None = None
    ) -> LandingStream:
        """Return a stream of the files, which may persist state in ``state_dir``."""


@dataclass(frozen=True)
class LandingFolder:
    """A directory of snapshot files.

    If given, ``inventory`` (a table of ``file_name`` and ``landed_at``) is used instead of listing the directory.
    """

    spark: SparkSession
    root: str
    inventory: DataFrame | None = None

    def documents(self) -> DataFrame:
        """Read all files with their bodies."""
        return self.read(self.files()).select(*schemas.SNAPSHOTS.names)

    def files(self, pattern: str = "") -> DataFrame:
        if self.inventory is None:
            return list_files(self.spark, self.root, pattern_prefix(pattern))
        return _filter_by_prefix(self.inventory, pattern)

    def read(self, files: DataFrame) -> DataFrame:
        return read_files(files, self.root)

    def watch(
        self, state_dir: str, files_per_batch: int | None = None
    ) -> LandingStream:
        """Stream new file names from an arrivals table fed by the same distributed listing the batch loaders use.

        Spark's built-in file source would list on a single machine and skip names that start with ``_`` or ``.``.
        """
        arrivals = AppendOnlyTable(
            self.spark, f"{state_dir}/arrivals", schemas.LANDED_FILES
        )
        make_folder(self.spark, arrivals.path)

        def poll_new_files() -> None:
            files = list_files(self.spark, self.root).filter(
                is_snapshot_name(col("file_name"))
            )
            new_files = files.join(
                read_parquet(self.spark, schemas.LEDGER, arrivals.path),
                "file_name",
                "left_anti",
            )
            arrivals.append(
                new_files.withColumn(PART, extract_snapshot_date(col("file_name"))),
                files_per_batch,
            )

        def get_known_files(dates: Collection[str]) -> DataFrame:
            if self.inventory is None:
                return arrivals.read(dates)
            inventory_files = _filter_by_dates(self.files(), dates)
            return inventory_files.union(
                arrivals.read(dates).join(inventory_files, "file_name", "left_anti")
            )

        stream = stream_parquet(
            self.spark,
            arrivals.path,
            schemas.LANDED_FILES,
            1 if files_per_batch else None,
        )
        return LandingStream(stream, get_known_files, self.read, poll_new_files)


@dataclass(frozen=True)
class LandingArchive:
    """A landing directory archived as Parquet with one row per file, to avoid small-file overhead."""

    spark: SparkSession
    path: str

    @classmethod
    def pack(cls, source: LandingFolder, path: str) -> "LandingArchive":
        """Archive every file in ``source`` to ``path``, which must not exist yet. The source is not modified."""
        require_disjoint_paths(source.spark, source.root, path)
        source.documents().write.parquet(path)
        return cls(source.spark, path)

    def documents(self) -> DataFrame:
        """Read all files with their bodies."""
        return self.spark.read.schema(schemas.SNAPSHOTS).parquet(self.path)

    def files(self, pattern: str = "") -> DataFrame:
        return _filter_by_prefix(self.documents(), pattern)

    def read(self, files: DataFrame) -> DataFrame:
        return files.join(self.documents().select("file_name", "body"), "file_name")

    def watch(
        self, state_dir: str, files_per_batch: int | None = None
    ) -> LandingStream:
        documents = stream_parquet(
            self.spark, self.path, schemas.SNAPSHOTS, files_per_batch
        )
        return LandingStream(
            documents,
            lambda dates: _filter_by_dates(self.files(), dates),
            lambda df: df,
        )

    def unpack(self, root: str) -> LandingFolder:
        """Extract the files to ``root``, using the archive as their inventory to preserve ``landed_at``."""
        write_snapshots(self.documents(), root)
        return LandingFolder(self.spark, root, self.files())


def _filter_by_prefix(files: DataFrame, pattern: str) -> DataFrame:
    return files.filter(col("file_name").startswith(pattern_prefix(pattern))).select(
        "file_name", "landed_at"
    )


def _filter_by_dates(files: DataFrame, dates: Collection[str]) -> DataFrame:
    return files.filter(extract_snapshot_date(col("file_name")).isin(*dates))


def write_snapshots(documents: DataFrame, root: str) -> None:
    """Write each ``body`` to its ``file_name`` under ``root``, overwriting any existing file."""
    write_files(documents.select("file_name", col("body").alias("text")), root)


def list_snapshots(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """List the snapshot files in a landing directory, with the sort key used to select the latest."""
    return filter_snapshot_files(
        LandingFolder(spark, root).files(pattern), pattern
    ).drop("landed_at")


def read_snapshots(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """Read the snapshot files in a landing directory with their bodies, using the archive schema."""
    landing = LandingFolder(spark, root)
    return landing.read(filter_snapshot_files(landing.files(pattern), pattern)).select(
        *schemas.SNAPSHOTS.names
    )
