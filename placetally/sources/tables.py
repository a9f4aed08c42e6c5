"""Batch and streaming readers for the input tables, each stored as a Parquet file or folder."""

import posixpath
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placetally import schemas
from placetally.categories import Categories, read_categories
from placetally.session import apply_defaults
from placetally.sources.history import read_ledger

TABLE_SCHEMAS = {
    "categories": schemas.CATEGORIES,
    "regions": schemas.REGIONS,
    "collector_runs": schemas.RUNS,
    "responses": schemas.RESPONSES,
    "snapshots": schemas.SNAPSHOTS,
    "processed_files": schemas.LEDGER,
    "raw_maps_data": schemas.HISTORY,
    "venues": schemas.VENUES,
}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or folder as a stream, including all files regardless of age."""
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(folder, f"{{{name}}}"))


@dataclass(frozen=True)
class Tables:
    """The input tables in ``folder``, each named ``<table>.parquet`` and read with its declared schema."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_parquet(
            self.spark, self.path(name), TABLE_SCHEMAS[name], files_per_batch
        )

    @cached_property
    def categories(self) -> Categories:
        return read_categories(self.read("categories"))

    @property
    def regions(self) -> DataFrame:
        return self.read("regions")

    @property
    def runs(self) -> DataFrame:
        return self.read("collector_runs")

    @property
    def responses(self) -> DataFrame:
        return self.read("responses")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("snapshots")

    @property
    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.path("processed_files"))

    @property
    def history(self) -> DataFrame:
        return self.read("raw_maps_data")

    @property
    def venues(self) -> DataFrame:
        return self.read("venues")
