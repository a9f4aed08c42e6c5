"""Incrementally maintained Parquet tables that tolerate batch replays.

Data is written alongside the current version and committed with an empty marker file, so an interrupted write has
no effect. Directories are reused in rotation, so old versions do not accumulate. Each table supports a single writer.
"""

import datetime
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    current_timestamp,
    desc,
    lit,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from placetally.functions.times import utc_date
from placetally.operators.partitioning import LOT, repartition_for_write
from placetally.operators.ranking import keep_first_with_ties
from placetally.sources.storage import (
    create_empty_df,
    glob,
    read_parquet,
    replace_parquet,
    touch,
)

PART = "part"
RECENT_BATCHES = 16

_SLOTS = 3


class Commit(NamedTuple):
    """A fully written directory, named after its ``slot``, and the id of the batch that wrote it."""

    batch: int
    slot: int
    folder: str


def _list_commits(spark: SparkSession, parents: str) -> list[Commit]:
    """List the commits under directories matching the ``parents`` glob, oldest first."""
    markers = (
        path.rpartition("/_batch_")
        for path in glob(spark, f"{parents}/slot[_=]*/_batch_*")
    )
    return sorted(
        Commit(int(batch), int(slot_dir.rpartition("/slot")[2][1:]), slot_dir)
        for slot_dir, _, batch in markers
    )


def _read(
    spark: SparkSession, schema: StructType, commits: Collection[Commit]
) -> DataFrame:
    if not commits:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*(c.folder for c in commits))
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table that each batch rewrites from its previous version.

    Versions rotate through three directories, which gives in-flight readers one extra version to finish.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 for a new table."""
        return max(
            (commit.batch for commit in _list_commits(self.spark, self.path)),
            default=-1,
        )

    def read(self) -> DataFrame:
        """Read the latest version. A new table reads as empty."""
        return _read(self.spark, self.schema, _list_commits(self.spark, self.path)[-1:])

    def revise(
        self, transform: Callable[[DataFrame], DataFrame], batch: int | None = None
    ) -> DataFrame:
        """Apply ``transform`` and commit a new version, unless this batch or a later one is already committed.

        Without a batch id, the transform is always applied. Returns the resulting table contents.
        """
        latest_commits = _list_commits(self.spark, self.path)[-1:]
        last_batch, last_slot, _ = (
            latest_commits[0] if latest_commits else Commit(-1, -1, "")
        )
        df = _read(self.spark, self.schema, latest_commits)
        batch = last_batch + 1 if batch is None else batch
        if batch > last_batch:
            slot_dir = f"{self.path}/slot_{(last_slot + 1) % _SLOTS}"
            df = replace_parquet(transform(df).select(*self.schema.names), slot_dir)
            touch(self.spark, f"{slot_dir}/_batch_{batch}")
        return df


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose named partitions are overwritten independently, so an update rewrites only those it affects."""

    spark: SparkSession
    path: str
    schema: StructType

    def parts(self) -> dict[str, Commit]:
        """Return the latest commit for each partition."""
        commits = _list_commits(self.spark, f"{self.path}/{PART}=*")
        return {
            commit.folder.split("/")[-2].removeprefix(f"{PART}="): commit
            for commit in commits
        }

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        commits = [
            commit
            for name, commit in self.parts().items()
            if parts is None or name in parts
        ]
        return _read(self.spark, self.schema, commits)

    def replace(
        self, df: DataFrame, parts: Collection[str], batch: int | None = None
    ) -> None:
        """Overwrite ``parts``, which must cover every ``part`` in ``df``. Listed partitions without rows are emptied."""
        if not parts:
            return
        commits = self.parts()
        batch = (
            1 + max((commit.batch for commit in commits.values()), default=-1)
            if batch is None
            else batch
        )
        slot_1_targets = {
            name for name in parts if name in commits and commits[name].slot == 0
        }
        output_df = df.select(
            *self.schema.names,
            PART,
            col(PART).isin(slot_1_targets).cast("int").alias("slot"),
        )
        # Pass the mode in uppercase: Spark uppercases it with the default locale, which breaks under Turkish.
        output_df.write.option("partitionOverwriteMode", "DYNAMIC").parquet(
            self.path, "overwrite", [PART, "slot"]
        )
        for name in parts:
            slot_dir = f"{self.path}/{PART}={name}/slot={int(name in slot_1_targets)}"
            if name in commits and glob(self.spark, f"{slot_dir}/_batch_*"):
                # The dynamic overwrite had no rows for this slot, so it still holds a stale version.
                replace_parquet(create_empty_df(self.spark, self.schema), slot_dir)
            touch(self.spark, f"{slot_dir}/_batch_{batch}")

    def replace_part(self, df: DataFrame, name: str) -> None:
        """Overwrite one partition by writing directly to its directory, avoiding the sort that ``replace`` needs."""
        commits = self.parts()
        batch = 1 + max((commit.batch for commit in commits.values()), default=-1)
        slot_dir = f"{self.path}/{PART}={name}/slot={int(name in commits and commits[name].slot == 0)}"
        replace_parquet(df.select(*self.schema.names), slot_dir)
        touch(self.spark, f"{slot_dir}/_batch_{batch}")


def collect_partition_names(df: DataFrame) -> set[str]:
    """Collect the distinct ``part`` values. Cardinality must be low enough for one directory per value."""
    return {row[PART] for row in df.select(PART).distinct().collect()}


@dataclass(frozen=True)
class BatchLog:
    """A log of batches with increasing ids. Write cost is proportional to the batch size.

    Each recent batch has its own directory. Before those directories are reused, their rows are compacted into one
    partition per UTC date, taken from the ``time`` column or, if none is set, from the ingestion time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time: str | None = None

    @property
    def _by_date(self) -> PartitionedTable:
        schema_with_batch = StructType(
            [*self.schema.fields, StructField("batch", LongType())]
        )
        return PartitionedTable(self.spark, f"{self.path}/by_date", schema_with_batch)

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return the stored rows."""
        commits = _list_commits(self.spark, self.path)
        if commits and commits[-1].batch // RECENT_BATCHES < batch // RECENT_BATCHES:
            self._compact(commits[-1].batch)
        slot_dir = f"{self.path}/slot_{batch % RECENT_BATCHES}"
        date_col = (
            utc_date(col(self.time) if self.time else current_timestamp())
            .cast("string")
            .alias(PART)
        )
        batch_col = lit(batch).cast("long").alias("batch")
        stored_df = replace_parquet(
            df.select(*self.schema.names, batch_col, date_col), slot_dir
        )
        touch(self.spark, f"{slot_dir}/_batch_{batch}")
        return stored_df.select(*self.schema.names)

    def read(self, since: datetime.datetime | None = None) -> DataFrame:
        """Read all rows, or only those with ``time`` at or after ``since`` (UTC), pruning older date partitions."""
        df = self._numbered(since).drop("batch")
        return df.filter(col(self.time) >= since) if since else df

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return each key's row from the latest batch that contains that key."""
        return keep_first_with_ties(self._numbered(), keys, desc("batch")).drop("batch")

    def _numbered(self, since: datetime.datetime | None = None) -> DataFrame:
        parts = self._by_date.parts()
        min_date = since.date().isoformat() if since else ""
        compacted_df = _read(
            self.spark,
            self._by_date.schema,
            [c for date, c in parts.items() if date >= min_date],
        )
        return compacted_df.union(self._unmoved(parts).drop(PART))

    def _unmoved(self, parts: dict[str, Commit]) -> DataFrame:
        """Return recent rows not yet compacted. Each date partition's commit records the last batch it includes."""
        schema = StructType(
            [*self._by_date.schema.fields, StructField(PART, StringType())]
        )
        commits = _list_commits(self.spark, self.path)
        last_batches = {
            date: c.batch
            for date, c in parts.items()
            if commits and c.batch >= commits[0].batch
        }
        df = _read(self.spark, schema, commits)
        return (
            df.filter(
                col("batch") > coalesce(_lookup_by_partition(last_batches), lit(-1))
            )
            if last_batches
            else df
        )

    def _compact(self, last_batch: int) -> None:
        parts = self._by_date.parts()
        df = self._unmoved(parts)
        dates = collect_partition_names(df)
        for date in dates & parts.keys():
            df = df.union(
                _read(self.spark, self._by_date.schema, [parts[date]]).withColumn(
                    PART, lit(date)
                )
            )
        self._by_date.replace(df.hint("rebalance", PART), dates, last_batch)


def _lookup_by_partition(mapping: dict[str, int]) -> Column:
    return create_map(*(lit(value) for pair in mapping.items() for value in pair))[
        col(PART)
    ]


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with named partitions, so a batch reads only the partitions it affects."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, parts: Collection[str]) -> DataFrame:
        """Read the given partitions without listing any others."""
        return read_parquet(
            self.spark, self.schema, *(f"{self.path}/{PART}={name}" for name in parts)
        )

    def append(self, df: DataFrame, rows_per_file: int | None = None) -> None:
        """Append rows, partitioned by ``part``. Replaying a batch may produce duplicates."""
        writer = df.select(*self.schema.names, PART).hint("rebalance", PART).write
        writer.option("maxRecordsPerFile", rows_per_file or 0).parquet(
            self.path, "append", PART
        )

    def append_stored(self, df: DataFrame) -> None:
        """Like ``append``, but for already materialised rows, which are counted first to limit the rows per task."""
        repartition_for_write(df.select(*self.schema.names, PART), PART).drop(
            LOT
        ).write.parquet(self.path, "append", PART)
