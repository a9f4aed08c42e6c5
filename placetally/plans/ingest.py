"""Ingest snapshots from the landing zone into the history.

A load is staged, written and marked as processed, in that order. The write is idempotent because it skips files
already in the history, so an interrupted job is safe to rerun. Only one loader may run at a time.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from placetally.functions.times import epoch_nanos
from placetally.operators.snapshot_content import (
    summarize_files,
    project_records,
    parse_snapshot_entries,
    snapshot_rejects,
)
from placetally.operators.snapshot_files import (
    get_latest_snapshots,
    classify_backlog,
    with_processed_flag,
)
from placetally.schemas import REJECTS
from placetally.session import run_concurrently
from placetally.settings import Settings
from placetally.sources.history import (
    append_history,
    append_rejects,
    mark_processed,
    collect_file_name_dates,
    read_ledger,
)
from placetally.sources.landing import LandingZone, LandingFolder
from placetally.sources.storage import Scratch


@dataclass(frozen=True)
class Load:
    """A batch of flattened documents, materialized so that later changes to the source files do not affect it."""

    entries: DataFrame
    dates: Collection[str]
    settings: Settings

    @classmethod
    def stage(
        cls,
        documents: DataFrame,
        dates: Collection[str],
        settings: Settings,
        scratch: Scratch,
    ) -> "Load":
        """Flatten documents of ``file_name``, ``ingestion_timestamp`` and ``body``. ``dates`` covers their names."""
        raw = documents.select("file_name", "ingestion_timestamp", "body")
        return cls(
            scratch.keep(parse_snapshot_entries(raw, settings.categories)),
            dates,
            settings,
        )

    @property
    def records(self) -> DataFrame:
        return project_records(self.entries)

    def store(self, other_rejects: DataFrame | None = None) -> None:
        """Append the records to the history, and the reasons for all skipped input to the rejects table."""
        rejects = snapshot_rejects(self.entries)
        rejects = (
            rejects
            if other_rejects is None
            else rejects.union(other_rejects.to(REJECTS))
        )
        run_concurrently(
            rejects.sparkSession,
            lambda: append_history(self.records, self.settings.history, self.dates),
            lambda: append_rejects(rejects, self.settings.rejects, self.dates),
        )

    def mark(self) -> None:
        """Mark the files that produced records as processed in the ledger. Call this last."""
        mark_processed(
            self.records.select("file_name").distinct(),
            self.settings.ledger,
            self.dates,
        )


def read_full_ledger(
    spark: SparkSession, settings: Settings, dates: Collection[str] | None = None
) -> DataFrame:
    """Read the current and inherited ledgers. If ``dates`` is given, return at least the entries for those dates."""
    return read_ledger(spark, settings.ledger, *settings.inherited_ledger, dates=dates)


def stage_latest(
    spark: SparkSession,
    settings: Settings,
    now: datetime | None = None,
    landing: LandingZone | None = None,
) -> tuple[DataFrame, Load]:
    """Select each collector's latest snapshot and stage the unprocessed ones with ``now`` as the ingestion time."""
    landing = landing or LandingFolder(spark, settings.landing)
    scratch = Scratch(spark)
    latest = get_latest_snapshots(
        landing.files(settings.pattern), settings.pattern, not settings.single_collector
    )
    candidates = scratch.keep(
        with_processed_flag(latest, read_full_ledger(spark, settings))
    )
    pending = candidates.filter("file_name IS NOT NULL AND NOT processed").select(
        "file_name",
        epoch_nanos(lit(now or datetime.now(UTC))).alias("ingestion_timestamp"),
    )
    return candidates, Load.stage(
        landing.read(pending), collect_file_name_dates(pending), settings, scratch
    )


def ingest_latest(
    spark: SparkSession,
    settings: Settings,
    now: datetime | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Ingest each collector's latest snapshot unless it is already processed. Never falls back to older files.

    The ingestion timestamp is ``now``, which defaults to the current time. Returns each collector's file and status:
    ``no_file``, ``already_processed``, ``malformed``, ``no_records`` or ``loaded``.
    """
    candidates, load = stage_latest(spark, settings, now, landing)
    load.store()
    load.mark()
    status = (
        when(isnull("file_name"), "no_file")
        .when(col("processed"), "already_processed")
        .when(col("malformed"), "malformed")
        .when(col("records") == 0, "no_records")
        .otherwise("loaded")
    )
    results = candidates.join(summarize_files(load.entries), "file_name", "left")
    return results.select("collector", "file_name", status.alias("status"))


def get_backlog(
    spark: SparkSession, settings: Settings, landing: LandingZone
) -> DataFrame:
    """Return every snapshot with its timestamp and a status giving the reason to skip it, or null if it is eligible."""
    files = landing.files(settings.pattern)
    ledger = read_full_ledger(spark, settings)
    return classify_backlog(
        files, ledger, settings.pattern, not settings.single_collector
    )


def ingest_backfill(
    spark: SparkSession, settings: Settings, landing: LandingZone | None = None
) -> DataFrame:
    """Ingest every unprocessed snapshot once, including late arrivals, using the timestamp in its file name.

    Returns each snapshot's status (``already_processed``, ``bad_name``, ``copy``, ``unusable`` or
    ``loaded``) with the ingestion timestamp, record count and sum of counts loaded from it.
    """
    landing = landing or LandingFolder(spark, settings.landing)
    scratch = Scratch(spark)
    files = scratch.keep(get_backlog(spark, settings, landing))
    load = Load.stage(
        landing.read(files.filter("status IS NULL")),
        collect_file_name_dates(files),
        settings,
        scratch,
    )
    load.store(
        files.filter(col("status").isin("bad_name", "copy")).selectExpr(
            "file_name", "status AS reason"
        )
    )
    load.mark()

    has_records = col("records") > 0
    return files.join(summarize_files(load.entries), "file_name", "left").select(
        "file_name",
        coalesce("status", when(has_records, "loaded").otherwise("unusable")).alias(
            "status"
        ),
        when(has_records, col("ingestion_timestamp")).alias("ingestion_timestamp"),
        coalesce("records", lit(0)).alias("records"),
        "count_sum",
    )
