"""Streaming jobs that update the history, the metrics and the serving export."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally import schemas
from placetally.categories import TOP_RATED
from placetally.operators.snapshot_files import classify_backlog
from placetally.plans.ingest import Load, read_full_ledger
from placetally.plans.publish import export_metrics, write_metrics_table
from placetally.plans.upserts import (
    refresh_metrics_incrementally,
    read_stored_metrics,
    upsert_metrics,
)
from placetally.settings import Settings
from placetally.sources.history import (
    collect_file_name_dates,
    read_ledger,
    read_records,
)
from placetally.sources.landing import LandingZone, LandingFolder, LandingStream
from placetally.sources.storage import Scratch
from placetally.sources.warehouse import read_serving
from placetally.streaming.job import StreamJob


def _load_batch(
    spark: SparkSession, settings: Settings, source: LandingStream, files: DataFrame
) -> Collection[str]:
    """Load a batch of files using the backfill rules, and return the dates in their file names.

    Duplicates are resolved against all known files for those dates, so the result is independent of batch boundaries.
    This includes files in the ledger that have since been removed from the landing zone.
    """
    dates = collect_file_name_dates(files)
    processed_files = read_ledger(spark, settings.ledger, dates=dates)
    known_files = source.known(dates).unionByName(
        processed_files, allowMissingColumns=True
    )
    known_files = known_files.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at")
    )
    ledger = read_full_ledger(spark, settings, dates)
    classified_files = classify_backlog(
        known_files, ledger, settings.pattern, not settings.single_collector
    )
    with Scratch(spark) as scratch:
        pending_files = classified_files.filter("status IS NULL").join(
            files.dropDuplicates(["file_name"]), "file_name"
        )
        load = Load.stage(source.with_bodies(pending_files), dates, settings, scratch)
        load.store()
        load.mark()
    return dates


def _build_load_job(
    spark: SparkSession,
    settings: Settings,
    landing: LandingZone | None,
    files_per_batch: int | None,
    folder: str,
    read_result: Callable[[], DataFrame],
    after_load: Callable[[Collection[str]], object] = lambda dates: None,
) -> StreamJob:
    source = (landing or LandingFolder(spark, settings.landing)).watch(
        folder, files_per_batch
    )

    def process_batch(files: DataFrame, _: int) -> None:
        after_load(_load_batch(spark, settings, source, files))

    return StreamJob(
        source.stream, folder, process_batch, read_result, look=source.look
    )


def build_ingest_job(
    spark: SparkSession,
    settings: Settings,
    landing: LandingZone | None = None,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Build a job that loads each snapshot once on arrival, however late. Its result is the history with file names."""
    folder = f"{settings.state}/ingest"
    return _build_load_job(
        spark,
        settings,
        landing,
        files_per_batch,
        folder,
        lambda: read_records(spark, settings.history),
    )


def build_dashboard_refresh_job(
    spark: SparkSession,
    settings: Settings,
    landing: LandingZone | None = None,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Build a job that loads new snapshots and refreshes the metrics table and serving export after each batch.

    Building the job merges any history added by other loaders since its last run. After that, each batch refreshes
    only its own dates. The job's result is the serving export.
    """
    folder = f"{settings.state}/dashboard"

    def refresh_dashboard(dates: Collection[str] | None = None) -> None:
        write_metrics_table(
            refresh_metrics_incrementally(spark, settings, folder, dates), settings
        )
        export_metrics(spark, settings)

    refresh_dashboard()
    read_export = partial(read_serving, spark, settings.serving)
    return _build_load_job(
        spark,
        settings,
        landing,
        files_per_batch,
        folder,
        read_export,
        refresh_dashboard,
    )


def dashboard_metrics(
    history: DataFrame, folder: str, threshold: float = TOP_RATED
) -> StreamJob:
    """Build a job that upserts metrics from a stream of history rows, which may arrive out of order."""
    table_path = f"{folder}/metrics"
    return StreamJob(
        history.select(*schemas.HISTORY.names),
        folder,
        lambda df, batch_id: upsert_metrics(df, table_path, batch_id, threshold),
        lambda: read_stored_metrics(history.sparkSession, table_path),
    )
