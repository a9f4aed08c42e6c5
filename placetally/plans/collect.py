"""Collect count responses and write them to the landing zone as snapshot files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, lit, when

from placetally.functions.file_names import LEGACY, snapshot_path
from placetally.functions.measures import sum_or_zero
from placetally.operators.collection import (
    ResponseSource,
    is_single_city_run,
    assemble_snapshot,
    fetch_counts,
    plan_requests,
    with_run_totals,
)
from placetally.operators.ranking import keep_first_with_ties
from placetally.settings import Settings
from placetally.sources.storage import Scratch
from placetally.sources.text_files import write_json_objects

log = logging.getLogger(__name__)

_TOTAL_COLUMNS = ("cities", "failed_cities", "records")


@dataclass(frozen=True)
class Collection:
    """Materialized request results for a set of runs, used to write their snapshot documents.

    Attributes:
        runs: The runs with their totals and ``file_name``, which is null for a rejected run.
        cities: One JSON object member per run and city.
    """

    runs: DataFrame
    cities: DataFrame

    def last_runs(self) -> DataFrame:
        """Return the latest run for each file name."""
        accepted_runs = self.runs.filter("file_name IS NOT NULL")
        return keep_first_with_ties(
            accepted_runs, ["file_name"], desc("started_at"), desc("run_id")
        )

    def members(self, files: DataFrame) -> DataFrame:
        """Join each row of ``files`` on ``run_id`` to every ``member`` of that run's document."""
        # Add a row with a null member per file, so that a run without cities still writes an empty JSON object.
        return self.cities.join(files, "run_id").unionByName(
            files, allowMissingColumns=True
        )

    def land(self, runs: DataFrame, root: str) -> None:
        """Write the documents for the given runs, which must have unique file names."""
        write_json_objects(self.members(runs.select("run_id", "file_name")), root)

    def report(self) -> DataFrame:
        """Return each run's status (``landed``, ``overwritten`` or ``unknown_city``), file name and totals."""
        is_accepted = isnotnull("file_name")
        status = (
            when(~is_accepted, "unknown_city")
            .when(col("last"), "landed")
            .otherwise("overwritten")
        )
        latest_runs = self.last_runs().select("run_id", lit(True).alias("last"))
        return self.runs.join(latest_runs, "run_id", "left").select(
            "run_id",
            status.alias("status"),
            "file_name",
            *(when(is_accepted, col(name)).alias(name) for name in _TOTAL_COLUMNS),
        )


def with_file_name(runs: DataFrame, settings: Settings) -> DataFrame:
    """Add each run's output ``file_name``. Raises ``ValueError`` if file names could collide across collectors."""
    if (
        settings.single_collector
        and len(runs.select("collector").distinct().take(2)) > 1
    ):
        raise ValueError(
            "a landing folder without collector folders cannot serve several collectors"
        )
    folder = lit("") if settings.single_collector else col("collector")
    return runs.withColumn(
        "file_name", snapshot_path(folder, col("started_at"), col("layout"))
    )


def execute_requests(
    runs: DataFrame, regions: DataFrame, source: ResponseSource, settings: Settings
) -> Collection:
    """Execute each run's requests once. A failed request affects only its own city.

    A manual run for a city key missing from the catalog is rejected: it sends no requests and produces no file.
    Raises ``ValueError`` if the categories filter by rating but none uses the top-rated threshold.
    """
    rating_filters = {category.rating_filter for category in settings.categories} - {
        None,
        0,
    }
    if rating_filters and settings.threshold not in rating_filters:
        raise ValueError(
            f"no category asks for venues rated {settings.threshold} or better"
        )
    scratch = Scratch(runs.sparkSession)
    runs = with_file_name(runs, settings)
    responses = fetch_counts(plan_requests(runs, regions, settings.categories), source)
    cities = scratch.keep(assemble_snapshot(responses))

    is_rejected = (
        (col("layout") == LEGACY) & is_single_city_run() & (col("cities") == 0)
    )
    run_summaries = with_run_totals(runs, cities).withColumn(
        "file_name", when(~is_rejected, col("file_name"))
    )
    totals = scratch.keep(run_summaries)
    if log.isEnabledFor(logging.INFO):
        attempted, failed = totals.agg(
            sum_or_zero("cities"), sum_or_zero("failed_cities")
        ).first()
        log.info(
            "attempted %d cities, of which %d succeeded", attempted, attempted - failed
        )
    return Collection(totals, cities)


def collect(
    runs: DataFrame, regions: DataFrame, source: ResponseSource, settings: Settings
) -> DataFrame:
    """Execute the runs and write their snapshots to the landing zone, keeping the latest run per file name.

    Returns one row per run with its status, file name, and counts of cities, failed cities and records.
    """
    result = execute_requests(runs, regions, source, settings)
    result.land(result.last_runs(), settings.landing)
    return result.report()
