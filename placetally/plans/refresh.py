"""End-to-end scheduled job: fetch responses, land snapshots, and update the history, metrics and serving export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placetally.functions.times import epoch_nanos, utc_date
from placetally.operators.collection import (
    ResponseSource,
    listing_response_source,
    listing_runs,
)
from placetally.operators.ranking import keep_first_with_ties
from placetally.plans.collect import execute_requests, with_file_name
from placetally.plans.ingest import Load, read_full_ledger
from placetally.plans.publish import publish
from placetally.session import run_concurrently
from placetally.settings import Settings
from placetally.sources.history import collect_file_name_dates
from placetally.sources.landing import LandingFolder
from placetally.sources.storage import Scratch


def daily_refresh(
    runs_df: DataFrame,
    regions_df: DataFrame,
    response_source: ResponseSource,
    settings: Settings,
) -> DataFrame:
    """Execute any number of scheduled runs as if they ran sequentially and return the serving export.

    Each run lands its snapshot and, unless the file name is already marked as processed, loads it with the run's
    start time as the ingestion timestamp. Of the runs that share a file name, only two affect the result: the
    first with records is loaded into the history, and the last determines the final file contents. Two write
    phases therefore cover all collectors and dates.
    """
    spark = runs_df.sparkSession
    collection = execute_requests(runs_df, regions_df, response_source, settings)
    with Scratch(spark) as scratch:
        dates = collect_file_name_dates(collection.runs)
        unprocessed_df = collection.runs.join(
            read_full_ledger(spark, settings, dates), "file_name", "left_anti"
        )
        runs_to_load_df = scratch.keep(
            keep_first_with_ties(
                unprocessed_df.filter("records > 0"),
                ["file_name"],
                "started_at",
                "run_id",
            )
        )
        collection.land(runs_to_load_df, settings.landing)

        files_df = runs_to_load_df.select(
            "file_name", epoch_nanos(col("started_at")).alias("ingestion_timestamp")
        )
        load = Load.stage(
            LandingFolder(spark, settings.landing).read(files_df),
            dates,
            settings,
            scratch,
        )
        load.store()
        remaining_runs_df = collection.last_runs().join(
            runs_to_load_df, "run_id", "left_anti"
        )

        def finalize_load() -> None:
            load.mark()
            collection.land(remaining_runs_df, settings.landing)

        return run_concurrently(spark, finalize_load, lambda: publish(spark, settings))[
            -1
        ]


def daily_refresh_from_venues(
    venues_df: DataFrame, regions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Execute the scheduled job with one run per venue listing, counting listed venues instead of calling the service.

    A listing is aggregated only if it has an unprocessed file, so previously loaded listings are skipped.
    """
    spark = venues_df.sparkSession
    runs_df = with_file_name(listing_runs(venues_df, regions_df), settings)
    pending_runs_df = Scratch(spark).keep(
        runs_df.join(read_full_ledger(spark, settings), "file_name", "left_anti").drop(
            "file_name"
        )
    )
    dates = [
        row[0]
        for row in pending_runs_df.select(utc_date(col("started_at")))
        .distinct()
        .collect()
    ]
    response_source = listing_response_source(
        venues_df.filter(col("snapshot_date").isin(dates)), settings.categories
    )
    return daily_refresh(pending_runs_df, regions_df, response_source, settings)
