"""Run the scheduled job against the buckets of an existing deployment without moving any files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, when

from placetally.functions.file_names import is_snapshot_name, snapshot_sort_key
from placetally.functions.times import epoch_nanos
from placetally.operators.collection import ResponseSource
from placetally.operators.ranking import keep_first_with_ties
from placetally.operators.snapshot_content import summarize_files
from placetally.plans.collect import execute_requests
from placetally.plans.ingest import Load
from placetally.settings import Settings
from placetally.sources.buckets import (
    Buckets,
    qualified_file_name,
    bucket_relative_name,
)
from placetally.sources.history import collect_file_name_dates
from placetally.sources.storage import Scratch

_FILE_KEYS = ["collector", "name"]


def run_in_buckets(
    runs_df: DataFrame,
    regions_df: DataFrame,
    response_source: ResponseSource,
    buckets: Buckets,
    settings: Settings,
) -> DataFrame:
    """Execute scheduled runs as if they ran sequentially, each landing its snapshot and loading its bucket's latest file.

    The latest file is either the run's own snapshot or a pre-existing file that sorts after it, such as a leftover
    backup. Two loads therefore cover all buckets and dates: one for pre-existing files and one for new snapshots.
    Marker files are the only source of truth for what has been loaded.

    Returns one row per snapshot or marked file name, with its status (``waiting``, ``gone``, ``loaded`` or
    ``already_processed``) and the number and sum of the counts that these runs loaded from it.
    """
    scratch = Scratch(runs_df.sparkSession)
    name_col = col("name")
    is_snapshot = col("present") & is_snapshot_name(name_col, settings.pattern)
    existing_files_df = scratch.keep(buckets.files())
    collection = execute_requests(runs_df, regions_df, response_source, settings)

    def with_relative_name(df: DataFrame) -> DataFrame:
        return df.withColumn("name", bucket_relative_name(col("file_name")))

    def get_first_unprocessed_attempts(
        attempts_df: DataFrame, processed_df: DataFrame
    ) -> DataFrame:
        return scratch.keep(
            keep_first_with_ties(
                attempts_df.join(processed_df, _FILE_KEYS, "left_anti"),
                _FILE_KEYS,
                "started_at",
                "run_id",
            )
        )

    def load_files(attempts_df: DataFrame) -> DataFrame:
        files_df = attempts_df.select(
            *_FILE_KEYS,
            qualified_file_name(name_col),
            epoch_nanos(col("started_at")).alias("ingestion_timestamp")
        )
        staged_load = Load.stage(
            buckets.read(files_df), collect_file_name_dates(files_df), settings, scratch
        )
        staged_load.store()
        non_empty_files_df = summarize_files(staged_load.entries).filter("records > 0")
        loaded_df = scratch.keep(files_df.join(non_empty_files_df, "file_name"))
        buckets.mark(loaded_df)
        return loaded_df

    latest_existing_df = keep_first_with_ties(
        existing_files_df.filter(is_snapshot),
        ["collector"],
        snapshot_sort_key(name_col).desc(),
        "name",
    )
    existing_name_col = col("rival")
    # The file with the greater sort key takes precedence; ties are broken by name, ascending.
    is_superseded = array(snapshot_sort_key(existing_name_col), name_col) > array(
        snapshot_sort_key(name_col), existing_name_col
    )
    candidates_df = with_relative_name(collection.runs).join(
        latest_existing_df.select("collector", name_col.alias("rival")),
        "collector",
        "left",
    )
    candidates_df = candidates_df.withColumn(
        "outdone", existing_name_col.isNotNull() & is_superseded
    )

    processed_df = existing_files_df.filter("marked").select(*_FILE_KEYS)
    loaded_existing_df = load_files(
        get_first_unprocessed_attempts(
            candidates_df.filter("outdone").withColumn("name", existing_name_col),
            processed_df,
        )
    )
    runs_to_load_df = get_first_unprocessed_attempts(
        candidates_df.filter("NOT outdone AND records > 0"),
        processed_df.union(loaded_existing_df.select(*_FILE_KEYS)),
    )
    remaining_runs_df = with_relative_name(collection.last_runs()).join(
        runs_to_load_df, "run_id", "left_anti"
    )
    write_phases_df = runs_to_load_df.select("run_id", *_FILE_KEYS, lit(True)).union(
        remaining_runs_df.select("run_id", *_FILE_KEYS, lit(False))
    )
    # Reuse one manifest of output files for both write phases and the report to avoid listing the buckets again.
    manifest_df = scratch.keep(write_phases_df.toDF("run_id", *_FILE_KEYS, "to_load"))
    members_df = scratch.keep(collection.members(manifest_df))
    buckets.write_documents(members_df.filter("to_load"))
    loaded_df = loaded_existing_df.union(load_files(runs_to_load_df))
    buckets.write_documents(members_df.filter("NOT to_load"))

    status = (
        when(~col("marked"), "waiting")
        .when(~col("present"), "gone")
        .when(isnotnull("records"), "loaded")
        .otherwise("already_processed")
    )
    files_df = buckets.files_after(existing_files_df, manifest_df, loaded_df)
    report_df = files_df.filter(is_snapshot | col("marked")).join(
        loaded_df, _FILE_KEYS, "left"
    )
    count_sum = (
        when(isnull("records"), 0).otherwise(col("count_sum")).alias("count_sum")
    )
    return scratch.keep(
        report_df.select(
            *_FILE_KEYS, status.alias("status"), "records", count_sum
        ).fillna({"records": 0})
    )
