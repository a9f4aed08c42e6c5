"""Jobs that repair or audit stored data. They write to separate output paths and never modify their input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, left, length, lit, sha2

from placetally.categories import Categories
from placetally.functions.measures import sum_or_zero
from placetally.operators.history_quality import with_catalog_validation
from placetally.operators.metrics import load_date
from placetally.operators.partitioning import LOT, repartition_for_write
from placetally.operators.snapshot_content import redact_access_keys
from placetally.operators.validation import (
    get_violating_rows,
    quarantine_reason,
    evaluate_rules,
    summarize_validation,
)
from placetally.plans.publish import (
    export_metrics,
    resolve_history_paths,
    materialize_metrics,
)
from placetally.settings import Settings
from placetally.sources.buckets import MARKER_SUFFIX
from placetally.sources.history import mark_processed, read_history, read_ledger
from placetally.sources.storage import (
    Scratch,
    exists,
    read_parquet,
    replace_parquet,
    require_disjoint_paths,
    touch,
)
from placetally.sources.text_files import list_files


def _read_source_history(
    spark: SparkSession, sources: Sequence[str], target: str
) -> DataFrame:
    """Read the history from ``sources``. At least one path must exist, and none may overlap ``target``."""
    if not any(exists(spark, source) for source in sources):
        raise FileNotFoundError(f"no such file or folder: {', '.join(sources)}")
    for source in sources:
        require_disjoint_paths(spark, source, target)
    return read_history(spark, *sources)


def _reserve_output_folders(
    spark: SparkSession, job: str, target: str, *folders: str
) -> None:
    """Reserve folders under ``target`` for a job. Raises ``ValueError`` if one exists that the job did not create."""
    marker = f"{target}/_output_of_{job}"
    if not exists(spark, marker):
        for folder in folders:
            if exists(spark, f"{target}/{folder}"):
                raise ValueError(
                    f"{target}/{folder} exists and is not this job's earlier output"
                )
        touch(spark, marker)


def clean_history(
    spark: SparkSession, sources: Sequence[str], target: str
) -> DataFrame:
    """Deduplicate the history, quarantine invalid rows, and return a row count reconciliation per load date.

    Valid rows go to ``target/history``, partitioned by ``load_date``. Invalid rows go to ``target/quarantine``
    with their reason. A rerun overwrites both, but the job fails if either folder exists and is not its own output.
    """
    history = _read_source_history(spark, sources, target).withColumns(
        {"reason": quarantine_reason(), "load_date": load_date()}
    )
    _reserve_output_folders(spark, "cleanup", target, "history", "quarantine")
    # Deduplicate and write in the same stage, so a small date partition gets one file and a large one gets several.
    deduplicated = (
        repartition_for_write(
            history.filter("reason IS NULL").drop("reason"), "load_date"
        )
        .distinct()
        .drop(LOT)
    )
    cleaned = replace_parquet(deduplicated, f"{target}/history", "load_date")
    replace_parquet(history.filter("reason IS NOT NULL"), f"{target}/quarantine")

    before = history.select("load_date", lit(True).alias("is_input"), "reason")
    after = cleaned.select("load_date", "count")
    input_count = count("is_input")
    quarantined_count = count("reason")
    output_count = count("count")
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("load_date")
        .agg(
            input_count.alias("rows_in"),
            quarantined_count.alias("quarantined"),
            (input_count - quarantined_count - output_count).alias("repeats_dropped"),
            output_count.alias("rows_kept"),
            sum_or_zero("count").alias("count_sum"),
        )
    )


def sync_with_catalog(regions: DataFrame, settings: Settings, target: str) -> DataFrame:
    """Publish a history with no retired cities and one canonical name per region, and return the serving export.

    The new history goes to ``target/history``; use it as the history from then on. Excluded rows go unchanged to
    ``target/set_aside``, with their reason. A rerun overwrites both, but the job fails if either folder exists and
    is not its own output.
    """
    spark = regions.sparkSession
    history = _read_source_history(
        spark, resolve_history_paths(spark, settings), target
    )
    _reserve_output_folders(spark, "catalog_sync", target, "history", "set_aside")
    with Scratch(spark) as scratch:
        validated = with_catalog_validation(history, regions, scratch.keep)
        renamed = (
            validated.filter("reason IS NULL")
            .withColumn("city", col("main_city"))
            .drop("main_city", "reason")
        )
        replace_parquet(
            validated.filter("reason IS NOT NULL").drop("main_city"),
            f"{target}/set_aside",
        )
        synced = replace_parquet(renamed, f"{target}/history")
    materialize_metrics(synced, settings)
    return export_metrics(spark, settings)


def validate_history(
    history: DataFrame, regions: DataFrame, categories: Categories, target: str
) -> DataFrame:
    """Write the rows that violate a rule to ``target/violations``, and return the violation counts per rule."""
    _reserve_output_folders(history.sparkSession, "validation", target, "violations")
    findings = Scratch(history.sparkSession).keep(
        evaluate_rules(history, regions, categories)
    )
    replace_parquet(get_violating_rows(findings), f"{target}/violations")
    return summarize_validation(history, findings)


def scrub_snapshots(snapshots: DataFrame, target: str) -> DataFrame:
    """Redact access keys from the snapshots and archive them at ``target``, which must not exist yet.

    Returns each file's leak count, distinct key count and redacted body hash. The keys themselves are never returned.
    """
    redacted = redact_access_keys(snapshots)
    redacted.write.parquet(target)
    archived = read_parquet(snapshots.sparkSession, redacted.schema, target)
    return archived.select(
        "file_name", "leaks", "distinct_keys", sha2("body", 256).alias("body_sha256")
    )


def import_markers(spark: SparkSession, folder: str, ledger: str) -> DataFrame:
    """Import a previous loader's empty ``<file name>.processed`` marker files into the ledger and return the ledger."""
    name = col("file_name")
    markers = list_files(spark, folder).filter(name.endswith(MARKER_SUFFIX))
    mark_processed(
        markers.withColumn("file_name", left(name, length(name) - len(MARKER_SUFFIX))),
        ledger,
    )
    return read_ledger(spark, ledger)
