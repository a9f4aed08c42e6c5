"""Flatten snapshot documents (city -> category -> answer) and inspect their contents.

Flattening needs no shuffle or Python UDFs, and a malformed file, city or answer never affects the others.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    try_element_at,
    try_sum,
    try_variant_get,
    when,
)

from placetally import schemas
from placetally.categories import Categories, lookup_category
from placetally.functions import prevent_inlining
from placetally.functions.answers import access_keys, extract_count, mask_access_keys
from placetally.functions.file_names import extract_collector
from placetally.functions.json_values import json_members, json_shape, with_json_entries
from placetally.functions.times import epoch_nanos, utc_date, utc_timestamp_at_hour
from placetally.operators.joins import null_safe_join, with_group_aggregates
from placetally.operators.metrics import load_date
from placetally.operators.snapshot_files import filter_snapshot_files

ERROR_KEY = "error"


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per ``city``, ``category`` and ``answer``, keeping the other columns.

    A file or city without answers still produces one row. Its ``reason`` is ``malformed_file``, ``bad_city`` or
    ``city_error``, or null for an empty object. ``error`` holds the error message of a failed city.
    """
    error = try_element_at("_members", lit(ERROR_KEY))
    reason = (
        when(col("_malformed"), "malformed_file")
        .when(isnotnull("city") & isnull("_members"), "bad_city")
        .when(error.isNotNull(), "city_error")
    )
    passthrough_cols = [column for column in snapshots.columns if column != "body"]
    return (
        with_json_entries(snapshots, "_cities", col("body"))
        .withColumn("_malformed", isnull("_cities"))
        .select(
            *passthrough_cols,
            "_malformed",
            inline_outer("_cities").alias("city", "_value"),
        )
        .withColumn("_members", prevent_inlining(json_members(col("_value"))))
        .withColumns({"reason": reason, "error": try_variant_get(error, "$", "string")})
        .select(
            *passthrough_cols,
            "city",
            "reason",
            "error",
            explode_outer(when(isnull("reason"), col("_members"))).alias(
                "category", "answer"
            ),
        )
    )


def drop_failed_cities(entries: DataFrame) -> DataFrame:
    """Keep only the exploded rows that hold an answer, which excludes cities with an ``error`` field."""
    return entries.filter("category IS NOT NULL")


def decode_categories(entries: DataFrame, categories: Categories) -> DataFrame:
    """Add the ``place_type`` and ``rating_filter`` of each row's category; both are null if it is unknown."""
    decoded = lookup_category(col("category"), categories)
    return entries.withColumns(
        {"place_type": decoded.place_type, "rating_filter": decoded.rating_filter}
    )


def parse_snapshot_entries(snapshots: DataFrame, categories: Categories) -> DataFrame:
    """Explode and decode snapshots. Valid records have a ``count`` and rejected rows have a ``reason``."""
    is_known_category = isnotnull("place_type")
    reject_reason = when(~is_known_category, "unknown_category").when(
        isnull("count"), "no_count"
    )
    return (
        decode_categories(explode_snapshots(snapshots), categories)
        .withColumn(
            "count",
            prevent_inlining(when(is_known_category, extract_count(col("answer")))),
        )
        .withColumn(
            "reason", when(isnull("category"), col("reason")).otherwise(reject_reason)
        )
        .drop("answer", "error")
    )


def project_records(entries: DataFrame) -> DataFrame:
    """The history records among entries that carry their file's ``ingestion_timestamp``."""
    return entries.filter("count IS NOT NULL").select(*schemas.RECORDS.names)


def normalize_snapshots(snapshots: DataFrame, categories: Categories) -> DataFrame:
    """Flatten documents, each with an ``ingestion_timestamp``, into typed history records."""
    return project_records(parse_snapshot_entries(snapshots, categories))


def summarize_files(entries: DataFrame) -> DataFrame:
    """Return each file's number of ``records``, their ``count_sum`` and a ``malformed`` flag."""
    return entries.groupBy("file_name").agg(
        count("count").alias("records"),
        try_sum("count").alias("count_sum"),
        bool_or(col("reason").eqNullSafe("malformed_file")).alias("malformed"),
    )


def snapshot_rejects(entries: DataFrame) -> DataFrame:
    """Return every file, city and answer rejected during flattening, with the reason."""
    files_without_records = summarize_files(entries).filter(
        "records = 0 AND NOT malformed"
    )
    return (
        entries.filter("reason IS NOT NULL")
        .unionByName(
            files_without_records.withColumn("reason", lit("no_records")),
            allowMissingColumns=True,
        )
        .select(*schemas.REJECTS.names)
    )


def snapshot_members(snapshots: DataFrame) -> DataFrame:
    """For each city in a snapshot, return one row per category with its count, or a single row with the error."""
    return (
        explode_snapshots(snapshots)
        .filter("category IS NOT NULL OR reason = 'city_error'")
        .select(
            "file_name",
            "city",
            coalesce("category", lit(ERROR_KEY)).alias("member"),
            extract_count(col("answer")).alias("count"),
            "error",
        )
    )


def snapshot_schema_drift(snapshots: DataFrame) -> DataFrame:
    """Report the frequency of each answer schema per landing date, flagging schemas seen for the first time."""
    dated = snapshots.select(
        "file_name", "body", utc_date(col("landed_at")).alias("landed_date")
    )
    schema_counts = (
        drop_failed_cities(explode_snapshots(dated))
        .groupBy("landed_date", json_shape(col("answer")).alias("shape"), "file_name")
        .count()
        .groupBy("landed_date", "shape")
        .agg(F.sum("count").alias("answers"), count("*").alias("files"))
    )
    first_seen = F.min("landed_date").over(Window.partitionBy("shape"))
    return with_group_aggregates(
        schema_counts, ["landed_date"], F.sum("answers").alias("all_answers")
    ).select(
        *schema_counts.columns,
        (col("answers") / col("all_answers")).alias("share"),
        (col("landed_date") == first_seen).alias("is_new"),
    )


def rewritten_snapshots(
    snapshots: DataFrame, ledger: DataFrame, history: DataFrame, categories: Categories
) -> DataFrame:
    """Reconcile each processed file's current records with its day's history, counting matched, changed and missing."""
    processed_files = (
        filter_snapshot_files(snapshots)
        .filter("name_time IS NOT NULL")
        .join(ledger, "file_name", "left_semi")
        .select("file_name", "body", utc_date(col("name_time")).alias("day"))
    )
    join_keys = ["day", "city", "place_type", "rating_filter"]
    # Most of the history predates every file still in the landing folder. This lower bound lets the scan skip it.
    min_timestamp = processed_files.agg(
        F.min(epoch_nanos(utc_timestamp_at_hour(col("day"), 0)))
    ).scalar()
    recent_history = history.filter(
        col("ingestion_timestamp") >= min_timestamp
    ).withColumn("day", load_date())
    loaded_counts = recent_history.select(*join_keys, "count").distinct()
    loaded_keys = loaded_counts.select(*join_keys).distinct()

    entries = parse_snapshot_entries(processed_files, categories)
    entries = null_safe_join(
        entries, loaded_keys.withColumn("asked", lit(True)), join_keys, "left"
    )
    entries = null_safe_join(
        entries,
        loaded_counts.withColumn("equal", lit(True)),
        [*join_keys, "count"],
        "left",
    )
    is_record = isnotnull("count")
    return entries.groupBy("file_name").agg(
        count("count").alias("records"),
        count_if(is_record & col("equal")).alias("matched"),
        count_if(is_record & col("asked") & isnull("equal")).alias("changed"),
        count_if(is_record & isnull("asked")).alias("missing"),
    )


def redact_access_keys(snapshots: DataFrame) -> DataFrame:
    """Mask the access keys in each body and add their total (``leaks``) and distinct (``distinct_keys``) counts."""
    with_keys = snapshots.withColumn("_keys", access_keys(col("body")))
    return with_keys.withColumns(
        {
            "body": mask_access_keys(col("body")),
            "leaks": size("_keys").cast("long"),
            "distinct_keys": size(array_distinct("_keys")).cast("long"),
        }
    ).drop("_keys")


def leaked_key_exposure(snapshots: DataFrame) -> DataFrame:
    """Report how widely and how long each leaked access key was stored, identifying it only by its SHA-256 hash."""
    return (
        snapshots.select(
            "file_name", "landed_at", explode(access_keys(col("body"))).alias("key")
        )
        .groupBy(sha2("key", 256).alias("key_sha256"))
        .agg(
            count("*").alias("leaks"),
            count_distinct("file_name").alias("files"),
            count_distinct(extract_collector(col("file_name"))).alias("collectors"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
