"""Analysis of the API call log. A call is keyed by run, city and category; rows with the same key are duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    max_by,
    struct,
    try_subtract,
    unix_micros,
    when,
)

from placetally import schemas
from placetally.categories import Categories
from placetally.functions import prevent_inlining
from placetally.functions.answers import response_shape, extract_count, failure_cause
from placetally.functions.json_values import with_json
from placetally.functions.measures import is_jump
from placetally.functions.times import MICROS_PER_MINUTE, floor_div, utc_date
from placetally.operators.collection import CALL_KEYS, with_requests
from placetally.operators.joins import null_safe_join, with_group_aggregates
from placetally.operators.series import Series, find_streaks, with_lookback

RESPONSE_COLUMNS = [*CALL_KEYS, "requested_at", "count"]
INCIDENT_GAP_MINUTES = 30
QUOTA_STATUS = "429"

# Calls come in bursts around the scheduled hour, so incidents are built from short time slices.
_INCIDENT_SLICE_MINUTES = 5


def _call_series(points: DataFrame, keys: list[str], value_col: str) -> Series:
    return Series.sliced(
        points, keys, ["requested_at", "run_id"], unix_micros("requested_at"), value_col
    )


def with_counts(responses: DataFrame) -> DataFrame:
    """Parse each response and add its ``shape`` and ``count``."""
    parsed_response = col("_answer")
    return (
        with_json(responses, "_answer", col("response"))
        .withColumn("shape", response_shape(parsed_response))
        .withColumn("count", prevent_inlining(extract_count(parsed_response)))
        .drop("_answer")
    )


def extract_call_counts(responses: DataFrame) -> DataFrame:
    """Return deduplicated calls with their response shape and count."""
    return with_counts(responses).select(*CALL_KEYS, "shape", "count").distinct()


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return responses that have a count and no error, without deduplicating."""
    return (
        with_counts(responses.filter("error IS NULL"))
        .filter("count IS NOT NULL")
        .select(*RESPONSE_COLUMNS)
    )


def failure_causes(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Count failed calls by day and cause, with affected cities and collectors and the share of the day's calls."""
    calls = responses.select(
        *CALL_KEYS,
        utc_date(col("requested_at")).alias("call_date"),
        failure_cause(col("error")).alias("cause"),
    ).distinct()
    failures = (
        calls.filter("cause IS NOT NULL")
        .join(runs.select("run_id", "collector"), "run_id", "left")
        .groupBy("call_date", "cause")
        .agg(
            count("*").alias("failed_calls"),
            count_distinct("city").alias("cities"),
            count_distinct("collector").alias("collectors"),
        )
    )
    with_totals = null_safe_join(
        failures, calls.groupBy("call_date").count(), ["call_date"], "inner"
    )
    return with_totals.withColumn("share", col("failed_calls") / col("count")).drop(
        "count"
    )


def failure_streaks(responses: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Find streaks of at least ``min_attempts`` consecutive failed runs for each city."""
    attempts = responses.groupBy("city", "run_id").agg(
        F.min("requested_at").alias("requested_at"),
        bool_or(isnotnull("error")).alias("failed"),
    )
    streaks = find_streaks(_call_series(attempts, ["city"], "failed"), "failed")
    return streaks.filter(col("failed") & (col("length") >= min_attempts)).select(
        "city",
        col("first.run_id").alias("first_run_id"),
        col("first.requested_at").alias("started_at"),
        col("last.requested_at").alias("ended_at"),
        col("length").alias("attempts"),
        isnull("next").alias("ongoing"),
    )


def cities_to_retry(responses: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the catalog cities whose last attempt on each ``call_date`` failed with a retryable ``cause``.

    A 4xx status indicates an invalid request and is not retryable, except for 429 (quota exceeded).
    """
    failure = struct(
        col("requested_at").alias("failed_at"),
        failure_cause(col("error")).alias("cause"),
    )
    last_attempts = (
        responses.groupBy("city", "run_id")
        .agg(
            F.min("requested_at").alias("started_at"),
            F.min(when(isnotnull("error"), failure)).alias("failure"),
        )
        .groupBy("city", utc_date(col("started_at")).alias("call_date"))
        .agg(max_by("failure", struct("started_at", "run_id")).alias("failure"))
        .select("city", "call_date", "failure.*")
    )
    is_retryable = ~col("cause").startswith("4") | (col("cause") == QUOTA_STATUS)
    return regions.join(last_attempts.filter(is_retryable), "city")


def redundant_calls(responses: DataFrame, regions: DataFrame) -> DataFrame:
    """Count total and redundant calls per day for each collector's cities.

    A call is redundant if a request for the same region and category already succeeded that day. This covers
    reruns, polling and cities listed twice.
    """
    request_keys = ["call_date", "place_id", "category"]
    calls = (
        responses.select(*CALL_KEYS, "requested_at", isnull("error").alias("answered"))
        .distinct()
        .join(regions, "city")
        .withColumn("call_date", utc_date(col("requested_at")))
    )
    first_success_at = F.min(when(col("answered"), col("requested_at")))
    return (
        with_group_aggregates(
            calls, request_keys, first_success_at.alias("answered_at")
        )
        .groupBy("call_date", "collector")
        .agg(
            count("*").alias("calls"),
            count_if(col("requested_at") > col("answered_at")).alias("redundant_calls"),
        )
    )


def get_latest_responses(
    responses: DataFrame, regions: DataFrame, categories: Categories
) -> DataFrame:
    """Return the latest successful response and the number of failures since, per catalog request ``body``.

    Any JSON response without an error counts as successful. Cities that share a region share their requests.
    """
    requests = with_requests(regions, categories).select("city", "category", "body")
    sort_key = struct("requested_at", "run_id", "city")
    calls = (
        with_json(
            responses.dropDuplicates(CALL_KEYS),
            "_answer",
            when(isnull("error"), col("response")),
        )
        .select(
            *CALL_KEYS,
            sort_key.alias("moment"),
            when(isnotnull("_answer"), col("response")).alias("response"),
        )
        .join(requests, ["city", "category"])
    )
    last_success = F.max(
        when(isnotnull("response"), struct("moment", "response"))
    ).alias("last")
    failures_since = count_if(
        isnull("last") | (col("moment") > col("last.moment"))
    ).alias("failures_since")
    latest = (
        with_group_aggregates(calls, ["body"], last_success)
        .groupBy("body", "last")
        .agg(failures_since)
    )
    return (
        requests.select("body")
        .distinct()
        .join(
            latest.select("body", "last.response", "last.moment.*", "failures_since"),
            "body",
            "left",
        )
        .fillna({"failures_since": 0})
        .select(*schemas.RECORDED_ANSWERS.names)
    )


def count_reconciliation(listing_counts: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile each listing count with the latest valid API response from the same day."""
    service_counts = (
        filter_valid_responses(responses)
        .groupBy(
            utc_date(col("requested_at")).alias("snapshot_date"), "city", "category"
        )
        .agg(max_by("count", struct("requested_at", "run_id")).alias("service_count"))
    )
    status = (
        when(isnull("service_count"), "no_answer")
        .when(col("service_count") == col("listed_count"), "equal")
        .when(col("service_count") > col("listed_count"), "service_higher")
        .otherwise("service_lower")
    )
    return (
        listing_counts.withColumnRenamed("count", "listed_count")
        .join(service_counts, ["snapshot_date", "city", "category"], "left")
        .withColumns(
            {
                "difference": try_subtract("service_count", "listed_count"),
                "status": status,
            }
        )
    )


def count_alerts(valid_responses: DataFrame) -> DataFrame:
    """Return valid responses whose count deviates sharply from the ``previous_count`` for their city and category."""
    series = _call_series(
        valid_responses.select(*RESPONSE_COLUMNS).distinct(),
        ["city", "category"],
        "count",
    )
    with_previous = with_lookback(series, "previous_count", lag("count").over)
    return with_previous.filter(is_jump(col("count"), col("previous_count")))


def get_latest_valid_responses(valid_responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each city and category."""
    latest = F.max(struct("requested_at", "run_id", "count")).alias("last")
    return (
        valid_responses.groupBy("city", "category")
        .agg(latest)
        .select("city", "category", "last.*")
    )


def sessionize_outages(
    failures: DataFrame, gap_minutes: int = INCIDENT_GAP_MINUTES
) -> DataFrame:
    """Sessionize each collector's failed calls into incidents, splitting on gaps longer than ``gap_minutes``.

    A time slice is never longer than the gap threshold, so it cannot span two incidents. The per-collector window
    therefore sorts only the first and last timestamps of each slice, not the individual calls.
    """
    slice_micros = min(gap_minutes, _INCIDENT_SLICE_MINUTES) * MICROS_PER_MINUTE
    calls = (
        failures.select("collector", *CALL_KEYS, "requested_at")
        .distinct()
        .withColumn("slice", floor_div(unix_micros("requested_at"), slice_micros))
    )
    window = Window.partitionBy("collector").orderBy("slice")
    gap_micros = unix_micros("first") - unix_micros(lag("last").over(window))
    incidents = (
        calls.groupBy("collector", "slice")
        .agg(F.min("requested_at").alias("first"), F.max("requested_at").alias("last"))
        .withColumn("starts_anew", gap_micros > gap_minutes * MICROS_PER_MINUTE)
        .select(
            "collector", "slice", count_if("starts_anew").over(window).alias("incident")
        )
    )
    return (
        calls.join(incidents, ["collector", "slice"])
        .groupBy("collector", "incident")
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            count("*").alias("failed_calls"),
            count_distinct("city").alias("cities"),
            count_distinct("run_id").alias("runs"),
        )
        .drop("incident")
    )
