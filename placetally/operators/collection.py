"""Plan API calls for collector runs and assemble the results into JSON members of snapshot documents."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
)

from placetally.categories import Categories, category_array
from placetally.functions.answers import (
    extract_count,
    request_body,
    strip_query_strings,
)
from placetally.functions.file_names import DATED
from placetally.functions.json_values import json_member, json_quote, with_json
from placetally.functions.times import (
    MICROS_PER_MINUTE,
    utc_date,
    utc_timestamp_at_hour,
)
from placetally.operators.joins import with_group_aggregates
from placetally.operators.snapshot_content import ERROR_KEY
from placetally.operators.venue_counts import listing_dates, count_venues_by_region
from placetally.session import get_parallelism

CALL_KEYS = ["run_id", "city", "category"]
SCHEDULED_HOUR = 6
_CATALOG_BUCKETS = 4096

# Takes planned calls and returns one row per call, with ``response`` and ``error`` added.
ResponseSource = Callable[[DataFrame], DataFrame]


def select_regions(regions: DataFrame, city: str | None = None) -> DataFrame:
    """Filter the catalog to an exact match on ``city``, if given. Raise ``ValueError`` for an unknown city."""
    if not city:
        return regions
    matched = regions.filter(col("city") == city)
    if matched.isEmpty():
        raise ValueError(f"the catalog has no city {city!r}")
    return matched


def with_shared_region_stats(regions: DataFrame) -> DataFrame:
    """Add the number of cities that share each region (and thus its counts), and the first of them by name."""
    return with_group_aggregates(
        regions,
        ["place_id"],
        count("*").alias("same_place"),
        F.min("city").alias("main_city"),
    )


def start_runs(
    regions: DataFrame, started_at: datetime, layout: str, city: str | None = None
) -> DataFrame:
    """Create a run for every collector in the catalog, or only for the one that covers ``city``."""
    collectors = select_regions(regions, city).select("collector").distinct()
    return _as_runs(collectors.withColumn("started_at", lit(started_at)), layout, city)


def listing_runs(venues: DataFrame, regions: DataFrame) -> DataFrame:
    """Create a scheduled run for each collector and venue listing date."""
    run_starts = (
        regions.select("collector")
        .distinct()
        .withColumn("dates", listing_dates(venues))
        .withColumn("date", explode("dates"))
        .withColumn("started_at", utc_timestamp_at_hour(col("date"), SCHEDULED_HOUR))
    )
    return _as_runs(run_starts, DATED, None)


def _as_runs(run_starts: DataFrame, layout: str, city: str | None) -> DataFrame:
    return run_starts.select(
        concat_ws("@", "collector", unix_micros("started_at")).alias("run_id"),
        "collector",
        "started_at",
        lit(layout).alias("layout"),
        lit(city).cast("string").alias("city"),
    )


def schedule_adherence(runs: DataFrame, grace_minutes: int = 30) -> DataFrame:
    """Measure each collector's daily schedule adherence, from its first scheduled run to the latest one overall.

    A day is late if its first run started more than ``grace_minutes`` after the scheduled hour, and repeated if
    a second run overwrote the snapshot. ``days_silent`` counts the days since the collector's last run.
    """
    scheduled = runs.filter(col("layout") == DATED).withColumn(
        "day", utc_date(col("started_at"))
    )
    delay = unix_micros("started_at") - unix_micros(
        utc_timestamp_at_hour(col("day"), SCHEDULED_HOUR)
    )
    days_due = (datediff("today", "first_day") + 1).cast("long")
    return (
        scheduled.groupBy("collector", "day")
        .agg(F.min("started_at").alias("started_at"), count("*").alias("runs"))
        .groupBy("collector")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("days_run"),
            count_if(delay > grace_minutes * MICROS_PER_MINUTE).alias("days_late"),
            count_if(col("runs") > 1).alias("days_repeated"),
        )
        .withColumn("today", scheduled.agg(F.max("day")).scalar())
        .select(
            "collector",
            days_due.alias("days_due"),
            (days_due - col("days_run")).alias("days_missed"),
            "days_late",
            "days_repeated",
            datediff("today", "last_day").cast("long").alias("days_silent"),
        )
    )


def is_single_city_run() -> Column:
    """Return whether a run targets a single city rather than all of its collector's cities."""
    return coalesce("city", lit("")) != ""


def plan_requests(
    runs: DataFrame, regions: DataFrame, categories: Categories
) -> DataFrame:
    """Plan one call per run, covered city and category, with the request ``body`` that the API expects."""
    run_cols = ["run_id", "started_at"]
    all_cities = _join_collector_cities(
        runs.filter(~is_single_city_run()).select(*run_cols, "collector"), regions
    )
    single_city = (
        runs.filter(is_single_city_run())
        .select(*run_cols, "city")
        .join(regions, "city")
    )
    return with_requests(
        all_cities.unionByName(single_city).select(*run_cols, "city", "place_id"),
        categories,
    )


def _join_collector_cities(runs: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each run to its collector's cities, salting the join key to spread large collectors across tasks."""
    join_keys = ["collector", "slice"]
    salted = regions.withColumn("slice", pmod(F.hash("city"), lit(_CATALOG_BUCKETS)))
    salted_runs = runs.join(salted.select(*join_keys).distinct(), "collector")
    # Both inputs are tiny compared with the output, so Spark must neither broadcast one nor coalesce their partitions.
    return salted_runs.join(
        salted.repartition(get_parallelism(runs.sparkSession), *join_keys).hint(
            "merge"
        ),
        join_keys,
    ).drop("slice")


def with_requests(cities: DataFrame, categories: Categories) -> DataFrame:
    """Explode each row into one row per category and build the request ``body`` from its ``place_id``."""
    body = request_body(col("place_id"), col("place_type"), col("rating_filter"))
    return cities.select("*", inline(category_array(categories))).withColumn(
        "body", body
    )


def recorded_answers(responses: DataFrame) -> ResponseSource:
    """Create a response source backed by a response log, which may have duplicate or missing calls."""
    # Force a sort-merge join: the log compresses so well that Spark would otherwise broadcast millions of calls.
    deduplicated = (
        responses.select(*CALL_KEYS, "response", "error")
        .dropDuplicates(CALL_KEYS)
        .hint("merge")
    )
    return lambda requests: requests.join(deduplicated, CALL_KEYS, "left")


def replay_response_source(stored: DataFrame) -> ResponseSource:
    """Create a response source that replays one stored ``response`` per request ``body``. Unmatched requests fail."""
    error = when(isnull("response"), "no recorded answer")
    return lambda requests: requests.join(
        stored.select("body", "response"), "body", "left"
    ).withColumn("error", error)


def listing_response_source(
    venues: DataFrame, categories: Categories
) -> ResponseSource:
    """Create a response source that counts the venues listed on each run's date."""
    counts = count_venues_by_region(venues, categories)

    def build_responses(requests: DataFrame) -> DataFrame:
        dated_requests = requests.withColumn(
            "snapshot_date", utc_date(col("started_at"))
        )
        return dated_requests.join(
            counts, ["snapshot_date", "place_id", "category"], "left"
        ).select(
            *requests.columns,
            to_json(struct(coalesce("count", lit(0)).alias("count"))).alias("response"),
            lit(None).cast("string").alias("error"),
        )

    return build_responses


def fetch_counts(requests: DataFrame, response_source: ResponseSource) -> DataFrame:
    """Resolve each call to either a JSON ``response`` and its ``count``, or an ``error`` with access keys redacted."""
    no_response_error = when(isnull("_answer"), "no response")
    succeeded = isnull("error")
    return (
        with_json(response_source(requests), "_answer", col("response"))
        .withColumn(
            "error", coalesce(strip_query_strings(col("error")), no_response_error)
        )
        .withColumn("response", when(succeeded, col("response")))
        .withColumn("count", when(succeeded, extract_count(col("_answer"))))
        .drop("_answer")
    )


def assemble_snapshot(call_results: DataFrame) -> DataFrame:
    """Build one row per run and city with its JSON ``member``, ``failed`` flag and number of ``records``.

    If any call for a city fails, the first error replaces all of its responses. Documents stay split by city
    until they are written, so row size does not grow with the size of a collector.
    """
    category_member = struct(
        "ordinal", json_member(col("category"), col("response")).alias("text")
    )
    cities = call_results.groupBy("run_id", "city").agg(
        min_by("error", when(isnotnull("error"), col("ordinal"))).alias("error"),
        array_join(sort_array(collect_list(category_member)).text, ", ").alias(
            "answers"
        ),
        count("count").alias("counts"),
    )
    failed = isnotnull("error")
    content = coalesce(json_member(lit(ERROR_KEY), json_quote(col("error"))), "answers")
    return cities.select(
        "run_id",
        "city",
        json_member(col("city"), concat(lit("{"), content, lit("}"))).alias("member"),
        failed.alias("failed"),
        when(failed, 0).otherwise(col("counts")).alias("records"),
    )


def with_run_totals(runs: DataFrame, cities: DataFrame) -> DataFrame:
    """Add each run's ``cities``, ``failed_cities`` and ``records`` totals from its assembled snapshot rows."""
    totals = cities.groupBy("run_id").agg(
        count("*").alias("cities"),
        count_if("failed").alias("failed_cities"),
        F.sum("records").alias("records"),
    )
    return runs.join(totals, "run_id", "left").fillna(
        0, ["cities", "failed_cities", "records"]
    )


def ingest_summary(runs: DataFrame, call_results: DataFrame) -> DataFrame:
    """Count the cities each run attempted and those for which every call succeeded."""
    return with_run_totals(runs, assemble_snapshot(call_results)).select(
        "run_id",
        "collector",
        col("cities").alias("cities_attempted"),
        (col("cities") - col("failed_cities")).alias("cities_succeeded"),
    )
