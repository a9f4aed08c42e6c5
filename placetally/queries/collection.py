"""Queries over collector runs, their API calls and the responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placetally.functions.file_names import DATED, LEGACY
from placetally.operators import calls, collection
from placetally.operators.collection import CALL_KEYS
from placetally.operators.snapshot_content import snapshot_members
from placetally.operators.venue_counts import area_counts
from placetally.plans.collect import collect
from placetally.queries.venues import AREA_COUNTS_SQL
from placetally.queries.workspace import create_empty_workspace
from placetally.sources.landing import LandingFolder
from placetally.sources.tables import Tables
from placetally.sources.warehouse import replace_table

# Adds the shape and count columns to a relation whose "answer" column is JSON or null.
COUNTS_TEMPLATE = r"""
    SELECT * EXCLUDE (found), CASE
        WHEN json_type(found) = 'VARCHAR' AND regexp_full_match(found ->> '$', '\s*[+-]?\d+(_\d+)*\s*')
            THEN try_cast(regexp_replace(found ->> '$', '[\s_]', '', 'g') AS BIGINT)
        WHEN json_type(found) IN ('BIGINT', 'UBIGINT') THEN try_cast(found::VARCHAR AS BIGINT)
        WHEN json_type(found) = 'DOUBLE' AND try_cast(found AS DOUBLE) % 1 = 0
            THEN try_cast(try_cast(found AS DOUBLE) AS BIGINT)
    END AS count
    FROM (
        SELECT *,
               CASE WHEN json_exists(answer, '$.count') THEN 'direct'
                    WHEN json_exists(answer, '$.insights[0].count') THEN 'insights' ELSE 'none' END AS shape,
               json_extract(answer, if(shape = 'direct', '$.count', '$.insights[0].count')) AS found
        FROM ({answers})
    )
"""
LOGGED_CALLS_SQL = COUNTS_TEMPLATE.format(
    answers="SELECT *, try_cast(response AS JSON) AS answer FROM (SELECT DISTINCT * FROM responses)"
)
PLANNED_CALLS_SQL = """
    SELECT run.run_id, region.city, region.place_id, categories.*
    FROM collector_runs run
    JOIN regions region ON if(coalesce(run.city, '') = '', run.collector = region.collector, run.city = region.city),
    categories
"""
CALL_OUTCOMES_SQL = rf"""
    SELECT run_id, city, category, place_type, rating_filter, ordinal,
           coalesce(regexp_replace(error, '\?\S+', '', 'g'), if(answer IS NULL, 'no response', NULL)) AS failure,
           if(failure IS NULL, response, NULL) AS response, count,
           arg_min(failure, ordinal) OVER (PARTITION BY run_id, city) AS city_failure
    FROM ({PLANNED_CALLS_SQL}) LEFT JOIN ({LOGGED_CALLS_SQL}) USING (run_id, city, category)
"""
RUN_TOTALS_SQL = f"""
    SELECT run.*, count(DISTINCT call.city) AS cities,
           count(DISTINCT call.city) FILTER (failure IS NOT NULL) AS failed_cities,
           count(count) FILTER (city_failure IS NULL) AS records,
           collector || if(
               layout = 'legacy',
               strftime(timezone('UTC', started_at), '/cafe_restaurant_data_%Y%m%d_%H%M%S.json'),
               strftime(timezone('UTC', started_at), '/maps_data/%Y-%m-%d/maps_data.json')
           ) AS file_name
    FROM collector_runs run LEFT JOIN ({CALL_OUTCOMES_SQL}) call USING (run_id) GROUP BY ALL
"""


def _build_requests(tables: Tables) -> DataFrame:
    return collection.plan_requests(tables.runs, tables.regions, tables.categories)


def _fetch_outcomes(tables: Tables) -> DataFrame:
    return collection.fetch_counts(
        _build_requests(tables), collection.recorded_answers(tables.responses)
    )


def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one request per run, city and category, with the JSON body that the count service expects."""
    return _build_requests(Tables(spark, data_dir)).select(
        *CALL_KEYS, "ordinal", "body"
    )


REQUEST_BODY_SQL = """
    '{"insights":["INSIGHT_COUNT"],"filter":{"locationFilter":{"region":{"place":'
    || to_json('places/' || place_id) || '}},"typeFilter":{"includedTypes":' || to_json([place_type]) || '}'
    || if(rating_filter <> 0, ',"ratingFilter":{"minRating":' || rating_filter || '}', '') || '}}'
"""
PLAN_REQUESTS_SQL = f"SELECT run_id, city, category, ordinal, {REQUEST_BODY_SQL} AS body FROM ({PLANNED_CALLS_SQL})"


def fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outcome per planned call: its response, or an error message with API keys redacted."""
    return _fetch_outcomes(Tables(spark, data_dir)).select(
        *CALL_KEYS, "response", "error"
    )


FETCH_COUNTS_SQL = f"SELECT run_id, city, category, response, failure AS error FROM ({CALL_OUTCOMES_SQL})"


def recorded_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of the latest logged response per request, for replaying a collection."""
    tables = Tables(spark, data_dir)
    settings = create_empty_workspace(tables)
    latest_responses_df = calls.get_latest_responses(
        tables.responses, tables.regions, tables.categories
    )
    return replace_table(
        latest_responses_df, settings.database, "recorded_answers", settings.warehouse
    )


RECORDED_ANSWERS_SQL = f"""
    WITH requests AS (SELECT city, category, {REQUEST_BODY_SQL} AS body FROM regions, categories),
    calls AS (
        SELECT *, row_number() OVER (PARTITION BY body ORDER BY requested_at DESC, run_id DESC, city DESC) AS age,
               if(error IS NULL AND try_cast(response AS JSON) IS NOT NULL, age, NULL) AS answer_age
        FROM (SELECT DISTINCT * FROM responses) JOIN requests USING (city, category)
    )
    SELECT body, arg_min(response, answer_age) AS response, arg_min(run_id, answer_age) AS run_id,
           timezone('UTC', arg_min(requested_at, answer_age)) AS requested_at,
           coalesce(min(answer_age) - 1, count(age)) AS failures_since
    FROM (SELECT DISTINCT body FROM requests) LEFT JOIN calls USING (body) GROUP BY body
"""


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempted and successful cities for each run."""
    tables = Tables(spark, data_dir)
    return collection.ingest_summary(tables.runs, _fetch_outcomes(tables))


INGEST_SUMMARY_SQL = f"""
    SELECT run_id, collector, cities AS cities_attempted, cities - failed_cities AS cities_succeeded
    FROM ({RUN_TOTALS_SQL})
"""


def assemble_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON object member that would be written to the snapshot for each run and city."""
    return collection.assemble_snapshot(_fetch_outcomes(Tables(spark, data_dir)))


ASSEMBLE_SNAPSHOT_SQL = f"""
    SELECT run_id, city,
           to_json(city) || ': {{' || coalesce(
               '"error": ' || to_json(city_failure),
               string_agg(to_json(category) || ': ' || response, ', ' ORDER BY ordinal)
           ) || '}}' AS member,
           city_failure IS NOT NULL AS failed, count(count) FILTER (city_failure IS NULL) AS records
    FROM ({CALL_OUTCOMES_SQL}) GROUP BY run_id, city, city_failure
"""


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each collector's scheduled run was missed, late or repeated."""
    return collection.schedule_adherence(Tables(spark, data_dir).runs)


SCHEDULE_ADHERENCE_SQL = """
    WITH days AS (
        SELECT collector, moment::DATE AS day, min(moment)::TIME AS start, count(*) AS runs, max(day) OVER () AS today
        FROM (SELECT *, timezone('UTC', started_at) AS moment FROM collector_runs WHERE layout = 'dated')
        GROUP BY collector, day
    )
    SELECT collector, today - min(day) + 1 AS days_due, days_due - count(*) AS days_missed,
           count(*) FILTER (start > TIME '06:30') AS days_late, count(*) FILTER (runs > 1) AS days_repeated,
           today - max(day) AS days_silent
    FROM days GROUP BY collector, today
"""


def collect_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one snapshot per collector and day, then read the files back and return their contents."""
    tables = Tables(spark, data_dir)
    settings = create_empty_workspace(tables, categories=tables.categories)
    runs_df = tables.runs.filter(col("layout") == DATED)
    report_df = collect(
        runs_df, tables.regions, collection.recorded_answers(tables.responses), settings
    )
    landed_files_df = report_df.filter("status = 'landed'").select("file_name")
    return snapshot_members(
        LandingFolder(spark, settings.landing).read(landed_files_df)
    )


COLLECT_SCHEDULED_SQL = f"""
    SELECT DISTINCT file_name, call.city, if(city_failure IS NULL, category, 'error') AS member,
           if(city_failure IS NULL, count, NULL) AS count, city_failure AS error
    FROM (
        FROM ({RUN_TOTALS_SQL}) WHERE layout = 'dated'
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, run_id DESC) = 1
    )
    JOIN ({CALL_OUTCOMES_SQL}) call USING (run_id)
"""


def collect_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the manually triggered runs, rejecting unknown cities, and return the status of each run."""
    tables = Tables(spark, data_dir)
    settings = create_empty_workspace(tables, categories=tables.categories)
    runs_df = tables.runs.filter(col("layout") == LEGACY)
    return collect(
        runs_df, tables.regions, collection.recorded_answers(tables.responses), settings
    )


COLLECT_ON_DEMAND_SQL = f"""
    WITH accepted AS (
        SELECT run_id, file_name, cities, failed_cities, records,
               row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, run_id DESC) AS nth
        FROM ({RUN_TOTALS_SQL})
        WHERE layout = 'legacy' AND (coalesce(city, '') = '' OR city IN (SELECT city FROM regions))
    )
    SELECT run_id, CASE WHEN nth = 1 THEN 'landed' WHEN nth > 1 THEN 'overwritten' ELSE 'unknown_city' END AS status,
           file_name, cities, failed_cities, records
    FROM collector_runs LEFT JOIN accepted USING (run_id) WHERE layout = 'legacy'
"""


def extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the venue count from each logged response, supporting both response formats."""
    return calls.extract_call_counts(Tables(spark, data_dir).responses)


EXTRACT_COUNTS_SQL = (
    f"SELECT run_id, city, category, shape, count FROM ({LOGGED_CALLS_SQL})"
)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed calls and the affected cities and collectors by day and cause."""
    tables = Tables(spark, data_dir)
    return calls.failure_causes(tables.responses, tables.runs)


CAUSE_SQL = """
    CASE WHEN regexp_matches(error, '^[0-9]{3}') THEN error[:3]
         WHEN error ILIKE '%timed out%' THEN 'timeout' WHEN error IS NOT NULL THEN 'other' END
"""
FAILURE_CAUSES_SQL = f"""
    SELECT timezone('UTC', requested_at)::DATE AS call_date, {CAUSE_SQL} AS cause,
           count(*) AS failed_calls, count(DISTINCT call.city) AS cities, count(DISTINCT collector) AS collectors,
           failed_calls / sum(failed_calls) OVER (PARTITION BY call_date) AS share
    FROM (SELECT DISTINCT * FROM responses) call LEFT JOIN collector_runs USING (run_id)
    GROUP BY call_date, cause QUALIFY cause IS NOT NULL
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that failed in three or more consecutive runs, e.g. because a region ID is no longer valid."""
    return calls.failure_streaks(Tables(spark, data_dir).responses)


FAILURE_STREAKS_SQL = """
    WITH attempts AS (
        SELECT city, run_id, timezone('UTC', min(requested_at)) AS moment, count(error) > 0 AS failed,
               count(*) FILTER (NOT failed) OVER (
                   PARTITION BY city ORDER BY moment DESC, run_id DESC
               ) AS later_successes
        FROM responses GROUP BY city, run_id
    )
    SELECT city, first(run_id ORDER BY moment, run_id) AS first_run_id, min(moment) AS started_at,
           max(moment) AS ended_at, count(*) AS attempts, later_successes = 0 AS ongoing
    FROM attempts WHERE failed GROUP BY city, later_successes HAVING count(*) >= 3
"""


def retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's requests to retry, for cities whose last attempt failed with a transient error."""
    tables = Tables(spark, data_dir)
    requests_df = collection.with_requests(
        calls.cities_to_retry(tables.responses, tables.regions), tables.categories
    )
    return requests_df.select(
        "call_date", "collector", "city", "category", "cause", "failed_at", "body"
    )


RETRY_REQUESTS_SQL = f"""
    WITH last_attempts AS (
        SELECT city, run_id, timezone('UTC', min(requested_at))::DATE AS call_date FROM responses GROUP BY city, run_id
        QUALIFY row_number() OVER (PARTITION BY city, call_date ORDER BY min(requested_at) DESC, run_id DESC) = 1
    ),
    failures AS (
        SELECT city, call_date, {CAUSE_SQL} AS cause, timezone('UTC', requested_at) AS failed_at
        FROM responses JOIN last_attempts USING (city, run_id) WHERE error IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY city, run_id ORDER BY failed_at, cause) = 1
    )
    SELECT call_date, collector, city, category, cause, failed_at, {REQUEST_BODY_SQL} AS body
    FROM failures JOIN regions USING (city), categories WHERE cause = '429' OR cause NOT LIKE '4%'
"""


def redundant_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the API quota spent repeating requests that had already succeeded, per day and collector."""
    tables = Tables(spark, data_dir)
    return calls.redundant_calls(tables.responses, tables.regions)


REDUNDANT_CALLS_SQL = """
    SELECT call_date, collector, count(*) AS calls, count(*) FILTER (requested_at > answered_at) AS redundant_calls
    FROM (
        SELECT *, timezone('UTC', requested_at)::DATE AS call_date,
               min(requested_at) FILTER (error IS NULL) OVER (PARTITION BY call_date, place_id, category) AS answered_at
        FROM (SELECT DISTINCT * FROM responses) JOIN regions USING (city)
    )
    GROUP BY call_date, collector
"""


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the service's counts with the counts from the same day's venue listing."""
    tables = Tables(spark, data_dir)
    listing_counts_df = area_counts(tables.venues, tables.regions, tables.categories)
    return calls.count_reconciliation(listing_counts_df, tables.responses)


COUNT_RECONCILIATION_SQL = f"""
    SELECT snapshot_date, city, category, count AS listed_count, service_count, service_count - count AS difference,
           CASE sign(difference) WHEN 0 THEN 'equal' WHEN 1 THEN 'service_higher' WHEN -1 THEN 'service_lower'
                ELSE 'no_answer' END AS status
    FROM ({AREA_COUNTS_SQL})
    LEFT JOIN (
        SELECT timezone('UTC', requested_at)::DATE AS snapshot_date, city, category,
               last(count ORDER BY requested_at, run_id) AS service_count
        FROM ({LOGGED_CALLS_SQL}) WHERE error IS NULL AND count IS NOT NULL GROUP BY ALL
    ) USING (snapshot_date, city, category)
"""
