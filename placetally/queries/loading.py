"""Jobs that ingest snapshots into the history table and refresh the metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placetally.functions.file_names import DATED
from placetally.operators.collection import recorded_answers
from placetally.operators.metrics import diff_metrics
from placetally.operators.snapshot_content import normalize_snapshots
from placetally.plans import ingest, refresh
from placetally.plans.upserts import upsert_metrics
from placetally.queries.collection import CALL_OUTCOMES_SQL, RUN_TOTALS_SQL
from placetally.queries.dashboard import (
    DASHBOARD_METRICS_SQL,
    METRICS_TEMPLATE,
    SERVING_COLUMNS_SQL,
)
from placetally.queries.snapshots import SNAPSHOT_FILES_SQL, SNAPSHOT_RECORDS_SQL
from placetally.queries.venues import AREA_COUNTS_SQL
from placetally.queries.workspace import create_workspace_with_history
from placetally.sources.landing import LandingArchive
from placetally.sources.tables import Tables

# Metrics over the union of the history table and an additional `records` relation.
EXTENDED_METRICS_TEMPLATE = METRICS_TEMPLATE.format(history="""(
        SELECT ingestion_timestamp, city, place_type, rating_filter, count FROM raw_maps_data
        UNION ALL SELECT ingestion_timestamp, city, place_type, rating_filter, count FROM ({records})
    )""")


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill after an outage: ingest each unprocessed snapshot once and return the status of every file."""
    tables = Tables(spark, data_dir)
    archive = LandingArchive(spark, tables.path("snapshots"))
    return ingest.ingest_backfill(spark, create_workspace_with_history(tables), archive)


BACKLOG_SQL = f"""
    SELECT file_name, epoch_ns(name_time) AS ingestion_timestamp,
           CASE WHEN processed THEN 'already_processed' WHEN name_time IS NULL THEN 'bad_name'
                WHEN bool_or(processed) OVER (PARTITION BY collector, sort_key)
                  OR row_number() OVER (PARTITION BY collector, sort_key ORDER BY landed_at, file_name) > 1 THEN 'copy'
           END AS skipped
    FROM ({SNAPSHOT_FILES_SQL})
"""
BACKLOG_RECORDS_SQL = f"FROM ({BACKLOG_SQL}) JOIN ({SNAPSHOT_RECORDS_SQL}) USING (file_name) WHERE skipped IS NULL"
BACKFILLED_METRICS_SQL = EXTENDED_METRICS_TEMPLATE.format(records=BACKLOG_RECORDS_SQL)
INGEST_BACKFILL_SQL = f"""
    SELECT file_name, coalesce(file.skipped, if(count(count) > 0, 'loaded', 'unusable')) AS status,
           max(record.ingestion_timestamp) AS ingestion_timestamp, count(count) AS records,
           sum(count)::BIGINT AS count_sum
    FROM ({BACKLOG_SQL}) file LEFT JOIN ({BACKLOG_RECORDS_SQL}) record USING (file_name)
    GROUP BY file_name, file.skipped
"""


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert backlog records into the metrics table and return the action applied to each row."""
    tables = Tables(spark, data_dir)
    settings = create_workspace_with_history(tables)
    archive = LandingArchive(spark, tables.path("snapshots"))
    pending_df = ingest.get_backlog(spark, settings, archive).filter("status IS NULL")
    before_df = upsert_metrics(tables.history, settings.state, batch=0)
    after_df = upsert_metrics(
        normalize_snapshots(archive.read(pending_df), settings.categories),
        settings.state,
        batch=1,
    )
    return diff_metrics(before_df, after_df)


METRICS_UPSERT_SQL = f"""
    SELECT coalesce(new.city, old.city) AS city, coalesce(new.place_type, old.place_type) AS place_type,
           CASE WHEN old.city IS NULL THEN 'inserted' WHEN new.city IS NULL THEN 'deleted'
                WHEN (old.ingestion_timestamp, old.total_count, old.excellent_count)
                   = (new.ingestion_timestamp, new.total_count, new.excellent_count) THEN 'unchanged'
                ELSE 'updated' END AS action,
           new.ingestion_timestamp, new.total_count, new.excellent_count, new.excellence_rank,
           old.excellence_rank AS old_rank
    FROM ({DASHBOARD_METRICS_SQL}) old FULL JOIN ({BACKFILLED_METRICS_SQL}) new
      ON new.city = old.city AND new.place_type IS NOT DISTINCT FROM old.place_type
"""


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh end to end from recorded API responses and return the serving export."""
    tables = Tables(spark, data_dir)
    settings = replace(create_workspace_with_history(tables), inherited_ledger=())
    runs_df = tables.runs.filter(col("layout") == DATED)
    return refresh.daily_refresh(
        runs_df, tables.regions, recorded_answers(tables.responses), settings
    )


_SCHEDULED_RECORDS_SQL = f"""
    SELECT epoch_ns(started_at) AS ingestion_timestamp, call.*
    FROM (
        FROM ({RUN_TOTALS_SQL}) WHERE layout = 'dated' AND records > 0
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY started_at, run_id) = 1
    )
    JOIN ({CALL_OUTCOMES_SQL}) call USING (run_id) WHERE city_failure IS NULL AND count IS NOT NULL
"""
DAILY_REFRESH_SQL = f"""
    SELECT {SERVING_COLUMNS_SQL} FROM ({EXTENDED_METRICS_TEMPLATE.format(records=_SCHEDULED_RECORDS_SQL)})
"""


def daily_refresh_from_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh with counts from the venue listings and return the serving export."""
    tables = Tables(spark, data_dir)
    settings = replace(create_workspace_with_history(tables), inherited_ledger=())
    return refresh.daily_refresh_from_venues(tables.venues, tables.regions, settings)


_LISTED_RECORDS_SQL = f"""
    SELECT *, epoch_ns(snapshot_date + INTERVAL 6 HOURS) AS ingestion_timestamp
    FROM ({AREA_COUNTS_SQL}) JOIN categories USING (category)
"""
DAILY_REFRESH_FROM_VENUES_SQL = f"""
    SELECT {SERVING_COLUMNS_SQL} FROM ({EXTENDED_METRICS_TEMPLATE.format(records=_LISTED_RECORDS_SQL)})
"""
