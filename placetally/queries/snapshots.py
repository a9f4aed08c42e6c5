"""Queries over snapshot files in the landing zone and their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placetally.functions.times import epoch_nanos
from placetally.operators import snapshot_content, snapshot_files
from placetally.plans.maintenance import scrub_snapshots
from placetally.queries.collection import COUNTS_TEMPLATE
from placetally.queries.dashboard import LOADED_ROWS_SQL
from placetally.sources.storage import Scratch, replace_parquet
from placetally.sources.tables import Tables

IS_SNAPSHOT_SQL = r"suffix(file_name, '.json') AND regexp_matches(file_name, 'cafe_restaurant_data_|maps_data\.json')"
SORT_KEY_SQL = r"""
    CASE WHEN contains(file_name, 'cafe_restaurant_data_')
         THEN split_part(file_name, '_', -2) || '_' || replace(split_part(file_name, '_', -1), '.json', '')
         ELSE rpad(replace(regexp_extract(file_name, '/(\d{4}-\d{2}-\d{2})/', 1), '-', ''), 8, '0') || '_000000'
    END
"""
SNAPSHOT_FILES_SQL = rf"""
    SELECT *, split_part(file_name, '/', 1) AS collector, {SORT_KEY_SQL} AS sort_key,
           try_strptime(regexp_extract(sort_key, '^\d{{8}}_\d{{6}}$'), '%Y%m%d_%H%M%S') AS name_time,
           file_name IN (SELECT file_name FROM processed_files) AS processed
    FROM snapshots WHERE {IS_SNAPSHOT_SQL}
"""
SNAPSHOT_DOCUMENTS_SQL = """
    SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS document
    FROM snapshots
"""
SNAPSHOT_CITIES_SQL = f"""
    SELECT file_name, landed_at, item.key AS city, item.value AS content,
           CASE WHEN item.type <> 'OBJECT' THEN 'bad_city'
                WHEN json_exists(item.value, '$.error') THEN 'city_error' END AS reason
    FROM ({SNAPSHOT_DOCUMENTS_SQL}), json_each(document) item
    QUALIFY item.id = max(item.id) OVER (PARTITION BY file_name, item.key)
"""
SNAPSHOT_ANSWERS_SQL = COUNTS_TEMPLATE.format(answers=f"""
    SELECT file_name, landed_at, city, item.key AS category, item.value AS answer
    FROM (FROM ({SNAPSHOT_CITIES_SQL}) WHERE reason IS NULL), json_each(content) item
    QUALIFY item.id = max(item.id) OVER (PARTITION BY file_name, city, item.key)
    """)
SNAPSHOT_RECORDS_SQL = f"""
    SELECT file_name, city, place_type, rating_filter, count
    FROM ({SNAPSHOT_ANSWERS_SQL}) JOIN categories USING (category) WHERE count IS NOT NULL
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file the latest-only loader would select for each collector, with its sort key."""
    return snapshot_files.get_latest_snapshots(Tables(spark, data_dir).snapshots)


LATEST_SNAPSHOT_SQL = f"""
    SELECT collector, first(file_name ORDER BY sort_key DESC, file_name) AS file_name, max(sort_key) AS sort_key
    FROM (SELECT DISTINCT split_part(file_name, '/', 1) AS collector FROM snapshots)
    LEFT JOIN ({SNAPSHOT_FILES_SQL}) USING (collector) GROUP BY collector
"""


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List snapshots missing from the ledger and flag those the latest-only loader will never ingest."""
    tables = Tables(spark, data_dir)
    return snapshot_files.unprocessed_files(tables.snapshots, tables.ledger)


UNPROCESSED_FILES_SQL = f"""
    SELECT file_name, collector,
           row_number() OVER (PARTITION BY collector ORDER BY sort_key DESC, file_name) > 1 AS passed_over,
           (timezone('UTC', landed_at)::DATE - name_time::DATE)::INT AS days_late
    FROM ({SNAPSHOT_FILES_SQL}) QUALIFY NOT processed
"""


def normalize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each file into typed history records, using its landing time as the ingestion timestamp."""
    tables = Tables(spark, data_dir)
    timestamped_df = tables.snapshots.withColumn(
        "ingestion_timestamp", epoch_nanos(col("landed_at"))
    )
    return snapshot_content.normalize_snapshots(timestamped_df, tables.categories)


NORMALIZE_SNAPSHOTS_SQL = f"""
    SELECT file_name, epoch_ns(landed_at) AS ingestion_timestamp, city, place_type, rating_filter, count
    FROM ({SNAPSHOT_RECORDS_SQL}) JOIN snapshots USING (file_name)
"""


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the files, cities and responses rejected during flattening, with the reason for each."""
    tables = Tables(spark, data_dir)
    scratch = Scratch(spark)
    entries_df = scratch.keep(
        snapshot_content.parse_snapshot_entries(
            tables.snapshots.drop("landed_at"), tables.categories
        )
    )
    return replace_parquet(
        snapshot_content.snapshot_rejects(entries_df), f"{scratch.folder}/rejects"
    )


SNAPSHOT_REJECTS_SQL = f"""
    SELECT file_name, NULL::VARCHAR AS city, NULL::VARCHAR AS category,
           if(document IS NULL, 'malformed_file', 'no_records') AS reason
    FROM ({SNAPSHOT_DOCUMENTS_SQL}) ANTI JOIN ({SNAPSHOT_RECORDS_SQL}) USING (file_name)
    UNION ALL
    SELECT file_name, city, NULL, reason FROM ({SNAPSHOT_CITIES_SQL}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT file_name, city, category, if(ordinal IS NULL, 'unknown_category', 'no_count')
    FROM ({SNAPSHOT_ANSWERS_SQL}) LEFT JOIN categories USING (category) WHERE ordinal IS NULL OR count IS NULL
"""


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile API response schemas by landing date to detect schema drift."""
    return snapshot_content.snapshot_schema_drift(Tables(spark, data_dir).snapshots)


_JSON_TYPE_TEMPLATE = """
    CASE WHEN {type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN {type} = 'VARCHAR' THEN 'string'
         ELSE lower({type}) END
"""
SNAPSHOT_SCHEMA_DRIFT_SQL = f"""
    WITH shaped AS (
        SELECT file_name, timezone('UTC', landed_at)::DATE AS landed_date,
               CASE WHEN json_type(answer) = 'OBJECT' THEN concat('{{', (
                   SELECT string_agg(key || ':' || {_JSON_TYPE_TEMPLATE.format(type="type")}, ',' ORDER BY key)
                   FROM (SELECT key, arg_max(type, id) AS type FROM json_each(answer) GROUP BY key)
               ), '}}') ELSE {_JSON_TYPE_TEMPLATE.format(type="json_type(answer)")} END AS shape
        FROM ({SNAPSHOT_ANSWERS_SQL})
    )
    SELECT landed_date, shape, count(*) AS answers, count(DISTINCT file_name) AS files,
           answers / sum(answers) OVER (PARTITION BY landed_date) AS share,
           landed_date = min(landed_date) OVER (PARTITION BY shape) AS is_new
    FROM shaped GROUP BY landed_date, shape
"""


def rewritten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each processed file's current contents against the history table."""
    tables = Tables(spark, data_dir)
    return snapshot_content.rewritten_snapshots(
        tables.snapshots, tables.ledger, tables.history, tables.categories
    )


REWRITTEN_SNAPSHOTS_SQL = f"""
    WITH compared AS (
        SELECT file_name, record.count, count(peer.city) AS peers, count(*) FILTER (peer.count = record.count) AS equal
        FROM ({SNAPSHOT_FILES_SQL}) LEFT JOIN ({SNAPSHOT_RECORDS_SQL}) record USING (file_name)
        LEFT JOIN ({LOADED_ROWS_SQL}) peer
          ON peer.load_date = name_time::DATE AND peer.city = record.city AND peer.place_type = record.place_type
         AND peer.rating_filter IS NOT DISTINCT FROM record.rating_filter
        WHERE processed AND name_time IS NOT NULL
        GROUP BY file_name, record.city, record.place_type, record.rating_filter, record.count
    )
    SELECT file_name, count(count) AS records, count(count) FILTER (equal > 0) AS matched,
           count(count) FILTER (peers > 0 AND equal = 0) AS changed, count(count) FILTER (peers = 0) AS missing
    FROM compared GROUP BY file_name
"""


def scrub_leaked_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the snapshots, redacting API keys leaked through error messages."""
    return scrub_snapshots(
        Tables(spark, data_dir).snapshots, f"{Scratch(spark).folder}/snapshots"
    )


SCRUB_LEAKED_KEYS_SQL = r"""
    SELECT file_name, len(found) AS leaks, len(list_distinct(found)) AS distinct_keys,
           sha256(regexp_replace(body, '([?&]key=)[\w-]+', '\1***', 'g')) AS body_sha256
    FROM (SELECT *, regexp_extract_all(body, '[?&]key=([\w-]+)', 1) AS found FROM snapshots)
"""


def leaked_key_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API key leaks in stored files by key hash, to prioritize revocation."""
    return snapshot_content.leaked_key_exposure(Tables(spark, data_dir).snapshots)


LEAKED_KEY_EXPOSURE_SQL = r"""
    SELECT sha256(found) AS key_sha256, count(*) AS leaks, count(DISTINCT file_name) AS files,
           count(DISTINCT split_part(file_name, '/', 1)) AS collectors,
           timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at
    FROM (SELECT *, unnest(regexp_extract_all(body, '[?&]key=([\w-]+)', 1)) AS found FROM snapshots) GROUP BY found
"""
