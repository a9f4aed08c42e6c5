"""Explicit schemas. Nothing is inferred, so schema drift or an empty file cannot change a table's types."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CATEGORIES = _build_schema(
    category=StringType(),
    place_type=StringType(),
    rating_filter=DoubleType(),
    ordinal=IntegerType(),
)

REGIONS = _build_schema(
    city=StringType(), place_id=StringType(), collector=StringType()
)

RUNS = _build_schema(
    run_id=LongType(),
    collector=StringType(),
    started_at=TimestampType(),
    layout=StringType(),
    city=StringType(),
)

RESPONSES = _build_schema(
    run_id=LongType(),
    city=StringType(),
    category=StringType(),
    requested_at=TimestampType(),
    response=StringType(),
    error=StringType(),
)

RECORDED_ANSWERS = _build_schema(
    body=StringType(),
    response=StringType(),
    run_id=LongType(),
    requested_at=TimestampType(),
    failures_since=LongType(),
)

SNAPSHOTS = _build_schema(
    file_name=StringType(), body=StringType(), landed_at=TimestampType()
)

LANDED_FILES = _build_schema(file_name=StringType(), landed_at=TimestampType())

DATA_FILES = _build_schema(
    path=StringType(), length=LongType(), modificationTime=TimestampType()
)

LEDGER = _build_schema(file_name=StringType())

REJECTS = _build_schema(
    file_name=StringType(),
    city=StringType(),
    category=StringType(),
    reason=StringType(),
)

# ingestion_timestamp is in epoch nanoseconds. A null rating_filter means "all venues".
HISTORY = _build_schema(
    ingestion_timestamp=LongType(),
    city=StringType(),
    place_type=StringType(),
    rating_filter=DoubleType(),
    count=LongType(),
)

# History rows with the name of their source snapshot file.
RECORDS = StructType(LEDGER.fields + HISTORY.fields)

VENUES = _build_schema(
    snapshot_date=DateType(),
    venue_id=LongType(),
    place_id=StringType(),
    types=ArrayType(StringType()),
    rating=DoubleType(),
)

KNOWN_VENUES = _build_schema(
    venue_id=LongType(),
    place_id=StringType(),
    first_seen=DateType(),
    last_seen=DateType(),
    rating=DoubleType(),
    types=ArrayType(StringType()),
)

METRICS = _build_schema(
    city=StringType(),
    place_type=StringType(),
    ingestion_timestamp=LongType(),
    total_count=LongType(),
    excellent_count=LongType(),
    excellence_percentage=DoubleType(),
    readable_timestamp=TimestampType(),
    place_type_display=StringType(),
    excellence_rank=LongType(),
)

SERVING = _build_schema(
    city=StringType(),
    place_type=StringType(),
    place_type_display=StringType(),
    total_count=LongType(),
    excellent_count=LongType(),
    excellence_percentage=DoubleType(),
    excellence_rank=LongType(),
    readable_timestamp=TimestampType(),
    ingestion_timestamp=LongType(),
)

INCIDENTS = _build_schema(
    collector=StringType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    failed_calls=LongType(),
    cities=LongType(),
    runs=LongType(),
)

ALERTS = _build_schema(
    run_id=LongType(),
    city=StringType(),
    category=StringType(),
    requested_at=TimestampType(),
    count=LongType(),
    previous_count=LongType(),
)
