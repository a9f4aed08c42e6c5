"""Test helpers for building small DataFrames and comparing results."""

import json
import math
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placetally.sources.tables import TABLE_SCHEMAS


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def epoch_nanos(iso_timestamp: str) -> int:
    """Convert a UTC timestamp to epoch nanoseconds, truncated to whole seconds."""
    return int(utc(iso_timestamp).timestamp()) * 10**9


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def land(root: str, name: str, document: dict | str) -> None:
    """Write a snapshot file as a collector would."""
    path = Path(root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        document if isinstance(document, str) else json.dumps(document, indent=2),
        encoding="utf-8",
    )


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each data file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("[!._]*")
        if path.is_file()
    }


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    def normalize_timezone(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    return [
        tuple(map(normalize_timezone, row.values())) for row in arrow_table.to_pylist()
    ]


def collect_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them, optionally selecting columns."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def evaluate_expression(
    spark: SparkSession, data_type: str, values: Iterable, expression: Column
) -> dict:
    """Map each value of a column ``x`` to the result of an expression."""
    df = table(spark, f"x {data_type}", ((value,) for value in values))
    return dict(collect_rows(df.repartition(1), "x", expression.alias("result")))


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run a job and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measuring")
    job()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage) for stage in stages if tracker.getStageInfo(stage)
    ]


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total number of shuffle records written across its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (0,) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
            for v in row
        )

    def values_match(left, right) -> bool:
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_doubles
            else left == right
        )

    actual_rows = sorted(collect_rows(actual), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert sorted(actual.columns) == sorted(expected.column_names)
    assert_same_rows(actual, _to_tuples(expected.select(actual.columns)))
