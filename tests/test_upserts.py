"""Tests for upserts and incrementally maintained tables."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col

from placetally import schemas
from placetally.operators.partitioning import repartition_listings_by_region
from placetally.plans.upserts import upsert_metrics, upsert_venues
from placetally.queries.venues import VENUE_CURRENT_UPSERT_SQL
from placetally.sources import incremental
from placetally.sources.incremental import BatchLog, VersionedTable
from placetally.sources.storage import touch
from tests.odd_tables import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    table,
    utc,
)


def test_upsert_metrics_uses_latest_load_per_city(spark, tmp_path):
    def upsert(batch_id: int, *records: tuple) -> set[tuple]:
        rows = [
            (timestamp, city, place_type, None, count)
            for timestamp, city, place_type, count in records
        ]
        metrics = upsert_metrics(
            table(spark, schemas.HISTORY, rows), str(tmp_path), batch_id
        )
        return set(collect_rows(metrics, "city", "place_type", "total_count"))

    upsert(0, (10, "Holm", "cafe", 1), (10, "Holm", "bar", 2), (10, "Sund", "cafe", 3))
    newer_and_tied_records = [(20, "Holm", "cafe", 4), (10, "Sund", "cafe", 5)]
    assert (
        upsert(1, *newer_and_tied_records)
        == upsert(1, *newer_and_tied_records)
        == {("Holm", "cafe", 4), ("Sund", "cafe", 8)}
    )
    assert upsert(2, (30, "Holm", "cafe", 0)) == {("Sund", "cafe", 8)}
    assert upsert(3, (25, "Holm", "cafe", 9), (5, "Sund", "bar", 9)) == {
        ("Sund", "cafe", 8)
    }


def test_upsert_venues_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    rows = list(odd_tables()["venues"])
    Random(2).shuffle(rows)
    for batch in (rows[0::3], rows[1::3], rows[2::3], rows[0::3]):
        current = upsert_venues(table(spark, schemas.VENUES, batch), str(tmp_path))
    assert_matches_sql(current, odd_dir, VENUE_CURRENT_UPSERT_SQL)


def test_single_venue_upsert_rewrites_only_its_bucket(spark, tmp_path):
    def upsert(day: int, venues: range, **options: int):
        rows = ((date(2025, 8, day), venue, "p", ["cafe"], 4.0) for venue in venues)
        return upsert_venues(
            table(spark, schemas.VENUES, rows), str(tmp_path), **options
        )

    upsert(1, range(200), buckets=5)
    mtimes_before = get_file_mtimes(tmp_path)
    current = upsert(8, range(1))
    assert (
        len(
            {
                path.parent
                for path, _ in get_file_mtimes(tmp_path).items() ^ mtimes_before.items()
            }
        )
        == 1
    )
    assert_same_rows(
        current.select("venue_id", "active"),
        [(venue, venue == 0) for venue in range(200)],
    )


def test_batch_log_bounds_directory_count_across_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    def fail_after_first_commit(session, marker: str) -> None:
        touch(session, marker)
        raise InterruptedError

    monkeypatch.setattr(incremental, "RECENT_BATCHES", 3)
    schema = "moment timestamp, value long"
    days = [utc("2025-08-01T23:00"), utc("2025-08-02")]
    log = BatchLog(spark, str(tmp_path), table(spark, schema, []).schema, "moment")
    for batch_id in range(11):
        batch_df = table(spark, schema, ((day, batch_id) for day in days))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(incremental, "touch", fail_after_first_commit)
            log.write(batch_df, batch_id)
        log.write(batch_df, batch_id)

    assert_same_rows(
        log.read(), [(day, batch_id) for day in days for batch_id in range(11)]
    )
    assert_same_rows(log.latest(["moment"]), [(day, 10) for day in days])
    assert len({path.parent for path in get_file_mtimes(tmp_path)}) == 3 + 2 * len(days)
    assert log.read(days[1]).count() == 11 and not any(
        "2025-08-01" in path for path in log.read(days[1]).inputFiles()
    )


def test_versioned_table_ignores_uncommitted_version(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    def increment_id(df):
        return df.withColumn("id", col("id") + 1)

    counter = VersionedTable(spark, str(tmp_path), spark.range(1).schema)
    counter.revise(lambda _: spark.range(1))
    for _ in range(11):
        counter.revise(increment_id)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "touch", fail_commit)
        counter.revise(increment_id)
    assert collect_rows(counter.read()) == [(11,)]
    assert collect_rows(counter.revise(increment_id)) == [(12,)]
    assert len(list(tmp_path.iterdir())) == 3


def test_batch_log_retry_overwrites_previous_attempt(spark, tmp_path):
    schema = "key string, value long"
    log = BatchLog(spark, str(tmp_path), table(spark, schema, []).schema)
    for batch_id, rows in [
        (9, [("a", 1), ("b", 1)]),
        (10, [("c", 5)]),
        (10, [("a", 2)]),
    ]:
        log.write(table(spark, schema, rows), batch_id)
    assert_same_rows(log.latest(["key"]), [("a", 2), ("b", 1)])


def test_repartition_listings_by_region_preserves_type_arrays(spark):
    type_arrays = [
        None,
        [],
        [""],
        ["", ""],
        [None],
        ["cafe", None],
        ["a,b"],
        ["a", "b"],
        [","],
        ["café", "", "café"],
    ]
    rows = [
        (date(2025, 8, 1), venue, "p", types, None)
        for venue, types in enumerate(type_arrays)
    ]
    assert_same_rows(
        repartition_listings_by_region(table(spark, schemas.VENUES, rows)).select(
            *schemas.VENUES.names
        ),
        rows,
    )
