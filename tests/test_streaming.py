"""Tests for streaming jobs: shuffled input in three deliveries, with a restart after each and one replayed batch."""

import time
from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from placetally.categories import DEFAULT_CATEGORIES
from placetally.operators import partitioning
from placetally.operators.dashboard import city_shares
from placetally.plans import ingest
from placetally.queries import streams
from placetally.queries.loading import BACKLOG_RECORDS_SQL
from placetally.sources.history import read_ledger, read_records
from placetally.sources.landing import LandingFolder
from placetally.sources.tables import TABLE_SCHEMAS, Tables
from placetally.sources.warehouse import read_serving
from placetally.streaming import listings, loading, monitoring
from placetally.streaming.job import StreamJob
from tests.odd_tables import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    land,
    epoch_nanos,
    collect_rows,
    utc,
    write_parquet,
)

NUM_DELIVERIES = 3

# Each job factory takes the streaming source tables, the static tables and a state directory.
JOBS = {
    "dashboard_metrics": lambda streaming, static, state_dir: loading.dashboard_metrics(
        streaming.stream("raw_maps_data"), state_dir
    ),
    "area_counts": lambda streaming, static, state_dir: listings.area_counts(
        streaming.stream("venues"), static.regions, DEFAULT_CATEGORIES, state_dir
    ),
    "city_results": lambda streaming, static, state_dir: monitoring.city_results(
        streaming.stream("responses"), DEFAULT_CATEGORIES, state_dir
    ),
    "call_windows": lambda streaming, static, state_dir: monitoring.call_windows(
        streaming.stream("responses"), static.runs, state_dir
    ),
    "run_progress": lambda streaming, static, state_dir: monitoring.run_progress(
        streaming.stream("collector_runs"), streaming.stream("responses"), state_dir
    ),
    "outage_sessions": lambda streaming, static, state_dir: monitoring.outage_sessions(
        streaming.stream("responses"), static.runs, state_dir
    ),
    "count_alerts": lambda streaming, static, state_dir: monitoring.count_alerts(
        streaming.stream("responses"), state_dir, usual_delay=timedelta(hours=3)
    ),
}


def _run_with_restarts(
    build_job: Callable[[], StreamJob], write_delivery: Callable[[int], None]
) -> DataFrame:
    for delivery in range(NUM_DELIVERIES):
        write_delivery(delivery)
        if delivery == 1:
            _fail_before_checkpoint(build_job())
        result = build_job().catch_up()
    return result


def _fail_before_checkpoint(job: StreamJob) -> None:
    def write_batch_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.on_batch(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, on_batch=write_batch_then_fail).catch_up()


def _get_delivery_rows(table_name: str, delivery: int) -> list[tuple]:
    rows = odd_tables()[table_name]
    return Random(6).sample(rows, len(rows))[delivery::NUM_DELIVERIES]


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_and_restarts(spark, odd_dir, tmp_path, name):
    def write_delivery(delivery: int) -> None:
        for table_name, schema in TABLE_SCHEMAS.items():
            write_parquet(
                tmp_path / f"{table_name}.parquet" / f"{delivery}.parquet",
                schema,
                _get_delivery_rows(table_name, delivery),
            )

    def build_job() -> StreamJob:
        return JOBS[name](
            Tables(spark, str(tmp_path)),
            Tables(spark, odd_dir),
            str(tmp_path / "state"),
        )

    assert_matches_sql(
        _run_with_restarts(build_job, write_delivery),
        odd_dir,
        getattr(streams, f"STREAM_{name.upper()}_SQL"),
    )


@pytest.mark.parametrize("name", ["outage_sessions", "count_alerts"])
def test_state_persists_across_batches_in_event_time_order(
    spark, odd_dir, tmp_path, name
):
    rows = sorted(odd_tables()["responses"], key=lambda row: row[3])
    batch_size = len(rows) // 4 + 1
    for start in range(0, len(rows), batch_size):
        write_parquet(
            tmp_path / f"responses.parquet/{start}",
            TABLE_SCHEMAS["responses"],
            rows[start : start + batch_size],
        )
        result = JOBS[name](
            Tables(spark, str(tmp_path)),
            Tables(spark, odd_dir),
            str(tmp_path / "state"),
        ).catch_up()
    assert_matches_sql(result, odd_dir, getattr(streams, f"STREAM_{name.upper()}_SQL"))


@pytest.mark.parametrize(
    "job, calls_shown",
    [(monitoring.call_windows, 2 * 501), (monitoring.run_progress, 501)],
)
def test_input_watermarks_bound_state_size(spark, tmp_path, job, calls_shown):
    old_ts = utc("2025-08-01T06:00")
    new_ts = utc("2025-08-09T06:00")
    calls = [(1, f"city {n}", "cafes", old_ts, "{}", None) for n in range(500)] + [
        (2, "Holm", "cafes", new_ts, "{}", None)
    ]
    runs = [(1, "a", old_ts, "dated", None), (2, "a", new_ts, "dated", None)]
    for name, rows in (("responses", calls), ("collector_runs", runs)):
        write_parquet(tmp_path / f"{name}.parquet", TABLE_SCHEMAS[name], rows)

    tables = Tables(spark, str(tmp_path))
    runs_stream = tables.stream("collector_runs").withWatermark("started_at", "3 days")
    stream_job = job(
        responses=tables.stream("responses").withWatermark("requested_at", "3 days"),
        runs=runs_stream if job is monitoring.run_progress else tables.runs,
        folder=str(tmp_path / "state"),
    )
    query = stream_job.start()
    query.awaitTermination()
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        < 20
    )
    assert (
        sum(count for (count,) in collect_rows(stream_job.result(), "calls"))
        == calls_shown
    )


def test_dashboard_refresh_ingests_landing_files_across_restarts(
    spark, odd_dir, settings
):
    tables = Tables(spark, odd_dir)
    inherited_tables = {
        "inherited_history": "raw_maps_data",
        "inherited_ledger": "processed_files",
    }
    settings = replace(
        settings,
        **{setting: (tables.path(name),) for setting, name in inherited_tables.items()},
    )
    landing_folder = LandingFolder(spark, settings.landing, inventory=tables.snapshots)

    def write_delivery(delivery: int) -> None:
        for name, body, _ in _get_delivery_rows("snapshots", delivery):
            land(settings.landing, name, body)

    export = _run_with_restarts(
        lambda: loading.build_dashboard_refresh_job(spark, settings, landing_folder),
        write_delivery,
    )
    assert_matches_sql(
        city_shares(export), odd_dir, streams.STREAM_DASHBOARD_REFRESH_SQL
    )
    records = read_records(spark, settings.history)
    assert_matches_sql(
        records, odd_dir, f"SELECT {', '.join(records.columns)} {BACKLOG_RECORDS_SQL}"
    )


def test_dashboard_refresh_does_not_double_count_interrupted_backfill(
    spark, settings, monkeypatch
):
    land(
        settings.landing,
        "a/maps_data/2025-08-01/maps_data.json",
        {"Holm": {"cafes": {"count": 3}}},
    )
    with monkeypatch.context() as patch:
        patch.setattr(ingest.Load, "mark", lambda _: None)
        ingest.ingest_backfill(spark, settings)
    assert collect_rows(
        loading.build_dashboard_refresh_job(spark, settings).catch_up(), "total_count"
    ) == [(3,)]


def test_ingest_stream_loads_late_files_and_skips_corrupt_files(spark, settings):
    names = {day: f"a b/maps_data/2025-08-0{day}/maps_data.json" for day in (1, 2, 3)}
    land(settings.landing, names[3], {"Holm": {"cafes": {"count": 3}}})
    # Simulate a corrupt file with invalid UTF-8 bytes.
    land(settings.landing, names[2], "")
    Path(settings.landing, names[2]).write_bytes(b"\xff{")
    loading.build_ingest_job(spark, settings, files_per_batch=1).catch_up()

    for name in (names[1], names[3], "a b/backup/2025-08-03/maps_data.json"):
        land(settings.landing, name, {"Holm": {"cafes": {"count": 1}}})
    history = loading.build_ingest_job(spark, settings).catch_up()

    assert_same_rows(
        history,
        [
            (names[day], epoch_nanos(f"2025-08-0{day}"), "Holm", "cafe", None, day)
            for day in (1, 3)
        ],
    )
    assert_same_rows(read_ledger(spark, settings.ledger), [(names[1],), (names[3],)])


def test_ingest_stream_loads_hidden_paths_like_backfill(spark, settings):
    names = [
        f"{folder}/2025-08-01/maps_data.json" for folder in ("a", "_x", ".x", "b/_old")
    ]
    names += [
        "c/_cafe_restaurant_data_20250801_120000.json",
        "d/2025-08-01/.maps_data.json",
    ]
    for name in names:
        land(settings.landing, name, {"Holm": {"cafes": {"count": 1}}})
    assert_same_rows(
        loading.build_ingest_job(spark, settings).catch_up().select("file_name"),
        zip(names),
    )


def test_ingest_stream_skips_duplicates_of_deleted_files_and_prunes_date_partitions(
    spark, settings
):
    def snapshot_path(collector: str, folder: str = "maps_data") -> str:
        return f"{collector}/{folder}/2025-08-02/maps_data.json"

    document = {"Holm": {"cafes": {"count": 10}}}
    land(settings.landing, snapshot_path("backfilled"), document)
    ingest.ingest_backfill(spark, settings)
    Path(settings.landing, snapshot_path("backfilled")).unlink()
    for collector, body in {"streamed": document, "unusable": "{}"}.items():
        land(settings.landing, snapshot_path(collector), body)
    loading.build_ingest_job(spark, settings).catch_up()
    for collector in ("streamed", "unusable"):
        Path(settings.landing, snapshot_path(collector)).unlink()

    for folder in (settings.ledger, settings.rejects):
        # Add a deliberately corrupt file so that any batch scanning this date partition fails.
        land(folder, "snapshot_date=2025-08-01/broken.parquet", "not Parquet")
    for collector in ("backfilled", "streamed", "unusable", "new"):
        land(settings.landing, snapshot_path(collector, "backup"), document)
    history = loading.build_ingest_job(spark, settings).catch_up()
    assert_same_rows(
        history.select("file_name"),
        zip(
            [
                snapshot_path("backfilled"),
                snapshot_path("streamed"),
                snapshot_path("new", "backup"),
            ]
        ),
    )


def test_export_and_metrics_table_include_rows_backfilled_between_stream_runs(
    spark, settings
):
    def run_stream() -> None:
        loading.build_dashboard_refresh_job(spark, settings).catch_up()

    def run_stream_with_replay() -> None:
        _fail_before_checkpoint(loading.build_dashboard_refresh_job(spark, settings))
        run_stream()

    for day, load in enumerate(
        [
            run_stream,
            lambda: ingest.ingest_backfill(spark, settings),
            run_stream_with_replay,
        ],
        start=1,
    ):
        land(
            settings.landing,
            f"a/x/2025-08-0{day}/maps_data.json",
            {"ABC"[day - 1]: {"cafes": {"count": day}}},
        )
        load()
    for output_df in (
        read_serving(spark, settings.serving),
        spark.table(f"{settings.database}.dashboard_metrics"),
    ):
        assert_same_rows(
            output_df.select("city", "total_count"), [("A", 1), ("B", 2), ("C", 3)]
        )

    (first_file,) = Path(settings.history).glob("*-01/*.parquet")
    first_file.unlink()
    assert_same_rows(
        loading.build_dashboard_refresh_job(spark, settings).result().select("city"),
        zip("BC"),
    )


def test_running_stream_refreshes_export_as_files_arrive(spark, settings):
    Path(settings.landing).mkdir(parents=True)
    job = loading.build_dashboard_refresh_job(spark, settings)
    query = job.start(every="1 second")
    try:
        for day in (1, 2):
            name = f"a/maps_data/2025-08-0{day}/maps_data.json"
            land(settings.landing, f"{name}.tmp", {"Holm": {"cafes": {"count": day}}})
            Path(settings.landing, f"{name}.tmp").rename(Path(settings.landing, name))
            deadline = time.monotonic() + 120
            while (
                collect_rows(job.result(), "total_count") != [(day,)]
                and time.monotonic() < deadline
            ):
                query.awaitTermination(1)
            assert collect_rows(job.result(), "total_count") == [(day,)]
    finally:
        query.stop()


def test_area_counts_deduplicates_large_batches_and_bounds_state_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    write_parquet(
        tmp_path / "regions.parquet",
        TABLE_SCHEMAS["regions"],
        [("Holm", "p", "a"), ("Sund", "q", "a")],
    )
    tables = Tables(spark, str(tmp_path))
    state_dir = tmp_path / "state"
    for name, venues in [("first", range(800)), ("second", range(5, 900))]:
        rows = [
            (date(2025, 8, 1), venue, "p" if venue < 10 else "q", ["cafe"], 4.0)
            for venue in venues
        ]
        write_parquet(
            tmp_path / "venues.parquet" / f"{name}.parquet",
            TABLE_SCHEMAS["venues"],
            rows * 2,
        )
        job = listings.area_counts(
            tables.stream("venues"),
            tables.regions,
            DEFAULT_CATEGORIES,
            str(state_dir),
            buckets=1,
        )
        counts = job.catch_up()

    assert_same_rows(counts.select("city", "count"), [("Holm", 10), ("Sund", 890)])
    rows_per_state_file = [
        pq.read_metadata(path).num_rows for path in state_dir.glob("seen/*/*.parquet")
    ]
    assert sum(rows_per_state_file) == 900 and max(rows_per_state_file) < 150
