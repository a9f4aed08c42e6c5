"""Tests for running the pipeline on a legacy deployment's buckets, with responses replayed from a table."""

from pathlib import Path
from unittest.mock import Mock, create_autospec

from pyarrow import fs

from placetally import schemas
from placetally.categories import DEFAULT_CATEGORIES
from placetally.functions.file_names import is_snapshot_name
from placetally.operators.calls import get_latest_responses
from placetally.operators.collection import (
    fetch_counts,
    replay_response_source,
    with_requests,
)
from placetally.plans.collect import Collection
from placetally.plans.takeover import run_in_buckets
from placetally.sources import text_files
from placetally.sources.buckets import Buckets
from placetally.sources.history import read_records
from tests.support import assert_same_rows, land, epoch_nanos, collect_rows, table, utc

NOON = utc("2025-07-01T12:00")
REGIONS = [("Holm", "p", "a"), ("holm", "p", "a")]


def _raw_data_path(day: int) -> str:
    return f"maps_data/2025-08-0{day}/maps_data.json"


def _get_recorded_responses(spark, calls: list[tuple]):
    responses = table(
        spark, schemas.RESPONSES, ((*call[:3], NOON, *call[3:]) for call in calls * 2)
    )
    return get_latest_responses(
        responses, table(spark, schemas.REGIONS, REGIONS), DEFAULT_CATEGORIES
    )


def _run_bucketed_pipeline(
    spark, settings, buckets: Buckets, run_specs: list[tuple[str, int]]
):
    runs = [
        (run_id, collector, utc(f"2025-08-0{day}T06:00"), "dated", None)
        for run_id, (collector, day) in enumerate(run_specs)
    ]
    recorded = _get_recorded_responses(
        spark,
        [
            (1, "Holm", spec.category, '{"count": 2}', None)
            for spec in DEFAULT_CATEGORIES
        ],
    )
    runs = table(spark, schemas.RUNS, runs)
    response_source = replay_response_source(recorded)
    return run_in_buckets(runs, buckets.regions(), response_source, buckets, settings)


def test_replay_returns_latest_successful_response_or_error_when_missing(spark):
    outcomes = [
        ("Holm", '{"count": 1}', None),
        ("holm", '{"count": 2}', None),
        ("Holm", "{}", ""),
        ("holm", "{", None),
    ]
    calls = [
        (run_id, city, "cafes", *outcome)
        for run_id, (city, *outcome) in enumerate(outcomes)
    ]
    recorded = _get_recorded_responses(
        spark,
        [
            *calls,
            (9, "Holm", "restaurants", None, "500"),
            (9, "Other", "cafes", "{}", None),
        ],
    )
    assert_same_rows(
        recorded.select("run_id", "failures_since"),
        [(1, 2), (None, 1), (None, 0), (None, 0)],
    )

    requests = with_requests(
        table(spark, schemas.REGIONS, REGIONS[:1]), DEFAULT_CATEGORIES
    )
    replayed = fetch_counts(requests, replay_response_source(recorded)).select(
        "count", "error"
    )
    assert_same_rows(replayed, [(2, None), *[(None, "no recorded answer")] * 3])


def test_newer_existing_snapshot_takes_precedence_over_run_output(spark, settings):
    files = {
        "catalog.json": {"Holm": "p"},
        _raw_data_path(2): {"Holm": {"cafes": {"count": 7}}},
    }
    for name, content in files.items():
        land(settings.landing, f"a/{name}", content)
    land(settings.landing, "a/processed_files/x.processed", "")
    land(settings.landing, "b/catalog.json", {"holm": "p"})
    land(settings.landing, "b/cafe_restaurant_data_backup.json", "")

    assert_same_rows(
        _run_bucketed_pipeline(
            spark,
            settings,
            Buckets(spark, settings.landing),
            [("a", 1), ("a", 2), ("a", 3), ("b", 1)],
        ),
        [
            *[
                ("a", _raw_data_path(1), "waiting", 0, 0),
                ("a", _raw_data_path(2), "loaded", 1, 7),
                ("a", _raw_data_path(3), "loaded", 4, 8),
            ],
            *[("a", "x", "gone", 0, 0), ("b", _raw_data_path(1), "waiting", 0, 0)],
            ("b", "cafe_restaurant_data_backup.json", "waiting", 0, 0),
        ],
    )
    timestamps_by_file = dict(
        collect_rows(
            read_records(spark, settings.history), "file_name", "ingestion_timestamp"
        )
    )
    assert timestamps_by_file == {
        f"a/{_raw_data_path(2)}": epoch_nanos("2025-08-01T06:00"),
        f"a/{_raw_data_path(3)}": epoch_nanos("2025-08-03T06:00"),
    }


def test_single_bucket_rerun_is_idempotent_when_processed_marker_is_missing(
    spark, settings, monkeypatch
):
    land(settings.landing, "catalog.json", {"Holm": "p"})
    bucket = Buckets(spark, settings.landing, "a")
    with monkeypatch.context() as patch:
        patch.setattr(Buckets, "mark", lambda *_: None)
        _run_bucketed_pipeline(spark, settings, bucket, [("a", 1)])

    assert collect_rows(
        _run_bucketed_pipeline(spark, settings, bucket, [("a", 1)])
    ) == [("a", _raw_data_path(1), "loaded", 4, 8)]
    assert (
        Path(
            settings.landing, f"processed_files/{_raw_data_path(1)}.processed"
        ).read_bytes()
        == b""
    )
    assert read_records(spark, settings.history).count() == 4


def test_report_matches_bucket_state_with_one_listing_and_one_members_join(
    spark, settings, monkeypatch
):
    land(settings.landing, "a/catalog.json", {"Holm": "p"})
    land(settings.landing, f"a/processed_files/{_raw_data_path(1)}.processed", "")
    buckets = Buckets(spark, settings.landing)
    for cls, method in [(Buckets, Buckets.files), (Collection, Collection.members)]:
        monkeypatch.setattr(
            cls, method.__name__, create_autospec(method, side_effect=method)
        )

    invalid_collector_runs = [("no catalog", 1), ("with/slash", 1), (None, 1)]
    report = _run_bucketed_pipeline(
        spark,
        settings,
        buckets,
        [("a", 1), ("a", 2), ("a", 2), *invalid_collector_runs],
    )
    assert Buckets.files.call_count == Collection.members.call_count == 1

    expected = [
        ("a", _raw_data_path(1), "already_processed", 0, 0),
        ("a", _raw_data_path(2), "loaded", 4, 8),
    ]
    assert_same_rows(report.filter("collector = 'a'"), expected)
    files = buckets.files()
    flags = report.selectExpr(
        "collector", "name", "status != 'gone'", "status != 'waiting'"
    )
    assert_same_rows(flags, collect_rows(files.filter(is_snapshot_name(files["name"]))))


def test_catalog_discovery_does_not_list_snapshot_directories(spark, tmp_path):
    land(str(tmp_path), "a/catalog.json", {"Holm": "p"})
    for ignored_path in ("catalog.json", "b/old/catalog.json", "c/catalog.json/part"):
        land(str(tmp_path), ignored_path, {"Stray": "q"})
    # Create a symlink loop so that any attempt to list this directory fails.
    (tmp_path / "a/maps_data").mkdir()
    (tmp_path / "a/maps_data/loop").symlink_to("loop")

    assert_same_rows(Buckets(spark, str(tmp_path)).regions(), REGIONS[:1])
    assert_same_rows(Buckets(spark, str(tmp_path / "a"), "a").regions(), REGIONS[:1])


def test_write_file_uses_temp_file_only_for_non_empty_content(tmp_path):
    file_system = Mock(wraps=fs.LocalFileSystem())
    path = tmp_path / "new" / "file"
    for chunks, expected_total_moves in [
        ([""], 0),
        (["", "", "x"], 1),
        ([], 1),
        (["y"], 2),
    ]:
        text_files._write_file(file_system, str(path), iter(chunks), ("", "", ""))
        assert (path.read_text(), file_system.move.call_count) == (
            "".join(chunks),
            expected_total_moves,
        )
