"""Tests for batch ingestion: file selection and idempotency across interruptions and reruns."""

from dataclasses import replace
from pathlib import Path

import pytest

from placetally import schemas
from placetally.plans import ingest
from placetally.plans.publish import read_full_history
from placetally.sources.history import read_ledger, read_rejects
from tests.support import (
    assert_same_rows,
    land,
    epoch_nanos,
    collect_rows,
    utc,
    write_parquet,
)

NOW = utc("2025-08-03T06:00")


def _make_file_name(collector: str, day: int) -> str:
    return f"{collector}/maps_data/2025-08-{day:02}/maps_data.json"


def _make_cafe_snapshot(count: int, city: str = "Holm") -> dict:
    return {city: {"cafes": {"count": count}}}


def _read_history_counts(spark, settings) -> list[int]:
    return sorted(
        count for (count,) in collect_rows(read_full_history(spark, settings), "count")
    )


def _raise_interrupted(*_):
    raise InterruptedError


def test_loads_only_latest_file_exactly_once(spark, settings):
    land(settings.landing, _make_file_name("a", 1), _make_cafe_snapshot(1))
    land(settings.landing, _make_file_name("a", 2), _make_cafe_snapshot(2))
    assert collect_rows(ingest.ingest_latest(spark, settings, NOW)) == [
        ("a", _make_file_name("a", 2), "loaded")
    ]

    land(settings.landing, _make_file_name("a", 2), _make_cafe_snapshot(3))
    assert collect_rows(ingest.ingest_latest(spark, settings)) == [
        ("a", _make_file_name("a", 2), "already_processed")
    ]
    assert collect_rows(read_full_history(spark, settings)) == [
        (epoch_nanos("2025-08-03T06:00"), "Holm", "cafe", None, 2)
    ]


def test_invalid_file_is_not_marked_processed_until_fixed(spark, settings):
    # The truncated JSON is synthetic test data.
    bodies = {
        "cut": '{"Holm": {"caf',
        "empty": "",
        "failed": {"Holm": {"error": None, "cafes": {"count": 1}}},
    }
    for collector, body in bodies.items():
        land(settings.landing, _make_file_name(collector, 1), _make_cafe_snapshot(9))
        land(settings.landing, _make_file_name(collector, 2), body)
    land(settings.landing, "stray/notes.txt", "nothing")
    statuses = dict(
        collect_rows(ingest.ingest_latest(spark, settings, NOW), "collector", "status")
    )
    assert statuses == {
        "cut": "malformed",
        "empty": "malformed",
        "failed": "no_records",
        "stray": "no_file",
    }
    assert (
        _read_history_counts(spark, settings) == []
        and read_ledger(spark, settings.ledger).isEmpty()
    )

    land(settings.landing, _make_file_name("cut", 2), _make_cafe_snapshot(4))
    ingest.ingest_latest(spark, settings, NOW)
    assert _read_history_counts(spark, settings) == [4]
    reasons = ["malformed_file", "malformed_file", "city_error", "no_records"]
    assert_same_rows(
        read_rejects(spark, settings.rejects).select("reason"), zip(reasons)
    )


@pytest.mark.parametrize("load", [ingest.ingest_latest, ingest.ingest_backfill])
@pytest.mark.parametrize("step", ["append_history", "mark_processed"])
def test_restart_completes_load_without_duplicates(
    spark, settings, monkeypatch, load, step
):
    existing_rows = [(1, "Holm", "cafe", None, 7)] * 2
    write_parquet(
        Path(settings.history, "older.parquet"), schemas.HISTORY, existing_rows
    )
    land(settings.landing, _make_file_name("a", 1), _make_cafe_snapshot(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, step, _raise_interrupted)
        load(spark, settings)
    assert read_ledger(spark, settings.ledger).isEmpty()

    land(settings.landing, _make_file_name("b", 1), _make_cafe_snapshot(2, "Sund"))
    load(spark, settings)
    assert _read_history_counts(spark, settings) == [1, 2, 7, 7]
    assert_same_rows(
        read_ledger(spark, settings.ledger),
        [(_make_file_name("a", 1),), (_make_file_name("b", 1),)],
    )


def test_backfill_derives_timestamps_from_file_names_and_skips_duplicates(
    spark, settings
):
    duplicate_file = "a/backup/2025-08-02/maps_data.json"
    undated_file = "a/cafe_restaurant_data_backup.json"
    land(settings.landing, _make_file_name("a", 2), _make_cafe_snapshot(2))
    ingest.ingest_backfill(spark, settings)
    for name in (_make_file_name("a", 1), duplicate_file, undated_file):
        land(settings.landing, name, _make_cafe_snapshot(1))

    assert_same_rows(
        ingest.ingest_backfill(spark, settings),
        [
            (_make_file_name("a", 1), "loaded", epoch_nanos("2025-08-01"), 1, 1),
            (_make_file_name("a", 2), "already_processed", None, 0, None),
            (duplicate_file, "copy", None, 0, None),
            (undated_file, "bad_name", None, 0, None),
        ],
    )
    assert _read_history_counts(spark, settings) == [1, 2]
    assert dict(
        collect_rows(read_rejects(spark, settings.rejects), "file_name", "reason")
    ) == {
        duplicate_file: "copy",
        undated_file: "bad_name",
    }


def test_pattern_matches_by_prefix(spark, settings):
    for count, collector in enumerate(["north-1", "north-2", "south"]):
        land(
            settings.landing, _make_file_name(collector, 1), _make_cafe_snapshot(count)
        )
    ingest.ingest_latest(
        spark, replace(settings, pattern="north*/never-matched.json"), NOW
    )
    assert _read_history_counts(spark, settings) == [0, 1]


def test_missing_landing_directory_raises(spark, settings):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_latest(spark, settings)


def test_single_file_history_must_be_configured_as_inherited(spark, settings, tmp_path):
    legacy_path = tmp_path / "older.parquet"
    write_parquet(legacy_path, schemas.HISTORY, [(1, "Holm", "cafe", None, 7)])
    land(settings.landing, _make_file_name("a", 1), _make_cafe_snapshot(1))
    with pytest.raises(ValueError, match="inherited history"):
        ingest.ingest_latest(spark, replace(settings, history=str(legacy_path)))

    inherited_history_settings = replace(
        settings, inherited_history=(str(legacy_path),)
    )
    ingest.ingest_latest(spark, inherited_history_settings)
    assert _read_history_counts(spark, inherited_history_settings) == [1, 7]
