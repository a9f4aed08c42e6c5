"""Tests that publishing is incremental and preserves the last published metrics on failure."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from placetally import schemas
from placetally.plans import publish
from placetally.plans.maintenance import sync_with_catalog
from placetally.plans.refresh import daily_refresh_from_venues
from placetally.sources import incremental
from placetally.sources.history import read_history
from placetally.sources.warehouse import export_serving, read_serving
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    table,
    write_parquet,
)


def _write_history_file(settings, day: int, *counts: int, name: str = "rows") -> None:
    rows = [(day, "Holm", "cafe", None, count) for count in counts]
    write_parquet(
        Path(settings.history, f"snapshot_date=2025-08-0{day}", f"{name}.parquet"),
        schemas.HISTORY,
        rows,
    )


def _load_table_counts(spark, settings) -> list[int]:
    return sorted(
        count for (count,) in collect_rows(publish.load_table(spark, settings), "count")
    )


def test_daily_refresh_does_not_reprocess_previous_day(spark, settings):
    regions_df = table(spark, schemas.REGIONS, [("Holm", "p", "a")])
    listings = [
        (date(2025, 8, day), venue, "p", ["cafe"], 4.5)
        for day in (1, 2)
        for venue in range(day)
    ]
    daily_refresh_from_venues(
        table(spark, schemas.VENUES, listings[:1]), regions_df, settings
    )
    initial_mtimes = get_file_mtimes(settings.landing) | get_file_mtimes(
        f"{settings.warehouse}/{settings.table}.parts"
    )

    export_df = daily_refresh_from_venues(
        table(spark, schemas.VENUES, listings), regions_df, settings
    )
    assert (
        len(initial_mtimes) > 1
        and initial_mtimes.items()
        <= get_file_mtimes(Path(settings.landing).parent).items()
    )
    stored_df = spark.table(f"{settings.database}.{settings.table}").select(
        *schemas.HISTORY.names
    )
    assert_same_rows(
        stored_df, collect_rows(publish.read_full_history(spark, settings))
    )
    assert collect_rows(export_df, "total_count") == [(2,)]


def test_threshold_without_matching_category_is_rejected_before_collection(
    spark, settings
):
    venues_df = table(spark, schemas.VENUES, [])
    regions_df = table(spark, schemas.REGIONS, [])
    with pytest.raises(ValueError, match="no category asks"):
        daily_refresh_from_venues(
            venues_df, regions_df, replace(settings, threshold=4.0)
        )


def test_load_table_reconciles_table_with_source_history(spark, settings):
    name = f"{settings.database}.{settings.table}"
    spark.sql(
        f"CREATE DATABASE {settings.database} LOCATION :path",
        {"path": settings.warehouse},
    )
    spark.range(3).write.saveAsTable(name)
    _write_history_file(settings, 1, 1, 1)
    _write_history_file(settings, 2, 2)
    assert _load_table_counts(spark, settings) == [1, 1, 2]

    _write_history_file(settings, 2, 3, name="late")
    spark.sql(
        f"INSERT INTO {name} VALUES (1, 'x', 'x', null, 8, '2025-08-01'), (1, 'x', 'x', null, 9, 'foreign')"
    )
    assert _load_table_counts(spark, settings) == [1, 1, 2, 3]

    other_settings = replace(settings, history=f"{settings.history}-other")
    _write_history_file(other_settings, 2)
    assert _load_table_counts(spark, other_settings) == []
    assert _load_table_counts(spark, settings) == [1, 1, 2, 3]


def test_load_table_creates_one_partition_per_new_date(spark, settings):
    for day in range(1, 10):
        _write_history_file(settings, day, day)
    publish.load_table(spark, settings)
    stored_df = spark.table(f"{settings.database}.{settings.table}").select(
        "part", "count"
    )
    assert_same_rows(stored_df, [(f"2025-08-0{day}", day) for day in range(1, 10)])


def test_missing_history_or_failed_write_preserves_published_metrics(
    spark, settings, monkeypatch
):
    def write_and_fail(df, path):
        df.write.parquet(path)
        raise OSError("stopped by the test")

    _write_history_file(settings, 1, 5)
    publish.publish(spark, settings)
    for invalid_override in (
        {"history": f"{settings.history}x"},
        {"inherited_history": (f"{settings.history}x",)},
    ):
        with pytest.raises(FileNotFoundError):
            publish.publish(spark, replace(settings, **invalid_override))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental, "replace_parquet", write_and_fail)
        export_serving(table(spark, schemas.METRICS, []), settings.serving)

    assert collect_rows(read_serving(spark, settings.serving), "total_count") == [(5,)]
    for name in (settings.table, "dashboard_metrics"):
        assert spark.table(f"{settings.database}.{name}").count() == 1
    _write_history_file(settings, 2, 6)
    assert collect_rows(publish.publish(spark, settings), "total_count") == [(6,)]


def test_sync_keeps_one_name_per_region_and_accounts_for_every_row(
    spark, settings, tmp_path
):
    regions_df = table(spark, schemas.REGIONS, [("Holm", "p", "a"), ("holm", "p", "a")])
    loads = [
        (1, "Holm"),
        (1, "Holm"),
        (2, "holm"),
        (1, "holm"),
        (None, "Holm"),
        (1, "Gone"),
        (1, None),
    ]
    write_parquet(
        Path(settings.history),
        schemas.HISTORY,
        ((*load, "cafe", None, 3) for load in loads),
    )
    first_target = str(tmp_path / "once")
    second_target = str(tmp_path / "twice")

    assert collect_rows(
        sync_with_catalog(regions_df, settings, first_target),
        "city",
        "ingestion_timestamp",
    ) == [("Holm", 2)]
    reasons = ["counted_twice", "no_timestamp", "not_in_catalog", "not_in_catalog"]
    rejected_df = spark.read.parquet(f"{first_target}/set_aside").select(
        "ingestion_timestamp", "city", "reason"
    )
    assert_same_rows(
        rejected_df, [(*load, reason) for load, reason in zip(loads[3:], reasons)]
    )
    sync_with_catalog(
        regions_df, replace(settings, history=f"{first_target}/history"), second_target
    )
    assert_same_rows(
        read_history(spark, f"{second_target}/history"),
        [(ts, "Holm", "cafe", None, 3) for ts in (1, 1, 2)],
    )
