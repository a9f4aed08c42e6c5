"""Tests for the output and overwrite protection of the repair and audit jobs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from placetally import schemas
from placetally.categories import DEFAULT_CATEGORIES
from placetally.operators import partitioning
from placetally.plans.maintenance import (
    clean_history,
    import_markers,
    scrub_snapshots,
    sync_with_catalog,
    validate_history,
)
from tests.support import (
    assert_same_rows,
    land,
    epoch_nanos,
    collect_rows,
    table,
    utc,
    write_parquet,
)

LOAD_TIMESTAMP = epoch_nanos("2025-08-01T06:00")
VALID_ROW = (LOAD_TIMESTAMP, "Holm", "cafe", None, 5)


def test_cleanup_overwrites_output_and_preserves_source(spark, tmp_path):
    source = tmp_path / "source.parquet"
    target = tmp_path / "clean"
    write_parquet(
        source, schemas.HISTORY, [(epoch_nanos("2025-07-01"), "Old", "cafe", None, 1)]
    )
    clean_history(spark, [str(source)], str(target))

    negative_row = (LOAD_TIMESTAMP, "Holm", "cafe", 4.5, -1)
    undated_row = (None, "Holm", "cafe", None, 1)
    write_parquet(
        source,
        schemas.HISTORY,
        [VALID_ROW, VALID_ROW, negative_row, negative_row, undated_row],
    )
    original_bytes = source.read_bytes()
    report_df = clean_history(spark, [str(source)], str(target))

    assert_same_rows(
        report_df, [(date(2025, 8, 1), 4, 2, 1, 1, 5), (None, 1, 1, 0, 0, 0)]
    )
    assert [path.name for path in target.glob("history/load_date=*")] == [
        "load_date=2025-08-01"
    ]
    quarantined = [(*negative_row, "negative_count")] * 2 + [
        (*undated_row, "null_timestamp")
    ]
    assert_same_rows(
        spark.read.parquet(f"{target}/quarantine").drop("load_date"), quarantined
    )
    assert source.read_bytes() == original_bytes


def test_cleanup_rejects_missing_source_and_overlapping_target(spark, tmp_path):
    source = tmp_path / "history"
    with pytest.raises(FileNotFoundError):
        clean_history(spark, [str(source)], str(tmp_path / "clean"))
    write_parquet(source / "part.parquet", schemas.HISTORY, [VALID_ROW])
    with pytest.raises(ValueError, match="overlaps"):
        clean_history(spark, [str(source)], str(tmp_path))


@pytest.mark.parametrize(
    "job, folder",
    [
        ("clean", "history"),
        ("clean", "quarantine"),
        ("sync", "history"),
        ("sync", "set_aside"),
        ("audit", "violations"),
    ],
)
def test_job_does_not_overwrite_unrelated_directory(
    spark, settings, tmp_path, job, folder
):
    target = str(tmp_path / "shared")
    regions_df = table(spark, schemas.REGIONS, [("Holm", "p", "a")])
    write_parquet(Path(settings.history, "part.parquet"), schemas.HISTORY, [VALID_ROW])
    land(target, f"{folder}/notes.txt", "kept")
    jobs = {
        "clean": lambda: clean_history(spark, [settings.history], target),
        "sync": lambda: sync_with_catalog(regions_df, settings, target),
        "audit": lambda: validate_history(
            table(spark, schemas.HISTORY, [VALID_ROW]),
            regions_df,
            DEFAULT_CATEGORIES,
            target,
        ),
    }
    with pytest.raises(ValueError, match="not this job's earlier output"):
        jobs[job]()
    assert Path(target, folder, "notes.txt").exists()


def test_validation_writes_each_violation_with_its_rule(spark, tmp_path):
    invalid_row = (LOAD_TIMESTAMP, "Sund", "bar", None, None)
    history_df = table(
        spark,
        schemas.HISTORY,
        [VALID_ROW, VALID_ROW, (LOAD_TIMESTAMP, "Holm", "cafe", 4.5, 11), invalid_row],
    )
    regions_df = table(spark, schemas.REGIONS, [("Holm", "p", "a")])
    validate_history(history_df, regions_df, DEFAULT_CATEGORIES, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/violations"),
        [
            ("repeated_key", LOAD_TIMESTAMP, "Holm", "cafe", None, 10, 1),
            ("excellent_above_total", LOAD_TIMESTAMP, "Holm", "cafe", 4.5, 11, 1),
            *(
                (rule, *invalid_row, 1)
                for rule in ("null_count", "unknown_city", "unknown_category")
            ),
        ],
    )


def test_scrub_masks_access_keys_and_never_overwrites(spark, tmp_path):
    # This is a dummy access key.
    snapshots_df = table(
        spark,
        schemas.SNAPSHOTS,
        [("a", "x?key=MADE-UP y&key=MADE-UP", utc("2025-08-01"))],
    )
    first_target = str(tmp_path / "once")
    second_target = str(tmp_path / "twice")
    assert collect_rows(
        scrub_snapshots(snapshots_df, first_target), "leaks", "distinct_keys"
    ) == [(2, 1)]

    scrubbed_df = spark.read.parquet(first_target)
    assert "MADE-UP" not in str(collect_rows(scrubbed_df))
    assert collect_rows(scrubbed_df, "file_name", "body") == [
        ("a", "x?key=*** y&key=***")
    ]
    assert collect_rows(scrub_snapshots(scrubbed_df, second_target), "leaks") == [(0,)]
    with pytest.raises(AnalysisException, match="already exists"):
        scrub_snapshots(snapshots_df, first_target)


def test_import_markers_is_idempotent_with_markers_in_ledger_directory(spark, tmp_path):
    names = [
        "maps_data/2025-08-01/maps_data.json",
        "cafe_restaurant_data_20250801_120000.json",
    ]
    for name in names:
        land(str(tmp_path), f"{name}.processed", "")
    for _ in range(2):
        assert_same_rows(
            import_markers(spark, str(tmp_path), str(tmp_path)), zip(names)
        )


def test_cleanup_splits_large_partition_into_bounded_tasks_and_deduplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200)
    large_partition = [
        (LOAD_TIMESTAMP, "Holm", "cafe", None, count) for count in range(1000)
    ]
    small_partition = [
        (epoch_nanos("2025-08-02"), "Holm", "cafe", None, count) for count in range(20)
    ]
    write_parquet(
        tmp_path / "source.parquet",
        schemas.HISTORY,
        (large_partition + small_partition) * 2,
    )
    report_df = clean_history(
        spark, [str(tmp_path / "source.parquet")], str(tmp_path / "clean")
    )

    def count_rows_per_file(day: str) -> list[int]:
        return [
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob(f"clean/history/load_date={day}/*.parquet")
        ]

    assert_same_rows(
        report_df.select("repeats_dropped", "rows_kept"), [(1000, 1000), (20, 20)]
    )
    assert max(count_rows_per_file("2025-08-01")) <= 200 and count_rows_per_file(
        "2025-08-02"
    ) == [20]


def test_sync_handles_nulls_duplicates_and_shared_regions(spark, settings, tmp_path):
    def make_row(ts: int | None, city: str | None) -> tuple:
        return ts, city, None, None, None

    places = [
        ("A", "p"),
        ("B", "p"),
        ("C", "p"),
        ("D", "q"),
        ("E", None),
        ("F", None),
        (None, "r"),
        *[("G", "s")] * 2,
    ]
    cities_by_ts = {1: "ABCDDEF", 2: "BBCCF", 3: "CGX", None: "ABDX"}
    history = [
        make_row(1, None),
        *(make_row(ts, city) for ts, cities in cities_by_ts.items() for city in cities),
    ]
    write_parquet(Path(settings.history, "part.parquet"), schemas.HISTORY, history)
    target = tmp_path / "synced"
    sync_with_catalog(
        table(spark, schemas.REGIONS, ((*place, "a") for place in places)),
        settings,
        str(target),
    )

    expected = {1: "ADDE", 2: "AAE", 3: "AGG"}
    assert_same_rows(
        spark.read.parquet(f"{target}/history"),
        (make_row(ts, city) for ts in expected for city in expected[ts]),
    )
    assert_same_rows(
        spark.read.parquet(f"{target}/set_aside"),
        [
            *(
                (*make_row(*duplicate), "counted_twice")
                for duplicate in [(1, "B"), (1, "C"), (1, "F"), (2, "C"), (2, "C")]
            ),
            *(
                (*make_row(*unmatched), "not_in_catalog")
                for unmatched in [(1, None), (3, "X")]
            ),
            *((*make_row(None, city), "no_timestamp") for city in "ABDX"),
        ],
    )
