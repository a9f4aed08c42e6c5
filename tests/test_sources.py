"""Tests for readers, writers and scratch storage."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from placetally import schemas
from placetally.categories import MAX_CATEGORIES, read_categories
from placetally.sources.catalog import read_regions, write_regions
from placetally.sources.history import read_history
from placetally.sources.landing import (
    LandingArchive,
    LandingFolder,
    list_snapshots,
    read_snapshots,
    write_snapshots,
)
from placetally.sources.storage import Scratch
from placetally.sources.warehouse import (
    export_serving,
    read_serving,
    replace_table,
    with_stored_position,
)
from tests.odd_tables import REGIONS
from tests.support import assert_same_rows, land, collect_rows, table, utc

FILES = [
    ("a b/maps_data/2025-08-01/maps_data.json", '{\r\n  "Å": {}\n}'),
    ("50%20+[x]*:/cafe_restaurant_data_20250801_120000.json", ""),
    ("_hidden/.maps_data.json", "{}"),
    ("notes.gz", "plain text"),
]


def test_files_round_trip_through_landing_folder_and_archive(spark, tmp_path):
    root = str(tmp_path / "landing root")
    write_snapshots(table(spark, "file_name string, body string", FILES), root)
    on_disk = {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }
    assert on_disk == {name: body.encode() for name, body in FILES}

    assert_same_rows(read_snapshots(spark, root).drop("landed_at"), FILES[:3])
    assert collect_rows(list_snapshots(spark, root, "a b/*")) == [
        (FILES[0][0], "a b", "20250801_000000", utc("2025-08-01"))
    ]
    archive = LandingArchive.pack(LandingFolder(spark, root), str(tmp_path / "archive"))
    assert_same_rows(archive.documents().drop("landed_at"), FILES)
    assert_same_rows(
        archive.unpack(str(tmp_path / "restored")).documents(),
        collect_rows(archive.documents()),
    )


def test_missing_or_undecodable_file_has_null_body(spark, tmp_path):
    (tmp_path / "binary").write_bytes(b"\xff\xfe")
    files = table(spark, schemas.LEDGER, [("binary",), ("gone",)])
    assert_same_rows(
        LandingFolder(spark, str(tmp_path)).read(files),
        [("binary", None), ("gone", None)],
    )


def test_write_snapshots_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain relative file name"):
        write_snapshots(
            table(spark, "file_name string, body string", [("../outside", "")]),
            str(tmp_path / "inside"),
        )
    assert not (tmp_path / "outside").exists()


def test_catalog_round_trip_preserves_keys(spark, tmp_path):
    write_regions(table(spark, schemas.REGIONS, REGIONS), str(tmp_path))
    assert_same_rows(read_regions(spark, str(tmp_path)), REGIONS)


def test_read_regions_accepts_single_file(spark, tmp_path):
    land(str(tmp_path), "my places/_north.json", {"Holm": "p"})
    land(str(tmp_path), "my places/south.json", {"Sund": "q"})
    assert collect_rows(
        read_regions(spark, str(tmp_path / "my places/_north.json"))
    ) == [("Holm", "p", "_north")]


def test_file_listing_for_single_collector_is_distributed_across_partitions(
    spark, tmp_path
):
    for day in range(200):
        land(str(tmp_path), f"a/maps_data/{day}/deep/er/maps_data.json", "")
    partition_ids = collect_rows(
        LandingFolder(spark, str(tmp_path)).files().selectExpr("spark_partition_id()")
    )
    assert (
        len(partition_ids) == 200 and max(map(partition_ids.count, partition_ids)) < 100
    )


def test_read_regions_raises_on_malformed_catalog(spark, tmp_path):
    land(str(tmp_path), "north.json", "[]")
    with pytest.raises(SparkRuntimeException, match="north.json"):
        read_regions(spark, str(tmp_path)).collect()


def test_read_history_applies_declared_schema_despite_schema_drift(spark, tmp_path):
    base_columns = dict(
        zip(schemas.HISTORY.names, ([123], ["Holm"], ["cafe"], [4.5], [7]))
    )
    files = {
        "untyped": base_columns | {"rating_filter": pa.nulls(1)},
        "nanoseconds": base_columns
        | {"ingestion_timestamp": pa.array([123], pa.timestamp("ns"))},
        "reversed": dict(reversed(base_columns.items())),
    }
    for name, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    history = read_history(
        spark, *(str(tmp_path / name) for name in (*files, "missing"))
    )
    assert history.schema == schemas.HISTORY
    assert_same_rows(
        history,
        [(123, "Holm", "cafe", rating_filter, 7) for rating_filter in (None, 4.5, 4.5)],
    )


def test_multi_file_export_is_sorted_and_overwrites_only_previous_export(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    rows = [
        (f"city {n}", "cafe", 0, 100, n, float(n), utc("2025-08-01"), "Cafes", 100 - n)
        for n in range(100)
    ]
    (tmp_path / "page.md").write_text("not the export")

    export = export_serving(table(session, schemas.METRICS, rows), str(tmp_path))
    assert len(export.inputFiles()) > 10
    assert_same_rows(
        with_stored_position(export).select("excellence_rank", "position"),
        zip(*[range(1, 101)] * 2),
    )

    export_serving(table(session, schemas.METRICS, []), str(tmp_path))
    empty_export = spark.read.parquet(*read_serving(spark, str(tmp_path)).inputFiles())
    assert (
        empty_export.isEmpty()
        and empty_export.schema == schemas.SERVING
        and (tmp_path / "page.md").exists()
    )


def test_replace_table_preserves_data_on_failure_and_handles_schema_change(
    spark, settings
):
    def replace(df):
        return replace_table(df, settings.database, "figures", settings.warehouse)

    replace(spark.range(3))
    failing_df = spark.range(5).filter("assert_true(id < 4) IS NULL").distinct()
    with pytest.raises(SparkRuntimeException):
        replace(failing_df)
    assert spark.table(f"{settings.database}.figures").count() == 3
    for num_rows in (1, 2, 0):
        assert replace(spark.range(num_rows)).count() == num_rows
    assert collect_rows(replace(spark.range(1).selectExpr("'a' AS name"))) == [("a",)]
    assert sorted(path.name for path in Path(settings.warehouse).iterdir()) == [
        "figures.1",
        "figures.2",
    ]


def test_scratch_cleanup_deletes_only_its_own_directory(spark):
    retained_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(2)).count() == 2
    assert (
        not Path(scratch.folder.removeprefix("file:")).exists()
        and retained_df.count() == 3
    )


def test_read_categories_rejects_table_over_size_limit(spark):
    rows = ((f"c{n}", "cafe", None, n) for n in range(MAX_CATEGORIES + 1))
    with pytest.raises(ValueError, match="at most"):
        read_categories(table(spark, schemas.CATEGORIES, rows))
