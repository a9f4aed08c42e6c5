"""End-to-end CLI tests, from arguments to stored results. The service and its access key are fake."""

import json
from datetime import date
from pathlib import Path

import pytest

from placetally import cli, schemas
from placetally.queries.dashboard import KPI_METRICS_SQL
from tests.support import assert_matches_sql, land, collect_rows, write_parquet

SERVICE_ARGS = ["--endpoint", "https://counts.example.invalid", "--quota", "1000"]


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    def run_command(command: str, *args: str):
        report_path = str(tmp_path_factory.mktemp("report") / command)
        cli.main(
            [
                command,
                *args,
                "--root",
                str(tmp_path),
                "--database",
                "commands",
                "--output",
                report_path,
            ]
        )
        return spark.read.parquet(report_path)

    return run_command


@pytest.fixture
def catalog(tmp_path) -> list[str]:
    land(str(tmp_path), "catalog/north.json", {"Holm": "p1", "Sund": "p2"})
    return ["--catalog", str(tmp_path / "catalog")]


def test_refresh_calls_service_and_outputs_kpis(run, catalog, monkeypatch):
    monkeypatch.setattr(
        cli, "http_fetch", lambda *_: lambda body, timeout: json.dumps({"count": "600"})
    )
    kpis = dict(
        collect_rows(
            run("refresh", *catalog, *SERVICE_ARGS, "--now", "2025-08-02T06:00")
        )
    )
    assert (kpis["total_cafes"], kpis["last_updated_formatted"]) == (
        "1,200",
        "2025-08-02",
    )


def test_pipeline_stages_can_run_individually(run, catalog, monkeypatch, tmp_path):
    monkeypatch.setattr(
        cli, "http_fetch", lambda *_: lambda body, timeout: json.dumps({"count": 7})
    )
    assert collect_rows(
        run("collect", "Sund", *catalog, *SERVICE_ARGS), "status", "records"
    ) == [("landed", 4)]
    assert collect_rows(run("ingest"), "status") == [("loaded",)]
    assert collect_rows(run("backfill"), "status") == [("already_processed",)]
    assert dict(collect_rows(run("publish")))["total_cafes"] == "7"
    assert collect_rows(run("watch"), "city", "total_count") == [("Sund", 7)] * 2

    def make_target_args(name: str) -> list[str]:
        return ["--target", str(tmp_path / name)]

    assert set(
        collect_rows(
            run("validate", *catalog, *make_target_args("audit")), "violations"
        )
    ) == {(0,)}
    assert collect_rows(run("clean", *make_target_args("clean")), "rows_kept") == [(4,)]
    assert collect_rows(run("scrub", *make_target_args("scrubbed")), "leaks") == [(0,)]
    assert run("archive", *make_target_args("archive")).count() == 1


def test_refresh_from_venues(run, catalog, tmp_path):
    venues = tmp_path / "venues.parquet"
    write_parquet(
        venues,
        schemas.VENUES,
        [(date(2025, 8, 1), n, "p1", ["cafe"], 4.2 + n / 10) for n in (0, 1, 2, 5)],
    )
    kpis = dict(
        collect_rows(run("refresh-from-venues", *catalog, "--venues", str(venues)))
    )
    assert (kpis["avg_cafe_top_rated"], kpis["avg_restaurant_top_rated"]) == (
        "25.0%",
        None,
    )


def test_single_collector_with_catalog_file_and_custom_threshold(
    run, catalog, tmp_path
):
    venues = tmp_path / "venues.parquet"
    ratings = enumerate([4.9, 4.2, 3.0])
    write_parquet(
        venues,
        schemas.VENUES,
        [(date(2025, 8, 1), n, "p1", ["cafe"], rating) for n, rating in ratings],
    )
    options = [
        "--catalog",
        f"{catalog[1]}/north.json",
        "--single-collector",
        "--threshold",
        "4.0",
    ]
    assert (
        dict(
            collect_rows(run("refresh-from-venues", *options, "--venues", str(venues)))
        )["avg_cafe_top_rated"]
        == "66.7%"
    )
    assert (tmp_path / "landing/maps_data/2025-08-01/maps_data.json").exists()


def test_clean_reads_inherited_history(run, tmp_path):
    write_parquet(
        tmp_path / "older.parquet", schemas.HISTORY, [(1, "Holm", "cafe", None, 7)]
    )
    report = run(
        "clean",
        "--inherited-history",
        str(tmp_path / "older.parquet"),
        "--target",
        str(tmp_path / "clean"),
    )
    assert collect_rows(report, "count_sum") == [(7,)]


@pytest.mark.parametrize(
    "key, city, problem",
    [("", "Holm", "missing settings: access key"), ("k", "holm", "no city")],
)
def test_collect_fails_fast_with_error_message(
    run, catalog, monkeypatch, capsys, tmp_path, key, city, problem
):
    monkeypatch.setenv(cli.KEY_VARIABLE, key)
    with pytest.raises(SystemExit, match="1"):
        run("collect", city, *catalog, *SERVICE_ARGS)
    assert problem in capsys.readouterr().err and not Path(tmp_path, "landing").exists()


def test_validate_fails_when_history_is_missing(run, catalog, capsys, tmp_path):
    with pytest.raises(SystemExit, match="1"):
        run("validate", *catalog, "--target", str(tmp_path / "audit"))
    assert "no such file or folder" in capsys.readouterr().err


def test_query_by_name(spark, small_dir, tmp_path):
    cli.main(
        [
            "query",
            "kpi_metrics",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), small_dir, KPI_METRICS_SQL
    )
