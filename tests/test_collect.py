"""Tests for calling the service and writing responses to the landing zone. The service and its access key are fake."""

import io
import json
import time
import urllib.error
import urllib.request
import uuid
from pathlib import Path

import pytest

from placetally import schemas
from placetally.categories import DEFAULT_CATEGORIES
from placetally.functions.file_names import DATED, LEGACY
from placetally.operators.collection import fetch_counts, plan_requests, start_runs
from placetally.plans import ingest, publish, refresh
from placetally.plans.collect import collect
from placetally.settings import Settings
from placetally.sources.service import http_fetch, create_live_answer_source
from tests.support import assert_same_rows, collect_rows, table, utc

MORNING = utc("2025-08-02T06:00")


@pytest.fixture
def regions(spark):
    return table(
        spark,
        schemas.REGIONS,
        [("Holm", "p1", "a"), ('Süd "2"', "gone", "a"), ("Berg", "p3", "b")],
    )


def _make_fake_service(total: int, call_log_dir: Path | None = None):
    def fetch(body: str, timeout: float) -> str:
        if call_log_dir:
            (call_log_dir / uuid.uuid4().hex).write_text(body)
        if "gone" in body and "restaurant" in body:
            raise OSError("404 at https://counts.example.invalid/v1?key=MADE-UP")
        return json.dumps({"count": 1 if "minRating" in body else total})

    return create_live_answer_source(fetch, calls_per_second=1000)


def _read_document(settings: Settings, name: str) -> dict:
    return json.loads(Path(settings.landing, name).read_text(encoding="utf-8"))


def test_requests_are_sent_once_and_failures_are_isolated_per_city(
    spark, regions, settings, tmp_path_factory
):
    call_log_dir = tmp_path_factory.mktemp("calls")
    report = collect(
        start_runs(regions, MORNING, DATED),
        regions,
        _make_fake_service(8, call_log_dir),
        settings,
    )

    path_a, path_b = (
        f"{collector}/maps_data/2025-08-02/maps_data.json" for collector in "ab"
    )
    assert_same_rows(
        report.drop("run_id"),
        [("landed", path_a, 2, 1, 4), ("landed", path_b, 1, 0, 4)],
    )
    assert _read_document(settings, path_a) == {
        "Holm": {
            c.category: {"count": 1 if c.rating_filter else 8}
            for c in DEFAULT_CATEGORIES
        },
        'Süd "2"': {"error": "404 at https://counts.example.invalid/v1"},
    }
    bodies = [path.read_text() for path in call_log_dir.iterdir()]
    assert len(bodies) == len(set(bodies)) == 12


def test_single_city_run_writes_timestamped_file(spark, regions, settings):
    collect(
        start_runs(regions, MORNING, LEGACY, "Holm"),
        regions,
        _make_fake_service(8),
        settings,
    )
    assert [path.name for path in Path(settings.landing).iterdir()] == ["a"]
    assert list(
        _read_document(settings, "a/cafe_restaurant_data_20250802_060000.json")
    ) == ["Holm"]


def test_unknown_city_is_rejected_before_any_request(regions):
    with pytest.raises(ValueError, match="no city 'holm'"):
        start_runs(regions, MORNING, LEGACY, "holm")


def test_missing_settings_are_rejected_before_any_request():
    with pytest.raises(ValueError, match="access key"):
        http_fetch("https://counts.example.invalid", "")
    with pytest.raises(ValueError, match="landing"):
        Settings.under("root", landing="")
    with pytest.raises(ValueError, match="quota"):
        create_live_answer_source(
            http_fetch("https://counts.example.invalid", "MADE-UP"), 0
        )


def test_same_day_rerun_overwrites_file_without_reingesting(spark, regions, settings):
    refresh.daily_refresh(
        start_runs(regions, MORNING, DATED), regions, _make_fake_service(8), settings
    )
    export = refresh.daily_refresh(
        start_runs(regions, utc("2025-08-02T09:00"), DATED),
        regions,
        _make_fake_service(9),
        settings,
    )
    assert (
        collect_rows(export, "total_count", "readable_timestamp") == [(8, MORNING)] * 4
    )
    assert _read_document(settings, "b/maps_data/2025-08-02/maps_data.json")["Berg"][
        "cafes"
    ] == {"count": 9}


@pytest.mark.parametrize(
    "module, step", [(ingest, "mark_processed"), (publish, "export_serving")]
)
def test_daily_refresh_is_idempotent_after_interruption(
    spark, regions, settings, monkeypatch, module, step
):
    def interrupt(*_):
        raise InterruptedError

    runs = start_runs(regions, MORNING, DATED)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, interrupt)
        refresh.daily_refresh(runs, regions, _make_fake_service(8), settings)
    assert (
        collect_rows(
            refresh.daily_refresh(runs, regions, _make_fake_service(8), settings),
            "total_count",
        )
        == [(8,)] * 4
    )
    assert spark.table(f"{settings.database}.{settings.table}").count() == 8


def test_tasks_respect_global_rate_limit_and_propagate_timeout(spark):
    def fetch(body: str, timeout: float) -> str:
        return json.dumps([time.time(), timeout])

    rate_limit, num_tasks = 40, 4
    catalog = table(
        spark, schemas.REGIONS, ((f"city {n}", f"p{n}", "a") for n in range(20))
    )
    requests = plan_requests(
        start_runs(catalog, MORNING, DATED), catalog, DEFAULT_CATEGORIES
    )
    responses = fetch_counts(
        requests, create_live_answer_source(fetch, rate_limit, num_tasks)
    )
    timestamps, timeouts = zip(
        *(json.loads(response) for (response,) in collect_rows(responses, "response"))
    )

    assert timeouts == (10,) * 80
    peak_calls_per_second = max(
        sum(start <= timestamp < start + 1 for timestamp in timestamps)
        for start in timestamps
    )
    assert peak_calls_per_second <= rate_limit + num_tasks


def test_live_responses_are_materialized_to_prevent_recomputation(spark):
    catalog = table(spark, schemas.REGIONS, [("Holm", "p", "a")])
    requests = plan_requests(
        start_runs(catalog, MORNING, DATED), catalog, DEFAULT_CATEGORIES
    )
    responses = fetch_counts(
        requests,
        create_live_answer_source(lambda body, timeout: str(time.time_ns()), 1000),
    )
    assert_same_rows(responses, collect_rows(responses.repartition(2)))


def test_http_fetch_sends_access_key_but_omits_it_from_errors(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (
                request.method,
                request.full_url,
                request.data,
                request.get_header("X-fields"),
                timeout,
            )
        )
        if len(sent_requests) > 1:
            raise urllib.error.HTTPError(
                request.full_url, 429, "Too Many Requests", None, None
            )
        return io.BytesIO(b'{"count": "3"}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    fetch = http_fetch(
        "https://counts.example.invalid/v1", "MADE UP", {"X-Fields": "*"}
    )
    assert fetch("{}", 10) == '{"count": "3"}'
    assert sent_requests == [
        ("POST", "https://counts.example.invalid/v1?key=MADE+UP", b"{}", "*", 10)
    ]
    with pytest.raises(RuntimeError, match="^429 Too Many Requests$"):
        fetch("{}", 10)
