"""Distributed, rate-limited requests to the remote count service."""

import math
import sys
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from placetally.operators.collection import CALL_KEYS, ResponseSource
from placetally.sources.storage import Scratch

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 10.0
_HEADERS = {"Content-Type": "application/json"}

# Takes a request body and a timeout in seconds; returns the response text or raises.
Fetch = Callable[[str, float], str]


def http_fetch(
    endpoint: str, access_key: str, headers: dict[str, str] | None = None
) -> Fetch:
    """Return a ``Fetch`` that POSTs to the service. Raises ``ValueError`` up front if a setting is missing."""
    missing = [
        name
        for name, value in (("endpoint", endpoint), ("access key", access_key))
        if not value
    ]
    if missing:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    url = (
        endpoint
        + ("&" if "?" in endpoint else "?")
        + urllib.parse.urlencode({"key": access_key})
    )
    return partial(_post, url, _HEADERS | (headers or {}))


def _post(url: str, headers: dict[str, str], body: str, timeout: float) -> str:
    request = urllib.request.Request(url, body.encode(), headers, method="POST")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.read().decode()
    except urllib.error.HTTPError as exc:
        raise RuntimeError(f"{exc.code} {exc.reason}") from None


def create_live_answer_source(
    fetch: Fetch,
    calls_per_second: float,
    num_tasks: int | None = None,
    connections: int = 8,
    timeout: float = TIMEOUT_SECONDS,
) -> ResponseSource:
    """Return a ``ResponseSource`` that sends requests with ``fetch`` and records exception messages in ``error``.

    The rate limit is split evenly across ``num_tasks`` tasks, each with up to ``connections`` concurrent requests.
    By default, only enough tasks to reach the rate limit are used, so a low limit does not tie up a large cluster.

    Each task writes its results to scratch storage before any downstream processing, so losing an executor only
    repeats the requests of its unfinished tasks.
    """
    if calls_per_second <= 0:
        raise ValueError("the quota must be positive")

    def fetch_responses(requests: DataFrame) -> DataFrame:
        required_tasks = math.ceil(calls_per_second * timeout / connections)
        num_partitions = num_tasks or min(
            required_tasks, requests.sparkSession.sparkContext.defaultParallelism
        )
        result_fields = [
            StructField("response", StringType()),
            StructField("error", StringType()),
        ]
        results = requests.repartition(num_partitions, *CALL_KEYS).mapInArrow(
            partial(
                _fetch_batches,
                fetch,
                num_partitions / calls_per_second,
                connections,
                timeout,
            ),
            StructType([*requests.schema.fields, *result_fields]),
        )
        return Scratch(requests.sparkSession).keep(results)

    return fetch_responses


def _fetch_batches(
    fetch: Fetch,
    interval: float,
    connections: int,
    timeout: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lock, last_start = threading.Lock(), time.monotonic()

    def fetch_with_rate_limit(body: str) -> tuple[str | None, str | None]:
        nonlocal last_start
        with lock:
            start = last_start = max(last_start + interval, time.monotonic())
        if (delay := start - time.monotonic()) > 0:
            time.sleep(delay)
        try:
            return fetch(body, timeout), None
        except Exception as exc:
            return None, str(exc) or type(exc).__name__

    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            results = list(pool.map(fetch_with_rate_limit, batch["body"].to_pylist()))
            for index, name in enumerate(("response", "error")):
                batch = batch.append_column(
                    name, pa.array([result[index] for result in results], pa.string())
                )
            yield batch
