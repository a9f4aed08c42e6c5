"""Streaming jobs that monitor calls to the count service.

Rows may be duplicated or arrive days late, and late rows must not be dropped, so no job sets a watermark. State is
keyed by call or by run, never by city or collector, because those keys can be heavily skewed. To bound state at
the cost of dropping late rows, pass watermarked streams to ``call_windows`` and ``run_progress``.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    window,
)

from placetally import schemas
from placetally.categories import Categories
from placetally.functions.measures import sum_or_zero
from placetally.operators import calls
from placetally.operators.collection import CALL_KEYS
from placetally.sources.incremental import BatchLog, VersionedTable
from placetally.streaming.job import StreamJob

SLOW_RUN_THRESHOLD = timedelta(seconds=60)
DEFAULT_WATERMARK_DELAY = timedelta(days=4)


def _is_failed() -> Column:
    return isnotnull("error").alias("failed")


def _collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a single aggregated timestamp. Arrow returns it in UTC regardless of the system time zone."""
    return df.agg(agg_expr).toArrow().column(0)[0].as_py()


def city_results(
    responses: DataFrame, categories: Categories, folder: str
) -> StreamJob:
    """Aggregate responses by run and city, with a status of ``complete``, ``failed`` or ``incomplete``.

    The state holds only per-category maxima, so duplicates and out-of-order rows do not affect the result.
    """
    category_names = [
        category.category for category in sorted(categories, key=lambda c: c.ordinal)
    ]
    agg_exprs = []
    for i, name in enumerate(category_names):
        is_category = col("category") == name
        agg_exprs.append(F.max(when(is_category, _is_failed())).alias(f"failed_{i}"))
        agg_exprs.append(F.max(when(is_category, col("count"))).alias(f"count_{i}"))
    call_count = sum(
        isnotnull(f"failed_{i}").cast("long") for i in range(len(category_names))
    )
    first_failure = coalesce(
        *(when(col(f"failed_{i}"), name) for i, name in enumerate(category_names))
    )
    is_complete = first_failure.isNull() & (call_count == len(category_names))
    status = (
        when(is_complete, "complete")
        .when(first_failure.isNull(), "incomplete")
        .otherwise("failed")
    )

    group_keys = ["run_id", "city"]
    results_df = (
        calls.with_counts(responses.filter(col("category").isin(category_names)))
        .groupBy(*group_keys)
        .agg(*agg_exprs)
        .select(
            *group_keys,
            status.alias("status"),
            call_count.alias("calls"),
            first_failure.alias("failed_category"),
            *(
                when(is_complete, col(f"count_{i}")).alias(name)
                for i, name in enumerate(category_names)
            ),
        )
    )
    changelog = BatchLog(responses.sparkSession, f"{folder}/results", results_df.schema)
    return StreamJob(
        results_df,
        folder,
        changelog.write,
        lambda: changelog.latest(group_keys),
        "update",
    )


def call_windows(responses: DataFrame, runs: DataFrame, folder: str) -> StreamJob:
    """Count each collector's calls, failures and quota errors in one-hour windows sliding every 30 minutes.

    The stream aggregates by run, and only those aggregates are joined with ``runs`` to look up the collector.
    """
    metrics = {
        "calls": count("*"),
        "failed_calls": count_if("failed"),
        "quota_errors": count_if("over_quota"),
    }
    over_quota = col("error").startswith(calls.QUOTA_STATUS).alias("over_quota")
    run_metrics_df = (
        responses.select(*CALL_KEYS, "requested_at", _is_failed(), over_quota)
        .distinct()
        .groupBy("run_id", window("requested_at", "1 hour", "30 minutes"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("run_id", col("window.start").alias("window_start"), *metrics)
    )
    changelog = BatchLog(
        responses.sparkSession,
        f"{folder}/windows",
        run_metrics_df.schema,
        "window_start",
    )

    def read_result() -> DataFrame:
        return (
            changelog.latest(["run_id", "window_start"])
            .join(runs.select("run_id", "collector"), "run_id", "left")
            .groupBy("collector", "window_start")
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )

    return StreamJob(run_metrics_df, folder, changelog.write, read_result, "update")


def run_progress(
    runs: DataFrame, responses: DataFrame, folder: str, salts: int = 8
) -> StreamJob:
    """Join the stream of run starts with the stream of calls, and label each run ``ok``, ``slow`` or ``silent``.

    A call counts toward its run if made within an hour of the start; either may arrive first. Stream-stream
    joins do not handle skew automatically, so the join key is salted and each run is replicated ``salts`` times.
    """
    starts_df = runs.select("run_id", "started_at")
    salted_starts_df = starts_df.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    salted_calls_df = (
        responses.select(*CALL_KEYS, "requested_at", _is_failed())
        .distinct()
        .select(
            "run_id",
            pmod(F.hash(*CALL_KEYS), lit(salts)).alias("salt"),
            "requested_at",
            "failed",
        )
    )
    joined_df = salted_calls_df.join(salted_starts_df, ["run_id", "salt"])
    in_window_df = joined_df.filter(
        "requested_at >= started_at AND requested_at <= started_at + INTERVAL 1 HOUR"
    )
    events_df = in_window_df.unionByName(starts_df, allowMissingColumns=True)

    def aggregate_by_run(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id", "started_at").agg(
            count("requested_at").alias("calls"),
            count_if("failed").alias("failed_calls"),
            F.max("requested_at").alias("last_call_at"),
        )

    log = BatchLog(
        runs.sparkSession,
        f"{folder}/subtotals",
        aggregate_by_run(events_df).schema,
        "started_at",
    )

    def read_result() -> DataFrame:
        status = (
            when(col("calls") == 0, "silent")
            .when(col("last_call_at") > col("started_at") + SLOW_RUN_THRESHOLD, "slow")
            .otherwise("ok")
        )
        return (
            log.read()
            .groupBy("run_id", "started_at")
            .agg(
                sum_or_zero("calls").alias("calls"),
                sum_or_zero("failed_calls").alias("failed_calls"),
                F.max("last_call_at").alias("last_call_at"),
            )
            .withColumn("status", status)
            .drop("started_at")
        )

    return StreamJob(
        events_df,
        folder,
        lambda df, batch_id: log.write(aggregate_by_run(df), batch_id),
        read_result,
    )


def outage_sessions(responses: DataFrame, runs: DataFrame, folder: str) -> StreamJob:
    """Sessionize each collector's failed calls into incidents. A late call may extend one or merge two.

    Failed calls with a match in ``runs`` are logged. Each micro-batch then recomputes only the affected part of
    the log, starting from the first incident that ends no more than one session gap before its earliest call.
    """
    spark = responses.sparkSession
    failures_df = responses.filter("error IS NOT NULL").select(
        *CALL_KEYS, "requested_at"
    )

    def with_collector(df: DataFrame) -> DataFrame:
        return df.join(runs.select("run_id", "collector"), "run_id")

    log = BatchLog(
        spark, f"{folder}/failures", with_collector(failures_df).schema, "requested_at"
    )
    incidents_table = VersionedTable(spark, f"{folder}/incidents", schemas.INCIDENTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_ts = _collect_timestamp(
            log.write(with_collector(batch_df), batch_id), F.min("requested_at")
        )
        if min_ts is None:
            return
        is_affected = col("ended_at") >= min_ts - timedelta(
            minutes=calls.INCIDENT_GAP_MINUTES
        )

        def recompute_incidents(incidents_df: DataFrame) -> DataFrame:
            start_ts = _collect_timestamp(
                incidents_df.filter(is_affected),
                least(F.min("started_at"), lit(min_ts)),
            )
            recomputed_df = calls.sessionize_outages(log.read(start_ts))
            return incidents_df.filter(~is_affected).unionByName(
                recomputed_df.filter(is_affected)
            )

        incidents_table.revise(recompute_incidents, batch_id)

    return StreamJob(failures_df, folder, process_batch, incidents_table.read)


def count_alerts(
    responses: DataFrame, folder: str, usual_delay: timedelta = DEFAULT_WATERMARK_DELAY
) -> StreamJob:
    """Maintain a table of alerts for sudden count changes. A late response may insert, update or delete alerts.

    Valid responses are logged, and each micro-batch recomputes alerts from its earliest response onward. It reads
    the log with a lookback of ``usual_delay``; a snapshot of the latest older response per series covers the rest.
    Even later responses still produce exact results, but force a rebuild of the snapshot from the full log.
    """
    spark = responses.sparkSession
    event_time = col("requested_at")
    valid_df = calls.filter_valid_responses(responses)
    log = BatchLog(spark, f"{folder}/answers", valid_df.schema, "requested_at")
    snapshot_table = VersionedTable(spark, f"{folder}/settled", valid_df.schema)
    alerts_table = VersionedTable(spark, f"{folder}/alerts", schemas.ALERTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_ts = _collect_timestamp(log.write(batch_df, batch_id), F.min(event_time))
        if min_ts is None:
            return
        before_lookback = event_time < min_ts - usual_delay

        def update_snapshot(snapshot_df: DataFrame) -> DataFrame:
            snapshot_ts = _collect_timestamp(snapshot_df, F.max(event_time))
            if snapshot_ts is None or min_ts <= snapshot_ts:
                return calls.get_latest_valid_responses(
                    log.read().filter(before_lookback)
                )
            return calls.get_latest_valid_responses(
                snapshot_df.unionByName(
                    log.read(snapshot_ts).filter(
                        before_lookback & (event_time > snapshot_ts)
                    )
                )
            )

        history_df = snapshot_table.revise(update_snapshot, batch_id).unionByName(
            log.read(min_ts - usual_delay)
        )
        recomputed_df = calls.count_alerts(history_df).filter(event_time >= min_ts)
        alerts_table.revise(
            lambda alerts_df: alerts_df.filter(event_time < min_ts).unionByName(
                recomputed_df
            ),
            batch_id,
        )

    return StreamJob(valid_df, folder, process_batch, alerts_table.read)
