"""The jobs as commands, for a scheduler or ``spark-submit`` to start."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from placetally import schemas
from placetally.functions.file_names import DATED, LEGACY
from placetally.operators.collection import (
    ResponseSource,
    replay_response_source,
    start_runs,
)
from placetally.plans import collect, ingest, maintenance, publish, refresh, takeover
from placetally.queries import all_queries
from placetally.session import apply_defaults
from placetally.settings import Settings
from placetally.sources.buckets import CATALOG_FILE, Buckets
from placetally.sources.catalog import read_regions
from placetally.sources.history import read_history
from placetally.sources.landing import LandingArchive, LandingFolder
from placetally.sources.service import http_fetch, create_live_answer_source
from placetally.sources.storage import Scratch, require_disjoint_paths
from placetally.streaming import loading

KEY_VARIABLE = "PLACETALLY_ACCESS_KEY"

_TEXT_SETTINGS = (
    "landing",
    "history",
    "ledger",
    "serving",
    "pattern",
    "database",
    "table",
    "warehouse",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its report or write it to Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("placetally").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"placetally {args.command}").getOrCreate()
    apply_defaults(spark)
    try:
        report = args.run(spark, args)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show(truncate=60)


def _build_settings(args: argparse.Namespace) -> Settings:
    cli_values = {
        name: getattr(args, name)
        for name in (*_TEXT_SETTINGS, "threshold", "single_collector")
    }
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return Settings.under(
        args.root, inherited_history=tuple(args.inherited_history), **overrides
    )


def _load_regions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Scratch(spark).keep(read_regions(spark, args.catalog))


def _build_api_source(spark: SparkSession, args: argparse.Namespace) -> ResponseSource:
    if args.replay:
        return replay_response_source(
            spark.read.schema(schemas.RECORDED_ANSWERS).parquet(args.replay)
        )
    return create_live_answer_source(
        http_fetch(args.endpoint, os.environ.get(KEY_VARIABLE, ""), dict(args.header)),
        args.quota,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The daily job: call the service, land and load the snapshots, and renew the dashboard's tables."""
    settings = _build_settings(args)
    api_source = _build_api_source(spark, args)
    regions = _load_regions(spark, args)
    refresh.daily_refresh(
        start_runs(regions, args.now, DATED), regions, api_source, settings
    )
    return publish.refresh_dashboard(spark, settings)


def _refresh_from_venues(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The daily job, counting venue listings instead of calling the service."""
    settings = _build_settings(args)
    venues = spark.read.schema(schemas.VENUES).parquet(args.venues)
    refresh.daily_refresh_from_venues(venues, _load_regions(spark, args), settings)
    return publish.refresh_dashboard(spark, settings)


def _run_legacy_pipeline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Collect and load in the buckets of an earlier setup, keeping their layout and their marker files."""
    buckets = Buckets(spark, args.buckets, args.collector)
    api_source = _build_api_source(spark, args)
    regions = Scratch(spark).keep(buckets.regions(args.catalog_name))
    return takeover.run_in_buckets(
        start_runs(regions, args.now, DATED),
        regions,
        api_source,
        buckets,
        _build_settings(args),
    )


def _collect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Call the service now for one city or all of them, and land time-stamped snapshots."""
    settings = _build_settings(args)
    api_source = _build_api_source(spark, args)
    regions = _load_regions(spark, args)
    return collect.collect(
        start_runs(regions, args.now, LEGACY, args.city), regions, api_source, settings
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load each collector's newest snapshot into the history."""
    return ingest.ingest_latest(spark, _build_settings(args), args.now)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load every snapshot that the ledger lacks."""
    return ingest.ingest_backfill(spark, _build_settings(args))


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse tables, the serving export and the dashboard's tables from the history."""
    settings = _build_settings(args)
    publish.publish(spark, settings)
    return publish.refresh_dashboard(spark, settings)


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load snapshots as they land, and renew the serving export after each batch."""
    job = loading.build_dashboard_refresh_job(
        spark, _build_settings(args), files_per_batch=args.files_per_batch
    )
    job.start(args.every).awaitTermination()
    return job.result()


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the history against its rules, and store the offending rows."""
    settings = _build_settings(args)
    regions = _load_regions(spark, args)
    history = read_history(spark, *publish.resolve_history_paths(spark, settings))
    return maintenance.validate_history(
        history, regions, settings.categories, args.target
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a copy of the history by load day, without repeats and bad rows."""
    return maintenance.clean_history(
        spark, publish.resolve_history_paths(spark, _build_settings(args)), args.target
    )


def _sync_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write and publish a history without retired cities and without regions that are counted twice."""
    return maintenance.sync_with_catalog(
        _load_regions(spark, args), _build_settings(args), args.target
    )


def _scrub(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive the landing folder with its leaked access keys masked."""
    landing_folder = LandingFolder(spark, _build_settings(args).landing)
    require_disjoint_paths(spark, landing_folder.root, args.target)
    return maintenance.scrub_snapshots(landing_folder.documents(), args.target)


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pack the landing folder's small files into Parquet."""
    return LandingArchive.pack(
        LandingFolder(spark, _build_settings(args).landing), args.target
    ).files()


def _import_markers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Enter the files that an earlier loader marked with empty .processed files in the ledger."""
    return maintenance.import_markers(spark, args.markers, _build_settings(args).ledger)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return all_queries()[args.name](spark, args.data)


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    settings_opts, catalog_opts, api_opts, time_opts, target_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    settings_opts.add_argument(
        "--root", required=True, help="folder below which everything is kept by default"
    )
    for name in _TEXT_SETTINGS:
        settings_opts.add_argument(f"--{name}", help=f"overrides the {name} setting")
    settings_opts.add_argument(
        "--threshold", type=float, help="lowest rating that counts as top-rated"
    )
    settings_opts.add_argument(
        "--single-collector",
        action="store_true",
        help="the landing folder has no collector folders",
    )
    settings_opts.add_argument(
        "--inherited-history",
        nargs="+",
        default=(),
        metavar="PATH",
        help="older, read-only history",
    )
    catalog_opts.add_argument(
        "--catalog", required=True, help="a <collector>.json, or a folder of them"
    )
    source_group = api_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--endpoint", help=f"the count service's URL; its key is ${KEY_VARIABLE}"
    )
    source_group.add_argument(
        "--replay",
        metavar="PATH",
        help="take the answers from a stored recorded_answers query",
    )
    api_opts.add_argument(
        "--quota",
        type=float,
        default=10.0,
        help="calls per second for the whole cluster",
    )
    api_opts.add_argument(
        "--header", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    time_opts.add_argument(
        "--now",
        type=_parse_utc_timestamp,
        default=datetime.now(UTC),
        help="ISO time to use as the present",
    )
    target_opts.add_argument(
        "--target", required=True, help="folder for the job's output"
    )

    parser = argparse.ArgumentParser(prog="placetally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "--output",
            help="new Parquet folder for the whole report; else its start is shown",
        )
        command.set_defaults(run=handler)
        return command

    add_command("refresh", _refresh, settings_opts, catalog_opts, api_opts, time_opts)
    command = add_command(
        "refresh-from-venues", _refresh_from_venues, settings_opts, catalog_opts
    )
    command.add_argument("--venues", required=True, help="Parquet venue listings")
    command = add_command(
        "collect", _collect, settings_opts, catalog_opts, api_opts, time_opts
    )
    command.add_argument("city", nargs="?", help="an exact catalog key")
    command = add_command(
        "take-over", _run_legacy_pipeline, settings_opts, api_opts, time_opts
    )
    command.add_argument(
        "buckets",
        help="folder with one bucket per collector, or with --collector, one bucket",
    )
    command.add_argument(
        "--collector", help="the name that the history gives a single bucket"
    )
    command.add_argument(
        "--catalog-name",
        default=CATALOG_FILE,
        help="path of the catalog file inside each bucket",
    )
    add_command("ingest", _ingest, settings_opts, time_opts)
    add_command("backfill", _backfill, settings_opts)
    add_command("publish", _publish, settings_opts)
    command = add_command("watch", _watch, settings_opts)
    command.add_argument(
        "--every", help='such as "1 minute"; without it, stop once all files are loaded'
    )
    command.add_argument("--files-per-batch", type=int)
    add_command("validate", _validate, settings_opts, catalog_opts, target_opts)
    add_command("clean", _clean, settings_opts, target_opts)
    add_command("sync-catalog", _sync_catalog, settings_opts, catalog_opts, target_opts)
    add_command("scrub", _scrub, settings_opts, target_opts)
    add_command("archive", _archive, settings_opts, target_opts)
    command = add_command("import-markers", _import_markers, settings_opts)
    command.add_argument("markers", help="folder of the marker files")
    command = add_command("query", _query)
    command.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    return parser
