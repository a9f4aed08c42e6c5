"""Publish the Parquet history to warehouse tables, the serving export and the dashboard datasets."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placetally.operators import dashboard
from placetally.operators.metrics import dashboard_metrics, get_latest_load_rows
from placetally.session import run_concurrently
from placetally.settings import Settings
from placetally.sources.history import read_history
from placetally.sources.storage import Scratch, require_path_exists
from placetally.sources.warehouse import (
    METRICS_TABLE,
    export_serving,
    mirror_history,
    read_serving,
    replace_table,
    quote_table_name,
)

log = logging.getLogger(__name__)


def read_full_history(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the Parquet history, including any inherited history paths."""
    return read_history(spark, settings.history, *settings.inherited_history)


def _replace(rows: DataFrame, table: str, settings: Settings) -> DataFrame:
    return replace_table(rows, settings.database, table, settings.warehouse)


def resolve_history_paths(spark: SparkSession, settings: Settings) -> tuple[str, ...]:
    """Return all history paths, raising ``FileNotFoundError`` if a required one is missing.

    This prevents a mistyped path from being read as an empty history. The directory for new loads may be
    missing only when inherited history paths are configured.
    """
    for path in settings.inherited_history or (settings.history,):
        require_path_exists(spark, path)
    return settings.history, *settings.inherited_history


def load_table(spark: SparkSession, settings: Settings) -> DataFrame:
    """Replace the contents of the history table with the Parquet history and return the table."""
    history_df = mirror_history(
        spark,
        resolve_history_paths(spark, settings),
        settings.database,
        settings.table,
        settings.warehouse,
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "loaded %d rows into %s.%s",
            history_df.count(),
            settings.database,
            settings.table,
        )
    return history_df


def write_metrics_table(metrics_df: DataFrame, settings: Settings) -> DataFrame:
    """Overwrite the metrics table with the given rows and return the table."""
    return _replace(metrics_df, METRICS_TABLE, settings)


def materialize_metrics(history: DataFrame, settings: Settings) -> DataFrame:
    """Fully rebuild the metrics table and return it."""
    return write_metrics_table(dashboard_metrics(history, settings.threshold), settings)


def export_metrics(spark: SparkSession, settings: Settings) -> DataFrame:
    """Overwrite the serving export with the stored metrics table and return the export."""
    return export_serving(
        spark.table(quote_table_name(settings.database, METRICS_TABLE)),
        settings.serving,
    )


def publish(spark: SparkSession, settings: Settings) -> DataFrame:
    """Replace the history table, the metrics table and the serving export, and return the export."""
    history_df = load_table(spark, settings)
    with Scratch(spark) as scratch:
        materialize_metrics(get_latest_load_rows(history_df, scratch.keep), settings)
    return export_metrics(spark, settings)


def refresh_dashboard(spark: SparkSession, settings: Settings) -> DataFrame:
    """Rebuild the four dashboard tables from a single read of the serving export and return the KPI cards."""
    export_df = _replace(
        read_serving(spark, settings.serving), "dashboard_data", settings
    )
    datasets = {
        "kpi_metrics": dashboard.kpi_metrics(export_df),
        "venue_scale_comparison": dashboard.venue_scale_comparison(export_df),
        "quality_share_analysis": dashboard.quality_share_analysis(export_df),
    }
    kpis_df, *_ = run_concurrently(
        spark, *(partial(_replace, df, name, settings) for name, df in datasets.items())
    )
    return dashboard.kpi_cards(kpis_df)
