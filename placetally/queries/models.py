"""Queries that fit statistical models to city and venue data."""

from pyspark.sql import DataFrame, SparkSession

from placetally.models import forecasts, peer_groups, rating_effects, shrinkage
from placetally.operators.metrics import unranked_metrics
from placetally.sources.storage import Scratch
from placetally.sources.tables import Tables


def shrunk_excellence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by top-rated share after shrinkage toward the overall share for the place type."""
    counts_df = shrinkage.plausible_counts(
        unranked_metrics(Tables(spark, data_dir).history)
    )
    return shrinkage.shrunk_excellence_rank(Scratch(spark).keep(counts_df))


def mix_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean ratings by region and by place type, each controlling for the other."""
    return rating_effects.mix_adjusted_ratings(
        Tables(spark, data_dir).venues, Scratch(spark).keep
    )


def city_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four peer groups by size, cafe share and top-rated shares."""
    profiles_df = peer_groups.city_profiles(
        unranked_metrics(Tables(spark, data_dir).history)
    )
    return peer_groups.city_peer_clusters(Scratch(spark).keep(profiles_df))


def count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of each city's totals against the actuals for the last two weeks."""
    return forecasts.count_forecast(Tables(spark, data_dir).history)


def top_rated_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's predicted probability of being top-rated in the latest listing, with the actual label."""
    return forecasts.top_rated_prediction(
        Tables(spark, data_dir).venues, Scratch(spark).keep
    )
