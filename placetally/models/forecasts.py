"""Count and rating forecasts, backtested against actual outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    isnull,
    lag,
    median,
    rint,
    size,
    when,
)

from placetally.categories import TOP_RATED
from placetally.operators import Materialize
from placetally.operators.joins import null_safe_join
from placetally.operators.trends import compute_daily_counts, filter_dashboard_types
from placetally.operators.venue_counts import listing_dates

# Smoothing pseudo-count: an observed rate needs about this many venues to outweigh its coarser prior.
_PRIOR_VENUES = 10


def count_forecast(
    history: DataFrame,
    horizon_days: int = 14,
    min_training_days: int = 28,
    recent_days: int = 7,
) -> DataFrame:
    """Forecast daily totals for the last ``horizon_days``, using the earlier days as training data.

    Totals show slow drift, level shifts and isolated outliers. The median of a series' most recent training days
    tracks drift and shifts while staying robust to outliers. ``baseline`` is the mean of all training days.
    """
    daily_counts = filter_dashboard_types(compute_daily_counts(history))
    cutoff = daily_counts.agg(date_sub(F.max("load_date"), horizon_days)).scalar()
    series_window = Window.partitionBy("city", "place_type")
    is_recent = (
        count("known").over(series_window.orderBy(desc("load_date"))) <= recent_days
    )
    return (
        daily_counts.withColumn(
            "known", when(col("load_date") <= cutoff, col("total_count"))
        )
        .withColumn("recent", when(is_recent, col("known")))
        .withColumns(
            {
                "training_days": count("known").over(series_window),
                "baseline": avg("known").over(series_window),
                "forecast": median("recent").over(series_window),
            }
        )
        .filter(isnull("known") & (col("training_days") >= min_training_days))
        .withColumnRenamed("total_count", "actual")
        .select("city", "place_type", "load_date", "actual", "baseline", "forecast")
    )


def top_rated_prediction(
    venues: DataFrame, materialize: Materialize, lookback: int = 4
) -> DataFrame:
    """Predict the probability that each venue is top-rated in the latest snapshot, training on earlier snapshots.

    The estimate is the rate at which venues became or stayed top-rated, given the same previous rating and the
    same binned mean of the ``lookback`` ratings before it. Sparse combinations are smoothed toward the rate for
    the previous rating alone, and sparse ratings toward a no-change prior.
    """
    # Only the latest transitions keep their venue ID, so one aggregation yields both scoring rows and training counts.
    feature_cols = ["previous_rating", "earlier_mean"]
    transition_counts = materialize(
        _rating_transitions(venues, lookback)
        .groupBy(
            *feature_cols, when(col("age") == 0, col("venue_id")).alias("venue_id")
        )
        .agg(count_if("top_rated").alias("hits"), count("*").alias("venues"))
    )
    latest_transitions = transition_counts.filter("venue_id IS NOT NULL").select(
        "venue_id", *feature_cols, (col("hits") > 0).alias("top_rated")
    )
    training_counts = transition_counts.filter("venue_id IS NULL").drop("venue_id")
    coarse_counts = training_counts.groupBy("previous_rating").agg(
        F.sum("hits").alias("coarse_hits"), F.sum("venues").alias("coarse_venues")
    )

    def smooth_rate(hits_col: str, trials_col: str, prior: Column) -> Column:
        return coalesce(
            (col(hits_col) + _PRIOR_VENUES * prior) / (col(trials_col) + _PRIOR_VENUES),
            prior,
        )

    no_change_prior = (col("previous_rating") >= TOP_RATED).cast("double")
    probability = smooth_rate(
        "hits", "venues", smooth_rate("coarse_hits", "coarse_venues", no_change_prior)
    )
    return (
        null_safe_join(latest_transitions, training_counts, feature_cols, "left")
        .join(coarse_counts, "previous_rating", "left")
        .select(
            "venue_id", "previous_rating", "top_rated", probability.alias("probability")
        )
    )


def _rating_transitions(venues: DataFrame, lookback: int) -> DataFrame:
    """Return one row per venue and pair of consecutive rated snapshots. ``age`` is the number of later snapshots."""
    venue_window = Window.partitionBy("venue_id").orderBy("snapshot_date")
    earlier_mean = avg("tenths").over(venue_window.rowsBetween(-1 - lookback, -2))
    return (
        venues.filter("rating IS NOT NULL")
        .groupBy("venue_id", "snapshot_date")
        .agg(F.max("rating").alias("rating"))
        .withColumns(
            {"dates": listing_dates(venues), "tenths": rint(col("rating") * 10)}
        )
        .withColumn(
            "age", size("dates") - array_position("dates", col("snapshot_date"))
        )
        .select(
            "venue_id",
            "age",
            (col("rating") >= TOP_RATED).alias("top_rated"),
            lag("age").over(venue_window).alias("previous_age"),
            lag("rating").over(venue_window).alias("previous_rating"),
            rint(earlier_mean * 2).alias("earlier_mean"),
        )
        .filter("previous_age = age + 1")
    )
