"""Dashboard datasets, each computed from the metrics table or its serving export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    covar_pop,
    desc,
    format_number,
    lit,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from placetally.functions.measures import percentage_mean, percentage_mean_to_tenths
from placetally.functions.times import utc_date
from placetally.operators.ranking import with_rank_counts


def when_place_type(place_type: str, column: str) -> Column:
    """Return ``column`` for rows that match ``place_type`` exactly, and null otherwise."""
    return when(col("place_type") == place_type, col(column))


def order_metrics(metrics: DataFrame) -> DataFrame:
    """Sort metrics for serving: by place type, then descending top-rated share, with rank and city breaking ties."""
    return metrics.orderBy(
        "place_type", desc("excellence_percentage"), "excellence_rank", "city"
    )


def order_by_city(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Sort chart data by city and then by ``extra_cols``, with nulls last."""
    return df.orderBy(*(asc_nulls_last(column) for column in ("city", *extra_cols)))


def kpi_metrics(metrics: DataFrame) -> DataFrame:
    """Compute the KPIs as a single row. Averages weight every city equally, regardless of size."""
    return metrics.agg(
        count_distinct("city").alias("total_cities"),
        F.sum(when_place_type("cafe", "total_count").otherwise(0)).alias("total_cafes"),
        F.sum(when_place_type("restaurant", "total_count").otherwise(0)).alias(
            "total_restaurants"
        ),
        percentage_mean_to_tenths(
            when_place_type("cafe", "excellence_percentage")
        ).alias("avg_cafe_top_rated"),
        percentage_mean_to_tenths(
            when_place_type("restaurant", "excellence_percentage")
        ).alias("avg_restaurant_top_rated"),
        utc_date(F.max("readable_timestamp"))
        .cast("string")
        .alias("last_updated_formatted"),
    )


def kpi_cards(kpi: DataFrame) -> DataFrame:
    """Unpivot the KPIs into six rows of ``card`` and formatted ``value``, such as ``10,700`` or ``15.4%``."""
    totals = {
        name: format_number(name, 0) for name in ("total_cafes", "total_restaurants")
    }
    shares = {
        name: concat(format_number(name, 1), lit("%"))
        for name in ("avg_cafe_top_rated", "avg_restaurant_top_rated")
    }
    formatted = kpi.withColumns(
        {"total_cities": col("total_cities").cast("string"), **totals, **shares}
    )
    return formatted.unpivot([], kpi.columns, "card", "value")


def venue_scale_comparison(metrics: DataFrame) -> DataFrame:
    """Return venue counts per city and place type label, ordered by city and type."""
    return order_by_city(metrics, "place_type").select(
        "city",
        col("place_type_display").alias("venue_type"),
        col("total_count").alias("count"),
    )


def city_shares(metrics: DataFrame) -> DataFrame:
    """Return each city's venue count, unweighted mean top-rated share across place types, and load time."""
    return metrics.groupBy("city").agg(
        F.sum("total_count").alias("total_venues"),
        percentage_mean(col("excellence_percentage")).alias("top_rated"),
        F.max("readable_timestamp").alias("last_updated"),
    )


def quality_share_analysis(metrics: DataFrame) -> DataFrame:
    """Return each city's venue count and mean top-rated share, ordered by city."""
    return order_by_city(city_shares(metrics).drop("last_updated"))


def export_summary(metrics: DataFrame) -> DataFrame:
    """Return a single row with counts of rows, distinct cities and distinct non-null place types."""
    return metrics.agg(
        count("*").alias("row_count"),
        count_distinct("city").alias("cities"),
        count_distinct("place_type").alias("place_types"),
    )


def quality_size_correlation(metrics: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations and a linear fit of city top-rated share (y) on venue count (x).

    For Spearman's coefficient, shares are rounded to six decimals and ties get their mean rank.
    """
    coordinates = (
        city_shares(metrics)
        .select(
            "city",
            col("total_venues").cast("double").alias("x"),
            col("top_rated").alias("y"),
        )
        .unpivot("city", ["x", "y"], "axis", "value")
    )
    ranked = with_rank_counts(coordinates, ["axis"], F.round("value", 6))
    value = col("value")
    mean_rank = col("above") + (col("tied") + 1) / 2

    def pivot_axis(axis: str, column: Column) -> Column:
        return F.max(when(col("axis") == axis, column))

    points = ranked.groupBy("city").agg(
        pivot_axis("x", value).alias("x"),
        pivot_axis("y", value).alias("y"),
        pivot_axis("x", mean_rank).alias("x_rank"),
        pivot_axis("y", mean_rank).alias("y_rank"),
    )
    return points.agg(
        count("*").alias("cities"),
        _safe_corr("x", "y").alias("pearson"),
        _safe_corr("x_rank", "y_rank").alias("spearman"),
        regr_slope("y", "x").alias("slope"),
        regr_intercept("y", "x").alias("intercept"),
    )


def _safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null for a constant column, where ``corr`` would fail in ANSI mode."""
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
