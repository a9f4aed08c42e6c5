"""Time series and trend metrics.

Every operator first reduces the history to one load per city and day or month. The size of each per-city
window partition is therefore bounded by the date range, regardless of polling frequency.
"""

from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    pandas_udf,
    percentile_approx,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from placetally.categories import DEFAULT_CATEGORIES, PLACE_TYPES, Categories
from placetally.functions.measures import hundredths_sum, sum_or_zero
from placetally.functions.times import NANOS_PER_DAY
from placetally.operators.dashboard import when_place_type
from placetally.operators.metrics import (
    filter_attributable_rows,
    aggregate_counts_by_load,
    drop_superseded,
    excellence_rank,
    last_load_date,
    load_date,
    newest_loads,
    filter_positive_totals,
    sum_counts_for_filter,
    top_rated_ratio,
    total_and_excellent_aggs,
    with_percentage,
)


def _get_latest_daily_loads(loads: DataFrame) -> DataFrame:
    return newest_loads(loads.withColumn("load_date", load_date()), "load_date")


def _get_latest_daily_counts(history: DataFrame) -> DataFrame:
    """Return the counts per place type from each city's latest load of each day.

    Cafe and restaurant counts are packed into one row until the latest load is selected, which halves both shuffles.
    """
    is_cafe = col("place_type").eqNullSafe("cafe")
    grouping_type = when(is_cafe, "restaurant").otherwise(col("place_type"))
    cafe_counts, other_counts = (
        struct(*total_and_excellent_aggs(where=cond)) for cond in (is_cafe, ~is_cafe)
    )
    unpivoted = stack(lit(2), lit("cafe"), "cafes", "host", "own").alias(
        "place_type", "counts"
    )
    return (
        filter_attributable_rows(history)
        .groupBy("city", "ingestion_timestamp", grouping_type.alias("host"))
        .agg(cafe_counts.alias("cafes"), other_counts.alias("own"))
        .transform(_get_latest_daily_loads)
        .select("city", "load_date", unpivoted)
        .select("city", "load_date", "place_type", "counts.*")
    )


def compute_daily_counts(history: DataFrame) -> DataFrame:
    """Return positive totals and top-rated counts per city, place type and UTC day, from that day's latest load."""
    return filter_positive_totals(_get_latest_daily_counts(history))


def filter_dashboard_types(df: DataFrame) -> DataFrame:
    """Filter to cafe and restaurant rows."""
    return df.where(col("place_type").isin(*PLACE_TYPES))


def daily_metrics(history: DataFrame) -> DataFrame:
    """Return daily counts with the top-rated share, daily rank and changes since the previous observed day."""
    series_window = Window.partitionBy("city", "place_type").orderBy("load_date")
    return excellence_rank(
        with_percentage(compute_daily_counts(history)), ["load_date", "place_type"]
    ).select(
        "city",
        "load_date",
        "place_type",
        "total_count",
        "excellent_count",
        "excellence_percentage",
        "excellence_rank",
        lag("load_date").over(series_window).alias("previous_date"),
        (col("total_count") - lag("total_count").over(series_window)).alias(
            "total_change"
        ),
        (col("excellent_count") - lag("excellent_count").over(series_window)).alias(
            "excellent_change"
        ),
    )


def month_end_rankings(history: DataFrame) -> DataFrame:
    """Rank cities at the end of each month, forward-filling months in which a city has no load."""
    month_column = {"load_month": trunc(load_date(), "month")}
    loads = aggregate_counts_by_load(
        drop_superseded(history.withColumns(month_column), "load_month")
    ).withColumns(month_column)
    later_months_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("load_month").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        newest_loads(loads, "load_month")
        .withColumn("until", date_sub(F.min("load_month").over(later_months_window), 1))
        .withColumn("until", coalesce("until", last_load_date(history)))
    )
    months = explode(sequence("load_month", "until", F.expr("INTERVAL 1 MONTH")))
    monthly_metrics = with_percentage(filter_positive_totals(intervals)).withColumn(
        "month_start", months
    )

    series_window = Window.partitionBy("city", "place_type").orderBy("month_start")
    ranked_last_month = lag("month_start").over(series_window) == add_months(
        "month_start", -1
    )
    rank_gain = lag("excellence_rank").over(series_window) - col("excellence_rank")
    return excellence_rank(monthly_metrics, ["month_start", "place_type"]).select(
        "month_start",
        "city",
        "place_type",
        "total_count",
        "excellent_count",
        "excellence_percentage",
        "excellence_rank",
        (col("load_month") < col("month_start")).alias("carried_over"),
        when(ranked_last_month, rank_gain).alias("places_gained"),
    )


def _with_next_load_date(city_days: DataFrame) -> DataFrame:
    next_load_date = lead("load_date").over(
        Window.partitionBy("city").orderBy("load_date")
    )
    return city_days.withColumn("next_load_date", next_load_date)


def _forward_fill_daily(loads: DataFrame, history: DataFrame) -> DataFrame:
    """Forward-fill each row to every ``as_of_date`` before the next load, or through the end of the history."""
    end_date = coalesce(date_sub("next_load_date", 1), last_load_date(history))
    age_days = explode(sequence(lit(0), datediff("until", "load_date")))
    return (
        loads.withColumn("until", end_date)
        .withColumn("age_days", age_days)
        .withColumn("as_of_date", date_add("load_date", "age_days"))
    )


def filled_daily_series(
    history: DataFrame, categories: Categories = DEFAULT_CATEGORIES
) -> DataFrame:
    """Return one row per city and calendar day with a column per category, forward-filling days without a load."""
    aggs = (
        sum_counts_for_filter(c.rating_filter, col("place_type") == c.place_type).alias(
            c.category
        )
        for c in categories
    )
    loads = (
        filter_attributable_rows(history)
        .groupBy("city", "ingestion_timestamp")
        .agg(*aggs)
    )
    return _forward_fill_daily(
        _with_next_load_date(_get_latest_daily_loads(loads)), history
    ).select(
        "city",
        "as_of_date",
        "ingestion_timestamp",
        "age_days",
        *(c.category for c in categories),
    )


def kpi_history(history: DataFrame) -> DataFrame:
    """Compute the KPIs as of the end of each day.

    Loads with the same validity interval are pre-aggregated, so only the aggregates are exploded into daily rows.
    """
    kpi_aggs = {"cities": F.max((col("total_count") > 0).cast("long"))}
    for place_type in PLACE_TYPES:
        total = when(col("total_count") > 0, when_place_type(place_type, "total_count"))
        share = when(
            col("total_count") > 0, when_place_type(place_type, "excellence_percentage")
        )
        kpi_aggs[f"{place_type}_venues"] = F.sum(total)
        kpi_aggs[f"{place_type}_shares"] = hundredths_sum(share)
        kpi_aggs[f"{place_type}_cities"] = count(total)

    def mean_share(place_type: str) -> Column:
        return try_divide(
            F.sum(f"{place_type}_shares"), 100 * F.sum(f"{place_type}_cities")
        )

    interval_totals = (
        with_percentage(_get_latest_daily_counts(history))
        .groupBy("city", "load_date")
        .agg(*(expr.alias(name) for name, expr in kpi_aggs.items()))
        .transform(_with_next_load_date)
        .groupBy("load_date", "next_load_date")
        .agg(*(F.sum(name).alias(name) for name in kpi_aggs))
    )
    return (
        _forward_fill_daily(interval_totals, history)
        .groupBy("as_of_date")
        .agg(
            F.sum("cities").alias("total_cities"),
            sum_or_zero(when(col("age_days") > 0, col("cities"))).alias("stale_cities"),
            sum_or_zero("cafe_venues").alias("total_cafes"),
            sum_or_zero("restaurant_venues").alias("total_restaurants"),
            mean_share("cafe").alias("avg_cafe_top_rated"),
            mean_share("restaurant").alias("avg_restaurant_top_rated"),
        )
    )


def rolling_excellence(
    history: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute the pooled top-rated share and number of days with a load over each trailing window, sized in days."""
    series_window = Window.partitionBy("city", "place_type").orderBy("day")
    columns = []
    for days in window_sizes:
        frame = series_window.rangeBetween(1 - days, 0)
        share = (
            100.0
            * F.sum("excellent_count").over(frame)
            / F.sum("total_count").over(frame)
        )
        columns += [
            count("*").over(frame).alias(f"days_{days}"),
            share.alias(f"percentage_{days}"),
        ]
    daily_counts = compute_daily_counts(history).withColumn(
        "day", unix_date("load_date")
    )
    return daily_counts.select("city", "place_type", "load_date", *columns)


def top_movers(
    history: DataFrame, days: int = 28, min_total: int = 20, top_n: int = 10
) -> DataFrame:
    """Return the cities with the largest increase and decrease in top-rated share over ``days``, per place type.

    A city must have at least ``min_total`` venues of the type in both compared loads.
    """
    timestamp = col("ingestion_timestamp")
    baseline_flag = {
        "is_old": timestamp
        <= filter_attributable_rows(history)
        .agg(F.max(timestamp) - days * NANOS_PER_DAY)
        .scalar()
    }
    loads = aggregate_counts_by_load(
        drop_superseded(history.withColumns(baseline_flag), "is_old")
    ).withColumns(baseline_flag)
    compared_loads = newest_loads(loads, "is_old").withColumn(
        "is_new", timestamp == F.max(timestamp).over(Window.partitionBy("city"))
    )

    def period_share(period: str) -> Column:
        return F.max(when(col(f"is_{period}"), top_rated_ratio() * 100)).alias(
            f"{period}_percentage"
        )

    changes = (
        filter_dashboard_types(compared_loads)
        .where(col("total_count") >= min_total)
        .groupBy("city", "place_type")
        .agg(period_share("old"), period_share("new"))
        .withColumn("change", col("new_percentage") - col("old_percentage"))
        .where("change != 0")
        .withColumn("direction", when(col("change") > 0, "up").otherwise("down"))
    )
    # Spark also applies the window group limit before the shuffle, so each task sends only its local top N rows.
    rank_window = Window.partitionBy("place_type", "direction").orderBy(
        F.abs("change").desc(), "city"
    )
    return (
        changes.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            "place_type",
            "direction",
            "position",
            "city",
            "old_percentage",
            "new_percentage",
            "change",
        )
    )


def detect_level_shifts(
    history: DataFrame,
    min_days: int = 7,
    min_difference: int = 3,
    min_percent: int = 15,
) -> DataFrame:
    """Detect the date of a sustained level shift, if any, in each series of daily totals.

    The change point is the split that best fits two segment means, with at least ``min_days`` values on each side.
    Comparing splits exactly exceeds Spark's decimal precision, so that step uses Python integers.
    """

    def find_change_point(
        totals: list[int],
    ) -> tuple[int | None, float | None, float | None]:
        prefix_sums = [0, *accumulate(totals)]
        n = len(totals)
        split, best_gain, best_weight = 0, -1, 1
        for i in range(min_days, n - min_days + 1):
            gain = (n * prefix_sums[i] - i * prefix_sums[n]) ** 2
            weight = i * (n - i)
            if gain * best_weight > best_gain * weight:
                split, best_gain, best_weight = i, gain, weight
        mean_before = Fraction(prefix_sums[split], split)
        mean_after = Fraction(prefix_sums[n] - prefix_sums[split], n - split)
        if abs(mean_after - mean_before) < max(
            min_difference, mean_before * min_percent / 100
        ):
            return None, None, None
        return split, float(mean_before), float(mean_after)

    @pandas_udf("cut int, mean_before double, mean_after double")
    def find_shift(series: pd.Series) -> pd.DataFrame:
        change_points = [find_change_point(totals.tolist()) for totals in series]
        return pd.DataFrame(change_points, columns=["cut", "mean_before", "mean_after"])

    return (
        filter_dashboard_types(compute_daily_counts(history))
        .groupBy("city", "place_type")
        .agg(sort_array(collect_list(struct("load_date", "total_count"))).alias("days"))
        .where(size("days") >= 2 * min_days)
        .select("*", inline(array(find_shift("days.total_count"))))
        .where("cut IS NOT NULL")
        .select(
            "city",
            "place_type",
            get("days.load_date", "cut").alias("shift_date"),
            col("cut").cast("long").alias("days_before"),
            (size("days") - col("cut")).cast("long").alias("days_after"),
            "mean_before",
            "mean_after",
        )
    )


def approx_share_quantiles(
    history: DataFrame, percentiles: tuple[int, ...] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate monthly percentiles of the daily totals and shares, with at most 0.1% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    measures = ("total_count", "excellence_percentage")
    return (
        with_percentage(filter_dashboard_types(compute_daily_counts(history)))
        .groupBy(trunc("load_date", "month").alias("month_start"), "place_type")
        .agg(
            count("*").alias("observations"),
            lit(list(percentiles)).alias("percent"),
            *(
                percentile_approx(name, quantiles, 1000).alias(name)
                for name in measures
            ),
        )
        .select(
            "month_start",
            "place_type",
            "observations",
            inline(arrays_zip("percent", *measures)),
        )
        .select("month_start", "place_type", "percent", "observations", *measures)
    )
