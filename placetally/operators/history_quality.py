"""Data quality checks on the history: stale and misspelled cities, gaps, duplicate loads and anomalous counts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collate,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    trim,
    try_subtract,
    when,
)

from placetally.functions import prevent_inlining
from placetally.functions.measures import content_fingerprint, is_jump, sum_or_zero
from placetally.functions.times import NANOS_PER_HOUR, floor_div, nanos_to_date
from placetally.operators.collection import with_shared_region_stats
from placetally.operators.joins import with_group_aggregates
from placetally.operators.metrics import (
    filter_attributable_rows,
    last_load_date,
    load_date,
    sum_counts_for_filter,
)
from placetally.operators.series import Series, find_streaks, with_lookback

_SERIES_KEYS = ("city", "place_type", "rating_filter")


def _count_series(history: DataFrame) -> Series:
    """Build a time series of summed counts per load for each city, place type and rating filter."""
    valid_rows = filter_attributable_rows(history).filter("count IS NOT NULL")
    points = valid_rows.groupBy(*_SERIES_KEYS, "ingestion_timestamp").agg(
        F.sum("count").alias("count")
    )
    return Series.sliced(
        points,
        _SERIES_KEYS,
        ["ingestion_timestamp"],
        col("ingestion_timestamp"),
        "count",
    )


def count_validity_periods(history: DataFrame) -> DataFrame:
    """Convert the history to an SCD Type 2 table, with one row per period in which a count was unchanged."""
    return find_streaks(_count_series(history), "count").select(
        *_SERIES_KEYS,
        col("first.ingestion_timestamp").alias("valid_from"),
        col("next.ingestion_timestamp").alias("valid_to"),
        "count",
        col("length").alias("loads"),
    )


def count_anomalies(history: DataFrame, window_size: int = 7) -> DataFrame:
    """Find counts that deviate sharply from the median of the previous ``window_size`` loads (must be odd)."""
    if window_size % 2 == 0:
        raise ValueError("the median needs an odd number of loads")

    def rolling_median(window: WindowSpec) -> Column:
        lagged_counts = [
            lag("count", offset).over(window) for offset in range(1, window_size + 1)
        ]
        return when(
            lagged_counts[-1].isNotNull(),
            sort_array(array(*lagged_counts))[window_size // 2],
        )

    count = col("count")
    baseline = col("baseline")
    return (
        with_lookback(
            _count_series(history), "baseline", rolling_median, depth=window_size
        )
        .withColumn("baseline", prevent_inlining(baseline))
        .filter(is_jump(count, baseline))
        .withColumn("direction", when(count > baseline, "spike").otherwise("drop"))
    )


def double_loads(history: DataFrame, within_nanos: int = NANOS_PER_HOUR) -> DataFrame:
    """Find loads that exactly duplicate the content of a load at most ``within_nanos`` earlier.

    Loads are compared by fingerprint, which avoids both collecting a load in one task and a pairwise self-join.
    """
    loads = (
        history.filter("ingestion_timestamp IS NOT NULL")
        .groupBy("ingestion_timestamp")
        .agg(
            content_fingerprint(*_SERIES_KEYS, "count").alias("content"),
            F.count("*").alias("row_count"),
            count_distinct("city").alias("cities"),
        )
    )
    # Use fixed hourly slices, since sizing them from the data would compute the fingerprints twice.
    hour = floor_div(col("ingestion_timestamp"), NANOS_PER_HOUR)
    series = Series(
        loads.withColumn("_slice", hour),
        ["content", "row_count"],
        ["ingestion_timestamp"],
    )
    with_previous = with_lookback(
        series, "earlier_timestamp", lag("ingestion_timestamp").over
    )
    duplicates = with_previous.filter(
        try_subtract("ingestion_timestamp", "earlier_timestamp") <= within_nanos
    )
    return duplicates.select(
        "ingestion_timestamp", "earlier_timestamp", "row_count", "cities"
    )


def city_freshness(history: DataFrame, regions: DataFrame) -> DataFrame:
    """Report how stale each city's latest load is, and flag cities missing from the catalog or the history."""
    load_stats = (
        filter_attributable_rows(history)
        .groupBy("city")
        .agg(
            count_distinct("ingestion_timestamp").alias("loads"),
            nanos_to_date(F.max("ingestion_timestamp")).alias("last_load_date"),
        )
        .withColumn("days_behind", datediff(last_load_date(history), "last_load_date"))
    )
    status = (
        when(isnull("collector"), "not_in_catalog")
        .when(isnull("last_load_date"), "never_loaded")
        .when(col("days_behind") > 0, "stale")
        .otherwise("fresh")
    )
    cities = regions.select("city", "collector").join(load_stats, "city", "full")
    return cities.fillna({"loads": 0}).withColumn("status", status)


def load_gaps(history: DataFrame) -> DataFrame:
    """Find date ranges without a load, from each city's first load to the end of the history."""
    load_days = (
        filter_attributable_rows(history)
        .select("city", load_date().alias("day"))
        .distinct()
    )
    return (
        load_days.withColumn(
            "next_day", lead("day").over(Window.partitionBy("city").orderBy("day"))
        )
        .withColumn(
            "gap_end", coalesce(date_sub("next_day", 1), last_load_date(history))
        )
        .filter("gap_end > day")
        .select(
            "city",
            date_add("day", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "day").alias("missing_days"),
            isnull("next_day").alias("ongoing"),
        )
    )


def dropped_metrics(history: DataFrame) -> DataFrame:
    """Find (city, place type) pairs in the history but not the metrics table, with the reason and last valid total."""
    valid_load_timestamp = when(col("total") > 0, col("ingestion_timestamp"))
    latest_totals = (
        filter_attributable_rows(history)
        .groupBy("city", "place_type", "ingestion_timestamp")
        .agg(sum_counts_for_filter(None).alias("total"))
        .groupBy("city", "place_type")
        .agg(
            F.max("ingestion_timestamp").alias("last_timestamp"),
            max_by("total", "ingestion_timestamp").alias("last_total"),
            F.max(valid_load_timestamp).alias("last_good_timestamp"),
            max_by("total", valid_load_timestamp).alias("last_good_total"),
        )
    )
    latest_city_timestamp = F.max("last_timestamp").over(Window.partitionBy("city"))
    reason = (
        when(col("last_timestamp") < latest_city_timestamp, "not_in_newest_load")
        .when(isnull("last_total"), "no_total")
        .when(col("last_total") <= 0, "total_not_positive")
    )
    return latest_totals.select(
        "city",
        "place_type",
        reason.alias("reason"),
        "last_good_timestamp",
        "last_good_total",
    ).filter("reason IS NOT NULL")


def city_spelling_variants(history: DataFrame, regions: DataFrame) -> DataFrame:
    """Find city keys that differ only in case, leading or trailing spaces, or Unicode normalization form.

    The dashboard shows each variant as a separate city. ``main_city`` is the canonical spelling: catalog
    spellings take priority, then the one with the most history rows.
    """
    city_keys = (
        history.select("city", lit(False).alias("in_catalog"))
        .union(regions.select("city", lit(True)))
        .filter("city IS NOT NULL")
        .groupBy("city")
        .agg(
            bool_or("in_catalog").alias("in_catalog"),
            count_if(~col("in_catalog")).alias("history_rows"),
        )
        .withColumn("name", collate(trim("city"), "UNICODE_CI"))
    )
    main_city = min_by("city", struct(~col("in_catalog"), -col("history_rows"), "city"))
    variants = with_group_aggregates(
        city_keys,
        ["name"],
        main_city.alias("main_city"),
        F.count("*").alias("spellings"),
    )
    return variants.filter("spellings > 1").drop("name")


def with_catalog_validation(
    history: DataFrame,
    regions: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add each row's ``main_city`` (its region's first city by name) and its rejection ``reason``, if any.

    The reason is ``no_timestamp``, ``not_in_catalog``, or ``counted_twice`` if the same load has the region under a
    name that sorts earlier. Only regions with several names get this per-load check. The history-catalog join is read
    more than once, so pass a ``materialize`` function that persists it to avoid repeating the shuffle.
    """
    lookup = with_shared_region_stats(regions).select(
        "city", "main_city", (col("same_place") > 1).alias("shared")
    )
    joined = materialize(history.join(lookup, "city", "left").fillna({"shared": False}))
    reason = (
        when(isnull("ingestion_timestamp"), "no_timestamp")
        .when(isnull("main_city"), "not_in_catalog")
        .when(col("city") != col("first_city"), "counted_twice")
    )
    first_city = F.min("city").alias("first_city")
    shared_region_rows = with_group_aggregates(
        joined.filter("shared"), ["main_city", "ingestion_timestamp"], first_city
    )
    all_rows = shared_region_rows.unionByName(
        joined.filter("NOT shared"), allowMissingColumns=True
    )
    return all_rows.select(*history.columns, "main_city", reason.alias("reason"))


def control_totals_by_city(history: DataFrame) -> DataFrame:
    """Compute control totals per city, to reconcile the history before and after a load or migration."""
    return history.groupBy("city").agg(
        F.count("*").alias("history_rows"),
        count_distinct("ingestion_timestamp").alias("loads"),
        sum_or_zero("count").alias("count_sum"),
        F.max("ingestion_timestamp").alias("newest_timestamp"),
    )


def control_totals_by_category(history: DataFrame) -> DataFrame:
    """Compute control totals per place type and rating filter, with the first and last ingestion timestamps."""
    return history.groupBy("place_type", "rating_filter").agg(
        F.count("*").alias("row_count"),
        sum_or_zero("count").alias("count_sum"),
        F.min("ingestion_timestamp").alias("first_timestamp"),
        F.max("ingestion_timestamp").alias("last_timestamp"),
    )
