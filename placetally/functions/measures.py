"""Metrics, labels and comparisons shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    greatest,
    initcap,
    isnull,
    lit,
    rint,
    split,
    struct,
    transform,
    try_add,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

MIN_JUMP = 5


def excellence_percentage(excellent: Column, total: Column) -> Column:
    """Return the uncapped top-rated percentage rounded to two decimals, or 0 unless the total is positive."""
    return when(total > 0, F.round(try_divide(excellent, total) * 100, 2)).otherwise(
        0.0
    )


def hundredths_sum(percentage: Column) -> Column:
    """Sum two-decimal percentages as whole hundredths so the aggregate does not depend on row order."""
    return F.sum(rint(percentage * 100))


def percentage_mean(percentage: Column) -> Column:
    """Compute the unweighted mean of a group's two-decimal percentages."""
    return try_divide(hundredths_sum(percentage), 100 * F.count(percentage))


def percentage_mean_to_tenths(percentage: Column) -> Column:
    """Round the exact mean of a group's two-decimal percentages to one decimal, with ties away from zero."""
    return (
        F.round(try_divide(hundredths_sum(percentage), 10 * F.count(percentage))) / 10
    )


def place_type_display(place_type: Column) -> Column:
    """Return the dashboard label for a place type, such as ``Cafes`` or ``Coffee_Shop``."""
    words = split(place_type, r"(?U)(?<=[\s_-])")
    return (
        when(place_type == "cafe", "Cafes")
        .when(place_type == "restaurant", "Restaurants")
        .otherwise(array_join(transform(words, initcap), ""))
    )


def meets_min_rating(rating: Column, min_rating: Column) -> Column:
    """Check whether a rating is at least ``min_rating``. A null or zero minimum also accepts unrated venues."""
    return min_rating.isNull() | (min_rating == 0) | (rating >= min_rating)


def is_jump(count: Column, baseline: Column) -> Column:
    """Check whether a count deviates from the baseline by at least ``MIN_JUMP`` and by more than 50%."""
    tolerance = greatest(
        F.abs(call_function("div", baseline, lit(2))), lit(MIN_JUMP - 1)
    )
    exceeds_tolerance = (count > try_add(baseline, tolerance)) | (
        count < try_subtract(baseline, tolerance)
    )
    return exceeds_tolerance.eqNullSafe(True)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def content_fingerprint(*columns: str) -> Column:
    """Compute an order-independent 128-bit digest of a group's rows, including duplicates.

    Summing row hashes allows partial aggregation before the shuffle for groups of any size. Null flags distinguish
    ``(null, x)`` from ``(x, null)``, which would otherwise collide in Spark's hash.
    """
    hash_inputs = [part for name in columns for part in (isnull(name), col(name))]
    row_hashes = (
        xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)")
        for seed in ("left", "right")
    )
    return struct(*(F.sum(row_hash) for row_hash in row_hashes))
