"""Lookback windows and streak detection for time series that may be too long for a single task.

A frequently polled city can account for a third of all points. To avoid this skew, each series is split into time
slices that are processed in parallel, and only the few points at slice boundaries are shuffled to a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from placetally.operators.joins import with_group_aggregates

# A series of n points has sqrt(n / ONE_SLICE_POINTS) slices, keeping both slice size and boundary point count small.
ONE_SLICE_POINTS = 256


@dataclass(frozen=True)
class Series:
    """One or more time series, split into time slices.

    Attributes:
        points: The data points, with a ``_slice`` column that is non-decreasing in sort order and never affects results.
        keys: The columns that identify a series.
        order: The columns that sort the points within a series, without ties.
    """

    points: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def sliced(
        cls,
        points: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        time: Column,
        value_col: str,
    ) -> "Series":
        """Assign points to slices, with a slice width per series. ``time`` is numeric and consistent with ``order``.

        Points are counted on ``value_col``, which must be non-null. The count then needs the same columns as the
        points themselves, so Spark computes them once and reuses the result.
        """
        time = time.cast("double")
        num_slices = ceil(sqrt(count(value_col) / ONE_SLICE_POINTS))
        slice_width = greatest(
            lit(1.0), (F.max(time) - F.min(time)) / (num_slices - 0.01)
        )
        with_stats = with_group_aggregates(
            points, keys, F.min(time).alias("_start"), slice_width.alias("_width")
        )
        time_slice = floor((time - col("_start")) / col("_width"))
        return cls(
            with_stats.select(*points.columns, time_slice.alias("_slice")), keys, order
        )

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window partitioned by the series keys and any ``extra_keys``."""
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


def with_lookback(
    series: Series,
    output_col: str,
    window_fn: Callable[[WindowSpec], Column],
    depth: int = 1,
) -> DataFrame:
    """Add a column from a window expression that reads at most ``depth`` preceding points of the same series.

    The expression is evaluated within each slice, except for the slice's first ``depth`` points. Those depend only on
    points at slice boundaries, so only that small subset goes through a window over the whole series.
    """
    slice_window = series.window("_slice")
    is_head = col("_head")
    flagged = series.points.withColumn(
        "_head", row_number().over(slice_window) <= depth
    )
    interior = flagged.withColumn(output_col, window_fn(slice_window)).filter(~is_head)
    boundary = flagged.withColumn(
        "_tail", lead("_slice", depth).over(slice_window).isNull()
    ).filter(is_head | col("_tail"))
    head_points = boundary.withColumn(output_col, window_fn(series.window())).filter(
        is_head
    )
    return interior.union(head_points.select(*interior.columns)).drop("_slice", "_head")


def find_streaks(series: Series, value_col: str) -> DataFrame:
    """Return one row per maximal run of consecutive points with the same non-null value (gaps and islands).

    Each row has the series keys, the value, the streak ``length`` and three structs of the order columns:
    ``first``, ``last`` and ``next``, the point after the streak, which is null at the end of the series.

    Streaks are found within each slice, and only the first and last streak of each slice are compared across slices.
    """
    point = struct(*series.order)
    unit_streak = {
        "first": point,
        "last": point,
        "next": when(lit(False), point),
        "length": lit(1).cast("long"),
    }
    columns = [*series.keys, value_col, *unit_streak]
    slice_streaks = _merge_adjacent_streaks(
        series.points.withColumns(unit_streak), [*series.keys, "_slice"], value_col
    )
    is_boundary = col("_leading") | isnull("next")
    boundary_streaks = _merge_adjacent_streaks(
        slice_streaks.filter(is_boundary).select(columns), series.keys, value_col
    )
    return boundary_streaks.select(columns).union(
        slice_streaks.filter(~is_boundary).select(columns)
    )


def _merge_adjacent_streaks(
    streaks: DataFrame, partition_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Merge each partial streak whose ``next`` is still null with the following one if their values match.

    Only rows that start or end a merged streak are kept, so a streak's end row is either its start row or the row
    after it. The running total ``_reach`` gives the number of points between the two.
    """
    window = Window.partitionBy(*partition_cols).orderBy("first")
    mergeable_value = when(col("next").isNull(), col(value_col))
    flagged = streaks.withColumns(
        {
            "_leading": row_number().over(window) == 1,
            "_opens": ~lag(mergeable_value).over(window).eqNullSafe(col(value_col)),
            "_closes": ~coalesce(
                lead(value_col).over(window) == mergeable_value, lit(False)
            ),
            "_reach": F.sum("length").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next": coalesce("next", lead("first").over(window)),
        }
    )

    def get_end_value(column: str) -> Column:
        return when(col("_closes"), col(column)).otherwise(lead(column).over(window))

    length = col("length") + get_end_value("_reach") - col("_reach")
    return (
        flagged.filter("_opens OR _closes")
        .withColumns(
            {
                "last": get_end_value("last"),
                "next": get_end_value("next"),
                "length": length,
            }
        )
        .filter("_opens")
    )
