"""Tests that compare skew-resistant ranking and series operators with pure Python implementations."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, count_distinct, desc, expr

from placetally.operators.ranking import keep_first_with_ties, with_rank
from placetally.operators.series import Series, find_streaks, with_lookback
from tests.support import assert_same_rows, collect_rows, table

_SLICE_WIDTHS = ["1", "4", "25", "1000", "if(key <=> 'dense', 25, 1000)"]


def _generate_points() -> dict[str | None, list[tuple[int, int]]]:
    rng = Random(5)
    sizes = {"dense": 280, "sparse": 30, None: 60, "single": 1}
    points = {
        key: [
            (time, rng.choice([1] * 6 + [2, 3]))
            for time in sorted(rng.sample(range(-100, 200), size))
        ]
        for key, size in sizes.items()
    }
    return points | {"constant": [(time, 7) for time in range(90)]}


def _make_series(spark, width: str) -> Series:
    rows = [
        (key, *point) for key, points in _generate_points().items() for point in points
    ]
    df = table(spark, "key string, time long, value long", rows)
    return Series(
        df.withColumn("_slice", expr(f"floor(time / {width})")), ["key"], ["time"]
    )


def test_rank_counts_higher_scores_within_group(spark):
    rng = Random(4)
    scores = [0.0] * 20 + [
        None,
        -0.0,
        -1e18,
        1e18,
        1e-300,
        0.5,
        0.5 + 1e-15,
        *(rng.random() for _ in range(50)),
    ]
    rows = [(rng.choice(["a", "b", None]), rng.choice(scores)) for _ in range(500)]

    def compute_rank(group, score):
        group_scores = [
            other
            for other_group, other in rows
            if other_group == group and other is not None
        ]
        return 1 + sum(score is None or other > score for other in group_scores)

    ranked_df = with_rank(
        table(spark, "kind string, score double", rows), "rank", ["kind"], col("score")
    )
    assert_same_rows(ranked_df, [(*row, compute_rank(*row)) for row in rows])


def test_keep_first_preserves_ties_and_duplicates(spark):
    df = table(
        spark, "key string, time long", [("a", 1), ("a", 2), ("a", 2), (None, 0)]
    )
    assert_same_rows(
        keep_first_with_ties(df, ["key"], desc("time")), [("a", 2), ("a", 2), (None, 0)]
    )


@pytest.mark.parametrize("width", _SLICE_WIDTHS)
def test_lookback_does_not_depend_on_slicing(spark, width):
    def collect_previous_times(window):
        return collect_list("time").over(window.rowsBetween(-3, -1))

    expected = [
        (key, *point, [time for time, _ in points[max(0, position - 3) : position]])
        for key, points in _generate_points().items()
        for position, point in enumerate(points)
    ]
    assert_same_rows(
        with_lookback(
            _make_series(spark, width), "earlier", collect_previous_times, depth=3
        ),
        expected,
    )


@pytest.mark.parametrize("width", _SLICE_WIDTHS)
def test_streaks_do_not_depend_on_slicing(spark, width):
    expected = []
    for key, points in _generate_points().items():
        runs = [
            (value, [time for time, _ in run])
            for value, run in groupby(points, lambda point: point[1])
        ]
        next_starts = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (key, value, ts[0], ts[-1], start, len(ts))
            for (value, ts), start in zip(runs, next_starts)
        ]
    streaks_df = find_streaks(_make_series(spark, width), "value")
    time_columns = (col(name).time.alias(name) for name in ("first", "last", "next"))
    assert_same_rows(
        streaks_df.select("key", "value", *time_columns, "length"), expected
    )


def test_slice_count_depends_on_series_length(spark):
    sizes = {"a": 25_600, None: 257, "c": 256, "d": 1}
    df = table(
        spark,
        "key string, time long",
        ((key, 1000 * n) for key, size in sizes.items() for n in range(size)),
    )
    points_df = Series.sliced(df, ["key"], ["time"], col("time"), "time").points
    assert dict(
        collect_rows(points_df.groupBy("key").agg(count_distinct("_slice")))
    ) == {"a": 10, None: 2, "c": 1, "d": 1}
