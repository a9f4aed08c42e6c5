"""Rank rows within groups that are too large for a single task.

A regular window sends a whole group to one task, and half of all metrics rows share one place type. To avoid this
skew, each group is split into score buckets that are ranked in parallel. A row's bucket depends only on its own
score, which keeps the plan lazy and task retries deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit, log1p, signum

from placetally.operators.joins import null_safe_join

# Score buckets are logarithmic: about 2,800 between 0 and 1, and fewer than 400,000 over the 64-bit range.
_BANDS_PER_E_FOLD = 4096


def keep_first_with_ties(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the top-ranked row in each group, including ties.

    Spark applies this window group limit on both sides of the shuffle, so a group's task only handles top-ranked rows.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def with_rank(
    df: DataFrame, output_col: str, group_cols: Sequence[str], score: Column
) -> DataFrame:
    """Add SQL's ``RANK`` by descending score within each group."""
    return (
        with_rank_counts(df, group_cols, score)
        .withColumn(output_col, col("above") + 1)
        .drop("above", "tied")
    )


def with_rank_counts(
    df: DataFrame, group_cols: Sequence[str], score: Column
) -> DataFrame:
    """Add ``above`` and ``tied``: the number of rows in the group with a higher and an equal score, respectively.

    Equal scores are pre-aggregated before the shuffle, so a common score such as zero does not become a hot key.
    Distinct scores are sorted within each bucket, and only the bucket sizes are summed across a group.
    Null scores rank last.
    """
    scored = df.withColumn("_score", score)
    bucket = floor(signum("_score") * log1p(F.abs("_score")) * _BANDS_PER_E_FOLD)
    score_counts = (
        scored.groupBy(*group_cols, "_score")
        .agg(count("*").alias("tied"))
        .withColumn("_band", bucket)
    )
    # Prepend an offset row to each bucket, holding the total row count of all higher buckets.
    bucket_offsets = (
        score_counts.groupBy(*group_cols, "_band")
        .agg(F.sum("tied").alias("tied"))
        .withColumns(
            {"tied": _sum_preceding_counts(group_cols, "_band"), "_head": lit(True)}
        )
    )
    rank_counts = (
        score_counts.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumn(
            "above", _sum_preceding_counts([*group_cols, "_band"], "_head", "_score")
        )
        .filter("_head IS NULL")
        .drop("_band", "_head")
    )
    return null_safe_join(scored, rank_counts, [*group_cols, "_score"], "left").drop(
        "_score"
    )


def _sum_preceding_counts(partition_cols: Sequence[str], *desc_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*map(desc, desc_cols))
    return F.sum("tied").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "tied"
    )
