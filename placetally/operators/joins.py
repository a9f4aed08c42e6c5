"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(key_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    Spark splits a skewed join only if both sides come directly from a shuffle. A plain join would reuse the
    aggregation's partitioning and lose that optimization; null-safe keys force another shuffle of the aggregates.
    """
    return null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys, "left")
