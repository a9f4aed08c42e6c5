"""Two-way ridge regression that separates a region's effect on ratings from the effect of its venue type mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit, struct

from placetally.operators import Materialize
from placetally.operators.partitioning import LOT, repartition_listings_by_region

PENALTY = 10.0

_TOLERANCE = 1e-20
_MAX_ITERATIONS = 1000


def aggregate_ratings(venues: DataFrame) -> DataFrame:
    """Count rated venues (``n``) and sum their latest ratings (``total``) per region and type."""
    return (
        repartition_listings_by_region(venues.filter("rating IS NOT NULL"))
        # Use explode_outer: with explode, Spark would recompute the types just to check that they are non-empty.
        .withColumn("type", explode_outer("types"))
        .filter("type IS NOT NULL")
        .groupBy(LOT, "venue_id", col("place_id").alias("region"), "type")
        .agg(F.max(struct("snapshot_date", "rating")).rating.alias("value"))
        .groupBy("region", "type")
        .agg(count("*").alias("n"), F.sum("value").alias("total"))
    )


def mix_adjusted_ratings(venues: DataFrame, materialize: Materialize) -> DataFrame:
    """Return the raw mean and adjusted rating (global mean plus fitted effect) for each region and type.

    The effects minimize the sum of squared residuals plus ``PENALTY`` times the sum of squared effects.
    """
    # Every iteration aggregates and joins the cells by region, so partitioning by region greatly reduces shuffling.
    cells = materialize(
        aggregate_ratings(venues)
        .repartition("region")
        .sortWithinPartitions("region", "type")
    )
    global_mean = cells.agg(F.sum("total") / F.sum("n")).first()[0]
    cells = cells.withColumn("excess", col("total") - col("n") * global_mean)
    region_effects = _fit_factor_effects(
        cells, "region", _solve_type_effects(cells, materialize)
    )

    def format_effects(factor: str, effects: DataFrame) -> DataFrame:
        return effects.select(
            lit(factor).alias("kind"),
            col(factor).alias("name"),
            "observations",
            "raw_mean",
            (col("effect") + global_mean).alias("adjusted_rating"),
        )

    return format_effects("region", region_effects).union(
        format_effects("type", _fit_factor_effects(cells, "type", region_effects))
    )


def _fit_factor_effects(
    cells: DataFrame, factor: str, other_effects: DataFrame
) -> DataFrame:
    """Fit the effects of one factor, holding the other factor's effects fixed."""
    other_factor = "type" if factor == "region" else "region"
    residual = col("excess") - col("n") * col("effect")
    return (
        cells.join(other_effects.select(other_factor, "effect"), other_factor)
        .groupBy(factor)
        .agg(
            F.sum("n").alias("observations"),
            (F.sum("total") / F.sum("n")).alias("raw_mean"),
            (F.sum(residual) / (F.sum("n") + PENALTY)).alias("effect"),
        )
    )


def _solve_type_effects(cells: DataFrame, materialize: Materialize) -> DataFrame:
    """Solve the normal equations by conjugate gradient, with regions eliminated. Raise if it does not converge.

    Vectors are stored as columns of a DataFrame with one row per type; only dot products are collected to the driver.
    """

    def partial_out_regions(df: DataFrame, target: Column) -> DataFrame:
        """Fit region effects to ``target`` and sum the residuals per type as ``rest``."""
        region_effects = df.groupBy("region").agg(
            (F.sum(target) / (F.sum("n") + PENALTY)).alias("fitted")
        )
        residual_sum = F.sum(target - col("n") * col("fitted")).alias("rest")
        return (
            df.join(region_effects, "region")
            .groupBy("type")
            .agg(residual_sum, (F.sum("n") + PENALTY).alias("weight"))
        )

    def dot(vectors: DataFrame, left: Column, right: Column) -> float:
        return vectors.agg(F.sum(left * right)).first()[0] or 0.0

    effect, residual, direction = map(col, ("effect", "residual", "direction"))
    preconditioned_residual = residual / col("weight")
    matvec = col("rest") + PENALTY * direction
    initial_residuals = partial_out_regions(cells, col("excess")).withColumnRenamed(
        "rest", "residual"
    )
    vectors = materialize(initial_residuals).withColumns(
        {"effect": lit(0.0), "direction": preconditioned_residual}
    )
    error = initial_error = dot(vectors, residual, preconditioned_residual)
    for _ in range(_MAX_ITERATIONS):
        if error <= _TOLERANCE * initial_error:
            return vectors
        matvec_terms = partial_out_regions(
            cells.join(vectors, "type"), col("n") * direction
        )
        vectors = materialize(
            vectors.select("type", effect, residual, direction).join(
                matvec_terms, "type"
            )
        )
        step_size = error / dot(vectors, direction, matvec)
        vectors = vectors.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        previous_error = error
        error = dot(vectors, residual, preconditioned_residual)
        vectors = vectors.withColumn(
            "direction", preconditioned_residual + error / previous_error * direction
        )
    raise RuntimeError(f"the type effects did not converge in {_MAX_ITERATIONS} steps")
