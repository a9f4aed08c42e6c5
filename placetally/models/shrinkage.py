"""Ranking by top-rated share with empirical Bayes shrinkage toward the prior mean."""

import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, log, when

from placetally.operators.ranking import with_rank
from placetally.operators.trends import filter_dashboard_types

# Bounds on the beta prior's weight (alpha + beta) and mean (alpha / (alpha + beta)).
WEIGHT_LIMITS = (1.0, 1000.0)
MEAN_LIMITS = (0.001, 0.999)

# Log-scale range covering alpha, beta and alpha + beta, and the Chebyshev nodes on that range.
_LOG_RANGE = (math.log(WEIGHT_LIMITS[0] * MEAN_LIMITS[0]), math.log(WEIGHT_LIMITS[1]))
_CHEBYSHEV_NODES = Chebyshev.basis(96, _LOG_RANGE).roots()


def plausible_counts(metrics: DataFrame) -> DataFrame:
    """Return cafe and restaurant counts where the top-rated count is between zero and the total."""
    valid_counts = filter_dashboard_types(metrics).filter(
        "excellent_count BETWEEN 0 AND total_count"
    )
    return valid_counts.select("city", "place_type", "total_count", "excellent_count")


def shrunk_excellence_rank(counts: DataFrame) -> DataFrame:
    """Rank valid counts by posterior mean share, so that very small samples cannot rank first by chance.

    A beta prior is fitted per place type by maximum likelihood. ``counts`` is scanned multiple times.
    """
    prior_mean = prior_weight = lit(None).cast("double")
    for place_type, gradients in _likelihood_gradients(counts).items():
        fitted_mean, fitted_weight = fit_beta_binomial(**gradients)
        prior_mean = when(col("place_type") == place_type, fitted_mean).otherwise(
            prior_mean
        )
        prior_weight = when(col("place_type") == place_type, fitted_weight).otherwise(
            prior_weight
        )
    shrunk_percentage = (
        100
        * (col("excellent_count") + prior_mean * prior_weight)
        / (col("total_count") + prior_weight)
    )
    estimates = counts.withColumns(
        {"prior_percentage": 100 * prior_mean, "shrunk_percentage": shrunk_percentage}
    )
    return with_rank(estimates, "shrunk_rank", ["place_type"], col("shrunk_percentage"))


def _likelihood_gradients(counts: DataFrame) -> dict[str, dict[str, Chebyshev]]:
    """Interpolate the gradients of the three log-likelihood terms with respect to log x, per place type.

    Each term is a sum of log(gamma(x + count) / gamma(x)). One aggregation evaluates the gradients at the Chebyshev
    nodes from exact counts. They are smooth enough to interpolate to within rounding error, so the optimization
    needs no further pass over the data.
    """
    x, count = exp("node"), col("value")
    gradient_sums = (
        counts.select(
            "place_type",
            col("excellent_count").alias("hits"),
            (col("total_count") - col("excellent_count")).alias("misses"),
            col("total_count").alias("trials"),
        )
        .unpivot("place_type", ["hits", "misses", "trials"], "part", "value")
        .groupBy("place_type", "part", "value")
        .agg(F.count("*").alias("cities"))
        .withColumn("node", explode(lit(_CHEBYSHEV_NODES)))
        .groupBy("place_type", "part", "node")
        .agg(F.sum(col("cities") * x * (_digamma(x + count) - _digamma(x))))
    )
    gradients_by_type = defaultdict(lambda: defaultdict(list))
    for place_type, term, _, gradient in sorted(gradient_sums.collect()):
        gradients_by_type[place_type][term].append(gradient)
    return {
        place_type: {
            term: Chebyshev.fit(
                _CHEBYSHEV_NODES, gradients, len(_CHEBYSHEV_NODES) - 1, _LOG_RANGE
            )
            for term, gradients in terms.items()
        }
        for place_type, terms in gradients_by_type.items()
    }


def fit_beta_binomial(
    hits: Chebyshev, misses: Chebyshev, trials: Chebyshev
) -> tuple[float, float]:
    """Return the maximum likelihood mean and weight of the beta-binomial, within their bounds.

    For a fixed weight, the likelihood is unimodal in the mean. It may be multimodal in the weight,
    so each local maximum bracketed by a coarse grid is refined and the highest is selected.
    """

    def to_log_params(mean: float, weight: float) -> np.ndarray:
        return np.log([mean * weight, (1 - mean) * weight, weight])

    def optimize_mean(weight: float) -> float:
        def mean_gradient(mean: float) -> float:
            log_alpha, log_beta, _ = to_log_params(mean, weight)
            return (1 - mean) * hits(log_alpha) - mean * misses(log_beta)

        return _argmax_by_bisection(mean_gradient, *MEAN_LIMITS)

    def weight_gradient(weight: float) -> float:
        log_alpha, log_beta, log_weight = to_log_params(optimize_mean(weight), weight)
        return float(hits(log_alpha) + misses(log_beta) - trials(log_weight))

    def log_likelihood(weight: float) -> float:
        log_alpha, log_beta, log_weight = to_log_params(optimize_mean(weight), weight)
        return (
            hits.integ()(log_alpha)
            + misses.integ()(log_beta)
            - trials.integ()(log_weight)
        )

    grid = np.geomspace(*WEIGHT_LIMITS, 16).tolist()
    is_increasing = [weight_gradient(weight) > 0 for weight in grid]
    local_maxima = [
        _argmax_by_bisection(weight_gradient, *grid[i : i + 2])
        for i in range(len(grid) - 1)
        if is_increasing[i] > is_increasing[i + 1]
    ]
    weight = max([*local_maxima, *WEIGHT_LIMITS], key=log_likelihood)
    return optimize_mean(weight), weight


def _argmax_by_bisection(
    gradient: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function on ``[low, high]`` by bisecting on the sign of its gradient."""
    while high - low > 1e-10 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if gradient(middle) > 0 else (low, middle)
    return (low + high) / 2


def _digamma(x: Column) -> Column:
    """Approximate the derivative of log-gamma using eight recurrence steps followed by the asymptotic series."""
    shifted_x = x + 8
    inv_square = 1 / shifted_x**2
    series = inv_square * (
        1 / 12 - inv_square * (1 / 120 - inv_square * (1 / 252 - inv_square / 240))
    )
    return (
        log(shifted_x)
        - 0.5 / shifted_x
        - series
        - sum(1 / (x + step) for step in range(8))
    )
