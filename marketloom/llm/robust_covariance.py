"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the subset of a group's points whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): select
the points nearest to the current estimate and refit. A fixed variance floor keeps the covariance
invertible when most points are identical (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020).

Each step is one aggregation. Points are finely binned by distance and only the per-bin moments are
shuffled, so a task receives at most a few hundred rows per group, regardless of group size.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    floor,
    lit,
    log2,
    sort_array,
    struct,
)

from marketloom.operators.joins import broadcast_if_small
from marketloom.sources.workspace import checkpoint

BINS_PER_DOUBLING = 16
MAX_STEPS = 20

# Stop iterating when no log determinant decreases by more than this per dimension, which
# corresponds to a change of about one percent in the standard deviations.
TOLERANCE = 0.02

ESTIMATES_SCHEMA = (
    "group long, start string, centre array<double>, whitening array<double>, "
    "log_determinant double, gain double"
)


def fit_robust_covariance(
    points: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Estimate the `centre` and `whitening` matrix for each group in `points` (`group`, `point`).

    `support` is the assumed inlier fraction, and `floors` are the minimum standard deviations. The
    fit is initialised from both the medians and the mean, keeping the lower-determinant result.
    """
    n_dims = len(floors)
    initial_whitening = lit(np.diag(1 / np.array(floors)).ravel().tolist())
    initial_centres = points.groupBy("group").agg(
        _build_array_expr(
            "percentile_approx(point[{0}], 0.5, 100)", range(n_dims)
        ).alias("median"),
        _build_array_expr("avg(point[{0}])", range(n_dims)).alias("mean"),
    )
    estimates = checkpoint(
        initial_centres.unpivot("group", None, "start", "centre").withColumns(
            {"whitening": initial_whitening, "log_determinant": lit(math.inf)}
        )
    )
    n_values = estimates.count() * n_dims * n_dims
    for _ in range(MAX_STEPS if n_values else 0):
        joined_points = points.join(broadcast_if_small(estimates, n_values), "group")
        estimates = checkpoint(_run_concentration_step(joined_points, floors, support))
        if estimates.agg(F.max("gain")).first()[0] <= TOLERANCE * n_dims:
            break
    best = F.min(struct("log_determinant", "centre", "whitening")).alias("best")
    fitted = (
        estimates.groupBy("group")
        .agg(best)
        .select("group", "best.centre", "best.whitening")
    )
    return broadcast_if_small(checkpoint(fitted), n_values)


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance from columns `point`, `centre` and `whitening`."""
    format_term = "whitening[{0}] * (point[{1}] - centre[{1}])".format
    row_exprs = (
        " + ".join(format_term(i * n_dims + j, j) for j in range(i + 1))
        for i in range(n_dims)
    )
    return expr(" + ".join(f"pow({row_expr}, 2)" for row_expr in row_exprs))


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Approximate the quantile by the Wilson-Hilferty cube-root method, like `chi_squared_cdf`."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3


def chi_squared_cdf(value: float, dof: int) -> float:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance)).cdf((value / dof) ** (1 / 3))


def _build_array_expr(template: str, indices: Sequence) -> Column:
    return expr(f"array({', '.join(map(template.format, indices))})")


def _run_concentration_step(
    joined_points: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each estimate on its nearest points, given points joined to the current estimates."""
    n_dims = len(floors)
    index_pairs = list(combinations_with_replacement(range(n_dims), 2))
    # Correct for the nearest points of a normal sample having less variance than the full sample.
    consistency_factor = support / chi_squared_cdf(
        chi_squared_quantile(support, n_dims), n_dims + 2
    )

    def estimate_group(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        counts, sums, products = (
            np.array([bin_stats[field] for bin_stats in bins])
            for field in ("count", "sums", "products")
        )
        support_size = support * counts.sum()
        weights = (
            np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
            / support_size
        )
        centre = weights @ sums
        moments = np.zeros((n_dims, n_dims))
        upper_indices = np.triu_indices(n_dims)
        moments[upper_indices] = moments.T[upper_indices] = weights @ products
        covariance = (
            consistency_factor * (moments - np.outer(centre, centre))
            + np.diag(floors) ** 2
        )
        cholesky_factor = np.linalg.cholesky(covariance)
        return (
            centre,
            np.linalg.inv(cholesky_factor).ravel(),
            2 * np.log(np.diag(cholesky_factor)).sum(),
        )

    def estimate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres, whitenings, log_determinants = zip(
                *map(estimate_group, batch.pop("bins"))
            )
            gains = batch["log_determinant"] - log_determinants
            yield batch.assign(
                centre=centres,
                whitening=whitenings,
                log_determinant=log_determinants,
                gain=gains,
            )

    keys = ["group", "start", "log_determinant"]
    bin_index = floor(BINS_PER_DOUBLING * log2(1 + squared_distance(n_dims))).alias(
        "bin"
    )
    bins = joined_points.groupBy(*keys, bin_index).agg(
        count("*").alias("count"),
        _build_array_expr("sum(point[{0}])", range(n_dims)).alias("sums"),
        _build_array_expr("sum(point[{0[0]}] * point[{0[1]}])", index_pairs).alias(
            "products"
        ),
    )
    sorted_bins = sort_array(collect_list(struct("bin", "count", "sums", "products")))
    return (
        bins.groupBy(keys)
        .agg(sorted_bins.alias("bins"))
        .mapInPandas(estimate_batches, ESTIMATES_SCHEMA)
    )
