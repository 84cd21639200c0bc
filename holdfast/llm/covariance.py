"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

The MCD estimate is the mean and scatter matrix of the fixed-size subset of a group's points whose scatter has the
smallest determinant. It is computed with concentration steps (Rousseeuw and Van Driessen, 1999): select the points
closest to the current estimate, then refit. Each scatter matrix is regularised by adding the identity (Boudt et al.,
2020), so near-constant features are safe. Scale each feature so that one unit is the smallest meaningful difference.

Input points have a ``group`` column and a feature array ``x``. Matrices are stored as flat arrays in row-major order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.joins import skew_aware_join
from holdfast.runtime import materialize

BINS_PER_LOG_UNIT = 64
REWEIGHTING_LEVEL = 0.975
NORMAL_IQR = 1.349


@dataclass(frozen=True)
class MCDConfig:
    """MCD parameters: per-group support fraction, log-determinant convergence tolerance, and iteration limit."""

    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 30


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the series expansion of the incomplete gamma function."""
    half = value / 2
    powers = (dof / 2 + k for k in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(num_dims: int) -> Column:
    """Compute the squared Mahalanobis distance between ``x`` and ``centre`` using the ``precision`` matrix."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * num_dims + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(num_dims), 2)
    )
    return F.greatest(reduce(add, map(F.expr, terms)), F.lit(0.0))


def fit_robust_covariance(
    points: DataFrame, num_dims: int, config: MCDConfig = MCDConfig()
) -> DataFrame:
    """Return each group's row count (``rows``) and reweighted MCD ``centre``, ``scatter`` and ``precision``.

    Iterates from two deterministic initial estimates and keeps the fit with the smaller determinant. Each step is one
    aggregation over all ``points``, so the input should be cheap to rescan. No group is ever collected or sorted.
    """
    fits = materialize(
        _with_precision_matrix(_compute_initial_estimates(points, num_dims), num_dims)
    )
    group_sizes = fits.filter(F.col("start") == 0).select("group", "rows")

    def compute_distances(estimates: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            points, estimates.drop("scatter"), "group", row_counts=group_sizes
        )
        return joined.withColumn("distance", squared_mahalanobis_distance(num_dims))

    for step in range(config.max_steps):
        fits = materialize(
            _with_precision_matrix(
                _run_concentration_step(
                    compute_distances(fits), num_dims, config.support
                ),
                num_dims,
            )
        )
        if (
            step
            and not fits.filter(
                F.col("earlier_log_det") - F.col("log_det") > config.tolerance
            ).count()
        ):
            break

    best_fits = fits.groupBy("group", "rows").agg(
        F.min(F.struct("log_det", "start", "centre", "scatter")).alias("fit")
    )
    raw_fits = _apply_consistency_correction(
        best_fits.select("group", "rows", "fit.*"), config.support, num_dims
    )
    raw_fits = materialize(_with_precision_matrix(raw_fits, num_dims))
    inliers = compute_distances(raw_fits).filter(
        F.col("distance") <= chi_square_quantile(REWEIGHTING_LEVEL, num_dims)
    )
    moments = inliers.groupBy("group", "rows").agg(*_moment_sums(num_dims))
    reweighted_fits = _apply_consistency_correction(
        moments.select("group", "rows", *_mean_and_scatter(num_dims)),
        REWEIGHTING_LEVEL,
        num_dims,
    )
    return materialize(
        _with_precision_matrix(reweighted_fits, num_dims).drop("log_det")
    )


def _moment_terms(num_dims: int) -> dict[str, str]:
    """Return the SQL expressions that are summed to compute the mean and scatter, keyed by output column name."""
    pairs = combinations_with_replacement(range(num_dims), 2)
    return {
        "mass": "1D",
        **{f"sum_{i}": f"x[{i}]" for i in range(num_dims)},
        **{f"sum_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs},
    }


def _moment_sums(num_dims: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(num_dims).items()
    ]


def _mean_and_scatter(num_dims: int) -> list[Column]:
    """Build the ``centre`` and ``scatter`` columns from the moment sums."""
    axes = range(num_dims)
    centre = (f"sum_{i} / mass" for i in axes)
    scatter = (
        f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / mass) / mass"
        for i, j in product(axes, axes)
    )
    return [
        F.expr(f"array({', '.join(centre)}) AS centre"),
        F.expr(f"array({', '.join(scatter)}) AS scatter"),
    ]


def _compute_initial_estimates(points: DataFrame, num_dims: int) -> DataFrame:
    """Compute two initial estimates per group: one from the sample mean and scatter, one from medians and IQRs."""
    axes = range(num_dims)
    # An exact percentile stores a count per distinct value, so round first to reduce cardinality.
    quartiles = [
        F.expr(
            f"percentile(rint(x[{i}] * 8) / 8, array(0.25, 0.5, 0.75)) AS quartiles_{i}"
        )
        for i in axes
    ]
    stats = points.groupBy("group").agg(*_moment_sums(num_dims), *quartiles)
    medians = F.array(*(F.col(f"quartiles_{i}")[1] for i in axes))
    variances = [
        F.expr(f"pow((quartiles_{i}[2] - quartiles_{i}[0]) / {NORMAL_IQR}, 2)")
        for i in axes
    ]
    diagonal = F.array(
        *(variances[i] if i == j else F.lit(0.0) for i, j in product(axes, axes))
    )
    estimates = F.array(
        F.struct(*_mean_and_scatter(num_dims)),
        F.struct(medians.alias("centre"), diagonal.alias("scatter")),
    )
    fits = stats.select(
        "group",
        F.col("mass").cast("long").alias("rows"),
        F.posexplode(estimates).alias("start", "fit"),
    )
    return fits.select("group", "rows", "start", "fit.*")


def _run_concentration_step(
    points_with_distance: DataFrame, num_dims: int, support_fraction: float
) -> DataFrame:
    """Recompute each group's mean and scatter from the points closest to the current estimate.

    Points are aggregated into narrow distance bins, whose number does not grow with group size. Bins are included in
    order of increasing distance, and the last one is weighted fractionally to reach the required support.
    """
    fit_keys = ["group", "start", "rows", "earlier_log_det"]
    distance_bin = F.floor(F.log1p("distance") * BINS_PER_LOG_UNIT).alias("shell")
    points = points_with_distance.withColumn("earlier_log_det", F.col("log_det"))
    bins = points.groupBy(*fit_keys, distance_bin).agg(*_moment_sums(num_dims))
    preceding_count = F.sum("mass").over(
        Window.partitionBy("group", "start").orderBy("shell")
    ) - F.col("mass")
    bin_weight = F.least(
        (F.ceil(F.col("rows") * support_fraction) - preceding_count) / F.col("mass"),
        F.lit(1.0),
    )
    selected_bins = bins.withColumn("part", bin_weight).filter(F.col("part") > 0)
    moments = selected_bins.groupBy(*fit_keys).agg(
        *(F.expr(f"sum(part * {name}) AS {name}") for name in _moment_terms(num_dims))
    )
    return moments.select(*fit_keys, *_mean_and_scatter(num_dims))


def _apply_consistency_correction(
    fits: DataFrame, support_fraction: float, num_dims: int
) -> DataFrame:
    """Rescale the scatter of the trimmed sample so that it is consistent under a normal distribution."""
    factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, num_dims), num_dims + 2
    )
    return fits.withColumn(
        "scatter", F.transform("scatter", lambda value: value * factor)
    )


def _with_precision_matrix(fits: DataFrame, num_dims: int) -> DataFrame:
    """Add ``precision`` and ``log_det`` columns: the inverse and log-determinant of scatter plus identity.

    Uses the sweep operator, which yields the negated inverse once it has been applied to every pivot.
    """

    def sweep_pivot(acc: Column, k: Column) -> Column:
        matrix = acc["matrix"]
        pivot = matrix[k * (num_dims + 1)]

        def update_entry(value: Column, idx: Column) -> Column:
            i = F.floor(idx / num_dims).cast("int")
            j = idx % num_dims
            reduced = (
                value - matrix[i * num_dims + k] * matrix[k * num_dims + j] / pivot
            )
            return (
                F.when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(reduced)
            )

        return F.struct(
            F.transform(matrix, update_entry).alias("matrix"),
            (acc["log_det"] + F.log(pivot)).alias("log_det"),
        )

    regularised = F.transform(
        "scatter", lambda value, idx: value + (idx % (num_dims + 1) == 0).cast("double")
    )
    initial_state = F.struct(regularised.alias("matrix"), F.lit(0.0).alias("log_det"))
    swept = fits.withColumn(
        "swept",
        F.aggregate(
            F.sequence(F.lit(0), F.lit(num_dims - 1)), initial_state, sweep_pivot
        ),
    )
    inverse = F.transform("swept.matrix", lambda value: -value)
    return swept.withColumns(
        {"precision": inverse, "log_det": F.col("swept.log_det")}
    ).drop("swept")
