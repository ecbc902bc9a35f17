"""Minimum covariance determinant (MCD) estimates for many groups of any size.

A group's estimate is the mean and covariance of the half of its vectors whose covariance has the
smallest determinant. It is found by concentration steps (C-steps): select the half nearest to the
current estimate and refit (Rousseeuw and Van Driessen, 1999). Using only half of a group is noisy,
so the standard final reweighting step refits on all vectors not flagged as outliers.

Each group is hash-partitioned into blocks, and each block is fitted from several initial estimates.
The best block's estimate is then refined by C-steps over the whole group. Each block aggregates its
moments by narrow distance bands, so the nearest half is found without sorting or collecting the
group.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.arrays import run_start_mask
from claimsift.llm.storage import stored
from claimsift.llm.tasks import Columns, map_groups, map_partitions
from claimsift.operators.joins import lookup_join

_ESTIMATE_SCHEMA = (
    "group long, blocks int, settled boolean,"
    " centre array<double>, whitening array<double>, log_determinant double"
)
_RANDOM_STARTS = 8
_BANDS_PER_DOUBLING = 32

# A group has converged once a step lowers the log-determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.005

# Reweighting keeps the vectors inside the ellipsoid covering this share of a normal distribution.
_INLIER_QUANTILE = 0.99


class CovarianceEstimate(NamedTuple):
    """A centre and a whitening matrix that decorrelates deviations and gives them unit variance."""

    centre: np.ndarray
    whitening: np.ndarray
    log_determinant: float

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each row."""
        return np.square((vectors - self.centre) @ self.whitening.T).sum(axis=1)


def fit_groups(
    vectors_df: DataFrame, std_floor: Sequence[float], block_size: int = 512
) -> DataFrame:
    """Fit an MCD estimate per group, returning ``group``, ``centre`` and ``whitening``.

    ``vectors_df`` must be materialized, with a ``group`` and a distinct ``vector`` in each row.
    ``std_floor`` is a standard deviation for each coordinate whose square is added to its variance.
    Without it, a coordinate that is constant in half of a group would make all the rest outliers.
    """
    ridge = np.diag(np.square(std_floor))
    block_counts_df = vectors_df.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    bucketed_df = lookup_join(vectors_df, block_counts_df, ["group"]).withColumn(
        "block", F.pmod(F.hash("vector"), "blocks")
    )

    def fit_initial_estimate(block: pa.Table) -> Columns:
        vectors = _to_matrix(block["vector"].combine_chunks(), len(ridge))
        estimate = fit_block(vectors[np.lexsort(vectors.T)], ridge)
        if block["blocks"][0].as_py() > 1:
            return _estimate_to_row(block, False, estimate)
        return _estimate_to_row(
            block, True, reweight_estimate(vectors, estimate, ridge)
        )

    initial_df = map_groups(
        bucketed_df, ["group", "block"], fit_initial_estimate, _ESTIMATE_SCHEMA
    )
    best_df = initial_df.groupBy("group").agg(
        F.min_by(F.struct("*"), "log_determinant").alias("best")
    )
    # Block and group determinants are not comparable, so force the first step to be an improvement.
    current_df = stored(
        best_df.select("best.*").withColumn("log_determinant", F.lit(math.inf))
    )
    converged_df = current_df.filter("settled")
    blocks_df = None
    while not (unconverged_df := current_df.filter("NOT settled")).isEmpty():
        blocks_df = blocks_df or stored(
            bucketed_df.filter("blocks > 1")
            .groupBy("group", "block")
            .agg(F.flatten(F.collect_list("vector")).alias("vectors"))
        )
        current_df = stored(_run_concentration_step(blocks_df, unconverged_df, ridge))
        converged_df = converged_df.union(current_df.filter("settled"))
    return converged_df.select("group", "centre", "whitening")


def mahalanobis_distance(dimensions: int) -> Column:
    """Return the Mahalanobis distance of ``vector``, using the columns from ``fit_groups``."""
    whitened_exprs = (
        " + ".join(
            f"whitening[{row * dimensions + column}] * (vector[{column}] - centre[{column}])"
            for column in range(row + 1)
        )
        for row in range(dimensions)
    )
    return F.sqrt(
        F.expr(" + ".join(f"pow({deviation}, 2)" for deviation in whitened_exprs))
    )


def fit_block(vectors: np.ndarray, ridge: np.ndarray) -> CovarianceEstimate:
    """Fit in memory: run two C-steps per initial estimate, then iterate the best to convergence."""
    n_vectors, dimensions = vectors.shape
    support_size = _support_size(n_vectors, dimensions)

    def run_c_step(estimate: CovarianceEstimate) -> CovarianceEstimate:
        nearest = np.argpartition(
            estimate.squared_distances(vectors), support_size - 1
        )[:support_size]
        return _estimate_from_moments(
            _moments(vectors[nearest]), support_size / n_vectors, ridge
        )

    rng = np.random.default_rng(0)
    subsets = rng.integers(n_vectors, size=(_RANDOM_STARTS, dimensions + 1))
    initial_estimates = [
        _estimate_from_moments(_moments(vectors[subset]), 1, ridge)
        for subset in subsets
    ]
    initial_estimates.append(
        _estimate_from_moments(
            _moments(np.median(vectors, axis=0, keepdims=True)), 1, ridge
        )
    )
    candidates = (run_c_step(run_c_step(initial)) for initial in initial_estimates)
    best = min(candidates, key=lambda estimate: estimate.log_determinant)
    while (refined := run_c_step(best)).log_determinant < best.log_determinant - 1e-9:
        best = refined
    return best


def reweight_estimate(
    vectors: np.ndarray, estimate: CovarianceEstimate, ridge: np.ndarray
) -> CovarianceEstimate:
    """Refit on all vectors that are inliers under ``estimate``."""
    cutoff = chi_square_quantile(len(ridge), _INLIER_QUANTILE)
    inliers = vectors[estimate.squared_distances(vectors) <= cutoff]
    return _estimate_from_moments(_moments(inliers), _INLIER_QUANTILE, ridge)


@cache
def chi_square_quantile(degrees: int, share: float) -> float:
    """Compute the chi-square quantile at probability ``share`` by bisection."""
    low, high = 0.0, 200.0 + 2 * degrees
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(degrees, middle) < share
            else (low, middle)
        )
    return high


def _run_concentration_step(
    blocks_df: DataFrame, estimates_df: DataFrame, ridge: np.ndarray
) -> DataFrame:
    """Run one distributed C-step over all blocks of each group."""
    dimensions = len(ridge)
    moment_cols = [f"moment_{i}" for i in range((dimensions + 1) ** 2)]
    group_cols = ["group", "blocks", "log_determinant"]

    def sum_by_band(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            vectors, centre, whitening = (
                _to_matrix(block[name], dimensions)
                for name in ("vectors", "centre", "whitening")
            )
            bands = _distance_band(
                CovarianceEstimate(centre, whitening, 0).squared_distances(vectors)
            )
            order = np.argsort(bands)
            band_starts = np.flatnonzero(run_start_mask(bands[order]))
            band_moments = np.array(
                [
                    _moments(band).ravel()
                    for band in np.split(vectors[order], band_starts[1:])
                ]
            )
            group_keys = block.select(group_cols).take(np.zeros_like(band_starts))
            yield *group_keys.columns, bands[order][band_starts], *band_moments.T

    def update_estimate(group: pa.Table) -> Columns:
        group = group.sort_by("band")
        band_moments = np.column_stack(group.select(moment_cols).columns)
        counts = band_moments[:, 0]
        total = round(band_moments[:, 0].sum())
        support_size = _support_size(total, dimensions)
        # The band on the boundary of the nearest half gets a fractional weight.
        weights = ((support_size - np.cumsum(counts)) / counts + 1).clip(0, 1)
        support_moments = (weights @ band_moments).reshape(dimensions + 1, -1)
        estimate = _estimate_from_moments(support_moments, support_size / total, ridge)
        if (
            group["log_determinant"][0].as_py() - estimate.log_determinant
            >= _CONVERGENCE_TOLERANCE
        ):
            return _estimate_to_row(group, False, estimate)
        is_inlier = group["band"].to_numpy() <= _distance_band(
            chi_square_quantile(dimensions, _INLIER_QUANTILE)
        )
        inlier_moments = (is_inlier @ band_moments).reshape(dimensions + 1, -1)
        return _estimate_to_row(
            group, True, _estimate_from_moments(inlier_moments, _INLIER_QUANTILE, ridge)
        )

    per_block_df = estimates_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    schema = "group long, blocks int, log_determinant double, band long, " + ", ".join(
        f"{name} double" for name in moment_cols
    )
    partial_df = map_partitions(
        blocks_df.join(per_block_df, ["group", "block"]), sum_by_band, schema
    )
    bands_df = partial_df.groupBy(*group_cols, "band").agg(
        *(F.sum(name).alias(name) for name in moment_cols)
    )
    return map_groups(bands_df, ["group"], update_estimate, _ESTIMATE_SCHEMA)


def _distance_band(squared_distances: np.ndarray | float) -> np.ndarray:
    return np.floor(_BANDS_PER_DOUBLING * np.log2(squared_distances + 1e-9)).astype(
        np.int64
    )


def _support_size(n_vectors: int, dimensions: int) -> int:
    """Return the support size that maximizes the breakdown point (tolerance to outliers)."""
    return min(n_vectors, (n_vectors + dimensions + 1) // 2)


def _moments(vectors: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-product sums of the vectors in one matrix."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    return augmented.T @ augmented


def _estimate_from_moments(
    moments: np.ndarray, share: float, ridge: np.ndarray
) -> CovarianceEstimate:
    centre = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre)
    cholesky = np.linalg.cholesky(
        covariance * _consistency_factor(len(centre), round(share, 3)) + ridge
    )
    return CovarianceEstimate(
        centre, np.linalg.inv(cholesky), 2 * float(np.log(cholesky.diagonal()).sum())
    )


@cache
def _consistency_factor(dimensions: int, share: float) -> float:
    """Return the covariance correction for a Gaussian truncated to its central ``share``."""
    if share >= 1:
        return 1.0
    return share / _chi_square_cdf(
        dimensions + 2, chi_square_quantile(dimensions, share)
    )


def _chi_square_cdf(degrees: int, value: float) -> float:
    shape, x = degrees / 2, value / 2
    powers = (shape + k for k in range(int(x) + 100))
    return sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )


def _to_matrix(list_array: pa.ListArray, n_columns: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, n_columns)


def _estimate_to_row(
    group: pa.Table, converged: bool, estimate: CovarianceEstimate
) -> Columns:
    centre, whitening, log_determinant = estimate
    group_keys = group["group"][:1], group["blocks"][:1]
    return *group_keys, [converged], [centre], [whitening.ravel()], [log_determinant]
