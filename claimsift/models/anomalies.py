"""Unsupervised multivariate anomaly detection for claims.

A Gaussian copula is fitted per claim type, on all its claims, in two aggregations: the first maps
feature ranks to normal scores and the second estimates their correlations. The anomaly score is a
Mahalanobis distance that down-weights negative deviations (features lower than expected given the
others), since few fraud schemes underbill. It is large for an outlier in any single feature, and
also for unusual combinations of ordinary values, such as a month's bill for a single night. The
rank transform bounds the influence of any one value, so outliers need not be filtered out.
"""

from collections.abc import Sequence
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.schemas import AMOUNT, FEATURES

# Valid range of each feature. Out-of-range values suggest a mistyped date, a refund or a missing
# amount. They are still scored as usual, and are only reported in ``suspected_flaws``.
VALID_VALUE_CONDITIONS = {
    AMOUNT: "> 0",
    "deductibleamtpaid": ">= 0",
    "claim_duration_days": "BETWEEN 0 AND 3650",
    "los_days": "BETWEEN 0 AND 3650",
    "patient_age": "BETWEEN 0 AND 125",
    "chronic_condition_count": ">= 0",
}

SHORTFALL_WEIGHT = 0.5

# Quantile grid for each feature: evenly spaced in normal score, and therefore dense in the tails.
_QUANTILE_PROBABILITIES = [NormalDist().cdf(step / 20) for step in range(-74, 75)]

# Added to every eigenvalue to avoid division by zero when features are nearly collinear.
_RIDGE = 0.01

_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def with_anomaly_score(
    claims_df: DataFrame,
    learn_from: DataFrame,
    shortfall_weight: float = SHORTFALL_WEIGHT,
) -> DataFrame:
    """Add ``anomaly_score``, ``leading_feature`` and ``suspected_flaws`` to curated claims.

    The copula is fitted on the curated claims in ``learn_from``. Every non-null value contributes
    to the score; negative deviations are multiplied by ``shortfall_weight``.
    """
    normal_scores = _fit_normal_scores(learn_from)
    deviations_df = claims_df.withColumn(
        "_deviation", _fit_deviations(learn_from, normal_scores)
    )
    deviations = (F.col("_deviation")[name] for name in FEATURES)
    contributions = [
        F.greatest(deviation, -shortfall_weight * deviation) for deviation in deviations
    ]
    leading_position = F.array_position(
        F.array(*contributions), F.nullifzero(F.greatest(*contributions))
    )
    violations = [
        F.when(F.expr(f"NOT {name} {condition}"), name)
        for name, condition in VALID_VALUE_CONDITIONS.items()
    ]
    return deviations_df.select(
        *claims_df.columns,
        F.sqrt(sum(term * term for term in contributions)).alias("anomaly_score"),
        F.element_at(F.lit(FEATURES), leading_position.cast("int")).alias(
            "leading_feature"
        ),
        F.array_compact(F.array(*violations)).alias("suspected_flaws"),
    )


def _fit_normal_scores(train_df: DataFrame) -> Column:
    """Return a struct of each feature's normal score within its claim type, null if unknown."""
    feature_cols = [F.col(name).cast("double") for name in FEATURES]
    quantiles_df = train_df.groupBy("claim_type").agg(
        F.array(
            *[
                F.percentile_approx(column, _QUANTILE_PROBABILITIES)
                for column in feature_cols
            ]
        )
    )
    curves = {
        (claim_type, feature_idx): _normal_score_curve(quantiles)
        for claim_type, feature_quantiles in quantiles_df.collect()
        for feature_idx, quantiles in enumerate(feature_quantiles)
        if quantiles
    }

    @F.arrow_udf(_FEATURE_SCHEMA)
    def compute_normal_scores(claim_types: pa.Array, *columns: pa.Array) -> pa.Array:
        scores = np.full((len(columns), len(claim_types)), np.nan)
        for (claim_type, feature_idx), curve in curves.items():
            column = np.asarray(columns[feature_idx])
            mask = np.asarray(pc.equal(claim_types, claim_type)) & ~np.isnan(column)
            scores[feature_idx, mask] = np.interp(column[mask], *curve)
        return pa.StructArray.from_arrays(
            [pa.array(s, from_pandas=True) for s in scores], FEATURES
        )

    return compute_normal_scores("claim_type", *feature_cols)


def _fit_deviations(train_df: DataFrame, normal_scores: Column) -> Column:
    """Return a struct of whitened scores: each feature's deviation given the other known ones."""
    correlation_exprs = [
        F.expr(f"coalesce(avg(z.{a} * z.{b}), 0)") for a, b in combinations(FEATURES, 2)
    ]
    correlations_df = (
        train_df.withColumn("z", normal_scores)
        .groupBy("claim_type")
        .agg(F.array(*correlation_exprs))
    )
    bitmasks = range(2 ** len(FEATURES))
    whitening_matrices = {
        claim_type: np.array(
            [_inverse_sqrt_correlation(correlations, bitmask) for bitmask in bitmasks]
        )
        for claim_type, correlations in correlations_df.collect()
    }

    @F.arrow_udf(_FEATURE_SCHEMA)
    def compute_deviations(claim_types: pa.Array, score_structs: pa.Array) -> pa.Array:
        scores = np.column_stack(score_structs.flatten())
        non_null_bitmasks = ~np.isnan(scores) @ 2 ** np.arange(len(FEATURES))
        imputed = np.nan_to_num(scores)
        whitened = np.zeros_like(scores)
        for claim_type, matrices in whitening_matrices.items():
            mask = np.asarray(pc.equal(claim_types, claim_type))
            whitened[mask] = np.einsum(
                "nij,nj->ni", matrices[non_null_bitmasks[mask]], imputed[mask]
            )
        return pa.StructArray.from_arrays(list(whitened.T), FEATURES)

    return compute_deviations("claim_type", normal_scores)


def _normal_score_curve(quantiles: Sequence[float]) -> tuple[list[float], list[float]]:
    """Return the distinct values and their normal scores, using the midrank for ties."""
    min_rank = dict(zip(quantiles[::-1], _QUANTILE_PROBABILITIES[::-1]))
    max_rank = dict(zip(quantiles, _QUANTILE_PROBABILITIES))
    midranks = [(min_rank[value] + max_rank[value]) / 2 for value in max_rank]
    return list(max_rank), [NormalDist().inv_cdf(rank) for rank in midranks]


def _inverse_sqrt_correlation(
    upper_triangle: Sequence[float], bitmask: int
) -> np.ndarray:
    """Return the inverse square root of the correlation matrix of the features in ``bitmask``.

    This is ZCA whitening, which keeps each output closest to its original feature (Kessy, Lewin
    and Strimmer, 2018), so the outputs can be read as per-feature contributions to the score.
    """
    correlations = np.eye(len(FEATURES))
    weights = np.zeros((len(FEATURES), len(FEATURES)))
    correlations[np.triu_indices_from(correlations, 1)] = upper_triangle
    feature_indices = [idx for idx in range(len(FEATURES)) if bitmask >> idx & 1]
    block = np.ix_(feature_indices, feature_indices)
    eigenvalues, eigenvectors = np.linalg.eigh(correlations[block], UPLO="U")
    weights[block] = (
        eigenvectors / np.sqrt(eigenvalues.clip(min=0) + _RIDGE) @ eigenvectors.T
    )
    return weights
