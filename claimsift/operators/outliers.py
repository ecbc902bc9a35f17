"""Robust outlier detection using median absolute deviation (MAD) and sigma clipping."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.features import case_by_claim_type
from claimsift.functions.literals import create_literal_df
from claimsift.operators.joins import lookup_join
from claimsift.operators.ordering import compute_exact_medians
from claimsift.schemas import AMOUNT
from claimsift.workspace import materialize

# Makes the MAD comparable to the standard deviation of a normal distribution.
_MAD_SCALE = 0.6745

# Sums of squares lose too much precision when centred more than this many standard deviations
# from the mean.
_MAX_CENTRE_OFFSET = 100


def find_robust_outliers(claims: DataFrame, max_robust_z: float = 3.5) -> DataFrame:
    """Return claims whose amount has a MAD-based z-score above ``max_robust_z``.

    The median and MAD are exact for each provider and claim type. They are computed from counts of
    distinct amounts ranked across tasks, so a large provider's amounts never land in one task.
    """
    keys = ["provider", "claim_type"]
    provider_claims = claims.filter(F.col("provider").isNotNull())
    claim_amounts = provider_claims.select(
        "claimid", *keys, F.col(AMOUNT).alias("amount")
    )
    amount_counts = materialize(claim_amounts.groupBy(*keys, "amount").count())

    abs_deviation = F.abs(F.col("amount") - F.col("median_amt"))
    with_median = lookup_join(
        amount_counts,
        compute_exact_medians(amount_counts, keys, "amount", "median_amt"),
        keys,
    )
    deviations = with_median.select(
        *keys, "median_amt", abs_deviation.alias("distance"), "count"
    )
    baselines = compute_exact_medians(
        deviations, [*keys, "median_amt"], "distance", "mad_amt"
    )

    with_baselines = lookup_join(
        claim_amounts, baselines.filter(F.col("mad_amt") > 0), keys
    )
    robust_z = F.try_divide(_MAD_SCALE * abs_deviation, "mad_amt")
    return with_baselines.filter(robust_z > max_robust_z).select(
        *claim_amounts.columns, "median_amt", "mad_amt", robust_z.alias("robust_z")
    )


@dataclass(frozen=True)
class _ClippedStats:
    """Statistics of one claim type's retained amounts, ``least`` to ``greatest`` inclusive."""

    rows: int
    mean: float
    deviation: float | None
    least: float
    greatest: float

    def amounts(self) -> Column:
        return F.col(AMOUNT).between(self.least, self.greatest)

    def amounts_within(self, max_z_score: float) -> Column:
        return self.amounts() & (
            F.abs(F.col(AMOUNT) - self.mean) <= max_z_score * self.deviation
        )

    def has_outlier(self, max_z_score: float) -> bool:
        max_distance = max(self.greatest - self.mean, self.mean - self.least)
        return bool(self.deviation) and max_distance > max_z_score * self.deviation


def run_sigma_clipping(claims: DataFrame, max_z_score: float = 3.0) -> DataFrame:
    """Sigma-clip each claim type's amounts until convergence and return per-iteration statistics.

    The claims are scanned once to count distinct amounts. Each iteration is one aggregation over
    those counts that returns a single row per claim type.
    """
    if max_z_score < 1:
        raise ValueError("A limit below one deviation could remove every claim.")
    counts = materialize(claims.groupBy("claim_type", AMOUNT).count())
    current_stats = _compute_clipped_stats(counts, F.lit(True), {})
    history, iteration = [], 1
    while current_stats:
        to_clip = {
            claim_type: stats
            for claim_type, stats in current_stats.items()
            if stats.has_outlier(max_z_score)
        }
        inlier_filters = {
            claim_type: stats.amounts_within(max_z_score)
            for claim_type, stats in to_clip.items()
        }
        centres = {claim_type: stats.mean for claim_type, stats in to_clip.items()}
        next_stats = (
            _compute_clipped_stats(
                counts, case_by_claim_type(inlier_filters, False), centres
            )
            if to_clip
            else {}
        )
        for claim_type, stats in current_stats.items():
            removed_count = stats.rows - next_stats.get(claim_type, stats).rows
            history.append(
                (
                    claim_type,
                    iteration,
                    stats.rows,
                    stats.mean,
                    stats.deviation,
                    removed_count,
                )
            )
        current_stats, iteration = next_stats, iteration + 1
    return create_literal_df(
        claims.sparkSession,
        history,
        "claim_type string, round_no int, claim_rows long, "
        "mean_amt double, std_amt double, removed_rows long",
    )


def _compute_clipped_stats(
    counts: DataFrame,
    condition: Column,
    centres: dict[str, float],
    recentre: bool = True,
) -> dict[str, _ClippedStats]:
    """Compute statistics per claim type over the amounts matching ``condition``.

    Amounts are shifted by the estimated means in ``centres`` for numerical stability.
    """
    offset = F.col(AMOUNT) - case_by_claim_type(centres, 0.0)
    weight = F.col("count")
    aggregates = (
        counts.filter(condition)
        .groupBy("claim_type")
        .agg(
            F.sum(weight),
            F.sum(offset * weight),
            F.sum(offset * offset * weight),
            F.min(AMOUNT),
            F.max(AMOUNT),
        )
    )
    stats_by_type, imprecise = {}, {}
    for (
        claim_type,
        row_count,
        offset_sum,
        sum_squares,
        min_amt,
        max_amt,
    ) in aggregates.collect():
        mean_offset = offset_sum / row_count
        if min_amt == max_amt:
            stats_by_type[claim_type] = _ClippedStats(
                row_count, min_amt, 0.0 if row_count > 1 else None, min_amt, max_amt
            )
            continue
        stddev = math.sqrt(
            max(sum_squares - offset_sum * mean_offset, 0.0) / (row_count - 1)
        )
        stats_by_type[claim_type] = _ClippedStats(
            row_count,
            centres.get(claim_type, 0.0) + mean_offset,
            stddev,
            min_amt,
            max_amt,
        )
        if abs(mean_offset) > _MAX_CENTRE_OFFSET * stddev:
            imprecise[claim_type] = stats_by_type[claim_type]
    if imprecise and recentre:
        recompute_filter = case_by_claim_type(
            {claim_type: stats.amounts() for claim_type, stats in imprecise.items()},
            False,
        )
        means = {claim_type: stats.mean for claim_type, stats in imprecise.items()}
        stats_by_type |= _compute_clipped_stats(
            counts, recompute_filter, means, recentre=False
        )
    return stats_by_type
