"""Evaluation metrics and threshold sweeps for fraud rules and alerts."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.literals import create_literal_df
from claimsift.functions.numbers import zero_if_null, total
from claimsift.operators.rules import (
    ABNORMAL,
    DEFAULT_THRESHOLDS,
    DUPLICATE,
    HIGH_FREQUENCY,
    RULES,
    RuleThresholds,
    Rule,
    with_rule_evidence,
)
from claimsift.schemas import AMOUNT

RULE_THRESHOLDS = {
    DUPLICATE: (1, 2, 3, 4),
    ABNORMAL: (2, 3, 4, 5),
    HIGH_FREQUENCY: (25, 50, 100, 200),
}
SCORE_PERCENTS = tuple(range(10, 100, 10))
RISK_PERCENTS = (30, 50, 70)

_FLAG_TYPES = [rule.flag_type for rule in RULES]


def compute_rule_overlap(
    curated: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate claim counts, amounts and confirmed fraud by combination of violated rules."""
    rules_by_col = dict(
        zip(("is_duplicate", "is_abnormal", "is_high_frequency"), RULES)
    )
    with_evidence = with_rule_evidence(curated, thresholds).filter(
        F.col("claimid").isNotNull()
    )
    claims = with_evidence.groupBy("claimid").agg(
        *[
            (F.count_if(thresholds.exceeded(rule)) > 0).alias(flag_col)
            for flag_col, rule in rules_by_col.items()
        ],
        F.max(AMOUNT).alias("amount"),
        F.max("is_fraud").alias("is_fraud"),
    )
    return claims.groupBy(*rules_by_col).agg(
        F.count("*").alias("claims"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("is_fraud") == 1).alias("confirmed_claims"),
    )


def compute_precision_recall(flagged: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall over labelled providers.

    Returns one row per rule, plus an ``ANY`` row for all rules combined.
    """
    # Each set is bounded: at most one entry per rule.
    provider_flags = flagged.groupBy("provider").agg(
        F.collect_set("flag_type").alias("caught_by")
    )
    providers = labels.join(provider_flags, "provider", "left")
    is_fraud = F.col("is_fraud") == 1

    def build_metrics(flag_type: str, prediction: Column) -> Column:
        is_flagged = F.coalesce(prediction, F.lit(False))
        true_positives = F.count_if(is_flagged & is_fraud)
        return F.struct(
            F.lit(flag_type).alias("flag_type"),
            true_positives.alias("true_positives"),
            F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
            F.count_if(~is_flagged & is_fraud).alias("false_negatives"),
            F.count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias(
                "rule_precision"
            ),
            F.try_divide(true_positives, F.count_if(is_fraud)).alias("rule_recall"),
        )

    metrics = [
        build_metrics(flag_type, F.array_contains("caught_by", flag_type))
        for flag_type in _FLAG_TYPES
    ]
    return _aggregate_to_rows(
        providers, [*metrics, build_metrics("ANY", F.col("caught_by").isNotNull())]
    )


def rule_threshold_sweep(
    claims: DataFrame,
    labels: DataFrame,
    thresholds: Mapping[Rule, Sequence[int]] = RULE_THRESHOLDS,
) -> DataFrame:
    """Count flagged rows and providers for each rule and threshold, computing the evidence once."""
    min_thresholds = RuleThresholds(
        **{rule.evidence: min(values) for rule, values in thresholds.items()}
    )
    settings = [
        (rule, threshold) for rule, values in thresholds.items() for threshold in values
    ]
    counts = F.array(
        *[F.count_if(F.col(rule.evidence) > threshold) for rule, threshold in settings]
    )
    providers = (
        with_rule_evidence(claims, min_thresholds)
        .groupBy("provider")
        .agg(counts.alias("hits"))
    )

    def build_metrics(index: int, rule: Rule, threshold: int) -> Column:
        flag_count = F.col("hits")[index]
        is_flagged = (flag_count > 0) & F.col("provider").isNotNull()
        return F.struct(
            F.lit(rule.flag_type).alias("flag_type"),
            F.lit(threshold).alias("threshold"),
            total(flag_count).alias("flagged_rows"),
            F.count_if(is_flagged).alias("flagged_providers"),
            F.count_if(is_flagged & (F.col("is_fraud") == 1)).alias(
                "fraudulent_providers"
            ),
        )

    metrics = [build_metrics(index, *setting) for index, setting in enumerate(settings)]
    return _aggregate_to_rows(providers.join(labels, "provider", "left"), metrics)


def alert_threshold_sweep(
    scored: DataFrame,
    score_percents: Sequence[int] = SCORE_PERCENTS,
    risk_percents: Sequence[int] = RISK_PERCENTS,
) -> DataFrame:
    """Compute alert volume and hit rate for each pair of score and risk thresholds (in percent).

    Flags are pre-aggregated by provider and by the highest thresholds they exceed, so only those
    counts are exploded across the lower thresholds.
    """
    axes = {"score_percent": score_percents, "risk_percent": risk_percents}
    counts = (
        scored.dropna(subset=["claimid", "provider"])
        .groupBy(
            "provider",
            "is_fraud",
            _highest_threshold_exceeded("fraud_score", score_percents).alias(
                "score_percent"
            ),
            _highest_threshold_exceeded("risk_score", risk_percents).alias(
                "risk_percent"
            ),
        )
        .count()
    )
    for axis, percents in axes.items():
        counts = counts.withColumn(axis, F.explode(_thresholds_up_to(axis, percents)))

    grid = create_literal_df(
        scored.sparkSession,
        product(*axes.values()),
        "score_percent int, risk_percent int",
    )
    label = F.col("is_fraud")
    flag_count = F.col("count")
    metrics = (
        counts.unionByName(grid, allowMissingColumns=True)
        .groupBy(*axes)
        .agg(
            total(flag_count).alias("alerts"),
            F.count_distinct("provider").alias("alerted_providers"),
            total(F.when(label.isNotNull(), flag_count)).alias("labelled_alerts"),
            total(F.when(label == 1, flag_count)).alias("confirmed_alerts"),
        )
    )
    return metrics.withColumn(
        "hit_rate", F.try_divide("confirmed_alerts", "labelled_alerts")
    )


def flag_rates_by_month(curated: DataFrame, flagged: DataFrame) -> DataFrame:
    """Compute each rule's monthly flag rate alongside the previous month's rate."""
    month_cols = ["claim_year", "claim_month"]
    has_id_and_year = F.col("claimid").isNotNull() & F.col("claim_year").isNotNull()
    claim_counts = (
        curated.filter(has_id_and_year)
        .groupBy(*month_cols)
        .agg(F.count_distinct("claimid").alias("claims"))
    )
    flag_counts = (
        flagged.filter(has_id_and_year).groupBy(*month_cols, "flag_type").count()
    )
    grid = claim_counts.withColumn("flag_type", F.explode(F.lit(_FLAG_TYPES)))
    rates = grid.join(flag_counts, [*month_cols, "flag_type"], "left").select(
        *month_cols,
        "flag_type",
        "claims",
        zero_if_null("count").alias("flagged_claims"),
        (zero_if_null("count") / F.col("claims")).alias("flag_rate"),
    )
    month_window = Window.partitionBy("flag_type").orderBy(
        F.expr("claim_year * 12 + claim_month")
    )
    return rates.withColumn(
        "previous_rate", F.max("flag_rate").over(month_window.rangeBetween(-1, -1))
    )


def _aggregate_to_rows(df: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Return one row per struct of aggregates, even when ``df`` is empty."""
    return df.agg(F.array(*aggregates).alias("figures")).select(F.inline("figures"))


def _highest_threshold_exceeded(score_col: str, percents: Sequence[int]) -> Column:
    descending = sorted(percents, reverse=True)
    return F.coalesce(
        *[F.when(F.col(score_col) > percent / 100, percent) for percent in descending]
    )


def _thresholds_up_to(max_threshold_col: str, percents: Sequence[int]) -> Column:
    return F.filter(
        F.lit(list(percents)), lambda percent: percent <= F.col(max_threshold_col)
    )
