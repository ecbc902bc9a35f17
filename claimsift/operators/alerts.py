"""Filters that turn scored flags into alerts, and summary counts to verify each step."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.numbers import total
from claimsift.schemas import ALERT_PAYLOAD, AMOUNT

# Thresholds are exclusive: a value must be strictly greater.
ALERT_SCORE_THRESHOLD = 0.5
ALERT_RISK_THRESHOLD = 0.5
HIGH_RISK_SCORE_THRESHOLD = 0.7


def is_alert(
    score_col: str = "fraud_score", threshold: float = ALERT_SCORE_THRESHOLD
) -> Column:
    """Return whether the model score exceeds the alert threshold."""
    return F.col(score_col) > threshold


def is_high_risk(threshold: float = HIGH_RISK_SCORE_THRESHOLD) -> Column:
    """Return whether the model score exceeds the high-risk threshold."""
    return F.col("fraud_score") > threshold


def is_actionable(min_risk: float = ALERT_RISK_THRESHOLD) -> Column:
    """Return whether a flag has a claim ID, a provider and a rule risk score above ``min_risk``."""
    has_required_ids = F.col("claimid").isNotNull() & F.col("provider").isNotNull()
    return has_required_ids & (F.col("risk_score") > min_risk)


def is_loadable(
    min_score: float = ALERT_SCORE_THRESHOLD, min_risk: float = ALERT_RISK_THRESHOLD
) -> Column:
    """Return whether a scored flag qualifies for the staging table."""
    return is_actionable(min_risk) & is_alert(threshold=min_score)


def build_stage_rows(
    scored_df: DataFrame,
    min_score: float = ALERT_SCORE_THRESHOLD,
    min_risk: float = ALERT_RISK_THRESHOLD,
) -> DataFrame:
    """Select the rows to load into the staging table."""
    return scored_df.filter(is_loadable(min_score, min_risk)).select(
        *ALERT_PAYLOAD.names
    )


def build_production_alerts(stage_df: DataFrame) -> DataFrame:
    """Select the staged rows to promote to production and add a ``processed_at`` timestamp."""
    processed_at = F.current_timestamp().alias("processed_at")
    return stage_df.filter(is_alert()).select(*ALERT_PAYLOAD.names, processed_at)


def stage_summary(stage_df: DataFrame) -> DataFrame:
    """Return the staged row count and mean score per flag type, by descending count."""
    totals_df = stage_df.groupBy("flag_type").agg(
        F.count("*").alias("stage_count"), F.avg("fraud_score").alias("avg_score")
    )
    return rank_stage_totals(totals_df)


def rank_stage_totals(totals_df: DataFrame) -> DataFrame:
    """Rank flag types by row count and round their mean scores. Expects one row per flag type."""
    count_rank = F.rank().over(Window.orderBy(F.desc("stage_count")))
    ranked_df = totals_df.withColumns(
        {"avg_score": F.round("avg_score", 3), "count_rank": count_rank}
    )
    return ranked_df.orderBy("count_rank", "flag_type")


def summarize_high_risk_by_month(scored_df: DataFrame) -> DataFrame:
    """Return scored and high-risk flag counts and the high-risk amount per month and flag type."""
    return scored_df.groupBy("claim_year", "claim_month", "flag_type").agg(
        F.count("*").alias("scored_rows"),
        F.count_if(is_high_risk()).alias("high_risk_rows"),
        total(F.when(is_high_risk(), F.col(AMOUNT))).alias("high_risk_amount"),
    )
