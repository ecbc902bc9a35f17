"""Jobs that run individual rules with supporting evidence, or evaluate and compare rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.operators import rule_tuning, rules
from claimsift.operators.flagging import (
    BILLING_COLUMNS,
    build_flags,
    diff_flags,
    summarize_flags,
)
from claimsift.plans.inputs import DEFAULT_PREVIOUS_RUN, Inputs


def flag_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all claim lines that are duplicates on provider, patient, amount and start date."""
    return rules.find_duplicate_claims(Inputs(spark, data_dir).claims)


def claim_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the abnormal-amount rule's baseline mean and standard deviation per claim type."""
    return rules.compute_amount_baselines(Inputs(spark, data_dir).claims)


def flag_abnormal_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims more than three standard deviations from their claim type's mean amount."""
    return rules.find_abnormal_amounts(Inputs(spark, data_dir).claims)


def provider_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims, distinct patients and mean amount per provider and fixed 30-day window."""
    return rules.aggregate_provider_windows(Inputs(spark, data_dir).claims)


def flag_high_frequency_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all claims of providers with over 50 claims in a fixed 30-day window."""
    return rules.find_high_frequency_claims(Inputs(spark, data_dir).claims)


def flag_providers_any_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers with over 50 claims in any sliding 30-day window."""
    return rules.find_high_frequency_sliding_windows(Inputs(spark, data_dir).claims)


def claims_missed_by_fixed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims that a sliding 30-day window would flag but fixed windows miss."""
    return rules.find_cross_window_claims(Inputs(spark, data_dir).claims)


def flag_summary_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flag count, mean risk score, mean amount and providers per rule."""
    curated = Inputs(spark, data_dir).stored_curated(BILLING_COLUMNS)
    return summarize_flags(build_flags(curated)).drop("flagged_rows")


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims flagged by each combination of rules to show each rule's incremental coverage."""
    curated = Inputs(spark, data_dir).stored_curated([*BILLING_COLUMNS, "is_fraud"])
    return rule_tuning.compute_rule_overlap(curated)


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against provider labels, per rule and for all rules combined."""
    inputs = Inputs(spark, data_dir)
    flagged = build_flags(inputs.stored_curated(BILLING_COLUMNS))
    return rule_tuning.compute_precision_recall(flagged, inputs.verdicts)


def sweep_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims and providers each rule would flag at alternative thresholds."""
    inputs = Inputs(spark, data_dir)
    return rule_tuning.rule_threshold_sweep(inputs.claims, inputs.verdicts)


def sweep_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and hit rate at alternative fraud score and risk score thresholds."""
    return rule_tuning.alert_threshold_sweep(Inputs(spark, data_dir).scored)


def monthly_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's monthly flag rate to monitor for spikes and drops."""
    curated = Inputs(spark, data_dir).stored_curated(BILLING_COLUMNS)
    return rule_tuning.flag_rates_by_month(curated, build_flags(curated))


def flag_changes_between_runs(
    spark: SparkSession, data_dir: str, earlier_run: datetime = DEFAULT_PREVIOUS_RUN
) -> DataFrame:
    """List flags added, removed or rescored because of claims received since ``earlier_run``."""
    curated = Inputs(spark, data_dir).stored_curated([*BILLING_COLUMNS, "received_at"])
    return diff_flags(
        build_flags(curated.filter(F.col("received_at") < earlier_run)),
        build_flags(curated),
    )
