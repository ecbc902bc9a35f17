"""Reports on scored flags and alerts."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.models.scoring import score
from claimsift.operators import alerts, investigation
from claimsift.operators.flagging import build_flags
from claimsift.plans.inputs import Inputs
from claimsift.sources.alert_tables import AlertTables
from claimsift.workspace import new_scratch_path


def fraud_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the staged alerts into an alerts table and return the per-rule report view over it."""
    tables = AlertTables(spark, output_dir or new_scratch_path(spark, "report"))
    tables.append_to_alerts(
        alerts.build_production_alerts(Inputs(spark, data_dir).stage)
    )
    return tables.report()


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table's post-load summary: row count and mean score per flag type."""
    return alerts.stage_summary(Inputs(spark, data_dir).stage)


def high_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored and high-risk flags per month and rule."""
    return alerts.summarize_high_risk_by_month(Inputs(spark, data_dir).scored)


def provider_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per provider with its claim volume, flags by rule, alerts and fraud label."""
    inputs = Inputs(spark, data_dir)
    curated = inputs.stored_curated()
    return investigation.build_provider_profiles(
        curated, score(build_flags(curated), inputs.model)
    )


def investigator_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five highest-priority alerted claims per provider."""
    return investigation.build_worklist(Inputs(spark, data_dir).alerts)


def top_providers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's top ten providers by alerted claim count, with their previous rank."""
    return investigation.rank_providers_by_month(Inputs(spark, data_dir).alerts)


def alert_report_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up alerts by rule, year and month, with subtotals and a grand total."""
    return investigation.build_alert_rollup(Inputs(spark, data_dir).alerts)


def physician_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by the physician on the claim, across all providers."""
    return investigation.summarize_alerts_by_physician(Inputs(spark, data_dir).alerts)


def sample_alerts_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of alerted claims, stratified by rule, for manual audit."""
    return investigation.draw_stratified_sample(Inputs(spark, data_dir).alerts)
