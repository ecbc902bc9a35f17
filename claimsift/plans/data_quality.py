"""Jobs that check data quality before, between and after pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.models.scoring import score
from claimsift.operators import audits, quality
from claimsift.operators.alerts import is_alert, is_loadable
from claimsift.operators.flagging import build_flags
from claimsift.plans.inputs import Inputs
from claimsift.schemas import AMOUNT
from claimsift.sources.tables import RAW_TABLES
from claimsift.workspace import materialize, new_scratch_path

_LOOKUP_KEYS = {"raw_beneficiary": "beneid", "raw_labels": "provider"}


def claim_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three quality ratios that gate the curated layer, without raising on failure."""
    inputs = Inputs(spark, data_dir)
    return quality.curation_checks(inputs.claims, inputs.beneficiaries, inputs.labels)


def gate_daily_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each daily delivery independently so that one failure does not block the others.

    A single write partitions claims into ``gated_claims/outcome=accepted`` and
    ``gated_claims/outcome=quarantined``. Quarantined rows list the checks their delivery failed.
    """
    output_path = f"{output_dir or new_scratch_path(spark, 'gate')}/gated_claims"
    claim_lines = Inputs(spark, data_dir).claim_lines
    checks = materialize(quality.delivery_checks(claim_lines))
    writer = quality.with_delivery_outcome(claim_lines, checks).write.partitionBy(
        "outcome"
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        output_path, mode="overwrite"
    )
    return checks.drop("failed_checks")


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, distinct values and unparseable dates in every column of the raw tables."""
    inputs = Inputs(spark, data_dir)
    return audits.profile_tables({name: inputs.table(name) for name in RAW_TABLES})


def audit_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient and provider join keys that are unmatched or cause join fan-out."""
    inputs = Inputs(spark, data_dir)
    patient_issues, provider_issues = (
        audits.find_join_key_issues(inputs.claims, inputs.table(name), key, name)
        for name, key in _LOOKUP_KEYS.items()
    )
    return patient_issues.unionByName(provider_issues)


def suggest_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched patient and provider IDs that differ from a known ID in case or padding."""
    inputs = Inputs(spark, data_dir)
    patient_repairs, provider_repairs = (
        audits.find_repairable_keys(inputs.claims, inputs.table(name), key, name)
        for name, key in _LOOKUP_KEYS.items()
    )
    return patient_repairs.unionByName(provider_repairs)


def reconcile_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row, claim and amount totals across layers to locate fan-out or dropped rows."""
    inputs = Inputs(spark, data_dir)
    curated = inputs.stored_curated()
    flagged = materialize(build_flags(curated))
    audit_columns = ["claimid", "provider", AMOUNT, "risk_score", "fraud_score"]
    scored = materialize(score(flagged, inputs.model).select(*audit_columns))
    stage = scored.filter(is_loadable())
    return audits.compute_layer_totals(
        {
            "raw": inputs.claims,
            "curated": curated,
            "flagged": flagged,
            "scored": scored,
            "stage": stage,
            "alerts": stage.filter(is_alert()),
        }
    )


def claim_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure claim arrival lag to help size the reprocessing lookback window."""
    return audits.compute_arrival_lags(Inputs(spark, data_dir).claims)


def audit_stage_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit daily staging loads for duplicates, rows that should have been rejected, and latency."""
    return audits.summarize_stage_loads(Inputs(spark, data_dir).stage)
