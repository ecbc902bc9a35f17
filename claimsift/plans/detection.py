"""Jobs that detect billing patterns not covered by the three fraud rules."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import duplicates, network, outliers, patients, stays
from claimsift.operators.curation import parse_claim_lines
from claimsift.operators.shared_patients import find_providers_sharing_patients
from claimsift.plans.inputs import Inputs
from claimsift.sources.tables import read_table


def duplicate_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List services billed more than once, with the amount paid for the duplicate claims."""
    return duplicates.find_duplicate_groups(Inputs(spark, data_dir).claims)


def near_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resubmissions that evade the duplicate rule by shifting the start date a few days."""
    return duplicates.find_resubmissions(Inputs(spark, data_dir).claims)


def cross_provider_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with the same patient, date and amount billed by different providers."""
    return duplicates.find_cross_provider_duplicates(Inputs(spark, data_dir).claims)


def flag_robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim amounts that are outliers relative to their provider's baseline."""
    return outliers.find_robust_outliers(Inputs(spark, data_dir).claims)


def clip_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate the abnormal-amount rule (sigma clipping) until outliers no longer skew baselines."""
    return outliers.run_sigma_clipping(Inputs(spark, data_dir).claims)


def claims_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims for services that start after the patient's recorded date of death."""
    inputs = Inputs(spark, data_dir)
    return patients.find_claims_after_death(inputs.claims, inputs.beneficiaries)


def visits_during_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outpatient visits billed for dates within the patient's inpatient stay."""
    return stays.find_visits_during_stays(
        parse_claim_lines(read_table(spark, data_dir, "raw_outpatient")),
        parse_claim_lines(read_table(spark, data_dir, "raw_inpatient")),
    )


def stay_episodes_and_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping stays into episodes to identify double-billed days and readmissions."""
    return stays.merge_stays_into_episodes(
        parse_claim_lines(read_table(spark, data_dir, "raw_inpatient"))
    )


def provider_shared_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider pairs with high patient overlap, which may indicate traded patient IDs."""
    return find_providers_sharing_patients(Inputs(spark, data_dir).claims)


def provider_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers connected through shared physicians and count fraud labels per group."""
    inputs = Inputs(spark, data_dir)
    return network.find_provider_rings(inputs.claims, inputs.verdicts)


def hops_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-physician hops from each provider to the nearest known fraudulent provider."""
    inputs = Inputs(spark, data_dir)
    return network.compute_distances_to_fraud(inputs.claims, inputs.verdicts)


def propagate_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by risk propagated from known fraudulent providers via shared patients."""
    inputs = Inputs(spark, data_dir)
    return network.propagate_risk(inputs.claims, inputs.verdicts)
