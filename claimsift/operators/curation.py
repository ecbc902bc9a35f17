"""Transform the raw claim, patient and label tables into curated claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions import features
from claimsift.functions.dates import parse_strict_date
from claimsift.functions.numbers import zero_if_null
from claimsift.operators.joins import KeySample, pair_join
from claimsift.schemas import AMOUNT, CURATED, INPATIENT, OUTPATIENT
from claimsift.workspace import is_broadcastable

CLAIM_DATES = ("claimstartdt", "claimenddt", "admissiondt", "dischargedt")


def union_feeds(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Union the two raw claim feeds, tagging each row with its ``claim_type``."""
    inpatient_claims = inpatient.withColumn("claim_type", F.lit(INPATIENT))
    outpatient_claims = outpatient.withColumn("claim_type", F.lit(OUTPATIENT))
    return inpatient_claims.unionByName(outpatient_claims, allowMissingColumns=True)


def parse_claim_lines(claim_lines: DataFrame) -> DataFrame:
    """Parse the date columns and replace null amounts with 0."""
    parsed_dates = {
        name: parse_strict_date(name)
        for name in CLAIM_DATES
        if name in claim_lines.columns
    }
    return claim_lines.withColumns({**parsed_dates, AMOUNT: zero_if_null(AMOUNT)})


def unify_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Return one typed row per raw claim line, the ``claims`` input that other operators expect."""
    return parse_claim_lines(union_feeds(inpatient, outpatient))


def with_claim_month(claims: DataFrame) -> DataFrame:
    """Add the year and month in which the service started."""
    return claims.withColumns(
        {"claim_year": F.year("claimstartdt"), "claim_month": F.month("claimstartdt")}
    )


def extract_patient_records(beneficiaries: DataFrame) -> DataFrame:
    """Select the attributes used in scoring from every record with a non-null ``beneid``."""
    return beneficiaries.filter(F.col("beneid").isNotNull()).select(
        "beneid",
        "received_at",
        parse_strict_date("dob").alias("dob"),
        parse_strict_date("dod").alias("dod"),
        features.chronic_condition_count(beneficiaries.columns).alias(
            "chronic_condition_count"
        ),
    )


def parse_provider_labels(labels: DataFrame) -> DataFrame:
    """Encode ``is_fraud`` as 1 or 0 for every label row with a non-null provider."""
    valid_labels = labels.filter(F.col("provider").isNotNull())
    return valid_labels.select(
        "provider", features.fraud_label("potentialfraud").alias("is_fraud")
    )


def aggregate_provider_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled provider, with ``is_fraud`` set to 1 if any label is positive."""
    return (
        parse_provider_labels(labels)
        .groupBy("provider")
        .agg(F.max("is_fraud").alias("is_fraud"))
    )


def curate(claims: DataFrame, beneficiaries: DataFrame, labels: DataFrame) -> DataFrame:
    """Enrich ``claims`` with patient attributes, provider labels and model features.

    Unmatched claims are kept, with nulls. Duplicate patient or provider rows fan out their claims;
    ``audits.find_join_key_issues`` reports the affected keys. The result has the curated layer's
    columns plus ``received_at``.
    """
    patients = extract_patient_records(beneficiaries).select(
        "beneid",
        "dob",
        "chronic_condition_count",
        F.col("dod").isNotNull().alias("is_deceased"),
    )
    if not is_broadcastable(patients) and is_broadcastable(claims):
        # For a small batch, prefilter with a broadcast semi join to avoid shuffling all patients.
        patients = patients.join(F.broadcast(claims.select("beneid")), "beneid", "semi")
    key_sample = KeySample(claims, ["beneid", "provider"])
    enriched = pair_join(claims, patients, ["beneid"], "left", skewed_like=key_sample)
    enriched = pair_join(
        enriched,
        parse_provider_labels(labels),
        ["provider"],
        "left",
        skewed_like=key_sample,
    )
    feature_cols = {
        "claim_duration_days": F.datediff("claimenddt", "claimstartdt"),
        "los_days": features.length_of_stay(),
        "patient_age": features.age_in_years("dob", "claimstartdt"),
    }
    return (
        with_claim_month(enriched)
        .withColumns(feature_cols)
        .select(*CURATED.names, "received_at")
    )
