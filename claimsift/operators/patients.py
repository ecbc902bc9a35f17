"""Temporal patient operations: claims after death, as-of joins and SCD Type 2 history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.features import age_in_years
from claimsift.functions.keys import prepend_key_hash
from claimsift.operators.curation import extract_patient_records
from claimsift.operators.joins import lookup_join
from claimsift.operators.ordering import with_cumulative_aggregates
from claimsift.schemas import AMOUNT
from claimsift.workspace import materialize

# Listed in tie-break order: among records received at the same time, the maximum is kept.
_TRACKED_COLUMNS = ("chronic_condition_count", "dod", "dob")


def find_claims_after_death(claims: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Return claims that start after the patient's earliest recorded date of death."""
    deceased = extract_patient_records(beneficiaries).filter(F.col("dod").isNotNull())
    death_dates = deceased.groupBy("beneid").agg(F.min("dod").alias("death_date"))
    days_after_death = F.datediff("claimstartdt", "death_date")
    return (
        lookup_join(claims, death_dates, ["beneid"])
        .filter(days_after_death > 0)
        .select(
            "claimid",
            "claim_type",
            "beneid",
            "provider",
            "claimstartdt",
            F.col(AMOUNT).alias("amount"),
            "death_date",
            days_after_death.alias("days_after_death"),
        )
    )


def join_patients_as_of_arrival(
    claims: DataFrame, beneficiaries: DataFrame
) -> DataFrame:
    """Enrich each claim with features from the latest patient record received at or before it.

    Returns one row per input claim. Nearly all claims arrive before the patient's first record or
    after the last, and are resolved by a lookup with one row per patient. Only the rest need a
    full as-of join against the patient's records.
    """
    records = extract_patient_records(beneficiaries).select(
        "beneid",
        "received_at",
        F.struct("received_at", *_TRACKED_COLUMNS).alias("record"),
    )
    record_bounds = records.groupBy(prepend_key_hash("beneid")).agg(
        F.min("received_at").alias("known_since"), F.max("record").alias("last")
    )
    record_bounds = materialize(record_bounds.select("beneid", "known_since", "last"))
    updated_patients = record_bounds.filter("known_since < last.received_at")
    is_between_records = F.expr(
        "(received_at >= known_since AND received_at < last.received_at) IS TRUE"
    )

    arrivals = claims.select(
        "claimid", "claim_type", "beneid", "received_at", "claimstartdt"
    )
    lookup_results = lookup_join(arrivals, record_bounds, ["beneid"], "left").filter(
        ~is_between_records
    )
    lookup_results = lookup_results.select(
        *arrivals.columns,
        F.expr("if(last.received_at <= received_at, last, NULL) AS record")
    )
    as_of_results = _with_latest_record(
        lookup_join(arrivals, updated_patients, ["beneid"])
        .filter(is_between_records)
        .select(*arrivals.columns),
        lookup_join(records, updated_patients, ["beneid"], "semi"),
    )
    record = F.col("record")
    return lookup_results.unionByName(as_of_results).select(
        "claimid",
        "claim_type",
        "beneid",
        "received_at",
        record["received_at"].alias("record_received_at"),
        age_in_years(record["dob"], "claimstartdt").alias("patient_age"),
        record["chronic_condition_count"].alias("chronic_condition_count"),
        F.when(record.isNotNull(), record["dod"].isNotNull()).alias("is_deceased"),
    )


def compute_scd2_changes(open_versions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the SCD Type 2 rows to upsert for ``records``: new versions and those they close.

    ``open_versions`` holds each patient's current version. Records that are not newer than that
    version have already been applied and are ignored.
    """
    state = F.struct(*_TRACKED_COLUMNS).alias("state")
    current = open_versions.select("beneid", "valid_from", state)
    incoming = records.groupBy("beneid", F.col("received_at").alias("valid_from")).agg(
        F.max(state).alias("state")
    )
    high_water_marks = current.select("beneid", F.col("valid_from").alias("since"))
    is_new = F.col("since").isNull() | (F.col("valid_from") > F.col("since"))
    new_records = (
        lookup_join(incoming, high_water_marks, ["beneid"], "left")
        .filter(is_new)
        .drop("since")
    )

    timeline = current.unionByName(new_records).withColumn(
        "dated", F.struct("valid_from", "state")
    )
    with_previous = with_cumulative_aggregates(
        timeline, ["beneid"], ["valid_from"], "dated", F.max
    )
    changed = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("dated_before.state"))
    )
    versions = changed.select("beneid", "valid_from", "state.*")
    end_dated = with_cumulative_aggregates(
        versions, ["beneid"], [F.desc("valid_from")], "valid_from", F.min
    )
    return end_dated.select(
        *versions.columns, F.col("valid_from_before").alias("valid_to")
    )


def _with_latest_record(arrivals: DataFrame, records: DataFrame) -> DataFrame:
    """Forward-fill each patient's latest ``record`` over the union of claims and records.

    The cost per patient scales with the sum of the two row counts rather than their product.
    """
    timeline = materialize(arrivals.unionByName(records, allowMissingColumns=True))
    # Records have a null claim_type, so they sort before claims with the same timestamp.
    filled = with_cumulative_aggregates(
        timeline, ["beneid"], ["received_at", "claim_type"], "record", F.max
    )
    claims = filled.filter(F.col("claim_type").isNotNull())
    return claims.select(*arrivals.columns, F.col("record_before").alias("record"))
