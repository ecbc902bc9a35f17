"""Detect outpatient visits during inpatient stays, overlapping stays and readmissions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.operators.joins import lookup_join, pair_join
from claimsift.schemas import AMOUNT

# Visits and stays are matched with a binned range join on patient and date bin. Bin indices wrap
# modulo _NUM_BINS, which bounds row replication even for extremely long stays.
_BIN_DAYS = 8
_NUM_BINS = 64
BIN_JOIN_KEY = ["beneid", "slot"]


def bin_visits(outpatient: DataFrame) -> DataFrame:
    """Assign each parsed outpatient visit to a date bin."""
    return outpatient.select(
        "beneid",
        F.pmod(_bin_index("claimstartdt"), F.lit(_NUM_BINS)).alias("slot"),
        F.col("claimid").alias("visit_claimid"),
        F.col("provider").alias("visit_provider"),
        F.col("claimstartdt").alias("visit_date"),
        F.col(AMOUNT).alias("visit_amount"),
        F.col("received_at").alias("visit_received_at"),
    )


def bin_stays(inpatient: DataFrame) -> DataFrame:
    """Explode each parsed stay into one row per date bin containing a full day of the stay."""
    first_bin = _bin_index(F.date_add("admissiondt", 1))
    last_bin = F.least(
        _bin_index(F.date_sub("dischargedt", 1)), first_bin + _NUM_BINS - 1
    )
    stays = inpatient.filter(F.datediff("dischargedt", "admissiondt") > 1).select(
        "beneid",
        F.explode(F.sequence(first_bin, last_bin)).alias("slot"),
        F.col("claimid").alias("stay_claimid"),
        F.col("provider").alias("stay_provider"),
        "admissiondt",
        "dischargedt",
        F.col("received_at").alias("stay_received_at"),
    )
    return stays.withColumn("slot", F.pmod("slot", F.lit(_NUM_BINS)))


def is_visit_during_stay() -> Column:
    """Return a predicate for visits strictly between admission and discharge."""
    visit_date = F.col("visit_date")
    return (visit_date > F.col("admissiondt")) & (visit_date < F.col("dischargedt"))


def find_visits_during_stays(outpatient: DataFrame, inpatient: DataFrame) -> DataFrame:
    """Return all (visit, stay) pairs where the visit falls within the same patient's stay."""
    candidate_pairs = pair_join(
        bin_visits(outpatient), bin_stays(inpatient), BIN_JOIN_KEY
    )
    return candidate_pairs.filter(is_visit_during_stay()).drop(
        "slot", "visit_received_at", "stay_received_at"
    )


def merge_stays_into_episodes(
    inpatient: DataFrame, readmission_days: int = 30
) -> DataFrame:
    """Merge each patient's overlapping stays into episodes and flag readmissions.

    Stays overlap if they share at least one day. Episode boundaries are computed on one row per
    patient and admission date, regardless of how many stays start on that date.
    """
    is_valid = F.col("beneid").isNotNull() & (
        F.col("dischargedt") >= F.col("admissiondt")
    )
    stays = inpatient.filter(is_valid).select(
        "beneid", "provider", "admissiondt", "dischargedt"
    )

    admissions = stays.groupBy("beneid", "admissiondt").agg(
        F.max("dischargedt").alias("until")
    )
    patient_window = Window.partitionBy("beneid").orderBy("admissiondt")
    max_prior_discharge = F.max("until").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = admissions.withColumn(
        "days_since_previous", F.datediff("admissiondt", max_prior_discharge)
    )
    gap_days = F.col("days_since_previous")
    episode_start = F.when(
        gap_days.isNull() | (gap_days > 0),
        F.struct("admissiondt", "days_since_previous"),
    )
    episode_lookup = gaps.select(
        "beneid",
        "admissiondt",
        F.max(episode_start).over(patient_window).alias("opening"),
    )

    episode_stays = lookup_join(stays, episode_lookup, ["beneid", "admissiondt"])
    episodes = episode_stays.groupBy(
        "beneid", F.col("opening.admissiondt").alias("episode_start")
    ).agg(
        F.max("dischargedt").alias("episode_end"),
        F.count("*").alias("stay_rows"),
        F.count_distinct("provider").alias("provider_count"),
        F.sum(F.datediff("dischargedt", "admissiondt")).alias("billed_days"),
        F.max("opening.days_since_previous").alias("days_since_previous"),
    )
    return episodes.withColumn(
        "is_readmission", F.coalesce(gap_days <= readmission_days, F.lit(False))
    )


def _bin_index(date_column: Column | str) -> Column:
    return F.floor(F.unix_date(date_column) / _BIN_DAYS)
