"""Jobs that compute approximate results from sketches instead of the full claim history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.operators import sketches
from claimsift.plans.inputs import DEFAULT_PREVIOUS_RUN, Inputs
from claimsift.sources.tables import overwrite_table
from claimsift.workspace import new_scratch_path


def approx_unique_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct patients per provider and period."""
    monthly_sketches = sketches.build_monthly_patient_sketches(
        Inputs(spark, data_dir).claims
    )
    stored_sketches = overwrite_table(
        monthly_sketches,
        output_dir or new_scratch_path(spark, "sketches"),
        "patient_sketches",
    )
    return sketches.estimate_patients_by_period(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per claim type and month, as thresholds for long-tailed data."""
    return sketches.estimate_amount_percentiles(Inputs(spark, data_dir).claims)


def screen_duplicate_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_run: datetime = DEFAULT_PREVIOUS_RUN,
) -> DataFrame:
    """Mark duplicate candidates among new claims using a stored Bloom filter of past services."""
    output_path = output_dir or new_scratch_path(spark, "screen")
    claims = Inputs(spark, data_dir).claims
    is_historical = F.col("received_at") < earlier_run
    bloom_filter = overwrite_table(
        sketches.build_service_bloom_filter(claims.filter(is_historical)),
        output_path,
        "service_filter",
    )
    return sketches.probe_service_bloom_filter(
        claims.filter(~is_historical), bloom_filter
    )
