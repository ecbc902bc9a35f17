"""Double billing beyond the duplicate rule: cost, resubmissions and cross-provider duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators.joins import lookup_join, pair_join
from claimsift.schemas import AMOUNT, SERVICE_KEY
from claimsift.workspace import materialize


def find_duplicate_groups(claims: DataFrame) -> DataFrame:
    """Find services billed more than once, with the excess amount paid beyond the first claim.

    Null providers, patients and dates also form groups. A redelivered claim with the same id
    forms a group but adds no excess amount.
    """
    by_service = claims.groupBy(
        "provider", "beneid", F.col(AMOUNT).alias("amount"), "claimstartdt"
    )
    service_counts = by_service.agg(
        F.count("claimid").alias("occurrence_count"),
        F.count_distinct("claimid").alias("distinct_claimids"),
    )
    excess_amount = F.col("amount") * (F.col("distinct_claimids") - 1)
    return service_counts.filter(F.col("occurrence_count") > 1).withColumn(
        "excess_amount", excess_amount
    )


def find_subsequent_claims(service_claims: DataFrame) -> DataFrame:
    """Return all but the original claim for each service, with a reference to the original.

    ``service_claims`` should be materialised, with one row per service and claim id. The original
    is the earliest claim received, with ties broken by the lowest claim id.
    """
    arrival_order = F.struct(
        F.col("received_at").alias("original_received_at"),
        F.col("claimid").alias("original_claimid"),
    )
    originals = service_claims.groupBy(*SERVICE_KEY).agg(
        F.min(arrival_order).alias("first")
    )
    with_original = lookup_join(
        service_claims, originals.select(*SERVICE_KEY, "first.*"), SERVICE_KEY
    )
    return with_original.filter("claimid != original_claimid")


def find_resubmissions(claims: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Pair distinct claims with equal provider, patient and amount, 1 to ``max_days_apart`` days apart.

    Only charges that recur on different dates are considered. Each is exploded to its possible
    match dates and equi-joined, so the join produces no pairs outside the date range.
    """
    charge_key = ["provider", "beneid", "amount"]
    charges = claims.withColumnRenamed(AMOUNT, "amount").select(
        *charge_key, "claimid", "claimstartdt"
    )
    recurrence = charges.groupBy(*charge_key).agg(
        F.expr("min(claimstartdt) < max(claimstartdt) AS recurs")
    )
    recurring_charges = lookup_join(
        charges, recurrence.filter("recurs").drop("recurs"), charge_key, "semi"
    )
    candidates = materialize(recurring_charges.dropna().distinct())

    def prefix_columns(prefix: str) -> DataFrame:
        renames = {"claimid": f"{prefix}_claimid", "claimstartdt": f"{prefix}_date"}
        return candidates.withColumnsRenamed(renames)

    day_offsets = F.explode(F.sequence(F.lit(1), F.lit(max_days_apart)))
    first_claims = prefix_columns("first").withColumn("days_apart", day_offsets)
    first_claims = first_claims.withColumn(
        "second_date", F.date_add("first_date", "days_apart")
    )
    pairs = pair_join(
        first_claims, prefix_columns("second"), [*charge_key, "second_date"]
    )
    return pairs.filter(F.col("first_claimid") != F.col("second_claimid")).select(
        *charge_key,
        "first_claimid",
        "first_date",
        "second_claimid",
        "second_date",
        "days_apart",
    )


def find_cross_provider_duplicates(claims: DataFrame) -> DataFrame:
    """Find the same patient, date and amount billed by multiple providers, and list the providers.

    A cheap count first filters to the few services billed more than once. These are then
    aggregated per provider, so each collected list holds only the providers the result needs.
    """
    service_key = ["beneid", "claimstartdt", "amount"]
    charges = claims.withColumnRenamed(AMOUNT, "amount").select(
        *service_key, "provider"
    )
    duplicate_keys = (
        charges.groupBy(*service_key).count().filter("count > 1").drop("count")
    )
    candidates = lookup_join(charges, duplicate_keys, service_key, "semi").filter(
        "provider IS NOT NULL"
    )
    provider_counts = candidates.groupBy(*service_key, "provider").count()
    service_groups = provider_counts.groupBy(*service_key).agg(
        F.sort_array(F.collect_list("provider")).alias("providers"),
        F.count("*").alias("provider_count"),
        F.sum("count").alias("claim_rows"),
    )
    return service_groups.filter(F.col("provider_count") > 1)
