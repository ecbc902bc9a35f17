"""Reporting views that help investigators prioritise providers and claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.numbers import zero_if_null, total
from claimsift.operators.alerts import is_loadable
from claimsift.operators.curation import with_claim_month
from claimsift.operators.ordering import with_cumulative_aggregates, top_per_group
from claimsift.operators.rules import RULES
from claimsift.schemas import AMOUNT


def build_provider_profiles(curated: DataFrame, scored: DataFrame) -> DataFrame:
    """Return one row per provider with its claim volume, fraud label, flags per rule and alerts."""
    volumes = (
        curated.filter(F.col("provider").isNotNull())
        .groupBy("provider")
        .agg(
            F.count("*").alias("claim_rows"),
            F.count_distinct("beneid").alias("unique_patients"),
            F.sum(AMOUNT).alias("total_amount"),
            F.max("is_fraud").alias("is_fraud"),
        )
    )
    rules_by_column = dict(
        zip(("duplicate_flags", "abnormal_flags", "high_frequency_flags"), RULES)
    )
    flag_type = F.col("flag_type")
    flag_stats = scored.groupBy("provider").agg(
        *[
            F.count_if(flag_type == rule.flag_type).alias(name)
            for name, rule in rules_by_column.items()
        ],
        F.count_distinct(F.when(is_loadable(), F.col("claimid"))).alias(
            "alerted_claims"
        ),
        F.max("fraud_score").alias("max_fraud_score"),
    )
    return volumes.join(flag_stats, "provider", "left").fillna(
        0, [*rules_by_column, "alerted_claims"]
    )


def compute_expected_losses(alerts: DataFrame) -> DataFrame:
    """Compute each provider's alerted claim count, alerted amount and expected loss.

    Expected loss is the amount weighted by ``calibrated_score``. A claim alerted under several
    rules counts once. Refunds count as 0.
    """
    claims = alerts.groupBy("provider", "claimid").agg(
        F.greatest(F.max(AMOUNT), F.lit(0)).alias("amount"),
        F.max("calibrated_score").alias("probability"),
    )
    return claims.groupBy("provider").agg(
        F.count("*").alias("alerted_claims"),
        F.sum("amount").alias("alerted_amount"),
        F.sum(F.col("amount") * F.col("probability")).alias("expected_loss"),
    )


def build_worklist(alerts: DataFrame, cases_per_provider: int = 5) -> DataFrame:
    """Return each provider's top alerted claims, ranked by fraud score and then by amount."""
    cases = (
        alerts.dropna(subset=["provider", "claimid"])
        .groupBy("provider", "claimid")
        .agg(
            F.max("fraud_score").alias("fraud_score"),
            F.max(zero_if_null(AMOUNT)).alias("amount"),
            F.sort_array(F.collect_set("flag_type")).alias("flag_types"),
        )
    )
    sort_order = [F.desc("fraud_score"), F.desc("amount"), "claimid"]
    return top_per_group(
        cases, ["provider"], sort_order, cases_per_provider, "case_rank"
    ).select("provider", "case_rank", "claimid", "fraud_score", "amount", "flag_types")


def rank_providers_by_month(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` providers by alerted claims, with their previous month's rank."""
    valid_alerts = alerts.dropna(subset=["provider", "claimid", "claimstartdt"])
    counts = valid_alerts.groupBy(
        F.trunc("claimstartdt", "month").alias("service_month"), "provider"
    ).agg(F.count_distinct("claimid").alias("alerted_claims"), F.lit(1).alias("places"))
    cumulative = with_cumulative_aggregates(
        counts, ["service_month"], [F.desc("alerted_claims"), "provider"], "places"
    )
    ranked = cumulative.withColumn(
        "month_rank", (zero_if_null("places_before") + 1).cast("int")
    )
    month_totals = ranked.groupBy("service_month").agg(
        F.sum("alerted_claims").alias("month_total")
    )
    previous_ranks = ranked.select(
        F.add_months("service_month", 1).alias("service_month"),
        "provider",
        F.col("month_rank").alias("previous_rank"),
    )
    top_providers = ranked.filter(F.col("month_rank") <= top_n).join(
        month_totals, "service_month"
    )
    return top_providers.join(
        previous_ranks, ["service_month", "provider"], "left"
    ).select(
        "service_month",
        "month_rank",
        "provider",
        "alerted_claims",
        (F.col("alerted_claims") / F.col("month_total")).alias("month_share"),
        "previous_rank",
    )


def build_alert_rollup(alerts: DataFrame) -> DataFrame:
    """Roll up alerts by rule, year and month, with subtotals and a grand total."""
    rollup_cols = ["flag_type", "claim_year", "claim_month"]
    # Pre-aggregate per provider so the rollup expands these totals instead of every alert row.
    provider_totals = (
        with_claim_month(alerts)
        .groupBy(*rollup_cols, "provider")
        .agg(
            F.count("*").alias("alerts"),
            F.sum("fraud_score").alias("scores"),
            total(AMOUNT).alias("amount"),
            F.count_if(F.col("is_fraud") == 1).alias("confirmed"),
        )
    )
    report_level = F.lit(["month", "year", "rule", "total"])[
        F.bit_count(F.grouping_id())
    ]
    report = provider_totals.rollup(*rollup_cols).agg(
        report_level.alias("report_level"),
        F.sum("alerts").alias("flagged_count"),
        (F.sum("scores") / F.sum("alerts")).alias("avg_fraud_score"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("provider").alias("unique_providers"),
        F.sum("confirmed").alias("confirmed_fraud_count"),
    )
    return report.select("report_level", *report.drop("report_level").columns)


def summarize_alerts_by_physician(alerts: DataFrame) -> DataFrame:
    """Count each physician's alerted claims by role, across all providers."""
    roles = F.posexplode(F.array("attendingphysician", "operatingphysician"))
    exploded = alerts.select(
        "claimid", "provider", "fraud_score", roles.alias("role", "physician")
    )
    physician_claims = exploded.dropna(subset=["claimid", "physician"])
    # Aggregate by (physician, claim) and by (physician, provider) in a single shuffle.
    pairs = physician_claims.groupingSets(
        [["physician", "claimid"], ["physician", "provider"]],
        "physician",
        "claimid",
        "provider",
    ).agg(
        F.bool_or(F.col("role") == 0).alias("attended"),
        F.bool_or(F.col("role") == 1).alias("operated"),
        F.max("fraud_score").alias("fraud_score"),
    )
    return pairs.groupBy("physician").agg(
        F.count(F.when(F.col("attended"), F.col("claimid"))).alias("attended_claims"),
        F.count(F.when(F.col("operated"), F.col("claimid"))).alias("operated_claims"),
        F.count("claimid").alias("alerted_claims"),
        F.count("provider").alias("provider_count"),
        F.max("fraud_score").alias("max_fraud_score"),
    )


def draw_stratified_sample(
    alerts: DataFrame, samples_per_rule: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of each rule's alerted claims, with sampling weights for extrapolation.

    The claims with the lowest hashes are selected, so the sample depends on the seed and the set
    of claims, but not on row order, partitioning or duplicates.
    """
    strata = alerts.select("flag_type", "claimid").dropna().distinct()
    sample_hash = F.xxhash64(F.lit(seed), "flag_type", "claimid")
    sampled = top_per_group(
        strata, ["flag_type"], [sample_hash, "claimid"], samples_per_rule, "draw_no"
    )
    stratum_sizes = strata.groupBy("flag_type").agg(
        F.count("claimid").alias("stratum_size")
    )
    sample_size = F.least("stratum_size", F.lit(samples_per_rule))
    return sampled.join(stratum_sizes, "flag_type").select(
        "flag_type",
        "draw_no",
        "claimid",
        "stratum_size",
        sample_size.alias("sample_size"),
        (F.col("stratum_size") / sample_size).alias("sample_weight"),
    )
