"""Fraud detection rules: duplicate services, abnormal amounts and high-frequency providers.

Each rule aggregates the claims into a much smaller evidence table and joins it back to the claims.
No rule sorts or buffers the rows of a provider or claim type.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.dates import window_start
from claimsift.functions.numbers import stable_stddev, z_score
from claimsift.operators.joins import lookup_join, with_possible_match
from claimsift.schemas import AMOUNT, SERVICE_KEY
from claimsift.workspace import is_broadcastable, materialize


@dataclass(frozen=True)
class Rule:
    """A rule that flags claims whose ``evidence`` column exceeds its threshold.

    ``risk`` is the SQL expression for the flag's risk score.
    """

    flag_type: str
    description: str
    evidence: str
    risk: str

    def risk_score(self) -> Column:
        return F.expr(f"double({self.risk}) AS risk_score")


# These flag types, descriptions and risk scores are included in alerts.
DUPLICATE = Rule(
    "DUPLICATE_CLAIM",
    "Same provider/patient/amount/date submitted multiple times",
    evidence="occurrence_count",
    risk="0.7",
)
ABNORMAL = Rule(
    "ABNORMAL_AMOUNT",
    "Claim amount is 3+ standard deviations from mean for claim type",
    evidence="z_score",
    risk="round(z_score / 10, 2)",
)
HIGH_FREQUENCY = Rule(
    "HIGH_FREQ_PROVIDER",
    "Provider submitted 50+ claims in a 30-day window",
    evidence="peak_claims",
    risk="0.8",
)
RULES = (DUPLICATE, ABNORMAL, HIGH_FREQUENCY)


@dataclass(frozen=True)
class RuleThresholds:
    """The maximum value each rule allows without flagging a claim.

    With ``any_window``, flagging counts a provider's claims in sliding windows of ``window_days``
    instead of tumbling windows, which also detects bursts that cross a window boundary.
    """

    occurrence_count: int = 1
    z_score: float = 3.0
    peak_claims: int = 50
    window_days: int = 30
    any_window: bool = False

    def exceeded(self, rule: Rule) -> Column:
        """Return whether the evidence for ``rule`` exceeds its threshold (null if missing)."""
        return F.col(rule.evidence) > getattr(self, rule.evidence)


DEFAULT_THRESHOLDS = RuleThresholds()


def with_rule_evidence(
    claims: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add each rule's evidence column to every claim. Counts within ``thresholds`` are null."""
    enriched = lookup_join(
        claims, _find_duplicate_services(claims, thresholds), SERVICE_KEY, "left"
    )
    enriched = lookup_join(
        enriched,
        _find_provider_peaks(claims, thresholds),
        ["provider"],
        "left",
        skewed_like=claims,
    )
    return _with_z_score(enriched, compute_amount_baselines(claims))


def find_rule_violations(
    claims: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per claim and violated rule, with ``flag_type`` and ``risk_score``.

    Above the broadcast threshold, only key hashes are shuffled for the full input. Bitmaps of the
    duplicate hashes and high-frequency providers prefilter the candidates in one scan, and each
    rule then joins only its own candidates.
    """
    if is_broadcastable(claims):
        with_evidence = with_rule_evidence(claims, thresholds)
        return _explode_violations(
            with_evidence, claims.columns, [thresholds.exceeded(rule) for rule in RULES]
        )

    hashed = claims.withColumn("service", F.xxhash64(*SERVICE_KEY))
    hash_counts = hashed.groupBy("service").agg(
        F.count("claimid").alias(DUPLICATE.evidence)
    )
    duplicate_hashes = hash_counts.filter(thresholds.exceeded(DUPLICATE)).select(
        "service"
    )
    high_freq_providers = materialize(
        _find_provider_peaks(claims, thresholds).select("provider")
    )
    marked = with_possible_match(
        with_possible_match(hashed, duplicate_hashes, "repeated"),
        high_freq_providers,
        "busy",
    )
    candidate_conditions = [
        F.col("repeated"),
        thresholds.exceeded(ABNORMAL),
        F.col("busy"),
    ]
    with_evidence = _with_z_score(marked, compute_amount_baselines(claims))
    candidates = materialize(
        _explode_violations(with_evidence, claims.columns, candidate_conditions),
        ["flag_type"],
    )
    duplicate_candidates, abnormal, high_freq_candidates = (
        candidates.filter(F.col("flag_type") == rule.flag_type) for rule in RULES
    )
    duplicates = lookup_join(
        duplicate_candidates,
        _find_duplicate_services(duplicate_candidates, thresholds),
        SERVICE_KEY,
        "semi",
    )
    high_freq_claims = lookup_join(
        high_freq_candidates, high_freq_providers, ["provider"], "semi"
    )
    return abnormal.unionByName(duplicates).unionByName(high_freq_claims)


def find_duplicate_claims(
    claims: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all claim lines whose service is billed more often than the threshold allows."""
    return lookup_join(
        claims, _find_duplicate_services(claims, thresholds), SERVICE_KEY
    ).select(
        "claimid",
        "claim_type",
        "provider",
        "beneid",
        F.col(AMOUNT).alias("amount"),
        "claimstartdt",
        "occurrence_count",
        DUPLICATE.risk_score(),
    )


def compute_amount_baselines(claims: DataFrame) -> DataFrame:
    """Compute the row count, mean amount and sample standard deviation per claim type."""
    return claims.groupBy("claim_type").agg(
        F.count("*").alias("claim_rows"),
        F.avg(AMOUNT).alias("mean_amt"),
        stable_stddev(AMOUNT).alias("std_amt"),
    )


def find_abnormal_amounts(
    claims: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return claims whose amount z-score within their claim type exceeds the threshold."""
    scored = _with_z_score(claims, compute_amount_baselines(claims))
    return scored.filter(thresholds.exceeded(ABNORMAL)).select(
        "claimid",
        "claim_type",
        "provider",
        F.col(AMOUNT).alias("amount"),
        "mean_amt",
        "std_amt",
        "z_score",
        ABNORMAL.risk_score(),
    )


def aggregate_provider_windows(
    claims: DataFrame, window_days: int = RuleThresholds.window_days
) -> DataFrame:
    """Compute claim count, distinct patients and mean amount per provider and tumbling window."""
    start = window_start("claimstartdt", window_days).alias("window_start")
    windows = claims.groupBy("provider", start).agg(
        F.count("claimid").alias("claims_in_window"),
        F.count_distinct("beneid").alias("unique_patients"),
        F.avg(AMOUNT).alias("avg_claim_amt"),
    )
    return windows.filter(F.col("window_start").isNotNull()).select(
        "provider",
        "window_start",
        F.date_add("window_start", window_days).alias("window_end"),
        "claims_in_window",
        "unique_patients",
        "avg_claim_amt",
    )


def find_high_frequency_claims(
    claims: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all claims of providers that exceed the threshold in a tumbling window.

    ``in_busy_window`` marks the claims that start inside such a window.
    """
    providers = (
        _find_high_frequency_windows(claims, thresholds)
        .groupBy("provider")
        .agg(
            F.count("*").alias("busy_windows"),
            F.max("claims_in_window").alias("peak_claims"),
            # The list stays small: about a dozen windows per year.
            F.collect_list("window_start").alias("busy_starts"),
        )
    )
    in_high_freq_window = F.array_contains(
        "busy_starts", window_start("claimstartdt", thresholds.window_days)
    )
    return lookup_join(claims, providers, ["provider"]).select(
        "claimid",
        "provider",
        "claimstartdt",
        "busy_windows",
        "peak_claims",
        F.coalesce(in_high_freq_window, F.lit(False)).alias("in_busy_window"),
        HIGH_FREQUENCY.risk_score(),
    )


def find_high_frequency_sliding_windows(
    claims: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each provider's claim days whose trailing ``window_days`` exceed the claim threshold.

    Claims are not replicated across overlapping windows. A patient is counted from the day of a
    claim until it leaves the window or their next claim supersedes it, so the distinct patient
    count is a running sum of +1/-1 deltas. Both window sorts see at most one row per calendar day.
    """
    valid_claims = claims.dropna(subset=["claimid", "provider", "claimstartdt"])
    visits = valid_claims.groupBy(
        "provider", "beneid", F.col("claimstartdt").alias("day")
    ).count()
    next_visit = F.lead("day").over(
        Window.partitionBy("provider", "beneid").orderBy("day")
    )
    expiry = F.date_add("day", thresholds.window_days)
    claim_count = F.col("count")
    patient_count = F.col("beneid").isNotNull().cast("long")
    zero = F.lit(0)

    def build_delta(day: Column, claim_delta: Column, patient_delta: Column) -> Column:
        return F.struct(
            day.alias("day"),
            claim_delta.alias("claims"),
            patient_delta.alias("patients"),
        )

    deltas = visits.withColumn("until", F.least(expiry, next_visit)).select(
        "provider",
        F.inline(
            F.array(
                build_delta(F.col("day"), claim_count, patient_count),
                build_delta(F.col("until"), zero, -patient_count),
            )
        ),
    )
    daily_counts = deltas.groupBy("provider", "day").agg(
        F.sum("claims").alias("claims"), F.sum("patients").alias("patients")
    )
    cumulative_window = Window.partitionBy("provider").orderBy(F.unix_date("day"))
    daily_counts = daily_counts.withColumn(
        "unique_patients", F.sum("patients").over(cumulative_window)
    )
    return _filter_high_frequency_days(daily_counts, thresholds).select(
        "provider",
        F.col("day").alias("last_day"),
        "claims_in_window",
        "unique_patients",
    )


def find_cross_window_claims(
    claims: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all claims of providers over the threshold in a sliding window but no tumbling window.

    These are the additional claims flagged when ``RuleThresholds.any_window`` is enabled.
    """
    tumbling_window = Window.partitionBy(
        "provider", window_start("day", thresholds.window_days)
    )
    daily_counts = _count_daily_claims(claims).withColumn(
        "in_fixed", F.sum("claims").over(tumbling_window)
    )
    daily_counts = daily_counts.withColumn(
        "fixed_peak", F.max("in_fixed").over(Window.partitionBy("provider"))
    )
    high_freq_days = _filter_high_frequency_days(
        daily_counts.filter(F.col("fixed_peak") <= thresholds.peak_claims), thresholds
    )
    peaks = high_freq_days.groupBy("provider", "fixed_peak").agg(
        F.max("claims_in_window").alias("any_peak")
    )
    return lookup_join(claims, peaks, ["provider"]).select(
        "claimid", "provider", "claimstartdt", "fixed_peak", "any_peak"
    )


def _explode_violations(
    claims: DataFrame, columns: list[str], conditions: list[Column]
) -> DataFrame:
    """Emit each claim's ``columns`` once for every rule in ``RULES`` whose condition is true."""
    flags = [
        F.struct(
            condition.alias("broken"),
            F.lit(rule.flag_type).alias("flag_type"),
            rule.risk_score(),
        )
        for rule, condition in zip(RULES, conditions)
    ]
    flagged = claims.filter(F.greatest(*conditions))
    return (
        flagged.select(*columns, F.inline(F.array(*flags)))
        .filter("broken")
        .drop("broken")
    )


def _find_provider_peaks(claims: DataFrame, thresholds: RuleThresholds) -> DataFrame:
    """Return high-frequency providers with their peak claim count in a single window."""
    if thresholds.any_window:
        high_freq_windows = _filter_high_frequency_days(
            _count_daily_claims(claims), thresholds
        )
    else:
        high_freq_windows = _find_high_frequency_windows(claims, thresholds)
    return high_freq_windows.groupBy("provider").agg(
        F.max("claims_in_window").alias("peak_claims")
    )


def _find_duplicate_services(
    claims: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    counts = claims.groupBy(*SERVICE_KEY).agg(
        F.count("claimid").alias("occurrence_count")
    )
    return counts.filter(thresholds.exceeded(DUPLICATE))


def _with_z_score(claims: DataFrame, baselines: DataFrame) -> DataFrame:
    # Safe to broadcast: one row for each of the two claim types.
    broadcast_baselines = F.broadcast(
        baselines.select("claim_type", "mean_amt", "std_amt")
    )
    with_baselines = claims.join(broadcast_baselines, "claim_type", "left")
    return with_baselines.withColumn("z_score", z_score(AMOUNT, "mean_amt", "std_amt"))


def _find_high_frequency_windows(
    claims: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    windows = aggregate_provider_windows(claims, thresholds.window_days)
    return windows.filter(F.col("claims_in_window") > thresholds.peak_claims)


def _count_daily_claims(claims: DataFrame) -> DataFrame:
    grouped = claims.groupBy("provider", F.col("claimstartdt").alias("day"))
    return grouped.agg(F.count("claimid").alias("claims")).filter(
        F.col("day").isNotNull()
    )


def _filter_high_frequency_days(
    daily_counts: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    """Keep the claim days on which a provider's trailing-window count exceeds the threshold."""
    provider_window = Window.partitionBy("provider").orderBy(F.unix_date("day"))
    rolling_sum = F.sum("claims").over(
        provider_window.rangeBetween(1 - thresholds.window_days, 0)
    )
    rolling_counts = daily_counts.withColumn("claims_in_window", rolling_sum)
    return rolling_counts.filter(
        (F.col("claims") > 0) & (F.col("claims_in_window") > thresholds.peak_claims)
    )
