"""Apply all rules to curated claims, producing one flag per claim and violated rule."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.keys import prepend_key_hash
from claimsift.operators.rules import (
    DEFAULT_THRESHOLDS,
    RULES,
    RuleThresholds,
    find_rule_violations,
)
from claimsift.schemas import AMOUNT, CURATED, FLAGGED

FLAG_KEY = ["claimid", "flag_type"]

# The curated columns that flagging reads or passes through.
FLAGGING_INPUT_COLUMNS = tuple(name for name in CURATED.names if name in FLAGGED.names)

# The leading input columns, plus the year and month derived from them. Rows are compared left to
# right, so flagging this projection gives the same flags in these columns at under half the width.
BILLING_COLUMNS = (
    *FLAGGING_INPUT_COLUMNS[: FLAGGING_INPUT_COLUMNS.index(AMOUNT) + 1],
    "claim_year",
    "claim_month",
)


def build_flags(
    curated: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Build the flags for ``curated``, all with the same ``flagged_at`` (default: now).

    ``curated`` must contain at least ``BILLING_COLUMNS``. It is scanned once per rule, so it should
    be materialised. If several rows with the same claim id violate a rule, the minimum row in
    column order is kept, making reruns deterministic.
    """
    violations = find_rule_violations(
        curated.select(*_flag_columns(curated)), thresholds
    )
    payload = F.struct(
        *[name for name in _flag_columns(violations) if name not in FLAG_KEY]
    )
    deduplicated = violations.groupBy(prepend_key_hash(*FLAG_KEY)).agg(
        F.min(payload).alias("kept")
    )
    description = F.coalesce(
        *[
            F.when(F.col("flag_type") == rule.flag_type, rule.description)
            for rule in RULES
        ]
    )
    flags = deduplicated.select(*FLAG_KEY, "kept.*").withColumns(
        {
            "flag_description": description,
            "flagged_at": F.lit(flagged_at or datetime.now(UTC)),
        }
    )
    return flags.select(*_flag_columns(flags))


def violates_any_rule(thresholds: RuleThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return a predicate for rows of ``with_rule_evidence`` that exceed any rule threshold."""
    return F.greatest(F.lit(False), *[thresholds.exceeded(rule) for rule in RULES])


def summarize_flags(flagged: DataFrame) -> DataFrame:
    """Count rows, non-null claim ids and distinct providers per rule, with mean risk and amount."""
    return flagged.groupBy("flag_type").agg(
        F.count("*").alias("flagged_rows"),
        F.count("claimid").alias("flagged_count"),
        F.round(F.avg("risk_score"), 3).alias("avg_risk_score"),
        F.round(F.avg(AMOUNT), 2).alias("avg_claim_amt"),
        F.count_distinct("provider").alias("unique_providers"),
    )


def diff_flags(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the flags that were added, withdrawn or given a different risk score between runs."""

    def select_scores(flags: DataFrame, score_col: str) -> DataFrame:
        valid_flags = flags.filter(F.col("claimid").isNotNull())
        return valid_flags.select(*FLAG_KEY, F.col("risk_score").alias(score_col))

    joined = select_scores(old, "old_risk_score").join(
        select_scores(new, "new_risk_score"), FLAG_KEY, "full"
    )
    old_score = F.col("old_risk_score")
    new_score = F.col("new_risk_score")
    change = (
        F.when(old_score.isNull(), "ADDED")
        .when(new_score.isNull(), "WITHDRAWN")
        .otherwise("RERATED")
    )
    return joined.filter(~old_score.eqNullSafe(new_score)).select(
        *FLAG_KEY, change.alias("change_type"), old_score, new_score
    )


def _flag_columns(df: DataFrame) -> list[str]:
    """Return the flagged layer's columns that are present in ``df``, in schema order."""
    return [name for name in FLAGGED.names if name in df.columns]
