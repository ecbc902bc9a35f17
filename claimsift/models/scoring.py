"""Score claims with a fraud probability and explain scores with feature contributions."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.features import count_true, to_model_input
from claimsift.functions.numbers import sigmoid
from claimsift.models.trees import TreeModel
from claimsift.operators.alerts import is_actionable, is_alert, is_high_risk
from claimsift.operators.flagging import FLAG_KEY
from claimsift.schemas import AMOUNT, FEATURES

# Fixed coefficients of the linear scorer, in log-odds per unit of each feature.
LINEAR_INTERCEPT = -2.0
LINEAR_WEIGHTS = {
    AMOUNT: 0.01,
    "deductibleamtpaid": 0.02,
    "claim_duration_days": 0.01,
    "los_days": 0.03,
    "patient_age": 0.005,
    "chronic_condition_count": 0.1,
}

_CONTRIBUTION_COLUMNS = {
    AMOUNT: "from_amount",
    "deductibleamtpaid": "from_deductible",
    "claim_duration_days": "from_duration",
    "los_days": "from_los",
    "patient_age": "from_age",
    "chronic_condition_count": "from_chronic",
}


def score(
    flagged_df: DataFrame, model: TreeModel, scored_at: datetime | None = None
) -> DataFrame:
    """Add ``fraud_score`` and ``scored_at`` (default: now). Null features are filled with 0."""
    imputed_df = flagged_df.fillna(0, list(model.features))
    timestamp = F.lit(scored_at or datetime.now(UTC))
    return imputed_df.withColumns(
        {
            "fraud_score": model.probability(flagged_df.sparkSession),
            "scored_at": timestamp,
        }
    )


def linear_scores(
    curated_df: DataFrame,
    weights: Mapping[str, float] = LINEAR_WEIGHTS,
    intercept: float = LINEAR_INTERCEPT,
) -> DataFrame:
    """Return each claim's fraud probability under a linear model and its imputed feature count."""
    terms = (weight * to_model_input(name) for name, weight in weights.items())
    return curated_df.select(
        "claimid",
        "provider",
        "claim_type",
        count_true(f"{name} IS NULL" for name in weights).alias("imputed_features"),
        sigmoid(sum(terms, F.lit(intercept))).alias("fraud_score"),
    )


def explain_high_risk(scored_df: DataFrame, model: TreeModel) -> DataFrame:
    """Decompose each high-risk flag's log-odds into a base value and per-feature contributions."""
    contributions_df = scored_df.filter(is_high_risk()).withColumn(
        "parts", model.credits(scored_df.sparkSession)
    )
    return contributions_df.select(
        *FLAG_KEY,
        "fraud_score",
        F.lit(model.base_value).alias("base_value"),
        *[F.col("parts")[name].alias(_CONTRIBUTION_COLUMNS[name]) for name in FEATURES],
    )


def alert_changes(
    flagged_df: DataFrame, current: TreeModel, candidate: TreeModel
) -> DataFrame:
    """Return the alerts that switching from ``current`` to ``candidate`` would raise or drop."""
    spark = flagged_df.sparkSession
    scores_df = flagged_df.filter(is_actionable()).select(
        *FLAG_KEY,
        "provider",
        current.probability(spark).alias("current_score"),
        candidate.probability(spark).alias("candidate_score"),
    )
    is_candidate_alert = is_alert("candidate_score")
    changed_df = scores_df.filter(is_candidate_alert != is_alert("current_score"))
    return changed_df.withColumn(
        "change_type", F.when(is_candidate_alert, "RAISED").otherwise("DROPPED")
    )
