"""Model evaluation, score calibration and feature drift monitoring."""

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.features import to_model_input
from claimsift.functions.literals import create_literal_df
from claimsift.functions.numbers import zero_if_null, total
from claimsift.models.trees import TreeModel
from claimsift.operators.alerts import is_alert
from claimsift.operators.ordering import with_cumulative_aggregates
from claimsift.schemas import FEATURES
from claimsift.workspace import materialize

SCORE_BINS = 1000

# Keeps the log loss finite for a score of exactly 0 or 1.
_MIN_PROBABILITY = 1e-15


def data_split() -> Column:
    """Assign ``train``, ``test`` or ``unlabelled``. Split by provider, as labels are per provider."""
    is_held_out = F.right("provider", F.lit(1)).isin("0", "1")
    return (
        F.when(F.isnull("is_fraud"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def compute_classification_metrics(
    scores_df: DataFrame, group_col: str, score_col: str = "fraud_score"
) -> DataFrame:
    """Compute classification metrics for ``score_col`` against ``is_fraud`` per ``group_col``.

    ROC AUC is exact, with ties counting as half. It is summed over the distinct scores, whose
    ranking is distributed rather than run in a single task.
    """
    labelled_df = scores_df.filter(F.col("is_fraud").isNotNull())
    counts_df = labelled_df.groupBy(group_col, F.col(score_col).alias("score")).agg(
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
        F.count_if(F.col("is_fraud") == 0).alias("honest"),
    )
    score = F.col("score")
    positives = F.col("fraud")
    negatives = F.col("honest")
    row_count = F.sum(positives + negatives)
    positive_count = F.sum(positives)
    mann_whitney_u = F.sum(positives * (zero_if_null("honest_before") + negatives / 2))
    squared_error = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    total_log_loss = F.sum(
        positives * _negative_log_likelihood(score)
        + negatives * _negative_log_likelihood(1 - score)
    )
    true_positives = total(F.when(is_alert("score"), positives))
    predicted_positives = total(F.when(is_alert("score"), positives + negatives))
    return (
        with_cumulative_aggregates(
            materialize(counts_df), [group_col], ["score"], "honest"
        )
        .groupBy(group_col)
        .agg(
            row_count.alias("labelled_rows"),
            positive_count.alias("fraud_rows"),
            F.try_divide(
                mann_whitney_u, positive_count.cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
            (squared_error / row_count).alias("brier_score"),
            F.try_divide(true_positives, predicted_positives).alias("alert_precision"),
            F.try_divide(true_positives, positive_count).alias("alert_recall"),
            (total_log_loss / row_count).alias("log_loss"),
        )
    )


def scores_by_model(curated_df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Score every labelled claim with each of ``models`` in a single pass."""
    spark = curated_df.sparkSession
    scores = F.array(*[model.probability(spark) for model in models]).cast(
        "array<double>"
    )
    names = F.lit([model.name for model in models]).cast("array<string>")
    scored_df = curated_df.filter(F.col("is_fraud").isNotNull()).select(
        "is_fraud", scores.alias("scores")
    )
    exploded_scores = F.explode(F.map_from_arrays(names, "scores")).alias(
        "model_name", "fraud_score"
    )
    return scored_df.select("is_fraud", exploded_scores)


def evaluate_models(curated_df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Compute classification metrics per model. Metrics are null if no claims are labelled."""
    metrics_df = compute_classification_metrics(
        scores_by_model(curated_df, models), "model_name"
    )
    names_df = create_literal_df(
        curated_df.sparkSession, [[m.name] for m in models], "model_name string"
    )
    return names_df.join(metrics_df, "model_name", "left").fillna(
        0, ["labelled_rows", "fraud_rows"]
    )


def score_bin() -> Column:
    """Return the equal-width bin index of ``fraud_score``."""
    return F.floor(F.col("fraud_score") * SCORE_BINS).cast("int")


def fit_calibration_map(scores_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression on labelled rows and return a calibrated score per score bin."""
    bins_df = materialize(
        scores_df.groupBy(score_bin().alias("score_bin")).agg(
            F.count("*").alias("claim_rows"), F.sum("is_fraud").alias("fraud_rows")
        )
    )
    train_df = bins_df.withColumns(
        {
            "features": F.col("score_bin").cast("double"),
            "label": F.col("fraud_rows") / F.col("claim_rows"),
        }
    )
    regression = IsotonicRegression(
        weightCol="claim_rows", predictionCol="calibrated_score"
    )
    return regression.fit(train_df).transform(train_df).drop("features", "label")


def with_calibrated_score(scored_df: DataFrame, calibration_df: DataFrame) -> DataFrame:
    """Add ``calibrated_score`` from the calibration map, forward-filling missing bins.

    The map has at most one row per bin. Scores below its first bin take that bin's value, and an
    empty map gives null.
    """
    score_by_bin = dict(
        calibration_df.select("score_bin", "calibrated_score").collect()
    )
    filled_scores = [score_by_bin.get(min(score_by_bin, default=0))]
    for bin_idx in range(1, SCORE_BINS + 1):
        filled_scores.append(score_by_bin.get(bin_idx, filled_scores[-1]))
    lookup_df = create_literal_df(
        scored_df.sparkSession,
        enumerate(filled_scores),
        "score_bin int, calibrated_score double",
    )
    binned_df = scored_df.withColumn("score_bin", score_bin())
    return binned_df.join(F.broadcast(lookup_df), "score_bin", "left").drop("score_bin")


def monthly_drift(curated_df: DataFrame) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between each month and all months.

    A month's empirical CDF only steps at values observed in that month, so the maximum difference
    occurs at or just below one of them. This avoids cross joining months with all values.
    """
    month_cols = ["claim_year", "claim_month"]
    feature_structs = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                to_model_input(name).alias("value"),
                F.col(name).isNull().alias("imputed"),
            )
            for name in FEATURES
        ]
    )
    unpivoted_df = curated_df.filter(F.col("claim_year").isNotNull()).select(
        *month_cols, F.inline(feature_structs)
    )
    monthly_counts_df = materialize(
        unpivoted_df.groupBy(*month_cols, "feature", "value").agg(
            F.count("*").alias("own"), F.count_if("imputed").alias("imputed")
        )
    )
    overall_counts_df = monthly_counts_df.groupBy("feature", "value").agg(
        F.sum("own").alias("all")
    )
    cumulative_df = with_cumulative_aggregates(
        monthly_counts_df, [*month_cols, "feature"], ["value"], "own"
    ).join(
        with_cumulative_aggregates(overall_counts_df, ["feature"], ["value"], "all"),
        ["feature", "value"],
    )

    def exclusive_cdf(count_col: str) -> Column:
        return zero_if_null(f"{count_col}_before") / F.col(f"{count_col}_overall")

    def inclusive_cdf(count_col: str) -> Column:
        return (zero_if_null(f"{count_col}_before") + F.col(count_col)) / F.col(
            f"{count_col}_overall"
        )

    cdf_diffs = [
        F.abs(cdf("own") - cdf("all")) for cdf in (exclusive_cdf, inclusive_cdf)
    ]
    return cumulative_df.groupBy(*month_cols, "feature").agg(
        F.sum("own").alias("claim_rows"),
        F.sum("imputed").alias("imputed_rows"),
        F.max(F.greatest(*cdf_diffs)).alias("ks_distance"),
    )


def _negative_log_likelihood(probability: Column) -> Column:
    return -F.log(F.greatest(probability, F.lit(_MIN_PROBABILITY)))
