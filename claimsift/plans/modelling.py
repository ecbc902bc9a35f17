"""Jobs for fraud model scoring, evaluation and training."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.literals import create_literal_df
from claimsift.models import boosting, evaluation, linear, providers, scoring
from claimsift.models.anomalies import SHORTFALL_WEIGHT, with_anomaly_score
from claimsift.models.store import add_model
from claimsift.operators.alerts import build_stage_rows
from claimsift.operators.flagging import violates_any_rule
from claimsift.operators.investigation import compute_expected_losses
from claimsift.operators.rules import with_rule_evidence
from claimsift.plans.inputs import Inputs
from claimsift.reporting import report
from claimsift.schemas import FEATURES
from claimsift.sources.tables import overwrite_table
from claimsift.workspace import materialize, new_scratch_path

_CLAIM_COLUMNS = ["claimid", "provider", "claim_type"]


def score_claims_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all curated claims with the fixed linear scorer."""
    return scoring.linear_scores(Inputs(spark, data_dir).curated)


def explain_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each high-risk score into per-feature contributions."""
    inputs = Inputs(spark, data_dir)
    return scoring.explain_high_risk(inputs.scored, inputs.model)


def compare_model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alerts that switching to the latest stored model would add or remove."""
    inputs = Inputs(spark, data_dir)
    return scoring.alert_changes(inputs.flagged, inputs.model, inputs.models.newest())


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored model's claim scores against the provider fraud labels."""
    inputs = Inputs(spark, data_dir)
    models = [inputs.models.load(name) for name in inputs.models.names]
    return evaluation.evaluate_models(inputs.curated, models).drop("log_loss")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift against the overall distribution to decide when to retrain."""
    return evaluation.monthly_drift(Inputs(spark, data_dir).curated)


def calibrate_fraud_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a monotonic calibration map from model scores to observed fraud rates."""
    inputs = Inputs(spark, data_dir)
    calibration_map = evaluation.fit_calibration_map(
        evaluation.scores_by_model(inputs.curated, [inputs.model])
    )
    return overwrite_table(
        calibration_map,
        output_dir or new_scratch_path(spark, "calibration"),
        "score_calibration",
    )


def expected_loss_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected loss on each provider's alerts, to compare with investigation cost."""
    inputs = Inputs(spark, data_dir)
    calibration_map = evaluation.fit_calibration_map(
        evaluation.scores_by_model(inputs.curated, [inputs.model])
    )
    return compute_expected_losses(
        evaluation.with_calibrated_score(
            build_stage_rows(inputs.scored), calibration_map
        )
    )


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str | None = None,
    settings: boosting.BoostingParams = boosting.BoostingParams(),
) -> DataFrame:
    """Train and save a boosted tree model, then score every claim with the saved model.

    The model is saved alongside any others in ``output_dir``, which the scoring stage can use as
    its model directory. Log loss and ROC AUC for the training and held-out providers are reported
    and written to ``model_metrics``.
    """
    output_path = output_dir or new_scratch_path(spark, "train")
    claims = _split_claims(spark, data_dir)
    with boosting.training_cells(
        claims.filter("data_split = 'train'")
    ) as training_data:
        fitted_model = boosting.train(
            training_data, model_name or _generate_model_name(), settings
        )
    model = add_model(spark, output_path, fitted_model)
    scored = claims.withColumn("fraud_score", model.probability(spark)).drop(*FEATURES)
    scored = overwrite_table(scored, output_path, "claim_scores")
    _report_metrics(scored, output_path)
    return scored


def tune_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str | None = None,
    depths: Sequence[int] = (2, 3),
    tree_counts: Sequence[int] = (4, 8, 16),
    learning_rates: Sequence[float] = (0.2, 0.5),
    folds: int = 3,
) -> DataFrame:
    """Tune hyperparameters by provider-grouped cross-validation; refit and save the best model.

    Returns one row per candidate, best first. Held-out providers are excluded from model selection;
    the best candidate's row includes the saved model's test metrics on those providers.
    """
    output_path = output_dir or new_scratch_path(spark, "tune")
    claims = _split_claims(spark, data_dir)
    with boosting.training_cells(
        claims.filter("data_split = 'train'"), folds
    ) as training_data:
        cv_losses = boosting.cross_validate(
            training_data, depths, tree_counts, learning_rates
        )
        ranked_params = sorted(
            cv_losses, key=lambda params: (cv_losses[params] or 0, astuple(params))
        )
        fitted_model = boosting.train(
            training_data, model_name or _generate_model_name(), ranked_params[0]
        )
    model = add_model(spark, output_path, fitted_model)

    test_claims = claims.filter("data_split = 'test'")
    scored = test_claims.withColumn("fraud_score", model.probability(spark))
    test_metrics = _report_metrics(scored, output_path).get("test", {})
    rows = []
    for rank, params in enumerate(ranked_params, start=1):
        metrics = test_metrics if rank == 1 else {}
        metric_values = (metrics.get("log_loss"), metrics.get("roc_auc"))
        rows.append(
            (*astuple(params), cv_losses[params], rank, rank == 1, *metric_values)
        )
    tuning_results = create_literal_df(
        spark,
        rows,
        "max_depth int, tree_count int, learning_rate double, cv_log_loss double, cv_rank int, "
        "is_chosen boolean, test_log_loss double, test_roc_auc double",
    )
    overwrite_table(tuning_results, output_path, "tuning_results")
    return tuning_results


def train_logistic_scorer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit and save a logistic regression on the six claim features as an interpretable baseline."""
    labelled = Inputs(spark, data_dir).curated.filter(F.col("is_fraud").isNotNull())
    training_data = materialize(labelled.select("is_fraud", *FEATURES))
    model = linear.fit_logistic(training_data, FEATURES, penalty)
    terms = (
        model.to_table(spark)
        if model
        else create_literal_df(spark, [], linear.TERMS_SCHEMA)
    )
    return overwrite_table(
        terms, output_dir or new_scratch_path(spark, "logistic"), "logistic_scorer"
    )


def train_provider_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fraud classifier and score all providers, including unlabelled ones.

    Training is done at the provider level to match the grain of the labels.
    """
    output_path = output_dir or new_scratch_path(spark, "provider-model")
    features = providers.build_provider_features(Inputs(spark, data_dir).curated)
    features = overwrite_table(features, output_path, "provider_features")
    fitted_model = providers.fit_provider_classifier(
        features.filter("data_split = 'train'")
    )
    model = linear.LogisticModel.from_table(
        overwrite_table(fitted_model.to_table(spark), output_path, "provider_model")
    )
    scored = features.select(
        "provider",
        "claim_rows",
        "is_fraud",
        "data_split",
        model.probability().alias("fraud_score"),
    )
    _report_metrics(scored, output_path)
    return scored.withColumnRenamed("fraud_score", "fraud_probability")


def cluster_provider_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers by billing pattern and compute each one's distance from its peer group."""
    return providers.cluster_peer_groups(Inputs(spark, data_dir).claims)


def score_claim_anomalies(
    spark: SparkSession, data_dir: str, shortfall_weight: float = SHORTFALL_WEIGHT
) -> DataFrame:
    """Compute each claim's anomaly score over all six features and whether any rule flags it.

    High-scoring claims with ``rule_flagged`` false are anomalies that the three rules miss. Those
    with ``suspected_flaws`` are more likely to be data quality issues.
    """
    curated = Inputs(spark, data_dir).stored_curated(
        [*_CLAIM_COLUMNS, "beneid", "claimstartdt", *FEATURES]
    )
    scored = with_anomaly_score(with_rule_evidence(curated), curated, shortfall_weight)
    result_columns = (
        "anomaly_score",
        "leading_feature",
        violates_any_rule().alias("rule_flagged"),
    )
    return scored.select(*_CLAIM_COLUMNS, *FEATURES, *result_columns, "suspected_flaws")


def _split_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    split_column = evaluation.data_split().alias("data_split")
    curated = Inputs(spark, data_dir).curated
    return materialize(
        curated.select(*_CLAIM_COLUMNS, "is_fraud", split_column, *FEATURES)
    )


def _generate_model_name() -> str:
    return f"trained-{datetime.now(UTC):%Y%m%d-%H%M%S}"


def _report_metrics(scored: DataFrame, output_path: str) -> dict[str, dict]:
    metrics = overwrite_table(
        evaluation.compute_classification_metrics(scored, "data_split"),
        output_path,
        "model_metrics",
    )
    return {row["data_split"]: row for row in report("model quality", metrics)}
