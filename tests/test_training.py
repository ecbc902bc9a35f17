"""Tests for model training, using held-out providers and NumPy reference calculations."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from claimsift.models import boosting
from claimsift.models.anomalies import with_anomaly_score
from claimsift.plans import modelling
from claimsift.plans.inputs import Inputs
from claimsift.schemas import AMOUNT, FEATURES
from tests.comparing import collect_rows
from tests.made_up import Tables, claim, day, make_label, patient, make_stay

FAST_BOOSTING_CONFIG = boosting.BoostingParams(max_depth=2, tree_count=3)


def compute_roc_auc(is_fraud, scores):
    positives = is_fraud.sum()
    negatives = (1 - is_fraud).sum()
    return (scores.rank()[is_fraud == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(is_fraud, probability):
    return -np.mean(
        is_fraud * np.log(probability) + (1 - is_fraud) * np.log(1 - probability)
    )


def make_tables_with_long_fraud_claims(tables, held_out_label=None):
    """Add claims and labels for 60 providers; the fraudulent third have longer claim durations."""
    rng = random.Random(0)
    claims, labels = [], []
    for i in range(60):
        provider, is_fraud = f"P{i}", i % 3 == 0
        label = "Yes" if is_fraud else "No"
        labels.append(
            make_label(
                provider, held_out_label or label if provider[-1] in "01" else label
            )
        )
        for _ in range(20):
            end_date = day(rng.randrange(10) + 6 * is_fraud)
            claims.append(
                claim(rng.uniform(10, 200), provider=provider, claimenddt=str(end_date))
            )
    return tables.add(
        raw_outpatient=[*claims, claim(None, claimstartdt=None)], raw_labels=labels
    )


def test_boosted_trees_outperform_amount_baseline_on_train_and_test_splits(
    spark, sample_dir, output_dir
):
    scored_pdf = modelling.train_fraud_model(spark, sample_dir, output_dir).toPandas()
    claims_pdf = (
        Inputs(spark, sample_dir)
        .curated.select("provider", "is_fraud", AMOUNT)
        .toPandas()
    )
    assert (
        len(scored_pdf) == len(claims_pdf)
        and scored_pdf.fraud_score.between(0, 1).all()
    )
    claims_pdf = claims_pdf.dropna()
    is_held_out = claims_pdf.provider.str[-1].isin(["0", "1"])
    metrics_pdf = pd.read_parquet(f"{output_dir}/model_metrics.parquet").set_index(
        "data_split"
    )
    for split, split_claims_pdf in (
        ("train", claims_pdf[~is_held_out]),
        ("test", claims_pdf[is_held_out]),
    ):
        split_scores_pdf = scored_pdf[scored_pdf.data_split == split]
        roc_auc = compute_roc_auc(
            split_scores_pdf.is_fraud, split_scores_pdf.fraud_score
        )
        assert len(split_scores_pdf) == len(split_claims_pdf)
        assert roc_auc > compute_roc_auc(
            split_claims_pdf.is_fraud, split_claims_pdf[AMOUNT]
        )
        assert metrics_pdf.roc_auc[split] == pytest.approx(roc_auc)
        assert metrics_pdf.log_loss[split] == pytest.approx(
            log_loss(split_scores_pdf.is_fraud, split_scores_pdf.fraud_score)
        )
    train_labels = claims_pdf.is_fraud[~is_held_out]
    assert metrics_pdf.log_loss["train"] < log_loss(train_labels, train_labels.mean())
    assert list(Inputs(spark, output_dir).model.features) == FEATURES


def test_held_out_labels_do_not_leak_into_training(spark, tables, tmp_path):
    relabelled_tables = Tables(spark, tmp_path / "relabelled")
    scores = [
        sorted(
            collect_rows(
                modelling.train_fraud_model(
                    spark, dataset.dir, settings=FAST_BOOSTING_CONFIG
                ),
                "fraud_score",
            )
        )
        for dataset in (
            make_tables_with_long_fraud_claims(tables),
            make_tables_with_long_fraud_claims(relabelled_tables, "Yes"),
        )
    ]
    assert np.array(scores[0]) == pytest.approx(np.array(scores[1]))


def test_tuning_saves_candidate_with_lowest_validation_loss(spark, tables, output_dir):
    candidates_pdf = modelling.tune_fraud_model(
        spark,
        make_tables_with_long_fraud_claims(tables).dir,
        output_dir,
        # One split cannot separate short, ambiguous and long durations, so several trees are needed.
        depths=[1],
        tree_counts=[1, 4],
        learning_rates=[0.001, 0.5],
    ).toPandas()
    [best] = candidates_pdf[candidates_pdf.is_chosen].itertuples()
    assert (
        len(candidates_pdf) == 4
        and best.cv_log_loss == candidates_pdf.cv_log_loss.min()
    )
    assert (best.tree_count, best.learning_rate) == (
        4,
        0.5,
    ) and best.test_roc_auc > 0.85
    assert len(Inputs(spark, output_dir).model.trees) == 1 + best.tree_count


def test_cross_validation_loss_matches_models_trained_per_fold(spark, tables):
    labelled_df = (
        make_tables_with_long_fraud_claims(tables)
        .inputs.stored_curated()
        .where("is_fraud IS NOT NULL")
    )
    out_of_fold_rows = []
    with boosting.training_cells(labelled_df, folds=2) as data:
        losses = boosting.cross_validate(
            data, [2], [3, 4], [FAST_BOOSTING_CONFIG.learning_rate]
        )
        for fold in (0, 1):
            train_data = replace(data, cells=data.cells.where(f"fold != {fold}"))
            score_col = boosting.train(
                train_data, "stored", FAST_BOOSTING_CONFIG
            ).probability(spark)
            validation_df = labelled_df.where(f"pmod(xxhash64(provider), 2) = {fold}")
            out_of_fold_rows += collect_rows(
                validation_df.select("is_fraud", score_col)
            )
    assert losses[FAST_BOOSTING_CONFIG] == pytest.approx(
        log_loss(*np.array(out_of_fold_rows).T)
    )


def test_folds_are_grouped_by_provider(tables):
    tables.add(
        raw_outpatient=[claim(n, provider="P") for n in range(30)],
        raw_labels=[make_label("P")],
    )
    with boosting.training_cells(tables.inputs.curated, folds=3) as data:
        assert len(set(collect_rows(data.cells, "fold"))) == 1


def test_logistic_scorer_converges_to_newton_method_optimum(spark, sample_dir):
    terms_pdf = (
        modelling.train_logistic_scorer(spark, sample_dir).toPandas().set_index("term")
    )
    labelled = Inputs(spark, sample_dir).curated.where("is_fraud IS NOT NULL")
    labelled = labelled.select("is_fraud", *FEATURES).toPandas().fillna(0)
    features_pdf = labelled[FEATURES]
    is_fraud = labelled.is_fraud.to_numpy()
    assert list(terms_pdf.feature_mean[FEATURES]) == pytest.approx(
        list(features_pdf.mean())
    )
    assert list(terms_pdf.feature_std[FEATURES]) == pytest.approx(
        list(features_pdf.std())
    )
    design_matrix = np.c_[
        (features_pdf - features_pdf.mean()) / features_pdf.std(),
        np.ones(len(labelled)),
    ]
    l2_penalties = np.array([0.005] * 6 + [0])

    def predict_proba(weights):
        return 1 / (1 + np.exp(-design_matrix @ weights))

    def objective(weights):
        return log_loss(is_fraud, predict_proba(weights)) + l2_penalties @ weights**2

    reference_weights = np.zeros(7)
    for _ in range(20):
        probs = predict_proba(reference_weights)
        gradient = (
            design_matrix.T @ (probs - is_fraud) / len(labelled)
            + 2 * l2_penalties * reference_weights
        )
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix / len(
            labelled
        ) + np.diag(2 * l2_penalties)
        reference_weights -= np.linalg.solve(hessian, gradient)
    trained_weights = terms_pdf.coefficient[[*FEATURES, "intercept"]].to_numpy()
    assert objective(trained_weights) == pytest.approx(
        objective(reference_weights), abs=1e-7
    )


def test_provider_classifier_outperforms_claim_volume_baseline(spark, sample_dir):
    providers_pdf = modelling.train_provider_classifier(spark, sample_dir).toPandas()
    assert (
        providers_pdf.provider.is_unique
        and providers_pdf.fraud_probability.between(0, 1).all()
    )
    for split in ("train", "test"):
        split_pdf = providers_pdf[providers_pdf.data_split == split]
        is_fraud = split_pdf.is_fraud
        probability = split_pdf.fraud_probability
        assert compute_roc_auc(is_fraud, probability) > compute_roc_auc(
            is_fraud, split_pdf.claim_rows
        )
        assert log_loss(is_fraud, probability) < log_loss(is_fraud, is_fraud.mean())


def test_training_handles_single_class_labels(spark, tables):
    tables.add(
        raw_outpatient=[claim(provider="P2"), claim()],
        raw_labels=[make_label("P2", "No")],
    )
    smoothed_priors = [(pytest.approx(1 / 3),)] * 2
    assert (
        collect_rows(modelling.train_fraud_model(spark, tables.dir), "fraud_score")
        == smoothed_priors
    )
    providers_df = modelling.train_provider_classifier(spark, tables.dir)
    assert collect_rows(providers_df, "fraud_probability") == smoothed_priors
    assert modelling.train_logistic_scorer(spark, tables.dir).isEmpty()
    assert modelling.tune_fraud_model(spark, tables.dir).where("is_chosen").count() == 1
    peers_df = modelling.cluster_provider_peers(spark, tables.dir)
    assert collect_rows(peers_df, "peer_group", "peer_distance") == [(0, 0.0)] * 2


def test_peer_clusters_are_compact_and_assign_providers_to_nearest_centroid(
    spark, sample_dir
):
    providers_pdf = modelling.cluster_provider_peers(spark, sample_dir).toPandas()
    features_pdf = providers_pdf[["log_claims", "inpatient_share", "log_amount"]]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std()
    centroids_pdf = scaled_pdf.groupby(providers_pdf.peer_group).mean()
    assigned_dist = np.linalg.norm(
        scaled_pdf.to_numpy() - centroids_pdf.loc[providers_pdf.peer_group].to_numpy(),
        axis=1,
    )
    nearest_dist = np.linalg.norm(
        scaled_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    ).min(axis=1)
    assert set(centroids_pdf.index) <= set(range(8))
    assert providers_pdf.peer_distance.to_numpy() == pytest.approx(assigned_dist)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.98
    assert np.sum(assigned_dist**2) <= 0.4 * np.sum(scaled_pdf.to_numpy() ** 2)


def make_inpatient_claim(los_days, amount, **overrides):
    return make_stay(
        0,
        los_days,
        amount=amount,
        claimenddt=str(day(los_days)),
        beneid="B",
        **overrides,
    )


def score_with_baseline_stays(tables, outliers):
    rng = random.Random(0)
    baseline_stays = [
        make_inpatient_claim(n, 1000.0 * n * rng.uniform(0.9, 1.1))
        for n in list(range(1, 31)) * 10
    ]
    tables.add(
        raw_inpatient=baseline_stays + outliers,
        raw_outpatient=[claim()],
        raw_beneficiary=[patient("B")],
    )
    curated_df = tables.inputs.stored_curated()
    return with_anomaly_score(curated_df, learn_from=curated_df).toPandas()


def test_multivariate_outlier_has_highest_anomaly_score(tables):
    invalid_stays = [
        make_stay(0, 10, amount=1e4, claimenddt=end_date)
        for end_date in ("NA", "1969-12-31")
    ]
    outliers = [
        make_inpatient_claim(1, 25_000.0, claimid="mismatch"),
        make_inpatient_claim(12, -12_000.0),
        *invalid_stays,
    ]
    scored_pdf = score_with_baseline_stays(tables, outliers)
    valid_pdf = scored_pdf[scored_pdf.suspected_flaws.map(len) == 0]
    first, second = valid_pdf.nlargest(2, "anomaly_score").itertuples()
    assert (len(scored_pdf), len(valid_pdf)) == (
        305,
        303,
    ) and scored_pdf.anomaly_score.ge(0).all()
    assert (first.claimid, first.leading_feature) == ("mismatch", AMOUNT)
    assert first.anomaly_score > 2 * second.anomaly_score


def test_anomaly_scoring_handles_extreme_values(tables):
    outliers = [
        make_inpatient_claim(los_days, 5000.0, claimid=str(los_days))
        for los_days in (3650, 3651)
    ]
    scored_pdf = score_with_baseline_stays(
        tables, [*outliers, make_inpatient_claim(15, -9e6, claimid="refund")]
    )
    top_anomalies_pdf = scored_pdf.nlargest(3, "anomaly_score").set_index("claimid")
    assert (
        top_anomalies_pdf.anomaly_score["3651"]
        >= top_anomalies_pdf.anomaly_score["3650"]
    )
    assert top_anomalies_pdf.suspected_flaws.map(list).to_dict() == {
        "3650": [],
        "3651": ["claim_duration_days", "los_days"],
        "refund": [AMOUNT],
    }


def test_top_anomalies_among_unflagged_claims_have_higher_fraud_rate(spark, sample_dir):
    scored_pdf = modelling.score_claim_anomalies(spark, sample_dir).toPandas()
    inputs = Inputs(spark, sample_dir)
    assert len(scored_pdf) == inputs.curated.count()
    assert set(scored_pdf.claimid[scored_pdf.rule_flagged]) == set(
        inputs.flagged.toPandas().claimid
    )
    unflagged_pdf = scored_pdf[~scored_pdf.rule_flagged].merge(
        inputs.verdicts.toPandas(), on="provider"
    )
    top_anomalies_pdf = unflagged_pdf.nlargest(
        len(unflagged_pdf) // 100, "anomaly_score"
    )
    assert top_anomalies_pdf.is_fraud.mean() > unflagged_pdf.is_fraud.mean()
