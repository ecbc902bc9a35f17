"""Tests for scoring with stored, linear and imported models."""

import json
import math
import random

import numpy as np
import pytest

from claimsift.cli import main
from claimsift.functions.literals import create_literal_df
from claimsift.models import evaluation, store
from claimsift.models.scoring import linear_scores, score
from claimsift.models.trees import ModelUnavailable, Tree, TreeModel
from claimsift.models.xgboost_json import from_xgboost
from claimsift.plans.inputs import Inputs
from claimsift.plans.modelling import evaluate_stored_models
from claimsift.schemas import AMOUNT, FEATURES
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.made_up import claim, make_stump


def make_random_tree(rng, num_splits):
    nodes = [[-1, 0.0, -1, -1, rng.uniform(-1, 1)]]
    for _ in range(num_splits):
        leaf = rng.choice([node for node in nodes if node[2] < 0])
        leaf[:4] = (
            rng.randrange(6),
            float(rng.randrange(-1, 4)),
            len(nodes) + 1,
            len(nodes),
        )
        nodes += [[-1, 0.0, -1, -1, rng.uniform(-1, 1)] for _ in range(2)]
    return Tree(*zip(*nodes))


def compute_reference_prediction(model, row):
    """Traverse each tree to compute a row's probability and its six feature contributions."""
    log_odds, contributions = 0.0, [0.0] * 6
    for tree in model.trees:
        node = 0
        while tree.left_child[node] >= 0:
            feature = tree.split_feature[node]
            below_threshold = (row[feature] or 0) < tree.split_value[node]
            child = (tree.left_child if below_threshold else tree.right_child)[node]
            contributions[feature] += tree.node_value[child] - tree.node_value[node]
            node = child
        log_odds += tree.node_value[node]
    return 1 / (1 + math.exp(-log_odds)), *contributions


def make_xgboost_model_json(objective="binary:logistic"):
    """Build a synthetic model in XGBoost's JSON layout with one split on the claim amount."""
    tree = {
        "left_children": [1, -1, -1],
        "right_children": [2, -1, -1],
        "split_indices": [0, 0, 0],
        "split_conditions": [100.3, -1.0, 2.0],
        "sum_hessian": [4.0, 3.0, 1.0],
    }
    return {
        "learner": {
            "gradient_booster": {"name": "gbtree", "model": {"trees": [tree]}},
            "learner_model_param": {"base_score": "2E-1", "num_feature": "6"},
            "objective": {"name": objective},
        }
    }


def test_scores_and_feature_contributions_match_reference_traversal(spark):
    rng = random.Random(0)
    model = TreeModel(
        "random",
        [make_random_tree(rng, num_splits) for num_splits in (0, 1, 7, 30, 200)],
    )
    rows = [
        [rng.choice([None, -1.0, 0.0, 1.0, 2.5, 3.0]) for _ in FEATURES]
        for _ in range(500)
    ]
    features_df = create_literal_df(
        spark, rows, ", ".join(f"{name} double" for name in FEATURES)
    )
    scored_df = score(features_df, model).withColumn("parts", model.credits(spark))
    actual = np.array(collect_rows(scored_df, "fraud_score", "parts.*"))
    assert actual == pytest.approx(
        np.array([compute_reference_prediction(model, row) for row in rows])
    )
    assert scored_df.dropna().count() == len(rows)


def test_filtering_on_score_evaluates_udf_once(tables):
    inputs = tables.add(model_trees=[make_stump(0, 1, 0, 1)]).inputs
    plan = get_physical_plan(
        score(inputs.curated, inputs.model).filter("fraud_score > 0.5")
    )
    assert plan.split("\n\n")[0].count("ArrowEvalPython") == 1


def test_active_model_has_min_name_and_newest_has_max_name(tables):
    tables.add(
        model_trees=[
            make_stump(0, 1, 0, 1, name) for name in ("a", "Z", "\U0001f600", "Ａ")
        ]
    )
    models = tables.inputs.models
    assert (models.in_use().name, models.newest().name) == ("Z", "\U0001f600")


def test_add_model_appends_and_rejects_existing_name(spark, tables):
    tables.add(model_trees=[make_stump(0, 1, 0, 1, "a")])
    new_model = TreeModel("b", [Tree.leaf(0.5), Tree.leaf(1.0)], ("los_days", AMOUNT))
    assert store.add_model(spark, tables.dir, new_model) == new_model
    with pytest.raises(FileExistsError):
        store.add_model(spark, tables.dir, TreeModel("a", new_model.trees))
    trees_df = tables.inputs.table("model_trees").orderBy("tree_id")
    assert list(dict(collect_rows(trees_df, "tree_id", "model_name")).values()) == [
        "a",
        "b",
        "b",
    ]


def test_model_too_large_to_broadcast_is_not_loaded(tables):
    trees_df = tables.add(model_trees=[make_stump(0, 1, 0, 1)]).inputs.table(
        "model_trees"
    )
    with pytest.raises(ModelUnavailable, match="more than 2 nodes"):
        store.ModelStore(trees_df, max_nodes=2).in_use()


def test_evaluation_lists_model_without_labelled_claims(spark, tables):
    tables.add(raw_outpatient=[claim()], model_trees=[make_stump(0, 1, 0, 1)])
    assert collect_rows(evaluate_stored_models(spark, tables.dir)) == [
        ("a", 0, 0, *[None] * 4)
    ]


def test_linear_scores_are_valid_probabilities_for_extreme_amounts(tables):
    tables.add(
        raw_outpatient=[
            claim(1e300),
            claim(-1e300),
            claim(200.0, deductibleamtpaid=0.0),
        ]
    )
    scores_df = linear_scores(tables.inputs.curated)
    assert_same_rows(
        collect_rows(scores_df, "imputed_features", "fraud_score"),
        [(3, 1.0), (3, 0.0), (2, 0.5)],
    )


def test_calibration_pools_non_monotonic_bins_and_fills_gaps(spark):
    labelled_rows = [(0.2, 0), (0.4, 1), (0.6, 0), (0.6, 0), (0.6, 1), (0.8, 1)]
    scores_df = create_literal_df(
        spark, labelled_rows, "fraud_score double, is_fraud int"
    )
    new_scores_df = create_literal_df(
        spark, [(0.0,), (0.39,), (0.4,), (0.79,), (1.0,)], "fraud_score double"
    )
    calibrated_df = evaluation.with_calibrated_score(
        new_scores_df, evaluation.fit_calibration_map(scores_df)
    )
    assert dict(collect_rows(calibrated_df)) == {
        0.0: 0.0,
        0.39: 0.0,
        0.4: 0.5,
        0.79: 0.5,
        1.0: 1.0,
    }


def test_imported_model_splits_in_single_precision_and_preserves_prior(
    spark, tables, tmp_path, output_dir
):
    model_path = tmp_path / "march.json"
    model_path.write_text(json.dumps(make_xgboost_model_json()))
    assert main(["import-model", str(model_path), "--model-dir", output_dir]) == 0
    model = Inputs(spark, output_dir).model
    prior = math.log(0.2 / 0.8)
    assert (model.name, model.base_value) == ("march", pytest.approx(prior - 0.25))

    # As a double, 100.3 is below the float32 threshold, but casting to float32 rounds it up to match.
    curated_df = tables.add(
        raw_outpatient=map(claim, [100.29, 100.299_999_9, 100.3])
    ).inputs.curated
    assert_same_rows(
        collect_rows(curated_df.select(AMOUNT, model.log_odds(spark))),
        [(100.29, prior - 1), (100.299_999_9, prior + 2), (100.3, prior + 2)],
    )


def test_xgboost_import_rejects_unsupported_objective():
    with pytest.raises(ModelUnavailable, match="binary:logistic"):
        from_xgboost(make_xgboost_model_json("reg:squarederror"), "prices")
