"""Import an XGBoost binary classifier from JSON without depending on XGBoost."""

import math
from collections.abc import Mapping

import numpy as np

from claimsift.models.trees import ModelUnavailable, Tree, TreeModel
from claimsift.schemas import FEATURES


def from_xgboost(model_json: Mapping, name: str) -> TreeModel:
    """Build a ``TreeModel`` from the parsed output of ``Booster.save_model("model.json")``.

    A model saved without feature names must take its features in the order of ``FEATURES``.
    """
    learner = model_json["learner"]
    model_type = (learner["gradient_booster"]["name"], learner["objective"]["name"])
    if model_type != ("gbtree", "binary:logistic"):
        raise ModelUnavailable(
            f"Only gbtree with binary:logistic can be used, not {model_type}."
        )
    features = tuple(learner.get("feature_names") or FEATURES)
    parameters = learner["learner_model_param"]
    if not set(features) <= set(FEATURES) or int(parameters["num_feature"]) != len(
        features
    ):
        raise ModelUnavailable(
            f"The model must be trained on features among {FEATURES}."
        )

    prior = float(parameters["base_score"].strip("[]"))
    trees = map(_convert_tree, learner["gradient_booster"]["model"]["trees"])
    return TreeModel(name, [Tree.leaf(math.log(prior / (1 - prior))), *trees], features)


def _convert_tree(tree: Mapping) -> Tree:
    if any(tree.get("split_type", ())):
        raise ModelUnavailable("Categorical splits cannot be used.")
    left = tree["left_children"]
    right = tree["right_children"]
    cover = tree["sum_hessian"]
    # ``split_conditions`` holds the value for leaves and the threshold for internal nodes.
    node_values = [float(value) for value in tree["split_conditions"]]

    def fill_expected_value(node: int) -> float:
        if left[node] >= 0:
            children = (left[node], right[node])
            weighted_sum = sum(
                cover[child] * fill_expected_value(child) for child in children
            )
            node_values[node] = weighted_sum / sum(cover[child] for child in children)
        return node_values[node]

    fill_expected_value(0)
    thresholds = _to_double_thresholds(tree["split_conditions"])
    return Tree(tree["split_indices"], thresholds, left, right, node_values)


def _to_double_thresholds(thresholds: list[float]) -> list[float]:
    """Adjust thresholds so splits on doubles match XGBoost, which rounds inputs to float32."""
    thresholds_f32 = np.array(thresholds, np.float32)
    previous_f32 = np.nextafter(thresholds_f32, np.float32(-np.inf))
    return ((thresholds_f32.astype(float) + previous_f32.astype(float)) / 2).tolist()
