"""Train gradient-boosted trees with Spark ML and convert them for the scoring stage.

Trees only split on feature bins, so claims are pre-aggregated once into cells: one row per
combination of bins, weighted by claim count. Boosting then iterates over these cells, whose
number plateaus as claim volume grows.
"""

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.features import to_model_input
from claimsift.models.trees import Tree, TreeModel
from claimsift.schemas import FEATURES
from claimsift.workspace import materialize

_BINS = 32
_QUANTILE_ERROR = 0.001
_MIN_LEAF_WEIGHT_FRACTION = 0.005
_MAX_CONCURRENT_FITS = 6
_MARGIN_STEPS = 20_000
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one training run."""

    max_depth: int = 3
    tree_count: int = 20
    learning_rate: float = 0.4


@dataclass(frozen=True)
class BinnedTrainingData:
    """Labelled claim counts by fold, label and feature bins; ``cuts`` holds the bin edges.

    Each cell also has a representative value per feature, so that a ``TreeModel`` can score it.
    """

    cells: DataFrame
    cuts: Sequence[Sequence[float]]


@contextmanager
def training_cells(labelled: DataFrame, folds: int = 1) -> Iterator[BinnedTrainingData]:
    """Bin and aggregate ``labelled``, which is scanned twice. Folds are grouped by provider."""
    fold = F.pmod(F.xxhash64("provider"), F.lit(folds)).alias("fold")
    feature_cols = [to_model_input(name).alias(name) for name in FEATURES]
    features_df = labelled.select(fold, F.col("is_fraud").alias("label"), *feature_cols)
    quantiles = features_df.approxQuantile(
        FEATURES, _bin_edge_quantiles(), _QUANTILE_ERROR
    )
    cuts = [sorted(set(values)) or [0.0] for values in quantiles]
    bin_cols = [f"{name}_bin" for name in FEATURES]
    splits = [[-math.inf, *values, math.inf] for values in cuts]
    binned_df = Bucketizer(
        splitsArray=splits, inputCols=FEATURES, outputCols=bin_cols
    ).transform(features_df)
    counts_df = materialize(
        binned_df.groupBy("fold", "label", *bin_cols).agg(F.count("*").alias("weight"))
    )
    assembled_df = VectorAssembler(inputCols=bin_cols, outputCol="features").transform(
        counts_df
    )
    lower_edge_cols = [
        F.lit([-math.inf, *lower_edges])[F.col(bin_col).cast("int")].alias(name)
        for name, bin_col, lower_edges in zip(FEATURES, bin_cols, cuts)
    ]
    cells_df = assembled_df.select(
        "fold",
        "label",
        "weight",
        *lower_edge_cols,
        F.col("features").alias("features", metadata={}),
    ).persist()
    try:
        yield BinnedTrainingData(cells_df, cuts)
    finally:
        cells_df.unpersist()


def train(
    data: BinnedTrainingData, name: str, settings: BoostingParams = BoostingParams()
) -> TreeModel:
    """Fit a model on all cells, or a single leaf at the smoothed rate if a class is missing."""
    return _train_for_tree_counts(data, name, settings, [settings.tree_count])[0]


def cross_validate(
    data: BinnedTrainingData,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    learning_rates: Sequence[float],
) -> dict[BoostingParams, float | None]:
    """Return the log loss on held-out providers' claims for each hyperparameter combination.

    Each fold is scored with the model that ``train`` would produce from the other folds. All
    losses are None if fewer than two folds contain labelled claims.
    """
    fold_sizes = dict(data.cells.groupBy("fold").sum("weight").collect())
    if len(fold_sizes) < 2:
        return {
            BoostingParams(*params): None
            for params in product(depths, tree_counts, learning_rates)
        }
    param_grid = [
        BoostingParams(*params)
        for params in product(depths, [max(tree_counts)], learning_rates)
    ]

    def compute_fold_losses(settings: BoostingParams, fold: int) -> Sequence[float]:
        is_held_out = F.col("fold") == fold
        train_data = replace(data, cells=data.cells.filter(~is_held_out))
        models = _train_for_tree_counts(train_data, "candidate", settings, tree_counts)
        spark = data.cells.sparkSession
        loss_sign = 1 - 2 * F.col("label")
        losses = [F.log1p(F.exp(loss_sign * model.log_odds(spark))) for model in models]
        weighted_losses = [
            (F.col("weight") * loss).alias(f"loss_{n}") for n, loss in enumerate(losses)
        ]
        return (
            data.cells.filter(is_held_out)
            .select(*weighted_losses)
            .groupBy()
            .sum()
            .first()
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = {
            args: pool.submit(compute_fold_losses, *args)
            for args in product(param_grid, fold_sizes)
        }
    results = {}
    for settings in param_grid:
        total_losses = np.sum(
            [futures[settings, fold].result() for fold in fold_sizes], axis=0
        )
        for count, mean_loss in zip(
            tree_counts, total_losses / sum(fold_sizes.values())
        ):
            results[replace(settings, tree_count=count)] = float(mean_loss)
    return results


def _train_for_tree_counts(
    data: BinnedTrainingData,
    name: str,
    settings: BoostingParams,
    tree_counts: Sequence[int],
) -> list[TreeModel]:
    """Fit once, then truncate and calibrate the ensemble for each of ``tree_counts``."""
    class_counts = dict(data.cells.groupBy("label").sum("weight").collect())
    if len(class_counts) < 2:
        log_odds = math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
        return [TreeModel(name, [Tree.leaf(log_odds)]) for _ in tree_counts]
    gbt_model = _fit_gbt(data.cells, settings)
    trees = [
        _convert_spark_tree(*weighted_tree, data.cuts)
        for weighted_tree in zip(gbt_model.trees, gbt_model.treeWeights)
    ]
    return [
        _apply_platt_scaling(TreeModel(name, trees[:count]), data.cells)
        for count in tree_counts
    ]


def _bin_edge_quantiles() -> list[float]:
    """Return evenly spaced quantiles, plus upper-tail ones for rare long stays and large bills."""
    return [*(step / (_BINS - 2) for step in range(1, _BINS - 2)), 0.98, 0.99]


def _fit_gbt(cells_df: DataFrame, settings: BoostingParams) -> GBTClassificationModel:
    return GBTClassifier(
        weightCol="weight",
        maxDepth=settings.max_depth,
        maxIter=settings.tree_count,
        stepSize=settings.learning_rate,
        maxBins=_BINS,
        minWeightFractionPerNode=_MIN_LEAF_WEIGHT_FRACTION,
        seed=0,
    ).fit(cells_df)


def _apply_platt_scaling(model: TreeModel, cells_df: DataFrame) -> TreeModel:
    """Calibrate the model by fitting a scale and intercept to its raw margins (Platt, 1999).

    Spark boosts with first-order gradient steps, which overestimate probabilities when fraud is
    rare. After calibration the training loss is no worse than that of a constant predictor.
    """
    # Leaf values bound the margin, so each label has at most 2 * _MARGIN_STEPS + 1 rounded margins.
    step = (
        sum(max(map(abs, tree.node_value)) for tree in model.trees) or 1
    ) / _MARGIN_STEPS
    margin = F.round(model.log_odds(cells_df.sparkSession) / step) * step
    margin_counts = (
        cells_df.withColumn("margin", margin)
        .groupBy("margin", "label")
        .sum("weight")
        .collect()
    )
    margins, labels, counts = np.array(sorted(margin_counts)).T
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    weights = counts / counts.sum()
    coefficients = np.zeros(2)
    penalty = np.diag([1e-6, 0])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        gradient = (
            design_matrix.T @ (weights * (probs - labels)) + penalty @ coefficients
        )
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix + penalty
        )
        coefficients -= np.linalg.lstsq(hessian, gradient, rcond=None)[0]
    scale, intercept = coefficients.tolist()
    scaled_trees = [
        tree._replace(node_value=[scale * value for value in tree.node_value])
        for tree in model.trees
    ]
    return replace(model, trees=[Tree.leaf(intercept), *scaled_trees])


def _convert_spark_tree(
    spark_tree: DecisionTreeRegressionModel,
    tree_weight: float,
    cuts: Sequence[Sequence[float]],
) -> Tree:
    """Convert a Spark tree over bin indices to a breadth-first ``Tree`` over feature values."""
    nodes = [spark_tree._java_obj.rootNode()]
    entries = []
    for node in nodes:
        value = tree_weight * node.prediction()
        if node.numDescendants() == 0:
            entries.append((-1, 0.0, -1, -1, value))
            continue
        split = node.split()
        feature_idx = split.featureIndex()
        # Bins 0 to n hold exactly the values below cut n.
        threshold = cuts[feature_idx][math.floor(split.threshold())]
        entries.append((feature_idx, threshold, len(nodes), len(nodes) + 1, value))
        nodes += [node.leftChild(), node.rightChild()]
    return Tree(*map(list, zip(*entries)))
