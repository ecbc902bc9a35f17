"""Model storage in the ``model_trees`` table. The model whose name sorts first is active."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.literals import create_literal_df
from claimsift.models.trees import ModelUnavailable, Tree, TreeModel
from claimsift.schemas import FEATURES, MODEL_TREES
from claimsift.sources import files
from claimsift.sources.tables import read_table, table_path

# Limits a broadcast model to a few tens of megabytes.
MAX_MODEL_NODES = 1_000_000


class ModelStore:
    """A snapshot of the models in a ``model_trees`` table at the time it is opened.

    Models are broadcast, so one with more than ``max_nodes`` nodes is rejected, never truncated.
    """

    def __init__(self, trees_df: DataFrame, max_nodes: int = MAX_MODEL_NODES):
        self._table = trees_df
        self._max_nodes = max_nodes
        self._nodes = dict(
            trees_df.groupBy("model_name").agg(F.sum(F.size("node_value"))).collect()
        )
        self.names = sorted(self._nodes)

    def in_use(self) -> TreeModel:
        return self.load(min(self.names, default=None))

    def newest(self) -> TreeModel:
        return self.load(max(self.names, default=None))

    def load(self, name: str | None) -> TreeModel:
        """Load a model by name, after checking that it is small enough to broadcast."""
        if name not in self._nodes:
            raise ModelUnavailable(
                f"No model {name} is stored." if name else "No model is stored."
            )
        if self._nodes[name] > self._max_nodes:
            raise ModelUnavailable(
                f"Model {name} has more than {self._max_nodes} nodes."
            )
        rows = self._table.filter(F.col("model_name") == name).collect()
        rows.sort(key=lambda row: row.tree_id)
        trees = [Tree(*(row[field] for field in Tree._fields)) for row in rows]
        return TreeModel(name, trees, tuple(rows[0].feature_order or FEATURES))


def add_model(spark: SparkSession, model_dir: str, model: TreeModel) -> TreeModel:
    """Append ``model`` and its feature order to the table, and return the reloaded model."""
    path = table_path(model_dir, "model_trees")
    files.make_dirs(spark, path)
    name_exists, next_id = (
        read_table(spark, model_dir, "model_trees")
        .agg(F.bool_or(F.col("model_name") == model.name), F.max("tree_id") + 1)
        .first()
    )
    if name_exists:
        raise FileExistsError(f"{model_dir} holds a model named {model.name} already.")
    indexed_trees = enumerate(model.trees, start=next_id or 0)
    rows = [
        (tree_id, model.name, *tree, model.features) for tree_id, tree in indexed_trees
    ]
    # Write a single file so the append is atomic: readers see all of the model's trees or none.
    create_literal_df(spark, rows, MODEL_TREES).coalesce(1).write.parquet(
        path, mode="append"
    )
    return ModelStore(read_table(spark, model_dir, "model_trees")).load(model.name)
