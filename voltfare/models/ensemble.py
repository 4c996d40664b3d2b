"""Convert fitted trees to a native MLlib model for scoring, saving and loading."""

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from voltfare.models.tree_growth import ROOT, Tree
from voltfare.runtime import new_scratch_path, create_small_df

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
_EMPTY_NODE_STATS = {
    "impurity": 0.0,
    "impurityStats": [0.0] * 3,
    "rawCount": 0,
    "gain": 0.0,
}


def as_mllib_model(
    spark: SparkSession, trees: Sequence[Tree], num_features: int
) -> GBTRegressionModel:
    """Build an MLlib model with the same predictions as ``trees``, without impurity statistics."""
    path = new_scratch_path(spark)

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        identifiers = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uuid.uuid4().hex,
        }
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        provenance = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(identifiers | params | extra_fields | provenance)

    model_metadata = {
        "value": build_metadata(
            "GBTRegressionModel", numFeatures=num_features, numTrees=len(trees)
        )
    }
    tree_metadata = (
        {
            "_1": tree_id,
            "_2": build_metadata("DecisionTreeRegressionModel"),
            "_3": tree.weight,
        }
        for tree_id, tree in enumerate(trees)
    )
    nodes = (
        {"treeID": i, "nodeData": node}
        for i, t in enumerate(trees)
        for node in _to_mllib_nodes(t)
    )
    create_small_df(spark, [model_metadata], "value string").coalesce(1).write.text(
        f"{path}/metadata"
    )
    create_small_df(spark, tree_metadata, "_1 int, _2 string, _3 double").write.parquet(
        f"{path}/treesMetadata"
    )
    create_small_df(spark, nodes, _NODE_SCHEMA).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)


def _to_mllib_nodes(tree: Tree) -> Iterator[dict[str, Any]]:
    """Yield nodes in MLlib's format: preorder ids, with -1 for a leaf's children and feature."""

    def preorder(node: int) -> list[int]:
        return (
            [node, *preorder(2 * node), *preorder(2 * node + 1)]
            if node in tree.values
            else []
        )

    node_ids = {node: node_id for node_id, node in enumerate(preorder(ROOT))}
    for node, node_id in node_ids.items():
        split = tree.splits.get(node)
        yield _EMPTY_NODE_STATS | {
            "id": node_id,
            "prediction": tree.values[node],
            "leftChild": node_ids.get(2 * node, -1),
            "rightChild": node_ids.get(2 * node + 1, -1),
            "split": {
                "featureIndex": split.feature if split else -1,
                "leftCategoriesOrThreshold": [split.level + 0.5] if split else [],
                "numCategories": -1,
            },
        }
