"""Extract Spark ML GBT nodes into Arrow tables, whose size is bounded by the hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from basketcast.sources.workspace import scratch_folder, scratch_scope


def read_nodes(spark: SparkSession, trees: GBTRegressionModel) -> pa.Table:
    """Return the nodes sorted by ``tree`` and ``id``. Spark only exposes them in a saved model."""
    with scratch_scope():
        path = f"{scratch_folder(spark, 'model')}/trees"
        trees.write().session(spark).save(path)
        node = F.col("nodeData")
        nodes_df = spark.read.parquet(f"{path}/data").select(
            F.col("treeID").alias("tree"),
            *(node[name].alias(name) for name in ("id", "prediction", "gain")),
            node.rawCount.alias("fitted_rows"),
            (node.leftChild == -1).alias("is_leaf"),
            node.leftChild.alias("left"),
            node.rightChild.alias("right"),
            node.split.featureIndex.alias("column"),
            F.get(node.split.leftCategoriesOrThreshold, 0).alias("threshold"),
        )
        return nodes_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])


def number_nodes(node_table: pa.Table, weights: Sequence[float]) -> pa.Table:
    """Assign a 1-based ``tree_number`` and a ``node_id``, where node n has children 2n and 2n + 1.

    Split nodes have a ``column`` and a ``threshold``; leaves have a ``leaf_value`` added to the score.
    """
    nodes = {name: node_table[name].to_numpy() for name in node_table.column_names}
    roots = np.arange(len(node_table)) - nodes["id"]
    is_leaf = nodes["is_leaf"]
    node_id = np.ones(len(node_table), np.int32)
    level = np.unique(roots)
    while len(splits := level[~is_leaf[level]]):
        children = roots[splits] + np.stack(
            [nodes["left"][splits], nodes["right"][splits]]
        )
        node_id[children], level = 2 * node_id[splits] + [[0], [1]], children.ravel()
    weighted_predictions = np.array(weights)[nodes["tree"]] * nodes["prediction"]
    return pa.table(
        {
            "tree_number": nodes["tree"] + 1,
            "node_id": node_id,
            **{
                name: pa.array(nodes[name], mask=is_leaf)
                for name in ("column", "threshold")
            },
            "leaf_value": pa.array(weighted_predictions, mask=~is_leaf),
            "fitted_rows": nodes["fitted_rows"],
        }
    )
