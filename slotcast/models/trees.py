"""Conversion of MLlib gradient-boosted trees to Spark SQL expressions.

MLlib scores feature vectors row by row, outside Spark's code generation. As nested IF expressions, the same trees
run several times faster, support streaming DataFrames, and can be saved as plain JSON.
"""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.ml.regression import GBTRegressionModel

# A leaf value, or a split as [feature index, threshold, left subtree (<= threshold), right subtree (> threshold)].
Tree = float | list


def extract_trees(model: GBTRegressionModel) -> list[Tree]:
    """Extract the model's trees, scaling leaf values by tree weight so that their outputs can be summed.

    PySpark has no wrapper for MLlib's public node classes, so nodes are read from the JVM through Py4J.
    """
    return [
        _read_node(tree._java_obj.rootNode(), weight)
        for tree, weight in zip(model.trees, model.treeWeights)
    ]


def tree_to_sql(tree: Tree, feature_columns: Sequence[str]) -> str:
    """Convert a tree to a SQL expression over the feature columns."""
    if not isinstance(tree, list):
        return f"{float(tree)!r}D"
    feature_index, threshold, left, right = tree
    return f"if({feature_columns[feature_index]} <= {float(threshold)!r}D, {tree_to_sql(left, feature_columns)}, {tree_to_sql(right, feature_columns)})"


def _read_node(node: JavaObject, weight: float) -> Tree:
    if node.getClass().getSimpleName() == "LeafNode":
        return weight * node.prediction()
    split = node.split()
    children = [node.leftChild(), node.rightChild()]
    return [
        split.featureIndex(),
        split.threshold(),
        *(_read_node(child, weight) for child in children),
    ]
