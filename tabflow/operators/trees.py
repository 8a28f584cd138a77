"""Verdicts of forests and boosted trees, for a batch of rows at a time.

A row that walks down hundreds of trees meets nodes that have left the
processor's cache since the row before it.  Here a batch of rows walks down
one tree together before the next tree's turn, a level a step.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabflow.sources.tables import run_folder

#: Rows that walk together: their features fit the processor's cache.
ROWS_TOGETHER = 8192


@dataclass
class Trees:
    """The nodes of all trees in one row of arrays, with two places for each node.

    A row stands on a node's first place.  If its `feature` is at most the
    `threshold`, it moves to the second one, and from either to the place that
    `children` names.  Leaves send rows back to themselves, and `values`, with
    one place a node, holds what they add to the sums of a row.
    """
    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    values: np.ndarray

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """For each row of features, the values of the leaves it reaches, added up in the order of the trees."""
        out = np.zeros((self.values.shape[0], len(rows)))
        for start in range(0, len(rows), ROWS_TOGETHER):
            part = rows[start:start + ROWS_TOGETHER]
            n, by_feature = len(part), np.ascontiguousarray(part.T).ravel()
            offsets, row = self.feature * n, np.arange(n)
            place, other, value, cut = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64), np.empty(n), np.empty(n)
            for root, depth in zip(self.roots, self.depths):
                place[:] = root
                for _ in range(depth):
                    # With the mode "clip", numpy fills `out` without a copy; no index is out of range.
                    offsets.take(place, out=other, mode="clip")
                    other += row
                    by_feature.take(other, out=value, mode="clip")
                    self.threshold.take(place, out=cut, mode="clip")
                    place += value <= cut
                    self.children.take(place, out=other, mode="clip")
                    place, other = other, place
                out[:, start:start + n] += self.values.take(place >> 1, axis=1)
        return out


def _read_trees(model: RandomForestClassificationModel | GBTClassificationModel) -> Trees | None:
    """The model's nodes, from its saved form; None if a split tells more than two categories apart."""
    spark = SparkSession.active()
    path = f"{run_folder(spark, 'tree_nodes')}/model"
    model.save(path)
    split, stats = F.col("nodeData.split"), F.col("nodeData.impurityStats")
    # A model's nodes are few, whatever the number of rows: at most 2 ** (depth + 1) a tree.
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild", split["featureIndex"].alias("feature"),
        F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("cut"), split["numCategories"].alias("categories"),
        F.get(stats, F.lit(0)).alias("misses"), F.get(stats, F.lit(1)).alias("hits")).toPandas().sort_values(["treeID", "id"])
    inner = nodes["leftChild"].to_numpy() >= 0
    categories, cut = nodes["categories"].to_numpy(), nodes["cut"].to_numpy(dtype=float)
    if (inner & (categories > 2)).any():
        return None
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    first = np.repeat(roots, np.diff([*roots, len(nodes)]))
    own = np.arange(len(nodes))
    left = np.where(inner, first + nodes["leftChild"].to_numpy(), own)
    right = np.where(inner, first + nodes["rightChild"].to_numpy(), own)
    # A category is 0 or 1, and `cut` is the one that goes left.
    flag = inner & (categories == 2)
    left, right = np.where(flag & (cut == 1), right, left), np.where(flag & (cut == 1), left, right)
    level = np.zeros(len(nodes), dtype=int)
    for node in np.flatnonzero(inner):  # parents come before their children
        level[left[node]] = level[right[node]] = level[node] + 1
    if isinstance(model, GBTClassificationModel):
        values = (nodes["prediction"].to_numpy() * np.asarray(model.treeWeights)[nodes["treeID"].to_numpy()])[None, :]
    else:
        votes = nodes[["misses", "hits"]].to_numpy(dtype=float).T
        values = votes / np.maximum(votes.sum(axis=0), np.finfo(float).tiny)
    feature = np.where(inner, nodes["feature"].to_numpy(), 0).astype(np.int64)
    threshold = np.where(flag, 0.5, np.where(inner, cut, np.inf))
    return Trees(2 * roots, np.maximum.reduceat(level, roots), np.repeat(feature, 2), np.repeat(threshold, 2),
                 2 * np.stack([right, left], axis=1).ravel(), values)


_READ: WeakKeyDictionary = WeakKeyDictionary()


def tree_verdicts(model: object) -> Callable[[str], Column] | None:
    """A function from the name of a vector column to struct(prediction, margin, score), as `model` itself gives them.

    None for anything but a forest or boosted trees of two classes.
    """
    if not isinstance(model, (RandomForestClassificationModel, GBTClassificationModel)) or model.numClasses != 2:
        return None
    if model not in _READ:
        _READ[model] = _read_trees(model)
    trees, boosted, width = _READ[model], isinstance(model, GBTClassificationModel), model.numFeatures
    if trees is None:
        return None

    @F.arrow_udf("prediction double, margin double, score double")
    def verdicts(features: pa.Array) -> pa.Array:
        sums = trees.sums(features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), width))
        margin = sums[-1]
        if boosted:
            hit, score = margin > 0, 1.0 - 1.0 / (1.0 + np.exp(2.0 * margin))
        else:
            hit, score = margin > sums[0], margin / (sums[0] + margin)
        return pa.StructArray.from_arrays([pa.array(x) for x in (hit.astype(float), margin, score)], ["prediction", "margin", "score"])

    return lambda features: verdicts(vector_to_array(features))
