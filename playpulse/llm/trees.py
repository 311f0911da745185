"""Tree ensembles fitted with Spark ML, for use on arrays inside tasks."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_LEAF = re.compile(r"Predict: (\S+)")


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees; a leaf is its own child."""

    roots: np.ndarray
    weights: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Weighted sum of the trees' predictions for each row of features."""
        node = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        at = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = np.where(rows[at, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.value[node] @ self.weights


def read_trees(model) -> Trees:
    """Take the trees out of a fitted forest or boosted classifier with numeric features."""
    nodes: list[list[float]] = []

    def read(lines: list[str], at: int) -> tuple[int, int, int]:
        """Node number, next line and depth of the subtree that begins at line ``at``."""
        number = len(nodes)
        split = _SPLIT.search(lines[at])
        if not split:
            nodes.append([0, 0.0, number, number, float(_LEAF.search(lines[at])[1])])
            return number, at + 1, 0
        nodes.append([int(split[1]), float(split[2]), 0, 0, 0.0])
        nodes[number][2], at, left_depth = read(lines, at + 1)
        nodes[number][3], at, right_depth = read(lines, at + 1)
        return number, at, 1 + max(left_depth, right_depth)

    read_all = [read(tree.toDebugString.strip().splitlines(), 1) for tree in model.trees]
    feature, threshold, left, right, value = map(np.array, zip(*nodes, strict=True))
    roots = np.array([root for root, _, _ in read_all])
    index = [x.astype(np.int64) for x in (feature, left, right)]
    return Trees(roots, np.array(model.treeWeights), index[0], threshold, index[1], index[2], value, max(d for _, _, d in read_all))
