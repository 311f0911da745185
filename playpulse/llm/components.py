"""Connected components of very large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.sources.workspace import shared_dir

#: Links that are contracted at once inside a task.
_CHUNK_LINKS = 1 << 19


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join every node that these links reach with the smallest node of its component, and no other."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[left], least[right])
        after = least.copy()
        for side in (least[left], least[right], left, right):
            np.minimum.at(after, side, low)
        after = after[after]
        if (after == least).all():
            break
        least = after
    moved = np.flatnonzero(least != np.arange(len(nodes)))
    return nodes[moved], nodes[least[moved]]


def _as_stars(links: list[pd.DataFrame]) -> pd.DataFrame:
    links = pd.concat(links)
    a, b = stars(links["a"].to_numpy(), links["b"].to_numpy())
    return pd.DataFrame({"a": a, "b": b})


def contracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same components with few more links than there are nodes, for the links ``a, b`` that one task holds."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size > _CHUNK_LINKS:
            held = [_as_stars(held)]
            size = len(held[0])
            if size > _CHUNK_LINKS // 2:
                yield held.pop()
                size = 0
    if held:
        yield _as_stars(held)


def _met_at_nodes(links: DataFrame) -> DataFrame:
    """Bring the links of every node together and contract them."""
    return links.repartition("a").mapInPandas(contracted, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has two columns of node ids; the result is ``(id, component)``.
    Each round points every node at its parent's least parent and contracts what
    meets in a task, until all links are stars.
    A node with very many links is looked up by a join whose two sides come
    straight from storage, which adaptive execution splits where it is skewed.
    Rounds are cut off by checkpoints in the shared folder.
    """
    shared_dir(links.sparkSession)
    links = links.toDF("a", "b").where("a != b")
    links = _met_at_nodes(links).checkpoint()
    before = None
    while True:
        parents = links.groupBy("a").agg(F.min("b").alias("above")).withColumnRenamed("a", "b").checkpoint()
        raised = links.join(parents, "b", "left").select("a", F.coalesce("above", "b").alias("b"))
        links = _met_at_nodes(raised).checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    links = links.distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
