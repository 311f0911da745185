"""Gathering documents that share a key, and comparing large groups in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.components import contracted
from playpulse.llm.words import mix

#: Keys that are gathered at once inside a task before they are shuffled.
_CHUNK_KEYS = 1 << 18


def _represented(ids: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
    """One row for each key; a document that shares a key with a smaller one goes on under a key of that one alone."""
    order = np.lexsort((ids, keys))
    ids, keys = ids[order], keys[order]
    starts = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.empty(0, bool)
    first = ids[starts][np.cumsum(starts) - 1]
    pairs = np.unique(np.stack([first, ids], axis=1)[first != ids], axis=0)
    pairs = np.concatenate([pairs, np.repeat(np.unique(pairs[:, :1], axis=0), 2, axis=1)])
    own = mix(mix(pairs[:, 0].astype(np.uint64)) + np.uint64(1)).view(np.int64)
    return pd.DataFrame({"key": np.concatenate([keys[starts], own]), "id": np.concatenate([ids[starts], pairs[:, 1]])})


def sharing_links(docs: DataFrame, keys_of: Callable[[pd.DataFrame], Iterator[tuple[np.ndarray, list[np.ndarray]]]]) -> DataFrame:
    """Links ``(a, b)`` that join all documents with a common key.

    ``keys_of`` gives ids and the 64-bit keys of each from rows of ``docs``, part by
    part.  It runs inside the gathering step, so that a task needs one Python process.  What a task holds
    of a key is reduced to one document before the shuffle, so that a key of very
    many documents is spread over the tasks that read them.
    """

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, keys, size = [], [], 0
        for own, own_keys in (part for frame in frames for part in keys_of(frame)):
            ids.append(np.repeat(own, [len(k) for k in own_keys]))
            keys.append(np.concatenate([*own_keys, np.empty(0, np.int64)]))
            size += len(keys[-1])
            if size > _CHUNK_KEYS:
                yield _represented(np.concatenate(ids), np.concatenate(keys))
                ids, keys, size = [], [], 0
        if ids:
            yield _represented(np.concatenate(ids), np.concatenate(keys))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, last_first = None, 0
        for frame in frames:
            if len(frame):
                key, ids = frame["key"].to_numpy(), frame["id"].to_numpy()
                starts = np.concatenate(([key[0] != last_key], key[1:] != key[:-1]))
                firsts = np.concatenate(([last_first], ids[starts]))
                first = firsts[np.cumsum(starts)]
                last_key, last_first = key[-1], first[-1]
                yield pd.DataFrame({"a": ids, "b": first})[ids != first].drop_duplicates()

    rows = docs.mapInPandas(gather, "key long, id long").repartition("key").sortWithinPartitions("key", "id")
    return rows.mapInPandas(lambda frames: contracted(link(frames)), "a long, b long")


def dealt_blocks(sets: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """Send every member of a group to one task for each two blocks that its own block is part of.

    ``groups`` is ``(id, group)``; ``sets`` has a column ``id`` and whatever a
    task needs to compare members.  The tasks are those of equal ``group, low,
    high``; blocks hold about ``size`` members.
    """
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / size).alias("blocks"))
    placed = groups.join(blocks, "group").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    with_other = sets.join(placed, "id").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    return with_other.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
