"""Exact similarity join of documents by their word n-grams, with a token-group matrix.

A document is the set of its distinct word n-grams, its tokens.  Two sets that
are similar enough differ in few tokens.  Dealt out by hash into more classes
than that, some class holds the same tokens in both.  Equal classes therefore
gather all documents that could be linked.

Gathered documents are partitioned into small groups of similar ones, and a
matrix tells which tokens occur in each group.  The tokens that a document
shares with a whole group bound what it can share with any member, so only
groups that reach the wanted similarity are opened, and their members compared
token by token.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.batches import small_batches, stored_ids
from playpulse.llm.blocks import dealt_blocks, sharing_links
from playpulse.llm.components import connected, stars
from playpulse.llm.words import mix, shingle_sets, text_batches
from playpulse.sources.workspace import new_run_dir

#: Documents that a task compares with as many others, and those of one group in its matrix.
BLOCK, GROUP = 512, 16
_BATCH_BYTES = 1 << 20
_NO_KEYS = np.empty(0, np.int64)
#: Tokens of documents that are looked up in the matrix at once.
_LOOKUPS = 1 << 19


def size_levels(percent: int) -> np.ndarray:
    """Greatest sizes of the levels into which sets fall; similar sets lie in one level or in neighbouring ones."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(tops[-1] * 100**3 // percent**3 + 1)
    return np.array(tops)


def class_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which every two sets of at least the wanted similarity share one.

    Of two similar sets the larger one decides the level, and with it how many
    tokens can differ and how many classes there are.  A set near the top of its
    level also gets the keys of the next one.  Classes of fewer than two tokens
    say little and are left out, unless a set has more of them than there are
    spare classes.
    """
    tops = size_levels(percent)
    level = int(np.searchsorted(tops, len(tokens)))
    levels = [level, level + 1] if 100 * len(tokens) >= percent * (int(tops[level]) + 1) else [level]
    mixed, keys = mix(tokens), []
    for own in levels:
        # |A - B| + |B - A| <= (1 - t) / (1 + t) * (|A| + |B|) for a similarity of t.
        differing = 2 * int(tops[own]) * (100 - percent) // (100 + percent)
        spare = 1 + differing // 8
        classes = (tokens % np.uint64(differing + 1 + spare)).astype(np.int64)
        count = np.bincount(classes, minlength=differing + 1 + spare)
        total = np.zeros(len(count), np.uint64)
        np.add.at(total, classes, mixed)
        kept = np.arange(len(count)) if (count < 2).sum() > spare else np.flatnonzero(count >= 2)
        keys.append(mix(mix(total[kept]) + mix((kept + (own << 32)).astype(np.uint64))))
    return np.concatenate(keys).view(np.int64)


class TokenGroups:
    """Groups of similar sets and the matrix of tokens that occur in each group."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        # Sets of like size that share their least tokens become neighbours.
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]).bit_length(), sets[i][:2].tolist()))
        self.groups = [np.array(order[i : i + GROUP]) for i in range(0, len(order), GROUP)]
        self.tokens, self.columns = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        self.matrix = np.zeros((len(self.tokens), len(self.groups)), np.uint8)
        for number, members in enumerate(self.groups):
            for member in members:
                self.matrix[self._columns_of(member), number] = 1

    def _columns_of(self, member: int) -> np.ndarray:
        return self.columns[self.starts[member] : self.starts[member + 1]]

    def matches(self, queries: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all queries and members that are at least so similar."""
        found = [np.empty((2, 0), np.int64)]
        sizes = np.array([len(q) for q in queries])
        for first, last in _runs(sizes, _LOOKUPS // max(1, len(self.groups))):
            own = sizes[first:last]
            flat = np.concatenate(queries[first:last])
            at = np.minimum(np.searchsorted(self.tokens, flat), len(self.tokens) - 1)
            # A token that no member has adds nothing to any overlap.
            known = self.tokens[at] == flat
            at, query = at[known], np.repeat(np.arange(last - first), own)[known]
            bound = _sums(self.matrix[at], query, last - first)
            for number, members in enumerate(self.groups):
                least, most = self.sizes[members].min(), self.sizes[members].max()
                fits = (100 * own >= percent * least) & (percent * own <= 100 * most)
                opened = np.flatnonzero(fits & (100 * bound[:, number] >= percent * own))
                if len(opened):
                    rows = np.isin(query, opened)
                    shared = _sums(self._members_matrix(members)[at[rows]], query[rows], last - first)[opened]
                    union = own[opened][:, None] + self.sizes[members][None, :] - shared
                    q, m = np.nonzero(100 * shared >= percent * union)
                    found.append(np.stack([opened[q] + first, members[m]]))
        pairs = np.concatenate(found, axis=1)
        return pairs[0], pairs[1]

    def _members_matrix(self, members: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.tokens), len(members)), np.uint8)
        for place, member in enumerate(members):
            out[self._columns_of(member), place] = 1
        return out


def _runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Neighbouring sets of about ``limit`` tokens together."""
    first, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        total += size
        if total >= limit or i == len(sizes) - 1:
            yield first, i + 1
            first, total = i + 1, 0


def _sums(rows: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Sum of the rows of each owner; ``owner`` ascends."""
    out = np.zeros((count, rows.shape[1]), np.int64)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(starts):
        out[owner[starts]] = np.add.reduceat(rows, starts, axis=0, dtype=np.int64)
    return out


def joining_links(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the sets of one or two blocks as all their links would."""
    sets = [np.frombuffer(s, np.uint64) for s in frame["tokens"]]
    ids, block = frame["id"].to_numpy(), frame["block"].to_numpy()
    low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    query, member = TokenGroups([sets[i] for i in high]).matches([sets[i] for i in low], percent)
    a, b = stars(ids[low[query]], ids[high[member]])
    return pd.DataFrame({"a": a, "b": b})


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90, ngram_words: int = 3
) -> DataFrame:
    """Groups of documents linked by an n-gram similarity of at least ``percent`` hundredths.

    Returns ``(<key>, n_shingles, component_id)``: the size of the set and the
    smallest key reachable over links.  A text with fewer words than an n-gram has
    its whole sequence as its only one; null texts and those without words have an
    empty set and are linked with nothing.  Rows with a null key are left out, and
    rows that repeat a key count as copies of one document if their texts are equal.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = new_run_dir(spark, "similar-documents")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def described(source: DataFrame, schema: str, describe) -> DataFrame:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                done = 0
                for texts in text_batches(frame["text"], _BATCH_BYTES):
                    sets = shingle_sets(texts, ngram_words)
                    yield pd.DataFrame({"id": frame["id"].iloc[done : done + len(sets)].to_numpy()} | describe(sets))
                    done += len(sets)

        return source.mapInPandas(run, f"id long, {schema}")

    def digests(sets: list[np.ndarray]) -> dict:
        return {"n": [len(s) for s in sets], "digest": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]}

    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    all_sets = stored(described(source, "n long, digest binary", digests), "sets")
    distinct = stored(all_sets.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id")), "distinct")

    def keys_of(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        done = 0
        for texts in text_batches(frame["text"], _BATCH_BYTES):
            sets = shingle_sets(texts, ngram_words)
            yield frame["id"].iloc[done : done + len(sets)].to_numpy(), [class_keys(s, percent) if len(s) else _NO_KEYS for s in sets]
            done += len(sets)

    # Copies have the keys of their first document, and are soon represented by it.
    groups = connected(sharing_links(source, keys_of)).toDF("id", "group")
    groups = stored(groups.join(distinct.select("id"), "id", "left_semi"), "groups")

    gathered = source.join(stored_ids(groups.select("id"), f"{folder}/grouped"), "id", "left_semi")
    tokens = described(gathered, "tokens binary", lambda sets: {"tokens": [s.tobytes() for s in sets]})
    dealt = dealt_blocks(tokens, groups, BLOCK)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return joining_links(frame, percent)

    labels = connected(dealt.groupBy("group", "low", "high").applyInPandas(compare, "a long, b long"))
    component = distinct.join(labels, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return all_sets.join(component, "digest", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
