"""Near-duplicate documents by SetSketch registers, with every link confirmed on the full sets.

A document is the set of its distinct word shingles.  Each set gets a SetSketch:
registers that hold exponentially spaced, truncated minima of exponential
variates, so that sketches of parts merge by a register-wise maximum and equal
registers tell of similar sets.  Runs of registers are the band keys that bring
candidates together.

Every bucket links its members to its first one, which groups all documents
that could be similar without listing their pairs.  In a large table chance
matches chain many documents with little in common, such as one line, to a
group that outgrows the table.  Very large groups are therefore parted by the
longer bands of longer sketches, which only similar sets share.  Each group is
then compared inside tasks: sketches give the most likely similarity of two
sets, and what is not clearly too low is confirmed on the full sets.
Large groups are dealt out in blocks, every two blocks to a task of their own, and a task returns only the
links that join its members, never all similar pairs.

Texts that are null or hold no word have an empty set and are linked with
nothing.  Rows with a null key are left out, and rows that repeat a key count
as copies of one document if their texts are equal.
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
from playpulse.llm.components import connected
from playpulse.llm.words import mix, shingle_sets, text_batches
from playpulse.sources.workspace import new_run_dir

REGISTERS = 256
#: Registers of the sketches that part large groups.
LONG_REGISTERS = 2048
#: Greatest chance that a pair of just the wanted similarity shares no band.
MISSED = 1e-8
#: Documents of one group that a task compares with as many others.
BLOCK = 512
#: Members of a group from which it is parted first; those of smaller groups go to 8 tasks at most.
LARGE_GROUP = 8 * BLOCK
#: Base of the register scale: the smaller, the closer equal registers follow the similarity.
BASE = 1.05
RATE = 20.0
#: Text that is sketched at once; the working arrays take about 20 times as much.
_BATCH_BYTES = 1 << 20
#: Long sketches that are made at once; the working arrays take about 5 MB.
_LONG_SKETCHES = 64


def sketches(sets: list[np.ndarray], count: int = REGISTERS) -> np.ndarray:
    """``count`` SetSketch registers, a power of two, of several sets, one row each.

    An element visits the registers in an order of its own, with the rising
    values of an exponential process, until they can no longer lower any
    register of its set.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate([*sets, np.empty(0, np.uint64)])
    start, stride = mix(element + np.uint64(1)), mix(element + np.uint64(2)) | np.uint64(1)
    value = np.zeros(len(element))
    lowest = np.full(len(sets) * count, np.inf)
    for step in range(count):
        draw = (mix(element + np.uint64(step + 3)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        value = value - np.log1p(-draw) / (RATE * (count - step))
        register = ((start + np.uint64(step) * stride) % np.uint64(count)).astype(np.int64)
        np.minimum.at(lowest, owner * count + register, value)
        useful = value < lowest.reshape(-1, count).max(axis=1, initial=0.0)[owner]
        if not useful.any():
            break
        owner, element, value, start, stride = (x[useful] for x in (owner, element, value, start, stride))
    scaled = np.floor(1 - np.log(np.maximum(lowest, 1e-300)) / np.log(BASE))
    return np.clip(scaled, 0, np.iinfo(np.int16).max).astype(np.int16).reshape(-1, count)


def joint_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sketched sets whose sizes are known."""
    above, below = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    equal = left.shape[1] - above - below
    u = (n_left / (n_left + n_right))[:, None]
    v = 1 - u
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    more, less = chance(u - v * similarity), chance(v - u * similarity)
    likelihood = above * np.log(more) + below * np.log(less) + equal * np.log(np.clip(1 - more - less, 1e-12, 1))
    return np.take_along_axis(similarity, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sketched(docs: DataFrame, size: int, with_sets: bool = False) -> DataFrame:
    """Set size, digest of the set and registers of every document ``(id, text)``; the full set on request."""

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for texts in text_batches(frame["text"], _BATCH_BYTES):
                sets = shingle_sets(texts, size)
                out = {
                    "id": frame["id"].iloc[done : done + len(sets)].to_numpy(),
                    "n": [len(s) for s in sets],
                    "digest": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "registers": [row.tobytes() for row in sketches(sets)],
                }
                yield pd.DataFrame(out | ({"shingles": [s.tobytes() for s in sets]} if with_sets else {}))
                done += len(sets)

    return docs.mapInPandas(describe, "id long, n long, digest binary, registers binary" + ", shingles binary" * with_sets)


def band_rows(percent: int, count: int = REGISTERS) -> int:
    """Registers in a band: as many as find all pairs of the wanted similarity, 6 for 85 and 5 for 80 with 256 registers."""
    return next((n for n in range(count, 1, -1) if (1 - (percent / 100) ** n) ** (count // n) <= MISSED), 1)


def band_keys(registers: np.ndarray, size: int) -> list[np.ndarray]:
    """One key for each band of ``size`` registers of every sketch."""
    bands = registers.shape[1] // size
    rows = registers[:, : bands * size].astype(np.uint64).reshape(len(registers), bands, size)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), rows.shape[:2])
    for i in range(size):
        keys = mix(keys + rows[:, :, i])
    return list(keys.view(np.int64))


def joining_links(frame: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of one or two blocks as all their links would.

    ``frame`` has ``id, block, registers, shingles``.  With two blocks only pairs
    across them are compared.  Pairs are tried from the most similar down, and
    pairs that are connected already are passed over.
    """
    ids = frame["id"].tolist()
    shingles = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
    size = np.array([len(s) for s in shingles], float)
    registers = np.stack([np.frombuffer(r, np.int16) for r in frame["registers"]])
    block = frame["block"].to_numpy()
    across = block.min() != block.max()
    # Five standard deviations of the estimate below the wanted similarity.
    wanted = percent / 100
    least = wanted - 5 * (wanted * (1 - wanted) / REGISTERS) ** 0.5
    found = []
    for i in range(len(ids) - 1):
        other = np.arange(i + 1, len(ids))
        close = np.minimum(size[i], size[other]) >= wanted * np.maximum(size[i], size[other])
        other = other[close & (block[other] != block[i])] if across else other[close]
        other = other[(registers[other] == registers[i]).mean(axis=1) >= least]
        if len(other):
            own = np.broadcast_to(registers[i], (len(other), REGISTERS))
            likely = joint_similarity(own, registers[other], np.full(len(other), size[i]), size[other])
            found += [(s, i, j) for s, j in zip(likely.tolist(), other.tolist(), strict=True) if s >= least]
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def shared(a: np.ndarray, b: np.ndarray) -> int:
        """Size of the intersection of two sorted sets."""
        few, many = sorted((a, b), key=len)
        return int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())

    links = []
    for _, i, j in sorted(found, reverse=True):
        a, b = root(i), root(j)
        if a != b:
            both = shared(shingles[i], shingles[j])
            if 100 * both >= percent * (size[i] + size[j] - both):
                parent[a] = b
                links.append((ids[i], ids[j]))
    return links


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85, shingle_words: int = 5
) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` hundredths.

    Returns ``(<key>, n_shingles, component_id, kept)``: the size of the set, the
    smallest key reachable over links, and whether the document is that one.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = new_run_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    described = stored(_sketched(source, shingle_words), "described")
    with_words = described.where("digest is not null")
    distinct = stored(with_words.groupBy("digest").agg(F.min("id").alias("id")), "distinct")
    rows, long_rows = band_rows(percent), band_rows(percent, LONG_REGISTERS)

    def keys_of(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        if len(frame):
            yield frame["id"].to_numpy(), band_keys(np.stack([np.frombuffer(r, np.int16) for r in frame["registers"]]), rows)

    def long_keys_of(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        done = 0
        for texts in text_batches(frame["text"], _BATCH_BYTES):
            sets = shingle_sets(texts, shingle_words)
            for first in range(0, len(sets), _LONG_SKETCHES):
                part = sets[first : first + _LONG_SKETCHES]
                yield frame["id"].iloc[done : done + len(part)].to_numpy(), band_keys(sketches(part, LONG_REGISTERS), long_rows)
                done += len(part)

    def grouped(links: DataFrame, name: str) -> DataFrame:
        """Groups of different texts, of which each copy has the keys of the first, and the number of their members."""
        found = connected(links).toDF("id", "group").join(distinct.select("id").distinct(), "id", "left_semi")
        found = stored(found, name)
        return found.join(found.groupBy("group").agg(F.count("*").alias("members")).where("members > 1"), "group")

    def texts_of(ids: DataFrame, name: str) -> DataFrame:
        return source.join(stored_ids(ids.select("id"), f"{folder}/{name}"), "id", "left_semi")

    groups = grouped(sharing_links(with_words.select("id", "registers"), keys_of), "groups")
    large = groups.where(F.col("members") > LARGE_GROUP)
    if not large.isEmpty():
        parted = grouped(sharing_links(texts_of(large, "in-large-groups"), long_keys_of), "parted-groups")
        groups = groups.where(F.col("members") <= LARGE_GROUP).union(parted)
    groups = groups.select("id", "group")

    sets = _sketched(texts_of(groups, "grouped"), shingle_words, with_sets=True).where("n > 0")
    dealt = dealt_blocks(sets.select("id", "registers", "shingles"), groups, BLOCK)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(joining_links(frame, percent), columns=["a", "b"], dtype="int64")

    labels = connected(dealt.groupBy("group", "low", "high").applyInPandas(compare, "a long, b long"))

    group = distinct.select("digest", "id").join(labels, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return described.join(group, "digest", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
