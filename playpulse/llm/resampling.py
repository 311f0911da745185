"""Choose the documents that look most like a target text collection.

Texts are bags of hashed word n-grams.  A bucket of the hash that is more common
in the target than in the documents raises a text's weight, a rarer one lowers
it, and a random draw in proportion to the weights is the best scores after
noise is added (importance resampling).

A text is scanned once: the checksum of every prefix of its words, joined by one
space, is kept.  CRC-32 is linear over GF(2), so shifting the prefix before an
n-gram by the n-gram's length and adding the prefix at its end cancels all that
came before, and leaves the n-gram's own checksum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.batches import small_batches
from playpulse.llm.positions import with_positions
from playpulse.llm.words import text_batches
from playpulse.sources.workspace import new_run_dir

#: Every ASCII character but letters and digits separates words; A-Z are lower-cased.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
_ONES = np.uint32(0xFFFFFFFF)
_ROW = 256
_BATCH_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _byte_table() -> np.ndarray:
    """What one byte does to a CRC-32 register, from the checksum's polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


def _single_bytes() -> np.ndarray:
    return np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)


def _shifted_by(registers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    parts = [tables[n][(registers >> np.uint32(8 * n)) & np.uint32(255)] for n in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


@lru_cache(maxsize=1)
def _short_shifts() -> np.ndarray:
    """For 0 to 63 zero bytes, what shifting does to each of a register's four bytes."""
    shifts = [_single_bytes()]
    while len(shifts) < 64:
        before = shifts[-1]
        shifts.append((before >> np.uint32(8)) ^ _byte_table()[before & np.uint32(255)])
    return np.stack(shifts)


@lru_cache(maxsize=64)
def _long_shift(power: int) -> np.ndarray:
    """The same for ``2**power`` zero bytes, from 64 on."""
    half = _short_shifts()[32] if power == 6 else _long_shift(power - 1)
    return _shifted_by(half, half)


def shifted(registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC registers after as many zero bytes as ``lengths`` says for each."""
    short = _short_shifts().reshape(-1)
    base = (lengths & 63) * 1024
    out = short[base + (registers & np.uint32(255))]
    for n in range(1, 4):
        out ^= short[base + 256 * n + ((registers >> np.uint32(8 * n)) & np.uint32(255))]
    for power in range(6, int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero((lengths >> power) & 1)
        out[chosen] = _shifted_by(out[chosen], _long_shift(power))
    return out


def running_registers(data: bytes) -> np.ndarray:
    """The CRC-32 register before every byte and after the last one.

    The data is cut into rows.  Once the register before each row is known, all
    rows are scanned side by side.
    """
    rows = len(data) // _ROW + 1
    padded = data.ljust(rows * _ROW, b"\0")
    sums = accumulate((padded[i : i + _ROW] for i in range(0, len(padded) - _ROW, _ROW)), lambda before, row: crc32(row, before), initial=0)
    register = np.fromiter(sums, np.uint32, rows) ^ _ONES
    columns = np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(rows, _ROW).T)
    out = np.empty((_ROW, rows), np.uint32)
    for i, column in enumerate(columns):
        out[i] = register
        register = _byte_table()[(register ^ column) & np.uint32(255)] ^ (register >> np.uint32(8))
    return out.T.reshape(-1)[: len(data) + 1]


def ngram_checksums(texts: list[bytes], most_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and text number of every run of 1 to ``most_words`` words, and each text's number of words."""
    normal = [b" ".join(text.translate(_WORD_BYTES).split()) for text in texts]
    # One scan over all texts: what lies before a text cancels as well.
    data = b"\n".join(normal)
    registers = running_registers(data)
    edges = np.concatenate(([-1], np.flatnonzero(np.frombuffer(data, np.uint8) <= 32), [len(data)]))
    starts, ends = edges[:-1] + 1, edges[1:]
    starts, ends = starts[starts < ends], ends[starts < ends]
    owner = np.searchsorted(np.cumsum([len(text) + 1 for text in normal]), starts, side="right")
    sums, owners = [], []
    for n in range(1, min(most_words, len(starts)) + 1):
        first = np.flatnonzero(owner[: len(owner) - n + 1] == owner[n - 1 :])
        start, end = starts[first], ends[first + n - 1]
        sums.append(registers[end] ^ shifted(registers[start] ^ _ONES, end - start) ^ _ONES)
        owners.append(owner[first])
    none = np.empty(0, np.uint32), np.empty(0, np.int64)
    return np.concatenate([*sums, none[0]]), np.concatenate([*owners, none[1]]), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str, buckets: int, most_words: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for batch in text_batches(frame["text"], _BATCH_BYTES):
                total += np.bincount(ngram_checksums(batch, most_words)[0] % np.uint32(buckets), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counted = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    # One row for each bucket at most.
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the documents, each count plus one."""
    all_own, all_target = float(own.sum() + len(own)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_own / ((s + 1.0) * all_target) for s, t in zip(own.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise from a digest of the seed and the key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = 5,
    seed: int = 42,
    buckets: int = 10_000,
    most_words: int = 3,
    least_words: int = 20,
) -> DataFrame:
    """Draw ``percent`` hundredths of the documents by their likeness to ``target``.

    Returns ``(<key>, n_features, weight, score, rank)`` for every row: its number
    of n-grams, the sum of their gains, that sum with noise, and the place among
    those drawn, from 1, or null.  Only documents of at least ``least_words`` words
    are drawn.  A null text or one without words has no n-gram and weight 0.  Rows
    with a null key share their noise; ties go to the smaller key, null first, and
    rows that repeat a key are drawn as often as they occur.  Without a target text
    the weights only tell how common a document's words are.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = new_run_dir(spark, "resampling")
    gains = bucket_gains(bucket_counts(docs, text, buckets, most_words), bucket_counts(target, target_text, buckets, most_words))
    shared = spark.sparkContext.broadcast(gains)

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for batch in text_batches(frame["text"], _BATCH_BYTES):
                sums, owner, words = ngram_checksums(batch, most_words)
                weight = np.zeros(len(batch), np.int64)
                np.add.at(weight, owner, shared.value[sums % np.uint32(buckets)])
                features = np.bincount(owner, minlength=len(batch))
                ids = frame["id"].iloc[done : done + len(batch)].to_numpy()
                yield pd.DataFrame({"id": ids, "n_features": features, "weight": weight, "enough": words >= least_words})
                done += len(batch)

    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    weighed = source.mapInPandas(weigh, f"id {docs.schema[key].dataType.simpleString()}, n_features long, weight long, enough boolean")
    # Stored first, as finding the ranges of scores takes a pass of its own.
    weighed.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)).write.parquet(f"{folder}/weighed")
    placed = with_positions(spark.read.parquet(f"{folder}/weighed"), f"{folder}/scores", [F.col("score").desc(), F.col("id")], "enough")
    drawn = F.col("enough") & (F.col("position") < F.floor(F.col("total") * percent / 100))
    return placed.select(F.col("id").alias(key), "n_features", "weight", "score", F.when(drawn, F.col("position") + 1).alias("rank"))
