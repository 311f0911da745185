"""Byte-level BPE encoding and decoding with a local rank file.

Encoding gives the ids that the tiktoken library gives for ordinary text,
without special tokens.  Long texts are cut first, only where the split pattern
always starts a new match, so the ids do not change.  Decoding returns raw
bytes, since a token can end inside a character.

Null texts encode as empty texts, and null id lists decode to empty bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.batches import small_batches

#: The pattern that the public rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match never goes on from a visible character into white space.
_SAFE_CUT = re.compile(r"(?<=\S)[ \t\r\n]")
_LONG_GAP = re.compile(r"\s{5000}")
#: Characters given to the library's own splitter at once.
CHUNK = 1 << 16


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


@dataclass(frozen=True)
class Codec:
    """The encodings of a rank file's contents, built when first used and kept by the process."""

    ranks: bytes

    @property
    def split(self) -> tiktoken.Encoding:
        """Cuts a text by the pattern and encodes it."""
        return _encoding(self.ranks, SPLIT_PATTERN)

    @property
    def piece(self) -> tiktoken.Encoding:
        """Encodes one match of the pattern."""
        return _encoding(self.ranks, r"(?s).+")


def safe_chunks(text: str, limit: int = CHUNK) -> Iterator[str]:
    """Cut a text into pieces whose ids, put together, are the ids of the text."""
    start = 0
    while len(text) - start > limit:
        found = _SAFE_CUT.search(text, start + limit)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end
    if start < len(text):
        yield text[start:]


def encode_text(codec: Codec, text: str | None, limit: int = CHUNK) -> np.ndarray:
    """Token ids of one whole text.

    The library's splitter gives up on very long runs of white space, and a
    piece without a safe cut can be of any length; such pieces are split here
    and their matches encoded one by one.
    """
    parts = []
    for chunk in safe_chunks(text or "", limit):
        if len(chunk) > 2 * limit or _LONG_GAP.search(chunk):
            parts += [codec.piece.encode_ordinary(m.group()) for m in regex.finditer(SPLIT_PATTERN, chunk)]
        else:
            parts.append(codec.split.encode_ordinary(chunk))
    return np.concatenate([np.array(p, np.int32) for p in parts]) if parts else np.empty(0, np.int32)


def share_ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    """Read a rank file (about 1 MB) on the driver and share it with all executors.

    Also lets the session hand texts to Python in small batches, see :func:`small_batches`.
    """
    small_batches(spark)
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, ranks: Broadcast) -> Column:
    """Token ids of each text, as an array of integers."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks.value)
        for texts in batches:
            yield pd.Series([encode_text(codec, t) for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The raw bytes that a list of token ids stands for."""

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks.value)
        for lists in batches:
            yield pd.Series([b"" if x is None else codec.split.decode_bytes(x.tolist()) for x in lists], dtype=object)

    return raw(ids)


def encode_and_decode(text: Column, ranks: Broadcast) -> Column:
    """``struct<ids array<int>, bytes binary>``: token ids of each text and what they decode to, by one Python process a task."""

    @F.pandas_udf("ids array<int>, bytes binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks.value)
        for texts in batches:
            ids = [encode_text(codec, t) for t in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "bytes": pd.Series([codec.split.decode_bytes(x.tolist()) for x in ids], dtype=object)})

    return both(text)
