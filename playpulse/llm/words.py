"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Hashes are made from whole byte buffers with NumPy, not word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

SPACE = b" \t\n\v\f\r"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IS_SPACE = np.isin(np.arange(256), list(SPACE))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
#: Bytes hashed at a time; the working arrays take about 40 times as much.
_SEGMENT = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sorted_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)
    return values[first], np.diff(first, append=len(values))


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _segments(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Cut a buffer at white space into pieces of about ``_SEGMENT`` bytes."""
    start = 0
    while len(data) - start > _SEGMENT:
        cut = min((p for p in (data.find(bytes([c]), start + _SEGMENT) for c in b" \n") if p >= 0), default=len(data))
        yield start, data[start:cut]
        start = cut
    yield start, data[start:]


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in a UTF-8 buffer."""
    starts, hashes = [], []
    for offset, piece in _segments(data.translate(_LOWER)):
        if not piece:
            continue
        raw = np.frombuffer(piece, np.uint8)
        edge = np.flatnonzero(np.diff(_IS_SPACE[raw], prepend=True, append=True))
        first, last = edge[::2], edge[1::2]
        size = 1 << len(raw).bit_length()
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * _powers(_STEP, size)[: len(raw)], out=total[1:])
        starts.append(first + offset)
        hashes.append(mix((total[last] - total[first]) * _powers(_STEP_INVERSE, size)[first]))
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def text_batches(texts: Iterable[str | None], limit: int = 4 << 20) -> Iterator[list[bytes]]:
    """UTF-8 texts (None: empty) in lists of about ``limit`` bytes, in order."""
    batch, size = [], 0
    for text in texts:
        batch.append((text or "").encode("utf-8", "replace"))
        size += len(batch[-1])
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts, and the position where each text's words begin (one more than texts)."""
    starts, hashes = hash_words(b"\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate(([0], np.searchsorted(starts, ends)))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    mixed = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        mixed = mix(mixed + words[i : i + len(mixed)])
    return mixed


def shingle_sets(texts: list[bytes], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingles of each text.

    A text with fewer than ``size`` words has one shingle, its whole sequence;
    a text without words has none.
    """
    words, bounds = words_of(texts)
    mixed = shingle_hashes(words, size)
    out = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= size:
            out.append(sorted_counts(mixed[first : last - size + 1])[0])
        else:
            out.append(shingle_hashes(words[first:last], last - first)[: last - first])
    return out
