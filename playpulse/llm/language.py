"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product
of its letters' vectors, each rotated by its place; a text is the sum of its
trigrams' vectors, and a language is the sum of its training texts.  A text's
language is the one whose profile has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.batches import small_batches
from playpulse.llm.words import sorted_counts

DIMENSIONS = 1024
UNKNOWN = "und"
#: Letters beyond this many share vectors; the number is prime.
_LETTER_VECTORS = 4093
_CODE_POINTS = 0x110000
_TEXTS_AT_ONCE = 64
_LETTERS_AT_ONCE = 1 << 20
#: Trigrams whose vectors are in memory at once, 4 KB each.
_GRAMS_AT_ONCE = 4096


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of every code point, 0 for what is no letter."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(_CODE_POINTS)], np.uint32)


@lru_cache(maxsize=1)
def _vectors() -> list[np.ndarray]:
    """Letter vectors rotated for the first, second and third place of a trigram; the first row is a word's edge."""
    own = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_LETTER_VECTORS + 1, DIMENSIONS))
    return [np.roll(own, 2 - place, axis=1) for place in range(3)]


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams of a whole text, with one edge mark between words, and their counts."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    letters = np.concatenate(([0], _letters()[codes], [0])).astype(np.uint64)
    letters = letters[np.flatnonzero((letters > 0) | np.append(letters[1:] > 0, True))]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, max(1, len(letters) - 2), _LETTERS_AT_ONCE):
        part = letters[start : start + _LETTERS_AT_ONCE + 2]
        a, b, c = part[:-2], part[1:-1], part[2:]
        found.append(sorted_counts(((a << np.uint64(42)) | (b << np.uint64(21)) | c)[b > 0]))
    if len(found) == 1:
        return found[0]
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in found]))


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Sum of the trigram vectors of each text, one row each; all zeros without letters."""
    counted = [trigram_counts(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(g) for g, _ in counted])
    found = np.concatenate([g for g, _ in counted])
    order = np.argsort(found, kind="stable")
    owner, count = owner[order], np.concatenate([n for _, n in counted])[order]
    grams = sorted_counts(found)[0]
    where = np.searchsorted(grams, found[order])
    places = [(grams >> np.uint64(shift)) & np.uint64(0x1FFFFF) for shift in (42, 21, 0)]
    rows = [np.where(p > 0, p % np.uint64(_LETTER_VECTORS) + np.uint64(1), 0).astype(np.int64) for p in places]
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(grams), _GRAMS_AT_ONCE):
        part = slice(start, start + _GRAMS_AT_ONCE)
        first, last = np.searchsorted(where, [part.start, part.stop])
        bound = _vectors()[0][rows[0][part]]
        for vectors, row in zip(_vectors()[1:], rows[1:], strict=True):
            bound *= vectors[row[part]]
        counts = np.zeros((len(texts), len(bound)), np.float32)
        counts[owner[first:last], where[first:last] - start] = count[first:last]
        total += counts @ bound.astype(np.float32)
    return total


@dataclass(frozen=True)
class Profiles:
    """Language names in order, and a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and cosine (0 at least) of each text; ``und`` and 0 without letters or known languages."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        names, scores = [], []
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            vectors = text_vectors(texts[start : start + _TEXTS_AT_ONCE])
            length = np.linalg.norm(vectors, axis=1)
            cosines = (vectors @ self.vectors.T) / np.maximum(length, 1e-9)[:, None]
            best = cosines.argmax(axis=1)
            names += [self.languages[b] if n > 0 else UNKNOWN for b, n in zip(best, length, strict=True)]
            scores.append(np.where(length > 0, cosines.max(axis=1), 0.0))
        return names, np.clip(np.concatenate([*scores, np.empty(0)]), 0, 1).astype(np.float64)


def learn_profiles(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 2000) -> Profiles:
    """Learn one profile for each language of ``labelled``.

    About ``per_language`` texts of each language are used, chosen by a hash of
    the key, so a rerun learns the same profiles and rare languages keep all
    theirs.  Rows without a text or language are left out.  If no row is left,
    no language is known.
    """
    small_batches(labelled.sparkSession)
    rows = labelled.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    # One row for each language, as in the profiles themselves; a shuffle by language would gather most texts in one task.
    totals = F.broadcast(rows.groupBy("lang").agg(F.count("*").alias("total")))
    chosen = rows.join(totals, "lang").where(F.expr(f"pmod(xxhash64(id), 1000000) * total < {per_language} * 1000000D"))

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for start in range(0, len(frame), _TEXTS_AT_ONCE):
                part = frame.iloc[start : start + _TEXTS_AT_ONCE]
                vectors = text_vectors(part["text"].tolist())
                # Whole numbers, so that sums do not depend on the order of rows.
                scaled = np.rint(vectors * (1e4 / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9))[:, None]).astype(np.int64)
                for name, vector in zip(part["lang"], scaled, strict=True):
                    sums[name] = sums.get(name, 0) + vector
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())})

    partial = chosen.select("text", "lang").mapInPandas(bundle, "lang string, vector array<long>")
    summed = partial.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    profiles = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("parts")).select("lang", "parts.value").collect()
    profiles = [(r["lang"], np.array(r["value"], float)) for r in sorted(profiles, key=lambda r: r["lang"]) if any(r["value"])]
    vectors = [v / np.linalg.norm(v) for _, v in profiles]
    return Profiles([name for name, _ in profiles], np.array(vectors, np.float32).reshape(-1, DIMENSIONS))


def identify(text: Column, profiles: Profiles) -> Column:
    """``struct<lang string, score double>`` of each text; null and letterless texts get ``und`` and 0."""

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        names, scores = profiles.nearest(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return nearest(text)


def has_letter(text: Column) -> Column:
    """Whether each text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
