"""Find benchmark items in training text with BM25 and block-max WAND.

The benchmark is the index and the training text is the queries: every text is
cut into overlapping passages of whole cells, so that each item that occurs lies
inside one.  A term's BM25 weight for an item is divided by the least score that
a passage with enough of the item can have, so one threshold, 1, fits all items
and no such passage can be missed.  Passages whose terms cannot reach it in any
block of items are passed over many at a time; the others walk the posting
lists with WAND pivots and block maxima.  What scores above the threshold is
verified on word shingles of the question and of the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.batches import small_batches
from playpulse.llm.words import shingle_hashes, sorted_counts, text_batches, words_of

K1, B = 1.2, 0.75
#: Items in a block of the index, and in one index; more items make more indexes.
BLOCK, INDEX_ITEMS = 8, 1024
_BATCH_BYTES = 1 << 20


class ItemIndex:
    """Inverted index of items ``(id, question, answer)`` with block-max weights."""

    def __init__(self, items: tuple[tuple[int, str, str | None], ...], overlap: float, shingle_words: int) -> None:
        self.ids = [i for i, _, _ in items]
        self.overlap = overlap
        words, bounds = words_of([(part or "").encode() for _, *parts in items for part in parts])
        parts = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        # A part shorter than a shingle is compared as one run of its words.
        self.lengths = [min(shingle_words, len(p)) for p in parts]
        self.shingles = [sorted_counts(shingle_hashes(p, n))[0] if n else p for p, n in zip(parts, self.lengths, strict=True)]
        item_words = [np.concatenate(parts[i : i + 2]) for i in range(0, len(parts), 2)]
        self.cell = max(map(len, item_words))
        self.terms = sorted_counts(np.concatenate(item_words))[0]
        counted = [sorted_counts(w) for w in item_words]
        mean = sum(map(len, item_words)) / len(items)
        frequency = np.bincount(np.searchsorted(self.terms, np.concatenate([t for t, _ in counted])), minlength=len(self.terms))
        idf = np.log(1 + (len(items) - frequency + 0.5) / (frequency + 0.5))
        self.postings: list[dict[int, float]] = [{} for _ in self.terms]
        self.block_max = np.zeros((len(self.terms), -(-len(items) // BLOCK)), np.float32)
        for item, (terms, count) in enumerate(counted):
            rows = np.searchsorted(self.terms, terms)
            weight = idf[rows] * count * (K1 + 1) / (count + K1 * (1 - B + B * len(item_words[item]) / mean))
            # Every word that a passage lacks costs it at least one shingle.
            lacking = sum(int((1 - overlap) * len(self.shingles[2 * item + k]) + 1e-9) for k in (0, 1))
            least = np.sort(weight)[: max(0, len(weight) - lacking)].sum()
            weight = weight / max(least, 1e-9) * (1 + 1e-6)
            for row, w in zip(rows.tolist(), weight.tolist(), strict=True):
                self.postings[row][item] = w
            self.block_max[rows, item // BLOCK] = np.maximum(self.block_max[rows, item // BLOCK], weight)
        self.term_max = self.block_max.max(axis=1, initial=0)

    def retrieve(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that a passage with these distinct terms scores 1 or more for, by block-max WAND."""
        lists = [(t, sorted(self.postings[t])) for t in terms.tolist()]
        cursors = [[items[0], 0, t, items] for t, items in lists if items]
        found = []

        def forward(cursor: list, item: int) -> None:
            while cursor[1] < len(cursor[3]) and cursor[3][cursor[1]] < item:
                cursor[1] += 1
            cursor[0] = cursor[3][cursor[1]] if cursor[1] < len(cursor[3]) else len(self.ids)

        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound = np.cumsum(self.term_max[[c[2] for c in cursors]])
            pivot = int(np.searchsorted(bound, 1.0))
            if pivot == len(cursors) or (item := cursors[pivot][0]) == len(self.ids):
                break
            upto = [c for c in cursors if c[0] <= item]
            if self.block_max[[c[2] for c in upto], item // BLOCK].sum() < 1:
                after = min([(item // BLOCK + 1) * BLOCK, *(c[0] for c in cursors if c[0] > item)])
            else:
                after = item + 1 if cursors[0][0] == item else item
                if after > item:
                    score = sum(self.postings[c[2]][item] for c in upto)
                    if score >= 1:
                        found.append((item, score))
            for cursor in upto:
                forward(cursor, after)
        return found

    def shared(self, words: np.ndarray, part: int) -> float | None:
        """Share of a part's shingles that the words hold; None for an empty part."""
        if not self.lengths[part]:
            return None
        return float(np.isin(self.shingles[part], shingle_hashes(words, self.lengths[part])).mean())

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, float, float, float | None]]:
        """``(text number, item id, score, question overlap, answer overlap)`` of verified items."""
        words, bounds = words_of(texts)
        cells = np.maximum(1, -(-np.diff(bounds) // self.cell))
        first_cell = np.concatenate(([0], np.cumsum(cells)))
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        cell = first_cell[owner] + (np.arange(len(words)) - bounds[owner]) // self.cell
        row = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[row] == words
        pairs = sorted_counts(cell[known] * len(self.terms) + row[known])[0]
        cell, row = np.divmod(pairs, len(self.terms))
        starts = np.searchsorted(cell, np.arange(first_cell[-1] + 1))
        sums = np.zeros((first_cell[-1] + 1, self.block_max.shape[1]), np.float32)
        full = np.flatnonzero(np.diff(starts))
        if len(full):
            sums[full] = np.add.reduceat(self.block_max[row], starts[full], axis=0)
        last = np.zeros(first_cell[-1], bool)
        last[first_cell[1:] - 1] = True
        reach = sums[:-1] + np.where(last[:, None], 0, sums[1:])
        for at in np.flatnonzero(reach.max(axis=1, initial=0) >= 1).tolist():
            text = int(np.searchsorted(first_cell, at, side="right")) - 1
            found = self.retrieve(sorted_counts(row[starts[at] : starts[at + 1 if last[at] else at + 2]])[0])
            start = bounds[text] + (at - first_cell[text]) * self.cell
            passage = words[start : min(start + 2 * self.cell, bounds[text + 1])] if found else words[:0]
            for item, score in found:
                question, answer = self.shared(passage, 2 * item), self.shared(passage, 2 * item + 1)
                overlaps = [o for o in (question, answer) if o is not None]
                if overlaps and min(overlaps) >= self.overlap:
                    yield text, self.ids[item], score, question, answer


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[int, str, str | None], ...], overlap: float, shingle_words: int) -> ItemIndex:
    return ItemIndex(items, overlap, shingle_words)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    question: str = "text",
    answer: str | None = None,
    overlap: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Benchmark items that occur in documents: ``(<key>, item_id, score, question_overlap, answer_overlap)``.

    An item occurs where a passage holds at least ``overlap`` of the word
    shingles of its question, and of its answer if it has one.  Items without
    words and null or empty texts match nothing.  A repeated row matches as often
    as it occurs; repeated items are reported once for each id.
    """
    spark = docs.sparkSession
    small_batches(spark)
    answers = F.col(answer) if answer else F.lit(None).cast("string")
    items = items.select(F.col(item).cast("long").alias("id"), F.col(question).alias("question"), answers.alias("answer"))
    items = items.where("id is not null and trim(concat(coalesce(question, ''), coalesce(answer, ''))) rlike '[^ \\t\\n\\r\\f\\x0B]'").distinct()
    # Each index has a bounded number of items, so what is shared with the executors stays small.
    parts = -(-items.count() // INDEX_ITEMS)
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = "id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        own = items.where(F.expr(f"pmod(xxhash64(id, question, answer), {parts}) = {part}")).collect()
        if not own:
            continue
        shared = spark.sparkContext.broadcast(tuple(sorted((tuple(r) for r in own), key=repr)))

        def search(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = _index(shared.value, overlap, shingle_words)
            for frame in frames:
                done, rows = 0, []
                for texts in text_batches(frame["text"], _BATCH_BYTES):
                    rows += [(done + n, *rest) for n, *rest in index.search(texts)]
                    done += len(texts)
                names = ["row", "item_id", "score", "question_overlap", "answer_overlap"]
                best = pd.DataFrame(rows, columns=names).sort_values("score", ascending=False)
                # An item in several passages of a row counts once, and rows that share a key count each.
                best = best.drop_duplicates(["row", "item_id"]).astype({"answer_overlap": float})
                best.insert(0, "id", frame["id"].iloc[best["row"].to_numpy(dtype=int)].to_numpy())
                yield best.drop(columns="row")

        found = found.union(source.mapInPandas(search, schema))
    return found.withColumnRenamed("id", key)
