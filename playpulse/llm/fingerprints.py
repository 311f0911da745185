"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every word shingle is hashed once.  The hash's top byte is its bin, and a bin
keeps its least hash.  An empty bin copies a full one, chosen by a fixed order
of its own, so that two texts borrow from the same bin whenever they can
(optimal densification).  Four bits of every bin are kept.  All steps are
Spark SQL expressions on one row; nothing is exploded or shuffled.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 256
BITS = 4
_PER_LONG = 64 // BITS
_TOP_BYTE = -(1 << 56)
#: The first bins that an empty bin tries; then it takes the full bin with the least hash.
_TRIES = 4


def _is_empty(value: Column) -> Column:
    """An empty bin holds the greatest hash that fits into it."""
    return value.bitwiseOR(F.lit(_TOP_BYTE)) == F.lit(-1)


def with_fingerprint(docs: DataFrame, text: str, name: str, shingle_words: int = 5) -> DataFrame:
    """Add column ``name``: the fingerprint of column ``text``, 16 longs of 16 bins each.

    Words are separated by white space and lower-cased.  A text with fewer than
    ``shingle_words`` words counts as one shingle; a null text or one without
    words gets an empty array.  Equal texts get equal fingerprints.
    """
    order = random.Random(11)
    tries = [F.array(*[F.lit(order.randrange(BINS)) for _ in range(BINS)]) for _ in range(_TRIES)]
    bounds = F.expr(f"transform(sequence(-{BINS // 2}L, {BINS // 2 - 1}L), b -> shiftleft(b, 56) | {(1 << 56) - 1}L)")
    # Names that no input column can have clashed with are dropped at the end.
    words, hashes, bins, full = (f"{name}: {part}" for part in ("words", "hashes", "bins", "full"))

    trimmed = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"^\s+|\s+$", "")
    split = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))
    out = docs.withColumn(words, F.transform(split, lambda w: F.xxhash64(w)))

    count = F.size(words)
    starts = F.sequence(F.lit(0), F.greatest(count - shingle_words, F.lit(0)))
    shingle = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + step) for step in range(shingle_words)]))
    with_bounds = F.sort_array(F.concat(shingle, bounds))
    out = out.withColumn(hashes, F.when(count > 0, with_bounds))

    def opens_bin(value: Column, i: Column) -> Column:
        return (i == 0) | (F.shiftright(value, 56) != F.shiftright(F.get(hashes, i - 1), 56))

    out = out.withColumn(bins, F.filter(hashes, opens_bin)).withColumn(full, F.filter(bins, lambda v: ~_is_empty(v)))

    def filled(value: Column, i: Column) -> Column:
        donors = [F.get(bins, F.get(places, i)) for places in tries]
        least = F.array_min(F.transform(full, lambda v: F.struct(F.xxhash64(i, F.shiftright(v, 56)).alias("order"), v.alias("value"))))
        donor = F.coalesce(*[F.when(~_is_empty(d), d) for d in donors], least["value"])
        return F.when(_is_empty(value), F.xxhash64(donor, i)).otherwise(value).bitwiseAND(F.lit((1 << BITS) - 1))

    low = f"{name}: low"
    out = out.withColumn(low, F.when(F.size(full) > 0, F.transform(bins, filled)))

    def pack(start: Column) -> Column:
        part = F.slice(low, start, F.lit(_PER_LONG))
        return F.aggregate(part, F.lit(0).cast("long"), lambda packed, v: F.shiftleft(packed, BITS).bitwiseOR(v))

    packed = F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(_PER_LONG)), pack)
    out = out.withColumn(name, F.when(F.size(low) > 0, packed).otherwise(F.array().cast("array<bigint>")))
    return out.drop(words, hashes, bins, full, low)


def similarity(left: Column, right: Column) -> Column:
    """Estimated shingle similarity of two fingerprints, 0 to 1.

    Unequal bins agree in their low bits by chance once in 16 times; the
    estimate is corrected for that.  Two texts without words count as alike, and
    a text without words is unlike any other.  Null if a fingerprint is null.
    """
    ones = F.lit(int("1" * (64 // BITS), 16))

    def differing(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(ones))

    unequal = F.aggregate(F.zip_with(left, right, differing), F.lit(0), lambda total, n: total + n)
    chance = 1 / 2**BITS
    corrected = (1 - unequal / BINS - chance) / (1 - chance)
    both_full = (F.size(left) > 0) & (F.size(right) > 0)
    return F.when(left.isNull() | right.isNull(), None).when(both_full, F.greatest(F.lit(0.0), corrected)).otherwise((left == right).cast("double"))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as text, one hexadecimal digit for each bin."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 16, "0")), "")
