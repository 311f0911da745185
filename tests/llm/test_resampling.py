"""Importance resampling against a direct computation; all texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from playpulse.llm.resampling import ngram_checksums, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ngrams(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [" ".join(words[i : i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_checksums_of_ngrams_come_from_two_prefixes():
    texts = ["", "One", "--", "a-b  C3\n\nÉté", "word " * 300, "x" * 100_000 + " y " + "z" * 5000, "\0\x7f", "end."]
    sums, owner, words = ngram_checksums([t.encode() for t in texts], 3)
    assert words.tolist() == [len(ngrams(t)[0]) for t in texts]
    for number, text in enumerate(texts):
        assert sorted(sums[owner == number].tolist()) == sorted(map(crc32, ngrams(text)[1]))
    assert [len(part) for part in ngram_checksums([], 3)] == [0, 0, 0]


def test_draw_equals_a_direct_computation(spark, documents):
    rng = random.Random(4)
    texts = [None, "", "?!", "Two words"] + [" ".join(rng.choice("alpha Beta gamma delta eps été".split()) + str(rng.randrange(9)) for _ in range(rng.randint(10, 60))) for _ in range(300)]
    target = [None, "alpha1 alpha2 beta3 alpha4", "alpha5 beta1"]
    own, wanted = Counter(), Counter()
    for counts, part in ((own, texts), (wanted, target)):
        for text in part:
            counts.update(crc32(g) % 10_000 for g in ngrams(text)[1])
    all_own, all_wanted = sum(own.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = {}
    for key, text in enumerate(texts, 1):
        buckets = [crc32(g) % 10_000 for g in ngrams(text)[1]]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_own / ((own[b] + 1) * all_wanted))) for b in buckets)
        share = (int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows[key] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    long = sorted((k for k, t in enumerate(texts, 1) if len(ngrams(t)[0]) >= 20), key=lambda k: (-rows[k][2], k))
    for rank, key in enumerate(long[: 5 * len(long) // 100], 1):
        rows[key][3] = rank
    found = resample(documents(texts), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == rows and len(found) == len(texts)


def test_empty_tables_and_repeated_rows(spark, documents):
    none = documents([]).select("text")
    assert resample(documents([]), none).count() == 0
    twice = documents(["word " * 30] * 40).selectExpr("if(doc_id > 38, null, 1L) AS doc_id", "text")
    rows = resample(twice, none).collect()
    assert len(rows) == 40 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
