"""The exact similarity join against a comparison of all pairs; all texts are made up."""

import random

import numpy as np

from playpulse.llm.similarity_join import TokenGroups, class_keys, similar_documents


def ngrams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else {tuple(words)} - {()}


def expected(texts):
    sets = {i: ngrams(t) for i, t in enumerate(texts, 1)}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and sets[i] and 100 * shared >= 90 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [f"n{rng.randrange(10**6)}"]
    return words


def test_groups_equal_a_comparison_of_all_pairs(spark, documents):
    rng = random.Random(12)
    texts = [None, "", " \n", "one two", "One\ttwo", "one two three"]
    for size in (12, 30, 70, 300, 3000):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        texts += [" ".join(edited(rng, base, rng.randint(0, max(1, size // 30)))) for _ in range(25)]
        # Half of each of these is a passage that many documents share.
        texts += [" ".join(base[: size // 2] + [f"v{rng.randrange(10**6)}" for _ in range(size // 2)]) for _ in range(10)]
    rows = similar_documents(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts) and len(rows) == len(texts)


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(1)
    for size in [*range(1, 60), 300, 5000]:
        for _ in range(20):
            tokens = rng.integers(0, 2**63, size, dtype=np.uint64)
            most = int(size / 0.9) - size
            more = int(rng.integers(0, most + 1))
            other = np.concatenate([tokens, rng.integers(0, 2**63, more, dtype=np.uint64)])
            assert 100 * size >= 90 * len(other) and set(class_keys(tokens, 90)) & set(class_keys(other, 90))


def test_opened_groups_hold_all_matches():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 80, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(80) > 0.04], rng.integers(0, 2**63, rng.integers(0, 5), dtype=np.uint64)])) for _ in range(90)]
    query, member = TokenGroups(sets[40:]).matches(sets[:60], 90)
    pairs = {(i, j) for i in range(60) for j in range(50) if 100 * (n := len(np.intersect1d(sets[i], sets[j + 40]))) >= 90 * (len(sets[i]) + len(sets[j + 40]) - n)}
    assert set(zip(query.tolist(), member.tolist(), strict=True)) == pairs


def test_a_group_larger_than_a_block_is_joined_whole(spark, documents):
    common = " ".join(f"w{i}" for i in range(100))
    rows = similar_documents(documents([f"{common} end{n}" for n in range(1200)])).collect()
    assert {r.component_id for r in rows} == {1} and len(rows) == 1200


def test_empty_table_and_null_keys(spark, documents):
    assert similar_documents(documents([])).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    assert [(r.doc_id, r.component_id) for r in similar_documents(rows).collect()] == [(4, 4), (4, 4)]
