"""Near-duplicate groups against a comparison of all pairs; all texts are made up."""

import random

from playpulse.llm import near_duplicates as module
from playpulse.llm.near_duplicates import near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected(texts, percent=85):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            shared = len(sets[i] & sets[j])
            if i < j and sets[i] and 100 * shared >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return group, sets


def test_groups_equal_a_comparison_of_all_pairs(spark, documents):
    rng = random.Random(3)

    def word():
        return "".join(rng.choice("abcdef") for _ in range(rng.randint(2, 7)))

    texts = [None, "", "  \n", "one two", "One\ttwo", "one two three"]
    for size in (20, 60, 400):
        base = [word() for _ in range(size)]
        texts.append(" ".join(base))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, size // 25)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(20_000))] * 2
    group, sets = expected(dict(enumerate(texts, 1)))
    rows = near_duplicates(documents(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_a_group_larger_than_a_block_is_joined_whole(spark, documents):
    common = " ".join(f"w{i}" for i in range(100))
    rows = near_duplicates(documents([f"{common} end{n}" for n in range(1200)])).collect()
    assert {r.component_id for r in rows} == {1} and len(rows) == 1200


def test_texts_that_share_a_line_are_not_compared_as_one_group(spark, documents, monkeypatch):
    compared = []

    def dealt_blocks(sets, groups, size):
        compared.extend(r["count"] for r in groups.groupBy("group").count().collect())
        return plain(sets, groups, size)

    plain = module.dealt_blocks
    monkeypatch.setattr(module, "dealt_blocks", dealt_blocks)
    line = " ".join(f"w{i}" for i in range(11))
    texts = [f"{line} " + " ".join(f"own{n}x{i}" for i in range(12)) for n in range(6000)]
    rows = near_duplicates(documents([*texts, f"{texts[700]} end"])).collect()
    assert {r.doc_id: r.component_id for r in rows if not r.kept} == {6001: 701}
    assert max(compared) < module.BLOCK


def test_empty_table_and_null_keys(spark, documents):
    assert near_duplicates(documents([])).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    assert [(r.doc_id, r.component_id) for r in near_duplicates(rows).collect()] == [(4, 4), (4, 4)]
