"""Manifests against trees built by hand in Python; all rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from playpulse.llm.manifest import folded, merkle_manifest, record_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, digest string"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(leaves):
    """The root, and for each leaf the siblings left and right of its path."""
    proofs, members = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for node in run:
                step = "".join(leaves[i] for i in run if i < node), "".join(leaves[i] for i in run if i > node)
                for leaf in members[node]:
                    proofs[leaf].append(step)
        leaves, members = [digest(*(leaves[i] for i in run)) for run in runs], [sum((members[i] for i in run), []) for run in runs]
    return leaves[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources]
    subtrees = [tree([leaf_of(r) for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in subtrees])
    return {
        row[0]: (leaf_of(row), subroot, root, own + upper)
        for group, (subroot, proofs), upper in zip(groups, subtrees, above, strict=True)
        for row, own in zip(group, proofs, strict=True)
    }


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 2}, {None: 1, "": 3, "é": 4, "z": 10, "Z": 28, "b": 244}])
def test_manifest_equals_a_tree_built_by_hand(spark, sizes):
    places = [source for source, size in sizes.items() for _ in range(size)]
    texts = [None, "", "line\nbreak", "naïve – text", "same"]
    rows = [((n * 7919) % 1009 - 50, source, None if n % 4 else "en", n % 3 or None, texts[n % 5], "x", "y") for n, source in enumerate(places)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle_manifest(table, keep=["digest"]).withColumn("folded", folded(F.col("leaf"), F.col("steps"))).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.folded == r.root and r.digest == "y" for r in found)


def test_changed_row_does_not_lead_to_the_root(spark):
    table = spark.createDataFrame([(n, "a", "en", 5, f"text {n}", "", "") for n in range(12)], SCHEMA)
    changed = table.withColumn("present", record_digest([F.when(F.col("doc_id") == 7, "other").otherwise(F.col(c)) if c == "text" else F.col(c) for c in FIELDS]))
    found = merkle_manifest(changed, keep=["present"]).where(folded(F.col("present"), F.col("steps")) != F.col("root"))
    assert [r.doc_id for r in found.collect()] == [7]


def test_empty_table_repeated_rows_and_null_keys(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a", None, None, None, "", ""), (None, "a", None, None, "t", "", ""), (3, "a", None, None, "t", "", ""), (3, "a", None, None, "t", "", "")]
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA)).withColumn("folded", folded(F.col("leaf"), F.col("steps"))).collect()
    assert len(found) == 4 and len({r.root for r in found}) == 1 and all(r.folded == r.root for r in found)
