"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a group are the leaves of a tree, and the roots of all groups are
the leaves of one more.  Every node is labelled with the interval of leaf
positions that it covers.  An interval lies inside those of its ancestors, so a
join on the interval's bucket of the next level attaches a parent, and what the
parent covers beside the node itself are the node's siblings.  Proofs grow from
the roots down: a node takes over its parent's, which moves far fewer rows than
joining every leaf with each of its ancestors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.positions import with_positions
from playpulse.sources.workspace import new_run_dir

#: Neighbouring nodes under one parent.
FANOUT = 3
#: Levels that are made together.
STEP = 4
_CHILDREN = "array<struct<first: bigint, last: bigint, digest: string>>"
_STEPS = "array<struct<left: string, right: string>>"


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's fields, each as its UTF-8 length, a colon and its text; null is a hyphen."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and the siblings of its proof lead to."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof in their order."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _tree_levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes of all trees, one table a level; ``leaves`` has ``tree, first, last, total, digest``.

    ``STEP`` levels at a time are made from groups of neighbours that they join whole.
    """
    spark = leaves.sparkSession
    levels = [leaves]
    most = leaves.agg(F.max("total")).first()[0] or 0
    while FANOUT ** (len(levels) - 1) < most:
        done = len(levels) - 1
        width = FANOUT ** (done + STEP)
        # Trees whose last level was a single node are complete.
        nodes = levels[-1].where(F.col("total") > FANOUT**done).withColumn("bucket", F.expr(f"first div {width}L"))
        lowest = F.sort_array(F.collect_list(F.struct("first", "last", "digest"))).alias("level0")
        grown = nodes.groupBy("tree", "bucket", "total").agg(lowest)
        for step in range(1, STEP + 1):
            grown = grown.withColumn(f"level{step}", _parents(f"level{step - 1}"))
        made = F.concat(*[_labelled(f"level{step}", done + step) for step in range(1, STEP + 1)])
        # A single node has no parent.
        made = grown.select("tree", "total", F.explode(made).alias("made")).where(F.col("total") > F.pow(F.lit(FANOUT), F.col("made.level") - 1))
        path = f"{folder}/{done}"
        made.select("tree", "total", "made.level", "made.node.*").write.partitionBy("level").parquet(path)
        stored = spark.read.parquet(path)
        levels += [stored.where(F.col("level") == level).drop("level") for level in range(done + 1, done + STEP + 1) if FANOUT ** (level - 1) < most]
    return levels


def _labelled(nodes: str, level: int) -> Column:
    return F.transform(nodes, lambda node: F.struct(F.lit(level).alias("level"), node.alias("node")))


def _parents(nodes: str) -> Column:
    """The parents of a sorted array of neighbouring nodes."""

    def parent(i: Column) -> Column:
        children = F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT))
        children = F.transform(children, lambda c: F.struct(c["first"].alias("first"), c["last"].alias("last"), c["digest"].alias("digest")))
        last = F.element_at(children, -1)["last"]
        digest = F.sha2(F.array_join(children["digest"], ""), 256)
        return F.struct(children[0]["first"].alias("first"), last.alias("last"), digest.alias("digest"), children.alias("children"))

    return F.transform(F.sequence(F.lit(0), F.expr(f"(size({nodes}) - 1) div {FANOUT}").cast("int")), parent)


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, height, last, digest`` of the node that covers all leaves of its tree."""
    out = None
    for height, nodes in enumerate(levels):
        roots = nodes.where("first = 0 AND last = total").select("tree", F.lit(height).alias("height"), "last", "digest")
        out = roots if out is None else out.union(roots)
    return out


def _with_proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with ``steps``, their siblings from the bottom up, and ``roots``.

    ``roots`` has ``tree, height, last, steps, roots``: what lies above each tree.
    """
    above = None
    for level in reversed(range(len(levels))):
        width = FANOUT ** (level + 1)
        # A root has no parent in its tree; an entry without children takes its place.
        ends = roots.where(F.col("height") == level).select(
            "tree", F.lit(0).cast("long").alias("first"), "last", F.lit(None).cast(_CHILDREN).alias("children"), "steps", "roots"
        )
        parents = ends if above is None else above.select(ends.columns).union(ends)
        parents = parents.select(
            "tree", F.expr(f"first div {width}L").alias("bucket"), F.struct("first", "last", "children", "steps", "roots").alias("parent")
        )
        nodes = levels[level].withColumn("bucket", F.expr(f"first div {width}L")).join(parents, ["tree", "bucket"])
        nodes = nodes.where("parent.first <= first AND last <= parent.last")
        left = F.expr("array_join(filter(parent.children, c -> c.last <= first).digest, '')").alias("left")
        right = F.expr("array_join(filter(parent.children, c -> c.first >= last).digest, '')").alias("right")
        step = F.when(F.col("parent.children").isNull(), F.array().cast(_STEPS)).otherwise(F.array(F.struct(left, right)))
        above = nodes.withColumns({"steps": F.concat(step, "parent.steps"), "roots": F.col("parent.roots")}).drop("bucket", "parent")
    return above


def merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "source",
    key: str = "doc_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Digest and proof of every row: ``(<key>, <keep>, leaf, subroot, root, steps)``.

    Leaves ascend by ``key`` within each ``group``, nulls first; every three
    neighbours have one parent, also a last one or two, until one node is left.
    The groups' roots, null first and then by their UTF-8 bytes, are joined the
    same way.  ``steps`` holds the siblings left and right of the path from the
    leaf to the root.  Columns named in ``keep`` are passed on.  Rows that repeat
    a key are ordered by their digest; an empty table gives no row.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "manifest")
    # A hyphen sorts before an equals sign, so null comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaf = record_digest([F.col(name) for name in fields])
    kept = F.struct(F.col(key).alias("key"), *[F.col(name).alias(f"kept{n}") for n, name in enumerate(keep)])
    docs.select(tree.alias("tree"), leaf.alias("digest"), kept.alias("row")).write.parquet(f"{folder}/digests")

    def as_leaves(rows: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
        placed = with_positions(rows, f"{folder}/{name}", order, "tree")
        return placed.withColumnRenamed("position", "first").withColumn("last", F.col("first") + 1)

    leaves = as_leaves(spark.read.parquet(f"{folder}/digests"), "leaves", [F.col("row.key"), F.col("digest")])
    levels = _tree_levels(leaves, f"{folder}/nodes")
    subroots = _roots(levels).select(F.lit("all").alias("tree"), F.col("tree").alias("member"), "height", F.col("last").alias("size"), "digest")

    top_levels = _tree_levels(as_leaves(subroots, "subroots", [F.col("member")]), f"{folder}/top_nodes")
    top = _roots(top_levels).withColumns({"steps": F.array().cast(_STEPS), "roots": F.array("digest")})
    ends = _with_proofs(top_levels, top).select(
        F.col("member").alias("tree"), "height", F.col("size").alias("last"), "steps", F.concat(F.array("digest"), "roots").alias("roots")
    )
    ends.write.parquet(f"{folder}/ends")

    return _with_proofs(levels, spark.read.parquet(f"{folder}/ends")).select(
        F.col("row.key").alias(key),
        *[F.col(f"row.kept{n}").alias(name) for n, name in enumerate(keep)],
        F.col("digest").alias("leaf"),
        F.col("roots")[0].alias("subroot"),
        F.col("roots")[1].alias("root"),
        "steps",
    )
