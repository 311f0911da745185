"""Shards of nearly equal size that keep equal texts together.

Longest-processing-time scheduling: units sorted by size, largest first, each go
to the shard with the least load so far, which a heap gives.  A unit is a group
of equal texts, or a bundle of small groups where there are more groups than
the driver should see; bundles are so small that shards still come out even.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.sources.workspace import new_run_dir

#: Groups with at least this fraction of all bytes are placed one by one, the others in as many bundles.
UNITS = 1 << 14
#: Rows that are numbered together.
NUMBERED_ROWS = 200_000


def longest_first(sizes: Iterable[tuple[str, int]], shards: int) -> dict[str, int]:
    """Shard of every ``(unit, size)``; ties go by name, then to the lower shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda item: (-item[1], item[0])):
        load, shard = loads[0]
        placed[unit] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def balanced_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into a shard: ``(<key>, size, text_crc32, shard, slot)``.

    A row's size is the UTF-8 length of its text (null: none) plus 1.  Equal
    texts share a shard, and null counts as a text of its own.  Slots number a
    shard's rows from 0 without gaps.  Every input row gives one output row,
    repeated and null keys included.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "shards")
    raw = F.encode(F.col(text), "UTF-8")
    rows = docs.select(
        F.col(key).alias("id"),
        (F.coalesce(F.octet_length(raw), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(raw, F.lit(b""))).alias("text_crc32"),
        F.coalesce(F.sha2(raw, 256), F.lit("null")).alias("group"),
    )
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    bundle = F.concat(F.lit("bundle "), F.expr(f"pmod(xxhash64(group), {UNITS})"))
    large = groups.where(F.col("bytes") * UNITS >= (total["bytes"] or 0)).select("group", F.col("group").alias("alone"))
    # Both kinds together are at most twice UNITS rows, whatever the input's size.
    unit = F.coalesce("alone", bundle)
    sizes = groups.join(F.broadcast(large), "group", "left").groupBy(unit.alias("unit")).agg(F.sum("bytes").alias("bytes"))
    placed = longest_first(((r["unit"], r["bytes"]) for r in sizes.collect()), shards)
    shard_of = F.broadcast(spark.createDataFrame(list(placed.items()), "unit string, shard int"))

    parts = -(-max(1, total["rows"]) // NUMBERED_ROWS)
    placed_rows = rows.join(F.broadcast(large), "group", "left").withColumn("unit", unit).join(shard_of, "unit")
    placed_rows = placed_rows.withColumn("part", F.expr(f"pmod(xxhash64(id, text_crc32), {parts})"))
    counts = placed_rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.expr("sum(n) OVER (PARTITION BY shard ORDER BY part) - n")
    starts = counts.select("shard", "part", before.alias("start"))
    within = F.expr("row_number() OVER (PARTITION BY shard, part ORDER BY id, text_crc32, group)")
    return placed_rows.withColumn("within", within).join(starts, ["shard", "part"]).select(
        F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")
    )
