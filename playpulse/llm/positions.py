"""Gapless positions of rows in a global order, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(rows: DataFrame, folder: str, order: Sequence[Column], group: str) -> DataFrame:
    """Add ``position``, from 0 within each ``group`` by ``order``, and ``total``, the group's number of rows.

    Rows are dealt out by ranges of the order and stored sorted in ``folder``, a
    new one; a range then only needs the number of rows before it.  A group of
    any size is spread over many ranges.  Rows that tie in the whole order get
    neighbouring positions.  ``group`` must not be null.
    """
    ordered = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    # The upper bits of a place number its range, the lower ones count within it.
    stored = rows.sparkSession.read.parquet(folder).withColumn("range", F.shiftright("place", 33))
    runs = stored.groupBy(group, "range").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    own = Window.partitionBy(group)
    before = F.sum("n").over(own.orderBy("range")) - F.col("n")
    runs = runs.select(group, "range", (before - F.col("start")).alias("shift"), F.sum("n").over(own).alias("total"))
    placed = stored.join(runs, [group, "range"]).withColumn("position", F.col("place") + F.col("shift"))
    return placed.drop("range", "place", "shift")
