"""Saved load cursors (high-water marks of ``updated_at``) per asset.

A cursor is a scan filter, not Spark's event-time watermark: an incremental
run reads rows with ``updated_at`` above the cursor less a look-back.  The
cursor table holds one row per asset, so reading it brings one value to the
driver, and that value becomes a literal the Parquet scan can push down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.sources.schemas import LOAD_STATE_SCHEMA
from playpulse.sources.tables import read_or_empty


def get_watermark(state: DataFrame, asset_key: str) -> int:
    """The asset's saved cursor in epoch ms; 0 when the row or table is absent."""
    row = state.where(F.col("asset_key") == asset_key).agg(
        F.coalesce(F.max("last_updated_at"), F.lit(0)).alias("c")
    ).first()
    return int(row["c"])


def lower_bound(state: DataFrame, asset_key: str, lookback_ms: int) -> int:
    """max(0, cursor - lookback): rows must have updated_at above it to load."""
    return max(0, get_watermark(state, asset_key) - lookback_ms)


def incremental_slice(df: DataFrame, bound_ms: int, version: str = "updated_at") -> DataFrame:
    """Rows with ``version`` above the bound; NULL versions are never loaded."""
    return df.where(F.col(version) > F.lit(bound_ms))


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, LOAD_STATE_SCHEMA)


def write_state(spark: SparkSession, path: str, cursors: dict[str, int]) -> None:
    """Replace the whole cursor table, one row and one stored partition per asset."""
    rows = [(k, int(v)) for k, v in sorted(cursors.items())]
    spark.createDataFrame(rows, LOAD_STATE_SCHEMA).coalesce(1).write.mode("overwrite").partitionBy("asset_key").parquet(path)


def save_cursor(spark: SparkSession, path: str, asset_key: str, value: int) -> None:
    """Store one asset's cursor and leave the others alone, so that loads of different assets can run at once."""
    row = spark.createDataFrame([(asset_key, int(value))], LOAD_STATE_SCHEMA).coalesce(1)
    row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("asset_key").parquet(path)


def state_as_dict(state: DataFrame) -> dict[str, int]:
    """The cursor table as {asset: cursor}; one small row per asset."""
    return {r["asset_key"]: int(r["last_updated_at"]) for r in state.collect()}


def advance_watermark(spark: SparkSession, path: str, asset_key: str, batch_max: int | None) -> int:
    """Move the asset's cursor to max(current, batch_max); never backwards.

    ``batch_max`` None (an empty batch) leaves the cursor where it is.
    """
    current = state_as_dict(read_state(spark, path))
    old = current.get(asset_key, 0)
    new = old if batch_max is None else max(old, int(batch_max))
    if new > old or asset_key not in current:
        save_cursor(spark, path, asset_key, new)
    return new


# Arrival cursors: how far into the append-only landing table a loader has
# read, per topic partition.  Arrival order increases within a partition, so
# later runs scan only newer messages; the Parquet min/max statistics of
# arrival_seq let the scan skip older row groups.

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("last_arrival_seq", T.LongType()),
        T.StructField("run", T.LongType()),
        T.StructField("lowest_bound", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Arrivals:
    """What earlier runs read: the last arrival_seq of each topic partition, how
    many runs there were, and the lowest version bound that all of them applied."""

    last: dict
    runs: int = 0
    lowest_bound: int = 0


def read_arrivals(spark: SparkSession, path: str) -> Arrivals:
    """The saved arrival cursors; none when nothing was read yet."""
    rows = read_or_empty(spark, path, ARRIVALS_SCHEMA).collect()
    if not rows:
        return Arrivals({})
    return Arrivals({r["topic_partition"]: int(r["last_arrival_seq"]) for r in rows}, rows[0]["run"], rows[0]["lowest_bound"])


def write_arrivals(spark: SparkSession, path: str, arrivals: Arrivals) -> None:
    ordered = sorted(arrivals.last.items(), key=lambda kv: (kv[0] is None, kv[0] or 0))
    rows = [(p, int(v), arrivals.runs, arrivals.lowest_bound) for p, v in ordered]
    spark.createDataFrame(rows, ARRIVALS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def after_arrivals(landing: DataFrame, arrivals: dict) -> DataFrame:
    """Landing rows that arrived after the saved arrival cursors.

    Partitions without a cursor are read in full.
    """
    if not arrivals:
        return landing
    part, seq = F.col("topic_partition"), F.col("arrival_seq")
    known = [p for p in arrivals if p is not None]
    newer = part.isNotNull() & ~part.isin(known) if known else part.isNotNull()
    for p in known:
        newer = newer | ((part == F.lit(p)) & (seq > F.lit(arrivals[p])))
    if None in arrivals:
        newer = newer | (part.isNull() & (seq > F.lit(arrivals[None])))
    else:
        newer = newer | part.isNull()
    return landing.where(newer)


def merged_arrivals(old: dict, scanned: DataFrame) -> dict:
    """Old cursors moved forward to the greatest arrival_seq seen per partition."""
    out = dict(old)
    for r in scanned.groupBy("topic_partition").agg(F.max("arrival_seq").alias("m")).collect():
        if r["m"] is not None:
            out[r["topic_partition"]] = max(int(r["m"]), out.get(r["topic_partition"], int(r["m"])))
    return out
