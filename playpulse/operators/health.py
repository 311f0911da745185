"""Pipeline health: data checks, row counts, cursor lag, event mix, newest rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.time import epoch_ms_to_ts

LAG_IN_SYNC_SEC = 60


def check_not_null(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """(column_name, check_name, failures, passed): NULL count per column, one pass."""
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    rows = [nulls.select(F.lit(c).alias("column_name"), F.lit("not_null").alias("check_name"), F.col(c).alias("failures")) for c in cols]
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("failures") == 0)


def check_unique(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """(column_name, check_name, failures, passed): repeated non-NULL values per column.

    Failures are non-NULL values minus distinct non-NULL values, computed as
    the surplus of repeated keys after a group-by, which combines partially
    before its shuffle.
    """
    rows = []
    for c in cols:
        surplus = (
            df.where(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("failures"))
        )
        rows.append(surplus.select(F.lit(c).alias("column_name"), F.lit("unique").alias("check_name"), "failures"))
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("failures") == 0)


def staging_checks(
    df: DataFrame, not_null: tuple[str, ...] = ("event_id", "user_id"), unique: tuple[str, ...] = ("event_id",)
) -> DataFrame:
    """The staging table's data checks, one row per check."""
    return check_not_null(df, not_null).unionByName(check_unique(df, unique))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(tbl, rows) for every named table; an empty table gives 0."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("tbl"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def watermark_lag(state: DataFrame, in_sync_sec: int = LAG_IN_SYNC_SEC) -> DataFrame:
    """Each cursor as a UTC time, its lag behind the newest cursor, and a status."""
    newest = state.agg(F.max("last_updated_at").alias("_newest"))
    last = F.col("last_updated_at")
    lag = (F.col("_newest") - last).cast("double") / 1000.0
    status = (
        F.when(last <= 0, F.lit("Not started yet"))
        .when(F.col("lag_sec") < in_sync_sec, F.lit("in sync"))
        .otherwise(F.concat(F.floor(F.col("lag_sec") / 60).cast("long").cast("string"), F.lit("m behind")))
    )
    return (
        state.crossJoin(F.broadcast(newest))
        .select(
            "asset_key",
            "last_updated_at",
            F.when(last > 0, epoch_ms_to_ts(last)).alias("watermark_ts"),
            lag.alias("lag_sec"),
        )
        .withColumn("status", status)
    )


def event_distribution(ev: DataFrame) -> DataFrame:
    """(event_name, cnt), most frequent first."""
    return (
        ev.groupBy("event_name")
        .agg(F.count(F.lit(1)).cast("long").alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("event_name").asc_nulls_last())
    )


def latest_events(ev: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` most recently updated rows, ties by event_id (a top-n report)."""
    return ev.orderBy(F.col("updated_at").desc_nulls_last(), F.col("event_id").asc_nulls_last()).limit(n)


# Expected-result SQL for DuckDB, over the tables registered as views under their names,
# written from the definitions; the tests compare the operators with it.

STAGING_CHECKS_SQL = """
SELECT 'event_id' AS column_name, 'not_null' AS check_name, COUNT(*) FILTER (WHERE event_id IS NULL)::BIGINT AS failures
FROM staged_game_events
UNION ALL SELECT 'event_id', 'unique', (COUNT(event_id) - COUNT(DISTINCT event_id))::BIGINT FROM staged_game_events
UNION ALL SELECT 'user_id', 'not_null', COUNT(*) FILTER (WHERE user_id IS NULL)::BIGINT FROM staged_game_events
"""
STAGING_CHECKS_SQL = "SELECT *, failures = 0 AS passed FROM (" + STAGING_CHECKS_SQL + ")"

WATERMARK_LAG_SQL = """
WITH s AS (SELECT asset_key, last_updated_at, (MAX(last_updated_at) OVER () - last_updated_at)::DOUBLE / 1000 AS lag_sec
           FROM load_state)
SELECT asset_key, last_updated_at, CASE WHEN last_updated_at > 0 THEN epoch_ms(last_updated_at) END AS watermark_ts,
  lag_sec,
  CASE WHEN last_updated_at <= 0 THEN 'Not started yet' WHEN lag_sec < 60 THEN 'in sync'
       ELSE floor(lag_sec / 60)::BIGINT::VARCHAR || 'm behind' END AS status
FROM s
"""

EVENT_DISTRIBUTION_SQL = "SELECT event_name, COUNT(*)::BIGINT AS cnt FROM staged_game_events GROUP BY event_name"

LATEST_EVENTS_SQL = (
    "SELECT * FROM staged_game_events ORDER BY updated_at DESC NULLS LAST, event_id ASC LIMIT 1000"
)

PENDING_RAW_ROWS_SQL = """
WITH c AS (
  SELECT GREATEST(0, COALESCE(MAX(last_updated_at) FILTER (WHERE asset_key = 'staging.game_events'), 0) - 300000) AS b
  FROM load_state)
SELECT r.* FROM raw_game_events r CROSS JOIN c WHERE r.updated_at > c.b
"""
