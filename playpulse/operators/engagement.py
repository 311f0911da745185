"""Active-player counts over rolling windows, exact and sketched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.numeric import ratio_or_zero
from playpulse.operators.users import SESSION_START, dated_active_days

WEEK_DAYS = 7
MONTH_DAYS = 30
# log2 of the HLL sketch's bucket count: 2^14 buckets give about 0.8 % relative
# standard error and stay exact (list mode) for small days.
SKETCH_LG_K = 14


def rolling_active_users(ev: DataFrame, week: int = WEEK_DAYS, month: int = MONTH_DAYS) -> DataFrame:
    """DAU, WAU and MAU for every calendar day between the first and last active day.

    Exact distinct counts without expanding every player-day into the 7 or 30
    days it covers: each player-day covers the days up to the player's next
    active day (or the window length, if sooner), so coverage intervals never
    overlap and a +1/-1 difference series summed over the calendar counts each
    player once.  Work is linear in player-days; only the per-day series is
    ordered globally.
    """
    days = dated_active_days(ev)
    nxt = F.lead("active_date").over(Window.partitionBy("user_id").orderBy("active_date"))
    spans = days.select("active_date", nxt.alias("next_day"))

    def ends(k: int):
        reach = F.date_add(F.col("active_date"), k)
        return F.least(reach, F.coalesce(F.col("next_day"), reach))

    marks = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("active_date").alias("day"), F.lit(1).alias("w"), F.lit(1).alias("m")),
                F.struct(ends(week).alias("day"), F.lit(-1).alias("w"), F.lit(0).alias("m")),
                F.struct(ends(month).alias("day"), F.lit(0).alias("w"), F.lit(-1).alias("m")),
            )
        ).alias("x")
    ).select("x.*")
    deltas = marks.groupBy("day").agg(F.sum("w").alias("dw"), F.sum("m").alias("dm"))
    dau = days.groupBy(F.col("active_date").alias("day")).agg(F.count(F.lit(1)).cast("long").alias("dau"))
    calendar = days.agg(F.min("active_date").alias("lo"), F.max("active_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    series = (
        calendar.join(deltas, "day", "left")
        .join(dau, "day", "left")
        .select(
            F.col("day").alias("event_date"),
            F.coalesce("dau", F.lit(0).cast("long")).alias("dau"),
            F.sum(F.coalesce("dw", F.lit(0))).over(running).cast("long").alias("wau"),
            F.sum(F.coalesce("dm", F.lit(0))).over(running).cast("long").alias("mau"),
        )
    )
    return series.withColumn("stickiness", ratio_or_zero("dau", "mau"))


def daily_user_sketches(ev: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """(event_date, sketch): a mergeable HLL sketch of session-starting players per day.

    Sketches from separate batches or partitions of the data combine with
    :func:`merge_sketches`, so daily counts can be maintained incrementally.
    """
    active_user = F.when(F.col("event_name") == SESSION_START, F.col("user_id"))
    return ev.groupBy("event_date").agg(F.hll_sketch_agg(active_user, lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Union sketches that share an event_date (for example from two batches)."""
    return sketches.groupBy("event_date").agg(F.hll_union_agg("sketch", True).alias("sketch"))


def approx_daily_active_users(ev: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate DAU per event_date (NULL date included) from the HLL sketches.

    A sketch that was built row by row estimates by its history, which depends on
    row order; its union with itself estimates by its registers alone.
    """
    return daily_user_sketches(ev, lg_k).select(
        "event_date", F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).cast("double").alias("dau_estimate")
    )


# Expected-result SQL for DuckDB, over the tables registered as views under their names,
# written from the definitions; the tests compare the operators with it.

ROLLING_ACTIVE_USERS_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, event_date AS d FROM staged_game_events
  WHERE event_name = 'session_start' AND event_date IS NOT NULL),
cal AS (SELECT UNNEST(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY))::DATE AS day FROM active),
w AS (
  SELECT c.day,
    COUNT(DISTINCT a.user_id) FILTER (WHERE a.d = c.day) AS dau,
    COUNT(DISTINCT a.user_id) FILTER (WHERE a.d >= c.day - 6) AS wau,
    COUNT(DISTINCT a.user_id) AS mau
  FROM cal c LEFT JOIN active a ON a.d BETWEEN c.day - 29 AND c.day GROUP BY c.day)
SELECT day AS event_date, dau::BIGINT AS dau, wau::BIGINT AS wau, mau::BIGINT AS mau,
  CASE WHEN mau = 0 THEN 0.0 ELSE dau::DOUBLE / mau::DOUBLE END AS stickiness
FROM w
"""
