"""The three marts: daily KPIs, daily level funnel and churn by install cohort.

Distinct-user counts are computed in two aggregation levels - first per
(group, user), then per group - instead of ``count(DISTINCT ...)`` with
filters, which Spark would plan with a row-multiplying ``Expand``.  Both levels
combine partially inside map tasks, which also tames a very active player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.numeric import half_up_pct, ratio_or_zero
from playpulse.operators.users import (
    AD,
    LEVEL_COMPLETE,
    LEVEL_START,
    PURCHASE,
    REGISTER,
    SESSION_END,
    SESSION_START,
    dated_active_days,
    latest_date,
    user_installs,
)
from playpulse.sources.schemas import REVENUE_SUM_TYPE

CHURN_HORIZONS = (1, 7, 30)


def _user_day_facts(ev: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys..., user): the flags and partial sums the KPI marts need."""
    name = F.col("event_name")
    rev = F.col("revenue_usd")
    dur = F.col("duration_sec")
    timed_end = (name == SESSION_END) & (dur > 0)
    return ev.groupBy(*keys, "user_id").agg(
        F.count_if(name == SESSION_START).alias("sessions"),
        F.max(name == REGISTER).alias("registered"),
        F.max(name == PURCHASE).alias("paid"),
        F.sum(F.when(name == PURCHASE, rev)).alias("iap"),
        F.sum(F.when(name == AD, rev)).alias("ad"),
        F.sum(F.when(name.isin(PURCHASE, AD), rev)).alias("total"),
        F.sum(F.when(timed_end, dur.cast("long"))).alias("dur_sum"),
        F.count_if(timed_end).alias("dur_n"),
    )


def daily_kpis(ev: DataFrame) -> DataFrame:
    """One row per event_date (NULL date included): users, sessions, revenue, ratios."""
    facts = _user_day_facts(ev, ["event_date"])
    per_day = facts.groupBy("event_date").agg(
        F.count_if(F.col("sessions") > 0).cast("long").alias("dau"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.count_if("registered").cast("long").alias("new_users"),
        F.count_if("paid").cast("long").alias("payers"),
        F.sum("iap").cast(REVENUE_SUM_TYPE).alias("iap_revenue_usd"),
        F.sum("ad").cast(REVENUE_SUM_TYPE).alias("ad_revenue_usd"),
        F.sum("total").cast(REVENUE_SUM_TYPE).alias("total_revenue_usd"),
        F.sum("dur_sum").alias("dur_sum"),
        F.sum("dur_n").alias("dur_n"),
    )
    return per_day.select(
        "event_date",
        "dau",
        "sessions",
        "new_users",
        "payers",
        "iap_revenue_usd",
        "ad_revenue_usd",
        "total_revenue_usd",
        ratio_or_zero("total_revenue_usd", "dau").alias("arpdau"),
        ratio_or_zero("iap_revenue_usd", "payers").alias("arppu"),
        ratio_or_zero("sessions", "dau").alias("sessions_per_user"),
        F.coalesce(ratio_or_zero("dur_sum", "dur_n"), F.lit(0.0)).alias("avg_session_duration_sec"),
    )


def segment_daily_kpis(ev: DataFrame) -> DataFrame:
    """Daily users, sessions, payers and revenue per (date, platform, country) of the event."""
    keys = ["event_date", "platform", "country"]
    facts = _user_day_facts(ev, keys)
    return facts.groupBy(*keys).agg(
        F.count_if(F.col("sessions") > 0).cast("long").alias("dau"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.count_if("registered").cast("long").alias("new_users"),
        F.count_if("paid").cast("long").alias("payers"),
        F.sum("total").cast(REVENUE_SUM_TYPE).alias("total_revenue_usd"),
    )


def app_version_daily_kpis(ev: DataFrame) -> DataFrame:
    """Release health: daily users, sessions, payers and revenue per app version.

    A player who used two versions on one day counts once in each; revenue
    adds up to the daily total.
    """
    keys = ["event_date", "app_version"]
    facts = _user_day_facts(ev, keys)
    per = facts.groupBy(*keys).agg(
        F.count_if(F.col("sessions") > 0).cast("long").alias("dau"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.count_if("paid").cast("long").alias("payers"),
        F.sum("total").cast(REVENUE_SUM_TYPE).alias("total_revenue_usd"),
    )
    return per.withColumn("arpdau", ratio_or_zero("total_revenue_usd", "dau"))


def session_length_histogram(ev: DataFrame, bucket_sec: int = 60) -> DataFrame:
    """Finished sessions per platform and length bucket (whole minutes by default)."""
    ends = ev.where((F.col("event_name") == SESSION_END) & (F.col("duration_sec") > 0))
    bucket = F.floor(F.col("duration_sec") / F.lit(bucket_sec)).cast("int")
    return (
        ends.groupBy("platform", bucket.alias("length_bucket"))
        .agg(F.count(F.lit(1)).cast("long").alias("sessions"))
        .withColumn("bucket_start_sec", (F.col("length_bucket") * F.lit(bucket_sec)).cast("int"))
        .select("platform", "length_bucket", "bucket_start_sec", "sessions")
    )


def level_attempts(ev: DataFrame) -> DataFrame:
    """Per level over all days: attempts, players, wins and the mean attempt length.

    An attempt is a level_complete row, won or failed; a high attempt count
    per player and a low win share point at a level that is too hard.
    """
    done = ev.where((F.col("event_name") == LEVEL_COMPLETE) & F.col("level").isNotNull())
    dur = F.col("duration_sec")
    per_user = done.groupBy("level", "user_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("result") == "win").alias("wins"),
        F.sum(F.when(dur > 0, dur.cast("long"))).alias("dur_sum"),
        F.count_if(dur > 0).alias("dur_n"),
    )
    per_level = per_user.groupBy("level").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.count(F.lit(1)).cast("long").alias("players"),
        F.sum("wins").cast("long").alias("wins"),
        F.sum("dur_sum").alias("dur_sum"),
        F.sum("dur_n").alias("dur_n"),
    )
    return per_level.select(
        "level",
        "attempts",
        "players",
        "wins",
        ratio_or_zero("wins", "attempts").alias("win_share"),
        ratio_or_zero("attempts", "players").alias("attempts_per_player"),
        F.coalesce(ratio_or_zero("dur_sum", "dur_n"), F.lit(0.0)).alias("avg_attempt_sec"),
    )


def hourly_activity(ev: DataFrame) -> DataFrame:
    """Session starts and distinct players per UTC weekday (1 = Sunday) and hour of day."""
    starts = ev.where((F.col("event_name") == SESSION_START) & F.col("event_ts").isNotNull())
    keyed = starts.select(
        F.dayofweek("event_ts").alias("weekday"), F.hour("event_ts").alias("hour"), "user_id"
    )
    per_user = keyed.groupBy("weekday", "hour", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("weekday", "hour").agg(
        F.sum("n").cast("long").alias("sessions"), F.count(F.lit(1)).cast("long").alias("players")
    )


def level_funnel_daily(ev: DataFrame) -> DataFrame:
    """Per (date, level): distinct users who started, completed, won and failed."""
    name = F.col("event_name")
    done = name == LEVEL_COMPLETE
    per_user = (
        ev.where(name.isin(LEVEL_START, LEVEL_COMPLETE) & F.col("level").isNotNull())
        .groupBy("event_date", "level", "user_id")
        .agg(
            F.max(name == LEVEL_START).alias("started"),
            F.max(done).alias("completed"),
            F.max(done & (F.col("result") == "win")).alias("won"),
            F.max(done & (F.col("result") == "fail")).alias("failed"),
        )
    )
    counts = per_user.groupBy("event_date", "level").agg(
        F.count_if("started").cast("long").alias("level_start_users"),
        F.count_if("completed").cast("long").alias("level_complete_users"),
        F.count_if(F.coalesce("won", F.lit(False))).cast("long").alias("win_users"),
        F.count_if(F.coalesce("failed", F.lit(False))).cast("long").alias("fail_users"),
    )
    return counts.select(
        "event_date",
        "level",
        "level_start_users",
        "level_complete_users",
        "win_users",
        "fail_users",
        ratio_or_zero("level_complete_users", "level_start_users").alias("completion_rate"),
        ratio_or_zero("win_users", F.col("win_users") + F.col("fail_users")).alias("win_rate"),
    )


def churn_daily(ev: DataFrame, horizons: tuple[int, ...] = CHURN_HORIZONS) -> DataFrame:
    """Per install cohort: installs, users active exactly N days later, churn %.

    One join of installs to active days, filtered to the horizons, replaces one
    join per horizon.  Cells are NULL until install date + N has been reached.
    """
    installs = user_installs(ev)
    sizes = installs.groupBy("install_date").agg(F.count(F.lit(1)).cast("long").alias("installs"))
    offset = F.datediff(F.col("active_date"), F.col("install_date"))
    hits = (
        installs.where(F.col("install_date").isNotNull())
        .join(dated_active_days(ev), "user_id")
        .where(offset.isin(*horizons))
        .groupBy("install_date")
        .agg(*[F.count_if(offset == n).cast("long").alias(f"d{n}") for n in horizons])
    )
    joined = sizes.join(hits, "install_date", "left").crossJoin(F.broadcast(latest_date(ev)))
    cols = [F.col("install_date").alias("event_date"), "installs"]
    for n in horizons:
        mature = F.date_add(F.col("install_date"), n) <= F.col("latest")
        active = F.coalesce(F.col(f"d{n}"), F.lit(0).cast("long"))
        cols.append(F.when(mature, active).alias(f"d{n}_active"))
        cols.append(F.when(mature, half_up_pct(F.col("installs") - active, F.col("installs"), 2)).alias(f"d{n}_churn_pct"))
    return joined.select(*cols)


def mart_keys(ev: DataFrame) -> dict[str, DataFrame]:
    """The keys of each mart's rows, which tell their number without computing the marts."""
    levels = ev.where(F.col("event_name").isin(LEVEL_START, LEVEL_COMPLETE) & F.col("level").isNotNull())
    return {
        "marts.daily_kpis": ev.select("event_date").distinct(),
        "marts.level_funnel_daily": levels.select("event_date", "level").distinct(),
        "marts.churn_daily": user_installs(ev).select("install_date").distinct(),
    }


# Expected-result SQL for DuckDB, over the tables registered as views under their names,
# written from the metric definitions; the tests compare the operators with it.

SEGMENT_DAILY_KPIS_SQL = """
SELECT event_date, platform, country,
  COUNT(DISTINCT CASE WHEN event_name = 'session_start' THEN user_id END)::BIGINT AS dau,
  (COUNT(*) FILTER (WHERE event_name = 'session_start'))::BIGINT AS sessions,
  COUNT(DISTINCT CASE WHEN event_name = 'user_register' THEN user_id END)::BIGINT AS new_users,
  COUNT(DISTINCT CASE WHEN event_name = 'iap_purchase' THEN user_id END)::BIGINT AS payers,
  (SUM(revenue_usd) FILTER (WHERE event_name IN ('iap_purchase', 'ad_impression')))::DECIMAL(28,6) AS total_revenue_usd
FROM staged_game_events GROUP BY event_date, platform, country
"""

APP_VERSION_DAILY_KPIS_SQL = """
WITH v AS (
  SELECT event_date, app_version,
    COUNT(DISTINCT CASE WHEN event_name = 'session_start' THEN user_id END) AS dau,
    COUNT(*) FILTER (WHERE event_name = 'session_start') AS sessions,
    COUNT(DISTINCT CASE WHEN event_name = 'iap_purchase' THEN user_id END) AS payers,
    SUM(revenue_usd) FILTER (WHERE event_name IN ('iap_purchase', 'ad_impression')) AS total
  FROM staged_game_events GROUP BY event_date, app_version)
SELECT event_date, app_version, dau::BIGINT AS dau, sessions::BIGINT AS sessions, payers::BIGINT AS payers,
  total::DECIMAL(28,6) AS total_revenue_usd, CASE WHEN dau = 0 THEN 0.0 ELSE total::DOUBLE / dau::DOUBLE END AS arpdau
FROM v
"""

SESSION_LENGTH_HISTOGRAM_SQL = """
SELECT platform, (duration_sec // 60)::INT AS length_bucket, ((duration_sec // 60) * 60)::INT AS bucket_start_sec,
  COUNT(*)::BIGINT AS sessions
FROM staged_game_events WHERE event_name = 'session_end' AND duration_sec > 0
GROUP BY platform, duration_sec // 60
"""

LEVEL_ATTEMPTS_SQL = """
WITH a AS (
  SELECT level, COUNT(*) AS attempts, COUNT(DISTINCT user_id) AS players,
    COUNT(*) FILTER (WHERE result = 'win') AS wins,
    AVG(duration_sec) FILTER (WHERE duration_sec > 0) AS avg_dur
  FROM staged_game_events WHERE event_name = 'level_complete' AND level IS NOT NULL GROUP BY level)
SELECT level, attempts::BIGINT AS attempts, players::BIGINT AS players, wins::BIGINT AS wins,
  CASE WHEN attempts = 0 THEN 0.0 ELSE wins::DOUBLE / attempts::DOUBLE END AS win_share,
  CASE WHEN players = 0 THEN 0.0 ELSE attempts::DOUBLE / players::DOUBLE END AS attempts_per_player,
  COALESCE(avg_dur, 0)::DOUBLE AS avg_attempt_sec
FROM a
"""

HOURLY_ACTIVITY_SQL = """
SELECT (dayofweek(event_ts) + 1)::INT AS weekday, hour(event_ts)::INT AS hour, COUNT(*)::BIGINT AS sessions,
  COUNT(DISTINCT user_id)::BIGINT AS players
FROM staged_game_events WHERE event_name = 'session_start' AND event_ts IS NOT NULL GROUP BY 1, 2
"""
