"""Per-player building blocks derived from staging events.

Players, installs and activity have no tables of their own; they are derived
here once and reused by the marts, retention and churn reports.  Every block
is an aggregation that combines partially inside map tasks, so a single very
active player never gathers all their events in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.sources.schemas import REVENUE_SUM_TYPE

REGISTER = "user_register"
SESSION_START = "session_start"
SESSION_END = "session_end"
LEVEL_START = "level_start"
LEVEL_COMPLETE = "level_complete"
PURCHASE = "iap_purchase"
AD = "ad_impression"

# A player counts as churned after this many idle days before the latest date.
CHURN_INACTIVE_DAYS = 7


def user_installs(ev: DataFrame) -> DataFrame:
    """(user_id, install_date): earliest dated registration; NULL if none dated."""
    return (
        ev.where(F.col("event_name") == REGISTER)
        .groupBy("user_id")
        .agg(F.min("event_date").alias("install_date"))
    )


def first_registration(ev: DataFrame) -> DataFrame:
    """(user_id, platform, country) of the earliest registration.

    Earliest means least event_ts with NULL last, then least event_id.  A
    ``min`` over a struct picks it with partial aggregation, unlike a window.
    """
    first = F.min(
        F.struct(
            F.col("event_ts").isNull().alias("ts_missing"),
            F.col("event_ts").alias("ts"),
            F.col("event_id").alias("id"),
            F.col("platform").alias("platform"),
            F.col("country").alias("country"),
        )
    )
    return (
        ev.where(F.col("event_name") == REGISTER)
        .groupBy("user_id")
        .agg(first.alias("r"))
        .select("user_id", F.col("r.platform").alias("platform"), F.col("r.country").alias("country"))
    )


def user_active_days(ev: DataFrame) -> DataFrame:
    """Distinct (user_id, active_date) of session starts; an undated start gives a NULL day."""
    return (
        ev.where(F.col("event_name") == SESSION_START)
        .select("user_id", F.col("event_date").alias("active_date"))
        .distinct()
    )


def dated_active_days(ev: DataFrame) -> DataFrame:
    """Distinct (user_id, active_date) of dated session starts only."""
    return user_active_days(ev).where(F.col("active_date").isNotNull())


def player_days(ev: DataFrame) -> DataFrame:
    """Distinct (user_id, event_name, event_date) of registrations and session starts.

    Other events leave one row a date, without player and name.  Installs, active
    days, the latest date, and the cohort and churn reports made of them, are the
    same over these few rows as over all events.
    """
    kept = F.col("event_name").isin(REGISTER, SESSION_START)
    return ev.select(*[F.when(kept, F.col(c)).alias(c) for c in ("user_id", "event_name")], "event_date").distinct()


def user_last_seen(ev: DataFrame) -> DataFrame:
    """(user_id, last_active_date) for every player with a session start."""
    return (
        ev.where(F.col("event_name") == SESSION_START)
        .groupBy("user_id")
        .agg(F.max("event_date").alias("last_active_date"))
    )


def latest_date(ev: DataFrame) -> DataFrame:
    """One row, ``latest``: the greatest event date of any event; stands in for today."""
    return ev.agg(F.max("event_date").alias("latest"))


def with_latest(df: DataFrame, ev: DataFrame) -> DataFrame:
    """Attach the one-row ``latest`` date to every row of ``df``.

    The right side is a global aggregate, exactly one row whatever the input
    size, so broadcasting it is always safe.
    """
    return df.crossJoin(F.broadcast(latest_date(ev)))


def last_days(ev: DataFrame, days: int) -> DataFrame:
    """Events of the ``days`` last dates; Spark finds the latest date first and then reads no older partition."""
    return ev.where(F.col("event_date") > F.date_sub(latest_date(ev).scalar(), days))


def is_churned(last_active: str = "last_active_date", latest: str = "latest") -> F.Column:
    """Never active, or last active on or before latest - 7 days."""
    return F.col(last_active).isNull() | (F.col(last_active) <= F.date_sub(F.col(latest), CHURN_INACTIVE_DAYS))


def user_lifecycle(ev: DataFrame) -> DataFrame:
    """One profile row per player.

    Two aggregation levels: (user, day) then user.  The first level makes the
    distinct active-day count a plain count, and both levels combine partially
    before their shuffles.
    """
    name = F.col("event_name")
    rev = F.col("revenue_usd")
    first_reg = F.min(
        F.when(
            name == REGISTER,
            F.struct(
                F.col("event_ts").isNull().alias("ts_missing"),
                F.col("event_ts").alias("ts"),
                F.col("event_id").alias("id"),
                F.col("platform").alias("platform"),
                F.col("country").alias("country"),
            ),
        )
    )
    per_day = ev.groupBy("user_id", "event_date").agg(
        F.count_if(name == REGISTER).alias("registrations"),
        first_reg.alias("first_reg"),
        F.count_if(name == SESSION_START).alias("sessions"),
        F.count_if(name == PURCHASE).alias("purchases"),
        F.sum(F.when(name == PURCHASE, rev)).alias("iap"),
        F.sum(F.when(name == AD, rev)).alias("ad"),
    )
    d = F.col("event_date")
    per_user = per_day.groupBy("user_id").agg(
        F.min(F.when(F.col("registrations") > 0, d)).alias("install_date"),
        F.max(F.col("registrations")).alias("registrations"),
        F.min("first_reg").alias("first_reg"),
        F.min(d).alias("first_seen_date"),
        F.max(d).alias("last_seen_date"),
        F.max(F.when(F.col("sessions") > 0, d)).alias("last_active_date"),
        F.count_if((F.col("sessions") > 0) & d.isNotNull()).cast("long").alias("active_days"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("iap").alias("iap"),
        F.sum("ad").alias("ad"),
    )
    zero = F.lit(0).cast(REVENUE_SUM_TYPE)
    return with_latest(per_user, ev).select(
        "user_id",
        "install_date",
        F.col("first_reg.platform").alias("platform"),
        F.col("first_reg.country").alias("country"),
        "first_seen_date",
        "last_seen_date",
        "last_active_date",
        "active_days",
        "sessions",
        "purchases",
        F.coalesce(F.col("iap").cast(REVENUE_SUM_TYPE), zero).alias("iap_revenue_usd"),
        F.coalesce(F.col("ad").cast(REVENUE_SUM_TYPE), zero).alias("ad_revenue_usd"),
        (F.col("purchases") > 0).alias("is_payer"),
        is_churned().alias("is_churned"),
    )


# Expected-result SQL for DuckDB, over the tables registered as views under their names,
# written from the definitions; the tests compare the operators with it.

USER_INSTALLS_SQL = """
SELECT user_id, MIN(event_date) AS install_date FROM staged_game_events
WHERE event_name = 'user_register' GROUP BY user_id
"""

FIRST_REGISTRATION_SQL = """
SELECT user_id, platform, country FROM (
  SELECT user_id, platform, country,
    ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_ts ASC NULLS LAST, event_id ASC) AS rn
  FROM staged_game_events WHERE event_name = 'user_register') WHERE rn = 1
"""

USER_ACTIVE_DAYS_SQL = """
SELECT DISTINCT user_id, event_date AS active_date FROM staged_game_events WHERE event_name = 'session_start'
"""

USER_LAST_SEEN_SQL = """
SELECT user_id, MAX(event_date) AS last_active_date FROM staged_game_events
WHERE event_name = 'session_start' GROUP BY user_id
"""

LATEST_EVENT_DATE_SQL = "SELECT MAX(event_date) AS latest FROM staged_game_events"

USER_LIFECYCLE_SQL = """
WITH latest AS (SELECT MAX(event_date) AS latest FROM staged_game_events),
first_reg AS (""" + FIRST_REGISTRATION_SQL + """),
u AS (
  SELECT user_id,
    MIN(event_date) FILTER (WHERE event_name = 'user_register') AS install_date,
    MIN(event_date) AS first_seen_date, MAX(event_date) AS last_seen_date,
    MAX(event_date) FILTER (WHERE event_name = 'session_start') AS last_active_date,
    COUNT(DISTINCT event_date) FILTER (WHERE event_name = 'session_start') AS active_days,
    COUNT(*) FILTER (WHERE event_name = 'session_start') AS sessions,
    COUNT(*) FILTER (WHERE event_name = 'iap_purchase') AS purchases,
    COALESCE(SUM(revenue_usd) FILTER (WHERE event_name = 'iap_purchase'), 0) AS iap,
    COALESCE(SUM(revenue_usd) FILTER (WHERE event_name = 'ad_impression'), 0) AS ad
  FROM staged_game_events GROUP BY user_id)
SELECT u.user_id, install_date, f.platform, f.country, first_seen_date, last_seen_date, last_active_date,
  active_days::BIGINT AS active_days, sessions::BIGINT AS sessions, purchases::BIGINT AS purchases,
  iap::DECIMAL(28,6) AS iap_revenue_usd, ad::DECIMAL(28,6) AS ad_revenue_usd,
  purchases > 0 AS is_payer,
  (last_active_date IS NULL OR last_active_date <= latest - 7) AS is_churned
FROM u LEFT JOIN first_reg f ON f.user_id = u.user_id CROSS JOIN latest
"""
