"""How single players move through the game: sessions, onboarding, comebacks, reinstalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.numeric import half_up_pct
from playpulse.operators.users import (
    AD,
    LEVEL_COMPLETE,
    LEVEL_START,
    PURCHASE,
    REGISTER,
    SESSION_END,
    SESSION_START,
    dated_active_days,
    with_latest,
)
from playpulse.sources.schemas import REVENUE_SUM_TYPE

#: Steps after registration, in the order in which players take them.
ONBOARDING = (REGISTER, SESSION_START, LEVEL_START, LEVEL_COMPLETE, PURCHASE)
#: Parts that every player's events are dealt into, so that a very active player does not fill one task.
PARTS = 8


def player_sessions(ev: DataFrame) -> DataFrame:
    """One row per play session: span, length, levels, ads, purchases and revenue."""
    name, result = F.col("event_name"), F.col("result")
    revenue = F.sum(F.when(name.isin(PURCHASE, AD), F.col("revenue_usd")))
    return (
        ev.where(F.col("session_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            (F.count_if(name == SESSION_END) > 0).alias("is_closed"),
            F.max(F.when(name == SESSION_END, F.col("duration_sec"))).alias("duration_sec"),
            F.count_if(name == LEVEL_START).alias("level_starts"),
            F.count_if((name == LEVEL_COMPLETE) & (result == "win")).alias("wins"),
            F.count_if((name == LEVEL_COMPLETE) & (result == "fail")).alias("fails"),
            F.count_if(name == AD).alias("ad_impressions"),
            F.count_if(name == PURCHASE).alias("purchases"),
            F.coalesce(revenue, F.lit(0)).cast(REVENUE_SUM_TYPE).alias("revenue_usd"),
        )
    )


def reinstall_users(ev: DataFrame) -> DataFrame:
    """Players with two or more registrations, and the platforms and countries in their order.

    Undated registrations come last; equal times are ordered by event id.
    """
    registration = F.struct(F.col("event_ts").isNull().alias("undated"), "event_ts", "event_id", "platform", "country")
    return (
        ev.where(F.col("event_name") == REGISTER)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(registration)).alias("all"))
        .where(F.size("all") >= 2)
        .select("user_id", F.size("all").cast("long").alias("registrations"), F.col("all.platform").alias("platforms"), F.col("all.country").alias("countries"))
    )


def weekly_player_growth(ev: DataFrame) -> DataFrame:
    """New, retained, resurrected and lost players of every seven-day week.

    Weeks are counted back from the latest date.  Players are reduced to their
    active weeks before these are compared.
    """
    weeks_ago = F.floor(F.datediff("latest", "active_date") / 7).cast("int")
    active = with_latest(dated_active_days(ev), ev).select("user_id", "latest", weeks_ago.alias("week")).distinct()
    own = Window.partitionBy("user_id").orderBy(F.desc("week"))
    before, after = F.lag("week").over(own), F.lead("week").over(own)
    per_week = (
        active.select("latest", "week", before.alias("before"), after.alias("after"))
        .groupBy("week")
        .agg(
            F.max("latest").alias("latest"),
            F.count("*").alias("active_players"),
            F.count_if(F.col("before").isNull()).alias("new_players"),
            F.count_if(F.col("before") == F.col("week") + 1).alias("retained_players"),
            F.count_if(F.col("after").isNull() | (F.col("after") < F.col("week") - 1)).alias("left_after"),
        )
    )
    weeks = per_week.agg(F.max("latest").alias("end"), F.max("week").alias("first"))
    weeks = weeks.select("end", F.explode(F.sequence(F.lit(0), "first")).alias("week"))
    counted = weeks.join(per_week, "week", "left").na.fill(0)
    return counted.select(
        F.date_sub("end", F.col("week") * 7).alias("week_end"),
        "active_players",
        "new_players",
        "retained_players",
        (F.col("active_players") - F.col("new_players") - F.col("retained_players")).alias("resurrected_players"),
        F.lag("left_after", 1, 0).over(Window.orderBy(F.desc("week"))).alias("lost_players"),
    )


def onboarding_funnel(ev: DataFrame) -> DataFrame:
    """Players of each install cohort who reached each onboarding step, in order.

    A step counts from the first matching event at or after the step before.
    """
    dated = ev.where(F.col("event_ts").isNotNull())
    players = dated.where(F.col("event_name") == REGISTER).groupBy("user_id").agg(F.min("event_ts").alias("since"))
    players = players.select("user_id", F.to_date("since").alias("cohort_date"), F.lit(1).alias("steps"), "since")
    for name in ONBOARDING[1:]:
        wanted = F.col("event_name") == name
        if name == LEVEL_COMPLETE:
            wanted &= F.col("result") == "win"
        part = F.pmod(F.xxhash64("event_id"), F.lit(PARTS))
        taken = dated.where(wanted).select(F.col("user_id").alias("player"), part.alias("own_part"), F.col("event_ts").alias("at"))
        spread = players.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
        matches = (F.col("user_id") == F.col("player")) & (F.col("part") == F.col("own_part")) & (F.col("at") >= F.col("since"))
        reached = spread.join(taken, matches, "left").groupBy("user_id", "cohort_date", "steps").agg(F.min("at").alias("since"))
        players = reached.withColumn("steps", F.col("steps") + F.col("since").isNotNull().cast("int"))
    numbers = range(1, len(ONBOARDING) + 1)
    cohorts = players.groupBy("cohort_date").agg(*(F.count_if(F.col("steps") >= n).alias(f"step_{n}") for n in numbers))
    rows = [F.struct(F.lit(n).alias("step"), F.lit(ONBOARDING[n - 1]).alias("event_name"), F.col(f"step_{n}").alias("users")) for n in numbers]
    return cohorts.select("cohort_date", "step_1", F.explode(F.array(*rows)).alias("s")).select(
        "cohort_date", "s.step", "s.event_name", "s.users", half_up_pct("s.users", "step_1", 1).alias("pct_of_installs")
    )
