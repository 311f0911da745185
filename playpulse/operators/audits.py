"""What late, changed or unread messages do to tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.time import epoch_ms_to_date
from playpulse.operators import cleaning
from playpulse.operators.messages import REASON_BAD_NUMBER, parse_with_reason, valid_events
from playpulse.operators.users import AD, PURCHASE, SESSION_START
from playpulse.sources.schemas import EVENT_FIELDS, REVENUE_SUM_TYPE


def kpi_restatement(landing: DataFrame) -> DataFrame:
    """Active users and revenue of each day, as known when it closed and as known now.

    Reports look at midnight only, so an event's messages are first reduced to the
    newest version of each day of arrival.  A version is in force from that day
    until the first arrival of a newer one.
    """
    arrived = epoch_ms_to_date(F.unix_millis("published_at")).alias("arrived")
    version = F.struct("updated_at", "arrival_seq", *(f for f in EVENT_FIELDS if f != "updated_at"))
    valid = parse_with_reason(landing).where(F.col("reason").isNull() & F.col("event_id").isNotNull())
    daily = valid.groupBy("event_id", arrived).agg(F.max(version).alias("v")).select("arrived", "v.*")
    newer = Window.partitionBy("event_id").orderBy(F.desc_nulls_last("updated_at"), F.desc("arrival_seq")).rowsBetween(Window.unboundedPreceding, -1)
    versions = daily.withColumn("replaced", F.min("arrived").over(newer))
    staged = (
        versions.transform(cleaning.epoch_to_timestamp)
        .transform(cleaning.normalize_strings)
        .transform(cleaning.sanitize_revenue)
        .transform(cleaning.add_event_date)
        .transform(cleaning.drop_invalid)
    )
    day, name = F.col("event_date"), F.col("event_name")
    in_first = (F.col("arrived") <= day) & (F.col("replaced").isNull() | (F.col("replaced") > day))
    states = staged.where(day.isNotNull()).withColumns({"first": in_first, "final": F.col("replaced").isNull()}).where("first or final")
    revenue = F.when(name.isin(PURCHASE, AD), F.col("revenue_usd"))
    players = states.groupBy("event_date", "user_id").agg(
        *(F.max(F.col(s) & (name == SESSION_START)).alias(f"{s}_active") for s in ("first", "final")),
        *(F.sum(F.when(F.col(s), revenue)).alias(f"{s}_revenue") for s in ("first", "final")),
    )
    days = players.groupBy("event_date").agg(
        *(F.count_if(f"{s}_active").alias(f"{s}_dau") for s in ("first", "final")),
        *(F.coalesce(F.sum(f"{s}_revenue"), F.lit(0)).cast(REVENUE_SUM_TYPE).alias(f"{s}_revenue_usd") for s in ("first", "final")),
    )
    return days.withColumn("revenue_change_usd", (F.col("final_revenue_usd") - F.col("first_revenue_usd")).cast(REVENUE_SUM_TYPE))


def raw_load_gaps(landing: DataFrame, raw: DataFrame, bound: int) -> DataFrame:
    """Landed events per version day: current in the raw table, pending for the next load, or lost to it.

    ``bound`` is the version time above which the next incremental load reads.
    """
    landed = valid_events(landing).groupBy("event_id").agg(F.max("updated_at").alias("newest"))
    stored = raw.where("event_id is not null").groupBy("event_id").agg(F.max("updated_at").alias("stored"))
    newest, held = F.col("newest"), F.col("stored")
    kind = F.when(held.isNotNull() & (newest.isNull() | (held >= newest)), "current").when(newest > bound, "pending").otherwise("lost")
    return (
        landed.join(stored, "event_id", "left")
        .groupBy(epoch_ms_to_date(newest).alias("version_date"), kind.alias("kind"))
        .agg(F.count("*").alias("n"))
        .groupBy("version_date")
        .agg(
            F.sum("n").alias("landed_events"),
            *(F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"{k}_events") for k in ("current", "pending", "lost")),
        )
    )


def message_schema_profile(landing: DataFrame) -> DataFrame:
    """Top-level fields of all complete JSON messages with their JSON types and when each was seen.

    A key that a message repeats counts once, with its last value.  Lets the session
    read nested objects that repeat a key, which would hide the whole message.
    """
    landing.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    complete = parse_with_reason(landing).where(F.coalesce("reason", F.lit(REASON_BAD_NUMBER)) == REASON_BAD_NUMBER)
    entries = F.map_entries(F.from_json("payload", "map<string,variant>"))
    listed = complete.select("published_at", F.explode(F.array(entries)).alias("entries"))
    keys = F.col("entries.key")
    last = F.filter("entries", lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    fields = listed.select("published_at", F.explode(last).alias("e")).select("published_at", F.col("e.key").alias("field"), F.schema_of_variant("e.value").alias("type"))
    kind = F.col("type")
    json_type = (
        F.when(kind.isNull() | (kind == "VOID"), "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .otherwise("number")
    )
    return (
        fields.groupBy("field", json_type.alias("json_type"))
        .agg(F.count("*").alias("messages"), F.min("published_at").alias("first_published_at"), F.max("published_at").alias("last_published_at"))
        .withColumn("is_parsed", F.col("field").isin(*EVENT_FIELDS))
    )
