"""Declared schemas of every stored table; nothing is ever inferred."""

from pyspark.sql import types as T

# Landing table: one row per message taken off the event topic.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# The fifteen event fields, in message and raw-table order.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_name",
    "event_ts",
    "platform",
    "country",
    "app_version",
    "device_model",
    "level",
    "result",
    "duration_sec",
    "revenue_usd",
    "currency",
    "updated_at",
)

REVENUE_TYPE = T.DecimalType(18, 6)
REVENUE_SUM_TYPE = T.DecimalType(28, 6)

# Typed raw events; times are epoch milliseconds.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_ts", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("device_model", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("result", T.StringType()),
        T.StructField("duration_sec", T.IntegerType()),
        T.StructField("revenue_usd", REVENUE_TYPE),
        T.StructField("currency", T.StringType()),
        T.StructField("updated_at", T.LongType()),
    ]
)

# Cleaned staging events; times are zoneless UTC timestamps.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("device_model", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("result", T.StringType()),
        T.StructField("duration_sec", T.IntegerType()),
        T.StructField("revenue_usd", REVENUE_TYPE),
        T.StructField("currency", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
# Columns of the player days that the churn mart is built from.
PLAYER_DAYS_SCHEMA = T.StructType([STAGING_SCHEMA[c] for c in ("user_id", "event_name", "event_date")])

# Saved load cursor per asset, epoch milliseconds; 0 means never run.
LOAD_STATE_SCHEMA = T.StructType(
    [
        T.StructField("asset_key", T.StringType()),
        T.StructField("last_updated_at", T.LongType()),
    ]
)

# Messages that could not become raw rows.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Names under which the load cursors are kept.
RAW_ASSET = "raw.game_events"
STAGING_ASSET = "staging.game_events"

# Look-back applied below a saved cursor, in milliseconds of version time.
DEFAULT_LOOKBACK_MS = 300_000
