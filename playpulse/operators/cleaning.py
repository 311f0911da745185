"""Raw events -> staging events.

The whole transform is one lazy plan: newest version per event first, then
timestamp conversion, string clean-up, revenue sanitising, the event date,
and finally the validity filter.  Dedup runs before validation on purpose: an
invalid newest version hides the older ones instead of resurrecting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.text import strip_space
from playpulse.functions.time import epoch_ms_to_ts
from playpulse.sources.schemas import EVENT_FIELDS, STAGING_SCHEMA
from playpulse.sources.tables import conform

LOWER_FIELDS = ("event_name", "platform", "result")
UPPER_FIELDS = ("country", "currency")
STRIP_FIELDS = ("app_version", "device_model")
REQUIRED_FIELDS = ("event_id", "user_id", "updated_at")


def dedup_latest(df: DataFrame, key: str = "event_id", version: str = "updated_at") -> DataFrame:
    """Keep the newest row per key; ties broken by ``arrival_seq`` when present,
    else by the remaining columns, so the result never depends on row order."""
    order = [F.col(version).desc_nulls_last()]
    if "arrival_seq" in df.columns:
        order.append(F.col("arrival_seq").desc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in (key, version, "arrival_seq")]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def epoch_to_timestamp(df: DataFrame, cols: tuple[str, ...] = ("event_ts", "updated_at")) -> DataFrame:
    """Epoch-millisecond columns -> zoneless UTC timestamps (NULL out of range)."""
    return df.withColumns({c: epoch_ms_to_ts(c) for c in cols})


def text_to_timestamp(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """ISO-8601 text columns -> zoneless UTC timestamps; unparseable text gives NULL.

    Text with an offset is converted to UTC; text without one is taken as UTC,
    whatever the session time zone.
    """

    def to_utc(c: str):
        text = F.trim(F.col(c))
        zoned = text.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$")
        instant = F.try_to_timestamp(F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))))
        return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant).cast("timestamp_ntz")

    return df.withColumns({c: to_utc(c) for c in cols})


def normalize_strings(df: DataFrame) -> DataFrame:
    """Strip edge white space; lower-case names, upper-case codes; ids untouched."""
    changes = {c: F.lower(strip_space(c)) for c in LOWER_FIELDS}
    changes.update({c: F.upper(strip_space(c)) for c in UPPER_FIELDS})
    changes.update({c: strip_space(c) for c in STRIP_FIELDS})
    return df.withColumns(changes)


def sanitize_revenue(df: DataFrame) -> DataFrame:
    """Missing revenue becomes 0; a negative amount becomes NULL."""
    r = F.coalesce(F.col("revenue_usd"), F.lit(0).cast(df.schema["revenue_usd"].dataType))
    return df.withColumn("revenue_usd", F.when(r >= 0, r))


def add_event_date(df: DataFrame) -> DataFrame:
    """UTC calendar date of event_ts (NULL with it)."""
    return df.withColumn("event_date", F.to_date(F.col("event_ts")))


def drop_invalid(df: DataFrame) -> DataFrame:
    """Drop rows lacking an event_id, user_id or updated_at."""
    return df.dropna(subset=list(REQUIRED_FIELDS))


def stage_events(raw: DataFrame) -> DataFrame:
    """The full raw -> staging transform, conformed to the staging schema.

    Rows without an event_id are removed before the dedup shuffle: validation
    would drop them anyway, and it keeps a flood of id-less rows from landing
    in one window partition.
    """
    base = raw.select(*EVENT_FIELDS, *(["arrival_seq"] if "arrival_seq" in raw.columns else []))
    return conform(
        base.where(F.col("event_id").isNotNull())
        .transform(dedup_latest)
        .transform(epoch_to_timestamp)
        .transform(normalize_strings)
        .transform(sanitize_revenue)
        .transform(add_event_date)
        .transform(drop_invalid),
        STAGING_SCHEMA,
    )


# Expected-result SQL for DuckDB, over the tables registered as views under their names,
# written from the definitions; the tests compare the operators with it.
# RE2's \s is ASCII only, so the Unicode separators are named as \pZ.

_SPACE_SQL = r"'^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$'"


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, {_SPACE_SQL}, '', 'g')"


def _epoch_sql(c: str) -> str:
    return f"CASE WHEN abs({c}) <= 9223372036854 THEN epoch_ms({c}) END"


def stage_events_sql(raw_source: str) -> str:
    """Expected-result cleaning of ``raw_source`` (a table name or parenthesised query)."""
    return f"""
WITH newest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST) AS rn
    FROM {raw_source} WHERE event_id IS NOT NULL) WHERE rn = 1),
c AS (
  SELECT event_id, user_id, session_id, lower({_strip_sql('event_name')}) AS event_name,
    {_epoch_sql('event_ts')} AS event_ts, lower({_strip_sql('platform')}) AS platform,
    upper({_strip_sql('country')}) AS country, {_strip_sql('app_version')} AS app_version,
    {_strip_sql('device_model')} AS device_model, level, lower({_strip_sql('result')}) AS result, duration_sec,
    CASE WHEN COALESCE(revenue_usd, 0) >= 0 THEN COALESCE(revenue_usd, 0) END::DECIMAL(18,6) AS revenue_usd,
    upper({_strip_sql('currency')}) AS currency, {_epoch_sql('updated_at')} AS updated_at
  FROM newest)
SELECT event_id, user_id, session_id, event_name, event_ts, platform, country, app_version, device_model, level,
  result, duration_sec, revenue_usd, currency, event_ts::DATE AS event_date, updated_at
FROM c WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND updated_at IS NOT NULL
"""


STAGE_EVENTS_SQL = stage_events_sql("raw_game_events")
