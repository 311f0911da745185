"""Landing messages -> typed events, quarantine and delivery diagnostics.

A message payload is one flat JSON object with the fifteen event fields.  It is
parsed once with an all-string schema, so that numbers and quoted digits read
alike, and the five numeric fields are then cast with ``try_cast``: a value
that is not a whole number of its type marks the message invalid instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.sources.schemas import EVENT_FIELDS, RAW_SCHEMA

# A payload is parsed as the only element of an array: text after the object
# then makes the array malformed or longer, where a lone object would hide it.
_TEXT_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in EVENT_FIELDS]))
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_JSON_SPACE = " \t\n\r"

# Numeric fields, their types, and whether an empty string stands for NULL.
_NUMERIC = {
    "event_ts": (T.LongType(), False),
    "level": (T.IntegerType(), True),
    "duration_sec": (T.IntegerType(), True),
    "revenue_usd": (RAW_SCHEMA["revenue_usd"].dataType, True),
    "updated_at": (T.LongType(), False),
}

REASON_NULL = "null_payload"
REASON_NOT_JSON = "not_json"
REASON_BAD_NUMBER = "bad_number"


def _typed(text: Column, dtype: T.DataType, empty_is_null: bool) -> tuple[Column, Column]:
    """(typed value, flag that the text could not be read as ``dtype``)."""
    source = F.nullif(text, F.lit("")) if empty_is_null else text
    value = F.try_cast(source, dtype) if hasattr(F, "try_cast") else source.try_cast(dtype)
    return value, source.isNotNull() & value.isNull()


def parse_with_reason(landing: DataFrame) -> DataFrame:
    """Every landing row with its typed fields and ``reason`` (NULL if valid).

    Columns: arrival_seq, topic_partition, payload, published_at, the fifteen
    raw columns (all NULL for an invalid message) and reason.
    """
    body = F.btrim(F.col("payload"), F.lit(_JSON_SPACE))
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), _TEXT_SCHEMA, _JSON_OPTIONS)
    single = F.when(body.startswith("{") & body.endswith("}") & (F.size(listed) == 1), listed)
    # The parse sits in a one-element explode: filters on the derived columns
    # cannot be pushed below a generator, so each payload is parsed once
    # instead of once per field a later filter mentions.
    parsed = landing.select(
        "arrival_seq", "topic_partition", "payload", "published_at", F.explode_outer(single).alias("j")
    )
    is_object = F.col("j").isNotNull()

    typed: dict[str, Column] = {}
    bad_number = F.lit(False)
    for name in EVENT_FIELDS:
        text = F.col(f"j.{name}")
        if name in _NUMERIC:
            dtype, empty_is_null = _NUMERIC[name]
            value, bad = _typed(text, dtype, empty_is_null)
            if isinstance(dtype, T.DecimalType):
                # Reading a fraction as text passes through a double; a variant keeps every digit.
                exact = F.try_variant_get(F.try_parse_json("payload"), f"$.{name}", dtype.simpleString())
                value = F.when(value.isNotNull(), F.coalesce(exact, value))
            typed[name] = value
            bad_number = bad_number | bad
        else:
            typed[name] = text

    reason = (
        F.when(F.col("payload").isNull(), F.lit(REASON_NULL))
        .when(~is_object, F.lit(REASON_NOT_JSON))
        .when(bad_number, F.lit(REASON_BAD_NUMBER))
    )
    with_reason = parsed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return with_reason.select(
        "arrival_seq",
        "topic_partition",
        "payload",
        "published_at",
        *[F.when(valid, typed[f.name]).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields],
        "reason",
    )


def parse_messages(landing: DataFrame, on_error: str = "flag") -> DataFrame:
    """One typed raw row per landing message.

    ``on_error="flag"`` marks unparseable messages with ``valid`` false (all
    fields NULL); ``on_error="fail"`` makes the job fail on the first such
    message, naming its arrival_seq and reason.
    """
    parsed = parse_with_reason(landing)
    if on_error == "fail":
        problem = F.concat(F.lit("unparseable message at arrival_seq "), F.col("arrival_seq").cast("string"), F.lit(": "), F.col("reason"))
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(problem)))
    elif on_error != "flag":
        raise ValueError(f"on_error must be 'flag' or 'fail', not {on_error!r}")
    return parsed.select("arrival_seq", *EVENT_FIELDS, F.col("reason").isNull().alias("valid"))


def malformed_messages(landing: DataFrame) -> DataFrame:
    """The quarantine: messages that cannot become raw rows, with the reason."""
    return (
        parse_with_reason(landing)
        .where(F.col("reason").isNotNull())
        .select("arrival_seq", "topic_partition", "payload", "reason")
    )


def valid_events(landing: DataFrame) -> DataFrame:
    """Valid parsed messages with a non-NULL event_id, keeping arrival_seq."""
    return (
        parse_with_reason(landing)
        .where(F.col("reason").isNull() & F.col("event_id").isNotNull())
        .select("arrival_seq", *EVENT_FIELDS)
    )


def newest_versions(events: DataFrame) -> DataFrame:
    """One row per event_id: greatest updated_at (NULL loses), then greatest arrival_seq.

    ``row_number() == 1`` lets Spark keep only each key's best row inside every
    map task before the shuffle on event_id.
    """
    w = Window.partitionBy("event_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("arrival_seq").desc_nulls_last()
    )
    return events.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def backfill_raw(landing: DataFrame) -> DataFrame:
    """The raw table rebuilt from every landing message, newest version per event."""
    return newest_versions(valid_events(landing)).select(*EVENT_FIELDS)


def late_messages(landing: DataFrame, lookback_ms: int = 300_000) -> DataFrame:
    """Valid messages published more than ``lookback_ms`` after their version time."""
    published_ms = F.floor(F.unix_micros(F.col("published_at")).cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return (
        parse_with_reason(landing)
        .where(F.col("reason").isNull() & F.col("updated_at").isNotNull())
        .select(
            "arrival_seq",
            "event_id",
            "user_id",
            "updated_at",
            "published_at",
            (published_ms - F.col("updated_at")).alias("lateness_ms"),
        )
        .where(F.col("lateness_ms") > F.lit(lookback_ms))
    )


def duplicate_event_versions(landing: DataFrame) -> DataFrame:
    """Events delivered in two or more messages: plain replays versus updates.

    Three aggregation levels (event, version, payload) -> (event, version) ->
    event, each combining partially inside map tasks, so an event replayed any
    number of times never gathers its messages in one place.
    """
    per_payload = (
        parse_with_reason(landing)
        .where(F.col("reason").isNull() & F.col("event_id").isNotNull())
        .groupBy("event_id", "updated_at", "payload")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_version = per_payload.groupBy("event_id", "updated_at").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("payloads")
    )
    return (
        per_version.groupBy("event_id")
        .agg(
            F.sum("n").cast("long").alias("messages"),
            F.sum("payloads").cast("long").alias("distinct_payloads"),
            F.count("updated_at").cast("long").alias("versions"),
            F.min("updated_at").alias("min_updated_at"),
            F.max("updated_at").alias("max_updated_at"),
        )
        .where(F.col("messages") >= 2)
        .withColumn("kind", F.when(F.col("distinct_payloads") == 1, F.lit("replay")).otherwise(F.lit("update")))
    )


# Expected-result SQL for DuckDB, over the tables registered as views under their names,
# written from the definitions; the tests compare the operators with it.

_WHOLE = r"regexp_full_match(trim({t}), '[+-]?[0-9]+')"


def _int_sql(t: str, sql_type: str) -> str:
    return f"CASE WHEN {_WHOLE.format(t=t)} THEN TRY_CAST(trim({t}) AS {sql_type}) END"


PARSED_MESSAGES_SQL = (
    """
WITH m AS (
  SELECT arrival_seq, topic_partition, payload, published_at,
    CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM event_messages),
t AS (
  SELECT *, j->>'event_id' AS event_id_t, j->>'user_id' AS user_id_t, j->>'session_id' AS session_id_t,
    j->>'event_name' AS event_name_t, j->>'event_ts' AS event_ts_t, j->>'platform' AS platform_t,
    j->>'country' AS country_t, j->>'app_version' AS app_version_t, j->>'device_model' AS device_model_t,
    NULLIF(j->>'level', '') AS level_t, j->>'result' AS result_t, NULLIF(j->>'duration_sec', '') AS duration_t,
    NULLIF(j->>'revenue_usd', '') AS revenue_t, j->>'currency' AS currency_t, j->>'updated_at' AS updated_t
  FROM m),
v AS (
  SELECT *, """
    + _int_sql("event_ts_t", "BIGINT") + " AS event_ts_v, "
    + _int_sql("level_t", "INTEGER") + " AS level_v, "
    + _int_sql("duration_t", "INTEGER") + " AS duration_v, "
    + """TRY_CAST(revenue_t AS DECIMAL(18,6)) AS revenue_v, """
    + _int_sql("updated_t", "BIGINT") + """ AS updated_v
  FROM t),
r AS (
  SELECT *, CASE WHEN payload IS NULL THEN 'null_payload' WHEN j IS NULL THEN 'not_json'
    WHEN (event_ts_t IS NOT NULL AND event_ts_v IS NULL) OR (level_t IS NOT NULL AND level_v IS NULL)
      OR (duration_t IS NOT NULL AND duration_v IS NULL) OR (revenue_t IS NOT NULL AND revenue_v IS NULL)
      OR (updated_t IS NOT NULL AND updated_v IS NULL) THEN 'bad_number' END AS reason
  FROM v)
SELECT arrival_seq, topic_partition, payload, published_at, reason,
  CASE WHEN reason IS NULL THEN event_id_t END AS event_id, CASE WHEN reason IS NULL THEN user_id_t END AS user_id,
  CASE WHEN reason IS NULL THEN session_id_t END AS session_id, CASE WHEN reason IS NULL THEN event_name_t END AS event_name,
  CASE WHEN reason IS NULL THEN event_ts_v END AS event_ts, CASE WHEN reason IS NULL THEN platform_t END AS platform,
  CASE WHEN reason IS NULL THEN country_t END AS country, CASE WHEN reason IS NULL THEN app_version_t END AS app_version,
  CASE WHEN reason IS NULL THEN device_model_t END AS device_model, CASE WHEN reason IS NULL THEN level_v END AS level,
  CASE WHEN reason IS NULL THEN result_t END AS result, CASE WHEN reason IS NULL THEN duration_v END AS duration_sec,
  CASE WHEN reason IS NULL THEN revenue_v END AS revenue_usd, CASE WHEN reason IS NULL THEN currency_t END AS currency,
  CASE WHEN reason IS NULL THEN updated_v END AS updated_at
FROM r
"""
)

_RAW_COLUMNS = ", ".join(EVENT_FIELDS)

PARSE_MESSAGES_SQL = (
    "SELECT arrival_seq, " + _RAW_COLUMNS + ", reason IS NULL AS valid FROM (" + PARSED_MESSAGES_SQL + ")"
)

MALFORMED_MESSAGES_SQL = (
    "SELECT arrival_seq, topic_partition, payload, reason FROM (" + PARSED_MESSAGES_SQL + ") WHERE reason IS NOT NULL"
)

LATE_MESSAGES_SQL = (
    "SELECT * FROM (SELECT arrival_seq, event_id, user_id, updated_at, published_at, "
    "(epoch_us(published_at) // 1000 - updated_at)::BIGINT AS lateness_ms FROM (" + PARSED_MESSAGES_SQL + ") "
    "WHERE reason IS NULL AND updated_at IS NOT NULL) WHERE lateness_ms > 300000"
)

DUPLICATE_EVENT_VERSIONS_SQL = (
    "SELECT event_id, COUNT(*)::BIGINT AS messages, COUNT(DISTINCT payload)::BIGINT AS distinct_payloads, "
    "COUNT(DISTINCT updated_at)::BIGINT AS versions, MIN(updated_at) AS min_updated_at, "
    "MAX(updated_at) AS max_updated_at, CASE WHEN COUNT(DISTINCT payload) = 1 THEN 'replay' ELSE 'update' END AS kind "
    "FROM (" + PARSED_MESSAGES_SQL + ") WHERE reason IS NULL AND event_id IS NOT NULL "
    "GROUP BY event_id HAVING COUNT(*) >= 2"
)

BACKFILL_RAW_EVENTS_SQL = (
    "SELECT " + _RAW_COLUMNS + " FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id "
    "ORDER BY updated_at DESC NULLS LAST, arrival_seq DESC) AS rn FROM (" + PARSED_MESSAGES_SQL + ") "
    "WHERE reason IS NULL AND event_id IS NOT NULL) WHERE rn = 1"
)
