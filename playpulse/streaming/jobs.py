"""Streaming jobs over a folder of tables, one per operation.

Each job takes ``(spark, folder)``, reads the folder's landing messages
(``event_messages.parquet``) as a stream, runs until every available message
is processed (``availableNow``), and returns the resulting table read back
from a fresh run folder under the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playpulse.operators import cleaning, marts, messages
from playpulse.plans import loads
from playpulse.sources import sinks
from playpulse.sources.schemas import LANDING_SCHEMA, STAGING_SCHEMA
from playpulse.sources.tables import LANDING, is_folder, read_or_empty, table_path
from playpulse.sources.workspace import new_run_dir
from playpulse.streaming import pipeline

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("messages", T.LongType()),
    ]
)

DAILY_KPI_COLUMNS = [
    "event_date", "dau", "sessions", "new_users", "payers", "iap_revenue_usd", "ad_revenue_usd",
    "total_revenue_usd", "arpdau", "arppu", "sessions_per_user", "avg_session_duration_sec",
]


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table as a stream, whether it is a folder of part files or one file."""
    path = table_path(folder, LANDING)
    if is_folder(spark, path):
        return pipeline.message_stream(spark, path)
    return pipeline.message_stream(spark, folder, file_glob=f"{LANDING}.parquet")


def land_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every message, unparsed, into an append-only landing table."""
    run = new_run_dir(spark, "land_topic_messages")
    pipeline.land_messages(_topic(spark, folder), f"{run}/landing", f"{run}/_checkpoint").awaitTermination()
    return read_or_empty(spark, f"{run}/landing", LANDING_SCHEMA)


def stream_raw_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a raw table current from the message stream; returns it once drained."""
    layout = loads.Layout.under(new_run_dir(spark, "stream_raw_upsert"))
    pipeline.stream_raw(_topic(spark, folder), layout, f"{layout.root}/_checkpoint").awaitTermination()
    return loads.read_raw(spark, layout.raw)


def stream_events_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Keep raw, staging and the marts current from the stream; returns staging once drained."""
    layout = loads.Layout.under(new_run_dir(spark, "stream_events_to_staging"))
    pipeline.stream_staging(_topic(spark, folder), layout, f"{layout.root}/_checkpoint").awaitTermination()
    return loads.read_staging(spark, layout.staging)


def stream_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs kept current date by date from the stream; returns the mart once drained."""
    layout = loads.Layout.under(new_run_dir(spark, "stream_daily_kpis"))
    pipeline.stream_staging(_topic(spark, folder), layout, f"{layout.root}/_checkpoint").awaitTermination()
    schema = marts.daily_kpis(spark.createDataFrame([], STAGING_SCHEMA)).schema
    return read_or_empty(spark, sinks.in_use(spark, f"{layout.marts}/daily_kpis"), schema)


def stream_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running message counts per day and event name; returns them once drained."""
    run = new_run_dir(spark, "stream_event_counts")
    pipeline.stream_event_counts(_topic(spark, folder), f"{run}/counts", f"{run}/_checkpoint").awaitTermination()
    return read_or_empty(spark, f"{run}/counts", COUNTS_SCHEMA)


# Expected-result SQL for DuckDB, over the tables registered as views under their names,
# written from the definitions; the tests compare the jobs with it.

LAND_TOPIC_MESSAGES_SQL = "SELECT arrival_seq, topic_partition, msg_key, payload, published_at FROM event_messages"

STREAM_RAW_UPSERT_SQL = messages.BACKFILL_RAW_EVENTS_SQL

STREAM_EVENTS_TO_STAGING_SQL = cleaning.stage_events_sql("(" + messages.BACKFILL_RAW_EVENTS_SQL + ")")

STREAM_EVENT_COUNTS_SQL = (
    "SELECT CASE WHEN abs(event_ts) <= 9223372036854 THEN epoch_ms(event_ts)::DATE END AS event_date, "
    "lower(" + "regexp_replace(event_name, " + cleaning._SPACE_SQL + ", '', 'g')) AS event_name, "
    "COUNT(*)::BIGINT AS messages FROM (" + messages.PARSED_MESSAGES_SQL + ") WHERE reason IS NULL GROUP BY 1, 2"
)
