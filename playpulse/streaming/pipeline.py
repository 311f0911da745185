"""Streaming jobs: landing copy, raw upsert, staging and marts, message counts.

The topic is any streaming DataFrame in the landing layout (``arrival_seq,
topic_partition, msg_key, payload, published_at``): the Kafka source from
:func:`playpulse.sources.topic.read_topic_stream`, or a file source over
landing files.  Offsets live in each query's checkpoint, so a stopped job
resumes where it left off.  Tables are kept current inside ``foreachBatch``
with merges that are safe to repeat: if a batch is replayed after a failure,
it produces the same tables again.  No cursor or look-back applies, so late
messages are loaded whatever their version time.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playpulse.functions.time import epoch_ms_to_date
from playpulse.functions.text import strip_space
from playpulse.operators import cleaning, health, marts, messages, users
from playpulse.plans import loads
from playpulse.sources import sinks
from playpulse.sources.schemas import EVENT_FIELDS, LANDING_SCHEMA, RAW_SCHEMA
from playpulse.sources.tables import conform, path_exists, spread_evenly


def message_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landing-layout Parquet files in ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def land_messages(stream: DataFrame, landing_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every message, unparsed, to the landing table.

    The file sink commits each batch in its metadata log together with the
    source offsets, so after a restart no message is lost or written twice.
    """
    writer = (
        conform(stream, LANDING_SCHEMA)
        .writeStream.format("parquet")
        .option("path", landing_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


def parsed_batch(batch: DataFrame) -> DataFrame:
    """Typed fields and ``reason`` of a batch's messages, to be kept while it is merged.

    The payload, by far the widest column, stays for unparseable messages only.
    """
    return messages.parse_with_reason(spread_evenly(batch)).withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def _write_quarantine(parsed: DataFrame, path: str, batch_id: int, stream_name: str) -> None:
    """Store the batch's unparseable messages; a replayed batch overwrites its own part."""
    loads.store_quarantine(parsed.where(F.col("reason").isNotNull()), path, f"{stream_name}-{batch_id}")


def _stream_name(checkpoint: str) -> str:
    """A name for the stream that a checkpoint belongs to; batch numbers start anew with a new checkpoint."""
    return f"stream-{zlib.crc32(checkpoint.encode()):08x}"


def _upsert_batch_into_raw(spark: SparkSession, parsed: DataFrame, layout: loads.Layout) -> list:
    valid = parsed.where(F.col("reason").isNull() & F.col("event_id").isNotNull()).select(
        "arrival_seq", *EVENT_FIELDS
    )
    return loads.upsert_raw(spark, valid, layout.raw)


def upsert_raw_batch(spark: SparkSession, batch: DataFrame, batch_id: int, layout: loads.Layout, stream_name: str = "stream") -> list:
    """foreachBatch body: quarantine bad messages, merge the rest into raw."""
    parsed = parsed_batch(batch).persist()
    try:
        _write_quarantine(parsed, layout.quarantine, batch_id, stream_name)
        return _upsert_batch_into_raw(spark, parsed, layout)
    finally:
        parsed.unpersist()


def stream_raw(stream: DataFrame, layout: loads.Layout, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the raw table current: each micro-batch is merged by event_id and version."""
    spark = stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        upsert_raw_batch(spark, batch, batch_id, layout, _stream_name(checkpoint))

    return _start(stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger)


def _refresh_daily_marts(spark: SparkSession, layout: loads.Layout, dates: list) -> None:
    """Recompute daily_kpis, level_funnel_daily and the player days for the changed dates only.

    One that does not exist yet is built from all of staging.
    """
    staging = loads.read_staging(spark, layout.staging)
    # All of them read the same few date partitions: scan them once.
    picked = staging.where(sinks.partition_filter("event_date", dates)).persist()
    builds = (("daily_kpis", marts.daily_kpis), ("level_funnel_daily", marts.level_funnel_daily), (loads.PLAYER_DAYS, users.player_days))
    for name, build in builds:
        path = f"{layout.marts}/{name}"
        current = sinks.in_use(spark, path)
        if not path_exists(spark, current):
            sinks.replace_table(build(staging), path, ["event_date"])
            continue
        # Rows for a handful of dates; kept in memory for the write and the
        # list of dates that still have rows.
        fresh = build(picked).persist()
        sinks.overwrite_partitions(fresh, current, "event_date", dates)
        fresh.unpersist()
    picked.unpersist()


def read_daily_mart(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a mart kept by date partitions, columns in their declared order."""
    return spark.read.parquet(sinks.in_use(spark, path)).select(*columns)


def stage_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    layout: loads.Layout,
    with_marts: bool = True,
    churn_every: int = 1,
    stream_name: str = "stream",
) -> dict:
    """foreachBatch body: raw merge, staging merge of the batch's keys, marts and checks.

    ``churn_every`` rebuilds churn_daily on every n-th batch only: unlike the
    daily marts it cannot be refreshed date by date (the latest date and late
    registrations change old cohorts).  A rebuild reads the player days, which
    are refreshed date by date, and not the events.

    The marts are renewed for all dates noted as changed, so also for those of a
    batch that was lost between the merge and the marts, and of batch loads.
    """
    parsed = parsed_batch(batch).persist()
    try:
        _write_quarantine(parsed, layout.quarantine, batch_id, stream_name)
        raw_parts = _upsert_batch_into_raw(spark, parsed, layout)
        keys = parsed.where(F.col("reason").isNull() & F.col("event_id").isNotNull()).select("event_id").distinct()
        if not raw_parts:
            return {"dates": []}
        # The current raw version of every batch key sits in a partition the
        # merge just rewrote, so only those partitions are read.
        raw_now = spark.read.parquet(sinks.in_use(spark, layout.raw)).where(sinks.partition_filter(loads.RAW_PARTITION, raw_parts))
        current = raw_now.join(keys, "event_id", "left_semi")
        cleaned = cleaning.stage_events(conform(current, RAW_SCHEMA)).persist()
        gone = keys.join(cleaned.select("event_id"), "event_id", "left_anti")
        changed = f"{layout.marts}/{loads.CHANGED_DATES}" if with_marts else None
        dates = loads.upsert_staging(spark, cleaned, layout.staging, deletes=gone, changed=changed)
        cleaned.unpersist()
        if with_marts and (pending := sinks.changed_partitions(spark, changed)):
            _refresh_daily_marts(spark, layout, pending)
            if batch_id % max(1, churn_every) == 0:
                loads.refresh_churn(spark, layout.marts)
            sinks.clear_changed(spark, changed)
        if dates:
            # Over all of staging: a repeated event_id can lie in a date that no batch touches.
            staged = loads.read_staging(spark, layout.staging)
            health.staging_checks(staged).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch_id").parquet(layout.checks)
        return {"dates": dates}
    finally:
        parsed.unpersist()


def stream_staging(
    stream: DataFrame,
    layout: loads.Layout,
    checkpoint: str,
    trigger: dict | None = None,
    with_marts: bool = True,
    churn_every: int = 1,
) -> StreamingQuery:
    """Keep raw, staging and the marts current as messages arrive."""
    spark = stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        stage_batch(spark, batch, batch_id, layout, with_marts, churn_every, _stream_name(checkpoint))

    return _start(stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger)


def event_counts(stream: DataFrame) -> DataFrame:
    """Running count of valid messages per (event date, cleaned event name)."""
    parsed = messages.parse_with_reason(stream).where(F.col("reason").isNull())
    keyed = parsed.select(
        epoch_ms_to_date("event_ts").alias("event_date"), F.lower(strip_space("event_name")).alias("event_name")
    )
    return keyed.groupBy("event_date", "event_name").agg(F.count(F.lit(1)).cast("long").alias("messages"))


def stream_event_counts(stream: DataFrame, counts_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain per-day, per-name message counts; the running state lives in the checkpoint.

    The counts table has one row per (day, name), so each batch rewrites it
    whole from the complete aggregate.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    writer = event_counts(stream).writeStream.outputMode("complete").foreachBatch(run).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)
