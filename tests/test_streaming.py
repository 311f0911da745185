"""Streaming jobs: results equal the batch definitions across batches and restarts."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playpulse.operators import marts, users
from playpulse.plans import loads
from playpulse.sources import sinks
from playpulse.sources.schemas import LANDING_SCHEMA
from playpulse.sources.tables import read_or_empty
from playpulse.streaming import jobs, pipeline
from tests.compare import assert_same, rows_of_spark
from tests.conftest import duck_for, table_folder

JOBS = {
    "land_topic_messages": (jobs.land_topic_messages, jobs.LAND_TOPIC_MESSAGES_SQL),
    "stream_raw_upsert": (jobs.stream_raw_upsert, jobs.STREAM_RAW_UPSERT_SQL),
    "stream_events_to_staging": (jobs.stream_events_to_staging, jobs.STREAM_EVENTS_TO_STAGING_SQL),
    "stream_event_counts": (jobs.stream_event_counts, jobs.STREAM_EVENT_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_matches_expected_sql(spark, name, folder):
    job, sql = JOBS[name]
    path = table_folder(folder)
    assert_same(job(spark, path), duck_for(path), sql)


def _split_landing(folder, out_dir, parts):
    """Write the landing messages as ``parts`` files, in arrival order."""
    table = pq.read_table(os.path.join(folder, "event_messages.parquet")).sort_by("arrival_seq")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        f = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f)
        files.append(f)
    return files


def _run_in_stages(spark, scratch, folder, start, stages):
    """Feed the stream its files in ``stages`` groups, restarting the query each time."""
    source = os.path.join(scratch, "source")
    pending = os.path.join(scratch, "pending")
    os.makedirs(source)
    os.makedirs(pending)
    files = _split_landing(folder, pending, sum(stages))
    k = 0
    for size in stages:
        for f in files[k : k + size]:
            os.rename(f, os.path.join(source, os.path.basename(f)))
        k += size
        stream = pipeline.message_stream(spark, source, max_files_per_trigger=2)
        start(stream).awaitTermination()


def test_landing_survives_restarts(spark, scratch):
    folder = table_folder("odd")
    landing = os.path.join(scratch, "landing")
    ckpt = os.path.join(scratch, "ckpt")
    _run_in_stages(spark, scratch, folder, lambda s: pipeline.land_messages(s, landing, ckpt), [3, 1, 4])
    got = read_or_empty(spark, landing, LANDING_SCHEMA)
    assert_same(got, duck_for(folder), jobs.LAND_TOPIC_MESSAGES_SQL)


def test_staging_stream_equals_batch_after_restarts(spark, scratch):
    folder = table_folder("odd")
    layout = loads.Layout.under(os.path.join(scratch, "tables"))
    ckpt = os.path.join(scratch, "ckpt")
    _run_in_stages(spark, scratch, folder, lambda s: pipeline.stream_staging(s, layout, ckpt), [2, 3, 1])
    con = duck_for(folder)
    assert_same(loads.read_staging(spark, layout.staging), con, jobs.STREAM_EVENTS_TO_STAGING_SQL)
    assert_same(loads.read_raw(spark, layout.raw), con, jobs.STREAM_RAW_UPSERT_SQL)
    staging = loads.read_staging(spark, layout.staging)
    kpis = pipeline.read_daily_mart(spark, f"{layout.marts}/daily_kpis", jobs.DAILY_KPI_COLUMNS)
    assert sorted(rows_of_spark(kpis), key=str) == sorted(rows_of_spark(marts.daily_kpis(staging)), key=str)
    funnel = marts.level_funnel_daily(staging)
    stored_funnel = pipeline.read_daily_mart(spark, f"{layout.marts}/level_funnel_daily", funnel.columns)
    assert sorted(rows_of_spark(stored_funnel), key=str) == sorted(rows_of_spark(funnel), key=str)
    churn = spark.read.parquet(sinks.in_use(spark, f"{layout.marts}/churn_daily"))
    assert sorted(rows_of_spark(churn), key=str) == sorted(rows_of_spark(marts.churn_daily(staging)), key=str)


def test_event_counts_survive_restarts(spark, scratch):
    folder = table_folder("sf0.001")
    counts = os.path.join(scratch, "counts")
    ckpt = os.path.join(scratch, "ckpt")
    _run_in_stages(spark, scratch, folder, lambda s: pipeline.stream_event_counts(s, counts, ckpt), [2, 2])
    assert_same(spark.read.parquet(counts), duck_for(folder), jobs.STREAM_EVENT_COUNTS_SQL)


def test_replayed_batch_changes_nothing(spark, scratch):
    """Running a micro-batch body twice (a retry after failure) gives the same tables."""
    folder = table_folder("sf0.001")
    layout = loads.Layout.under(os.path.join(scratch, "tables"))
    batch = spark.read.parquet(os.path.join(folder, "event_messages.parquet"))
    pipeline.stage_batch(spark, batch, 0, layout)
    once = sorted(rows_of_spark(loads.read_staging(spark, layout.staging)))
    pipeline.stage_batch(spark, batch, 0, layout)
    twice = sorted(rows_of_spark(loads.read_staging(spark, layout.staging)))
    assert once == twice


DAY_MS = 86_400_000


def _batch(spark, *events):
    """Made-up messages for ``(event_id, user_id, event_name, day, version)``."""
    payloads = [
        {"event_id": e, "user_id": u, "event_name": name, "event_ts": (20_000 + day) * DAY_MS, "updated_at": (20_000 + day) * DAY_MS + version}
        for e, u, name, day, version in events
    ]
    return spark.createDataFrame([(n, 0, "k", json.dumps(p), None) for n, p in enumerate(payloads)], LANDING_SCHEMA)


def test_kept_batch_holds_payloads_of_unparseable_messages_only(spark):
    batch = _batch(spark, ("a", "u", "session_start", 0, 1))
    broken = batch.withColumns({"arrival_seq": F.lit(99).cast("long"), "payload": F.lit("{made up for this test")})
    kept = {r.event_id: r.payload for r in pipeline.parsed_batch(batch.union(broken)).collect()}
    assert kept == {"a": None, None: "{made up for this test"}


def _assert_marts_equal_full_builds(spark, layout):
    staging = loads.read_staging(spark, layout.staging)
    for name, build in (("daily_kpis", marts.daily_kpis), ("level_funnel_daily", marts.level_funnel_daily), ("churn_daily", marts.churn_daily)):
        full = build(staging)
        stored = pipeline.read_daily_mart(spark, f"{layout.marts}/{name}", full.columns) if full.count() else full
        assert sorted(rows_of_spark(stored), key=str) == sorted(rows_of_spark(full), key=str), name


FIRST_EVENTS = [("r1", "u1", "user_register", 0, 1), ("s1", "u1", "session_start", 1, 1), ("r2", "u2", "user_register", 0, 1), ("x", "u3", "ad_impression", 9, 1)]


def test_kept_batch_is_dealt_evenly(spark, scratch):
    # Messages made up for the test, in a file of one row group, which Spark cuts into many splits but reads in one task.
    path = os.path.join(scratch, "messages.parquet")
    made = spark.range(2000).select(
        F.col("id").alias("arrival_seq"), F.lit(0).alias("topic_partition"), F.lit("k").alias("msg_key"),
        F.format_string('{"event_id": "e%d", "updated_at": 1}', "id").alias("payload"), F.current_timestamp().alias("published_at"),
    )
    pq.write_table(made.toArrow(), path)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(os.path.getsize(path) // 8))
    try:
        batch = spark.read.schema(LANDING_SCHEMA).parquet(path)
        assert batch.rdd.getNumPartitions() >= 8
        kept = pipeline.parsed_batch(batch).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(r["count"] for r in kept) == 2000 and max(r["count"] for r in kept) <= 2000 / 8


def test_marts_follow_a_batch_that_was_lost_after_its_merge(spark, scratch, monkeypatch):
    """A correction moves the only session of day 1; its marts are renewed though the retry finds it in day 3 alone."""
    layout = loads.Layout.under(os.path.join(scratch, "tables"))
    pipeline.stage_batch(spark, _batch(spark, *FIRST_EVENTS), 0, layout)
    correction = _batch(spark, ("s1", "u1", "session_start", 3, 2))

    def dies(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(pipeline, "_refresh_daily_marts", dies)
        with pytest.raises(RuntimeError, match="lost"):
            pipeline.stage_batch(spark, correction, 1, layout)
    pipeline.stage_batch(spark, correction, 1, layout)
    _assert_marts_equal_full_builds(spark, layout)
    assert sinks.changed_partitions(spark, f"{layout.marts}/{loads.CHANGED_DATES}") == []


def test_churn_is_refreshed_without_reading_the_events(spark, scratch, monkeypatch):
    """After a batch load that no mart has seen yet, too."""
    layout = loads.Layout.under(os.path.join(scratch, "tables"))
    pipeline.stage_batch(spark, _batch(spark, *FIRST_EVENTS), 0, layout)
    landing = os.path.join(scratch, "landing")
    _batch(spark, ("r3", "u3", "user_register", 2, 1), ("s3", "u3", "session_start", 9, 1)).write.parquet(landing)
    loads.load_raw(spark, landing, layout)
    loads.load_staging(spark, layout)
    read, build = [], marts.churn_daily
    monkeypatch.setattr(marts, "churn_daily", lambda ev: read.extend(ev.inputFiles()) or build(ev))
    pipeline.stage_batch(spark, _batch(spark, ("s2", "u2", "session_start", 7, 1)), 1, layout)
    assert read and all(f"/{loads.PLAYER_DAYS}/" in file for file in read)
    monkeypatch.undo()
    _assert_marts_equal_full_builds(spark, layout)


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_player_days_tell_as_much_of_churn_as_all_events(spark, folder):
    staging = spark.read.parquet(os.path.join(table_folder(folder), "staged_game_events.parquet"))
    days = users.player_days(staging)
    assert sorted(rows_of_spark(marts.churn_daily(days)), key=str) == sorted(rows_of_spark(marts.churn_daily(staging)), key=str)


def test_streamed_daily_kpis_equal_those_of_streamed_staging(spark):
    folder = table_folder("sf0.001")
    staged = marts.daily_kpis(jobs.stream_events_to_staging(spark, folder))
    assert sorted(rows_of_spark(jobs.stream_daily_kpis(spark, folder)), key=str) == sorted(rows_of_spark(staged), key=str)


@pytest.mark.parametrize("job", [*(job for job, _ in JOBS.values()), jobs.stream_daily_kpis])
def test_stream_over_an_empty_topic(spark, scratch, job):
    """No messages at all: every job returns an empty table with its columns."""
    import pyarrow as pa

    folder = os.path.join(scratch, "empty")
    os.makedirs(folder)
    schema = pa.schema(
        [("arrival_seq", pa.int64()), ("topic_partition", pa.int32()), ("msg_key", pa.string()),
         ("payload", pa.string()), ("published_at", pa.timestamp("us", tz="UTC"))]
    )
    pq.write_table(schema.empty_table(), os.path.join(folder, "event_messages.parquet"))
    out = job(spark, folder)
    assert out.count() == 0 and len(out.columns) >= 3
