"""Incremental loads: results, replays, cursors and the partition upsert."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from playpulse.operators import messages
from playpulse.plans import cursors, loads, reports, runs
from playpulse.sources import sinks, tables
from playpulse.sources.schemas import LANDING_SCHEMA, RAW_ASSET, RAW_SCHEMA, STAGING_ASSET
from tests.compare import assert_same, rows_of_spark
from tests.conftest import duck_for, table_folder

JOBS = {
    "load_raw_events": (runs.load_raw_events, loads.LOAD_RAW_EVENTS_SQL),
    "load_staging_events": (runs.load_staging_events, loads.LOAD_STAGING_EVENTS_SQL),
    "scheduled_load_cycle": (runs.scheduled_load_cycle, loads.SCHEDULED_LOAD_CYCLE_SQL),
    "backfill_raw_events": (runs.backfill_raw_events, loads.BACKFILL_RAW_EVENTS_SQL),
}


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
@pytest.mark.parametrize("name", sorted(JOBS))
def test_load_matches_expected_sql(spark, name, folder):
    job, sql = JOBS[name]
    path = table_folder(folder)
    assert_same(job(spark, path), duck_for(path), sql)


def _layout(spark, scratch, folder, staging=False):
    layout = loads.Layout.under(scratch)
    loads.seed_raw(spark, tables.raw_events(spark, folder), layout.raw)
    if staging:
        loads.seed_staging(spark, tables.staged_events(spark, folder), layout.staging)
    cursors.write_state(spark, layout.state, cursors.state_as_dict(tables.load_state(spark, folder)))
    return layout


def test_raw_load_replay_changes_nothing(spark, scratch):
    folder = table_folder("sf0.001")
    layout = _layout(spark, scratch, folder)
    landing = tables.table_path(folder, tables.LANDING)
    first = loads.load_raw(spark, landing, layout)
    once = sorted(rows_of_spark(loads.read_raw(spark, layout.raw)))
    second = loads.load_raw(spark, landing, layout)
    twice = sorted(rows_of_spark(loads.read_raw(spark, layout.raw)))
    assert once == twice
    assert second["cursor"] == first["cursor"]
    keys = loads.read_raw(spark, layout.raw).groupBy("event_id").count().where("count > 1").count()
    assert keys == 0


def test_staging_load_replay_and_checks(spark, scratch):
    folder = table_folder("odd")
    layout = _layout(spark, scratch, folder, staging=True)
    run1 = loads.load_staging(spark, layout)
    once = sorted(rows_of_spark(loads.read_staging(spark, layout.staging)))
    run2 = loads.load_staging(spark, layout)
    twice = sorted(rows_of_spark(loads.read_staging(spark, layout.staging)))
    assert once == twice
    assert run2["cursor"] == run1["cursor"] >= cursors.get_watermark(tables.load_state(spark, folder), STAGING_ASSET)
    checks = {(c["column_name"], c["check_name"]): c["failures"] for c in run1["checks"]}
    assert checks[("event_id", "unique")] == 0


def _message(spark, seq, event_id, updated_at):
    # Made-up message for the test.
    payload = (
        '{"event_id": "%s", "user_id": "u1", "session_id": null, "event_name": "session_start", '
        '"event_ts": %d, "platform": "ios", "country": "US", "app_version": "1.0", "device_model": "X", '
        '"level": 1, "result": null, "duration_sec": null, "revenue_usd": null, "currency": null, '
        '"updated_at": %d}' % (event_id, updated_at, updated_at)
    )
    return (seq, 0, "u1", payload, None)


def test_cursor_sequence_with_lookback(spark, scratch):
    """Runs over a growing landing table: a late message below the bound is skipped."""
    base = 1767225600000
    layout = loads.Layout.under(os.path.join(scratch, "t"))
    landing = os.path.join(scratch, "landing")

    # Run 0: no landing table yet.
    out = loads.load_raw(spark, landing, layout, 300_000)
    assert out["cursor"] == 0 and loads.read_raw(spark, layout.raw).count() == 0

    def write(msgs):
        spark.createDataFrame(msgs, LANDING_SCHEMA).write.mode("append").parquet(landing)

    write([_message(spark, 1, "a", base + 1_000_000)])
    assert loads.load_raw(spark, landing, layout, 300_000)["cursor"] == base + 1_000_000

    write([_message(spark, 2, "b", base + 700_000), _message(spark, 3, "c", base + 700_001), _message(spark, 4, "a", base + 1_200_000)])
    out = loads.load_raw(spark, landing, layout, 300_000)
    assert out["bound"] == base + 700_000 and out["cursor"] == base + 1_200_000
    got = {r["event_id"]: r["updated_at"] for r in loads.read_raw(spark, layout.raw).collect()}
    assert got == {"a": base + 1_200_000, "c": base + 700_001}

    out = loads.load_raw(spark, landing, layout, 300_000)
    assert out["bound"] == base + 900_000 and out["cursor"] == base + 1_200_000


def test_cursor_never_moves_back(spark, scratch):
    path = os.path.join(scratch, "state")
    cursors.write_state(spark, path, {RAW_ASSET: 500})
    assert cursors.advance_watermark(spark, path, RAW_ASSET, 400) == 500
    assert cursors.advance_watermark(spark, path, RAW_ASSET, None) == 500
    assert cursors.advance_watermark(spark, path, RAW_ASSET, 900) == 900
    assert cursors.get_watermark(cursors.read_state(spark, path), RAW_ASSET) == 900


def test_upsert_moves_event_between_dates(spark, scratch):
    """A correction that changes event_date leaves no copy in the old date."""
    folder = table_folder("sf0.001")
    layout = _layout(spark, scratch, folder, staging=True)
    staged = loads.read_staging(spark, layout.staging)
    before = staged.count()
    one = staged.where(F.col("event_date").isNotNull()).orderBy("event_id").limit(1)
    moved = one.withColumns(
        {
            "event_date": F.date_add("event_date", 400),
            "event_ts": F.col("event_ts") + F.expr("INTERVAL 400 DAYS"),
            "updated_at": F.col("updated_at") + F.expr("INTERVAL 1 SECOND"),
        }
    ).checkpoint()
    loads.upsert_staging(spark, moved, layout.staging)
    after = loads.read_staging(spark, layout.staging)
    eid = moved.first()["event_id"]
    rows = after.where(F.col("event_id") == eid).collect()
    assert len(rows) == 1 and rows[0]["event_date"] == moved.first()["event_date"]
    assert after.count() == before


def test_export_csv_round_trip(spark):
    folder = table_folder("odd")
    text = runs.export_mart_csv(spark, folder)
    kpis = {r["event_date"]: r for r in reports.daily_kpis(spark, folder).collect()}
    back = text.collect()
    assert len(back) == len(kpis)
    for r in back:
        k = kpis[None if r["event_date"] is None else dt.date.fromisoformat(r["event_date"])]
        assert int(r["dau"]) == k["dau"]
        for c in ("arpdau", "avg_session_duration_sec"):
            assert float(r[c]) == pytest.approx(k[c], rel=1e-12, abs=1e-12)
        if k["total_revenue_usd"] is None:
            assert r["total_revenue_usd"] is None
        else:
            assert float(r["total_revenue_usd"]) == pytest.approx(float(k["total_revenue_usd"]))


def test_arrival_cursor_reads_only_new_messages(spark, scratch):
    """Later runs parse only newer messages and still equal a single full run."""
    base = 1767225600000
    landing = os.path.join(scratch, "landing")
    inc = loads.Layout.under(os.path.join(scratch, "inc"))

    def write(msgs):
        spark.createDataFrame(msgs, LANDING_SCHEMA).write.mode("append").parquet(landing)

    # Made-up messages, including one that cannot be parsed.
    write([_message(spark, 1, "a", base + 1_000_000), (2, 0, "u1", "not-json", None)])
    loads.load_raw(spark, landing, inc, 300_000)
    assert cursors.read_arrivals(spark, inc.arrivals).last == {0: 2}
    write([_message(spark, 3, "b", base + 1_100_000), _message(spark, 4, "a", base + 1_200_000), (5, 1, "u2", None, None)])
    loads.load_raw(spark, landing, inc, 300_000)
    loads.load_raw(spark, landing, inc, 300_000)  # nothing new: a no-op
    assert cursors.read_arrivals(spark, inc.arrivals).last == {0: 4, 1: 5}

    full = loads.Layout.under(os.path.join(scratch, "full"))
    cursors.write_state(spark, full.state, {RAW_ASSET: base + 1_000_000})
    loads.load_raw(spark, landing, full, 300_000)
    assert sorted(rows_of_spark(loads.read_raw(spark, inc.raw))) == sorted(rows_of_spark(loads.read_raw(spark, full.raw)))
    bad = sorted(r.arrival_seq for r in loads.read_quarantine(spark, inc.quarantine).collect())
    assert bad == [2, 5]


def test_crash_before_cursor_loses_nothing(spark, scratch, monkeypatch):
    """If the job dies after writing raw but before saving the cursor, a rerun completes it."""
    folder = table_folder("sf0.001")
    layout = _layout(spark, scratch, folder)
    landing = tables.table_path(folder, tables.LANDING)
    before = cursors.get_watermark(cursors.read_state(spark, layout.state), RAW_ASSET)

    def dies(*args, **kwargs):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(cursors, "advance_watermark", dies)
        with pytest.raises(RuntimeError):
            loads.load_raw(spark, landing, layout)
    assert cursors.get_watermark(cursors.read_state(spark, layout.state), RAW_ASSET) == before
    loads.load_raw(spark, landing, layout)
    rerun = sorted(rows_of_spark(loads.read_raw(spark, layout.raw)))

    clean = _layout(spark, os.path.join(scratch, "clean"), folder)
    loads.load_raw(spark, landing, clean)
    assert rerun == sorted(rows_of_spark(loads.read_raw(spark, clean.raw)))


def test_staging_batch_of_invalid_rows_is_a_no_op(spark, scratch):
    layout = loads.Layout.under(scratch)
    # Made-up raw rows that all fail validation (no user, or no version).
    raw = spark.createDataFrame(
        [("x1", None, None, "session_start", 1767225600000, None, None, None, None, 1, None, None, None, None, 1767225600000),
         ("x2", "u", None, "session_start", 1767225600000, None, None, None, None, 1, None, None, None, None, None)],
        RAW_SCHEMA,
    )
    loads.seed_raw(spark, raw, layout.raw)
    cursors.write_state(spark, layout.state, {STAGING_ASSET: 5})
    out = loads.load_staging(spark, layout)
    assert out["cursor"] == 5 and out["partitions"] == 0
    assert loads.read_staging(spark, layout.staging).count() == 0
    assert all(c["passed"] for c in out["checks"])


@pytest.mark.parametrize("stop", ("before the swap", "within the swap"))
def test_upsert_stopped_half_way_loses_no_row(spark, scratch, monkeypatch, stop):
    folder = table_folder("sf0.001")
    layout = _layout(spark, scratch, folder, staging=True)
    staged = loads.read_staging(spark, layout.staging)
    wanted = sorted(map(str, staged.collect()))
    day = staged.agg(F.max("event_date")).first()[0]
    batch = staged.where(F.col("event_date") == day).checkpoint()

    def dies(*args, **kwargs):
        if stop == "within the swap":
            # The old partition is gone and the new one is not there yet.
            shutil.rmtree(f"{sinks.in_use(spark, layout.staging)}/event_date={day}")
        raise RuntimeError("driver lost")

    swap = sinks.swap_in_saved
    with monkeypatch.context() as m:
        m.setattr(sinks, "swap_in_saved", lambda *a: dies() if sinks._noted_partitions(*a[:2]) else swap(*a))
        with pytest.raises(RuntimeError):
            loads.upsert_staging(spark, batch, layout.staging)
    assert sorted(map(str, loads.read_staging(spark, layout.staging).collect())) == wanted
    loads.upsert_staging(spark, batch.limit(1), layout.staging)
    assert sorted(map(str, loads.read_staging(spark, layout.staging).collect())) == wanted


def test_assets_advance_their_cursors_independently(spark, scratch, monkeypatch):
    """A load that read the cursors before another one saved its own does not undo it."""
    path = os.path.join(scratch, "state")
    cursors.write_state(spark, path, {RAW_ASSET: 5, STAGING_ASSET: 5})
    save = cursors.save_cursor

    def after_the_other_load(*args):
        save(spark, path, STAGING_ASSET, 70)
        save(*args)

    with monkeypatch.context() as m:
        m.setattr(cursors, "save_cursor", after_the_other_load)
        cursors.advance_watermark(spark, path, RAW_ASSET, 60)
    assert cursors.state_as_dict(cursors.read_state(spark, path)) == {RAW_ASSET: 60, STAGING_ASSET: 70}


def test_published_events_parse_back_to_the_same_rows(spark):
    folder = table_folder("odd")
    sent = runs.publish_events(spark, folder)
    assert sent.columns == ["key", "value"]
    landed = sent.select(
        F.monotonically_increasing_id().alias("arrival_seq"), F.lit(0).alias("topic_partition"), F.col("key").alias("msg_key"),
        F.col("value").alias("payload"), F.current_timestamp().alias("published_at"),
    )
    parsed = messages.parse_with_reason(landed).select(*[f.name for f in RAW_SCHEMA.fields])
    assert sorted(map(str, parsed.collect())) == sorted(map(str, tables.raw_events(spark, folder).collect()))


def _landing_rows(spark, landing, rows):
    # Made-up messages for the test.
    messages_ = [_message(spark, seq, event_id, 1767225600000 + version) for seq, event_id, version in rows]
    spark.createDataFrame(messages_, LANDING_SCHEMA).write.mode("append").parquet(landing)


def test_backfill_after_a_stopped_merge_keeps_every_message(spark, scratch, monkeypatch):
    landing, layout = os.path.join(scratch, "landing"), loads.Layout.under(os.path.join(scratch, "tables"))
    _landing_rows(spark, landing, [(1, "a", 1), (2, "b", 1)])
    loads.load_raw(spark, landing, layout)
    _landing_rows(spark, landing, [(3, "a", 2)])
    swap = sinks.swap_in_saved

    def dies(*args):
        if sinks._noted_partitions(*args[:2]):
            raise RuntimeError("driver lost")
        swap(*args)

    with monkeypatch.context() as m:
        m.setattr(sinks, "swap_in_saved", dies)
        with pytest.raises(RuntimeError):
            loads.load_raw(spark, landing, layout)
    _landing_rows(spark, landing, [(4, "b", 3), (5, "c", 1)])

    def versions():
        return {r.event_id: r.updated_at - 1767225600000 for r in loads.read_raw(spark, layout.raw).collect()}

    wanted = {"a": 2, "b": 3, "c": 1}
    # Each backfill takes the copy that the one before it left, and with it what was noted there.
    for _ in range(2):
        loads.backfill_raw(spark, landing, layout)
        assert versions() == wanted
    _landing_rows(spark, landing, [(6, "d", 4)])
    loads.load_raw(spark, landing, layout)
    assert versions() == wanted | {"d": 4}


def test_a_failed_rebuild_keeps_the_old_table(spark, scratch):
    path = os.path.join(scratch, "table")
    broken = spark.range(3).select(F.expr("if(id = 2, raise_error('lost'), id)").cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        sinks.replace_table(broken, path)
    assert tables.read_or_empty(spark, sinks.in_use(spark, path), spark.range(0).schema).count() == 0
    for n in (3, 4, 5):
        sinks.replace_table(spark.range(n), path)
        with pytest.raises(Exception, match="lost"):
            sinks.replace_table(broken, path)
        assert spark.read.parquet(sinks.in_use(spark, path)).count() == n
    # A table can be rebuilt from its own rows.
    sinks.replace_table(spark.read.parquet(sinks.in_use(spark, path)).where("id > 0"), path)
    assert spark.read.parquet(sinks.in_use(spark, path)).count() == 4


def _rows_scanned(frame):
    """Rows that the file scans of an executed query gave."""
    total, plans = 0, [frame._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        if plan.nodeName().startswith("Scan parquet"):
            total += plan.metrics().get("numOutputRows").get().value()
        inner = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan.plan() if "QueryStage" in plan.nodeName() else None
        children = plan.children()
        plans += [inner] if inner else [children.apply(i) for i in range(children.size())]
    return total


def test_a_small_batch_finds_its_old_rows_without_reading_all_keys(spark, scratch):
    days = spark.range(20_000).select(F.sha1(F.col("id").cast("string")).alias("event_id"), F.expr("date_add(date'2026-01-01', cast(id % 40 as int))").alias("day"))
    folder = sinks.replace_table(days, os.path.join(scratch, "events"), ["day"], "event_id")
    stored = spark.read.parquet(folder)
    keys = days.where("day = date'2026-01-05'").select("event_id").limit(20)
    found = sinks.rows_of_keys(stored, keys, "event_id")
    assert {str(r.day) for r in found.collect()} == {"2026-01-05"}
    assert _rows_scanned(found) < 20_000 / 4
