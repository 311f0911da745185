"""Parsing of dirty messages, the topic round trip, the DAU sketch and plan shapes."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playpulse.operators import cleaning, engagement, marts, messages
from playpulse.plans import reports
from playpulse.sources import tables, topic
from playpulse.sources.schemas import LANDING_SCHEMA, RAW_SCHEMA
from tests.conftest import table_folder

# A made-up message for the tests; each case edits one field.
BASE = {
    "event_id": "e08", "user_id": "u1", "session_id": "s1", "event_name": "iap_purchase",
    "event_ts": 1767225600000, "platform": "ios", "country": "US", "app_version": "1.2.1",
    "device_model": "iPhone15", "level": 2, "result": None, "duration_sec": None,
    "revenue_usd": 4.99, "currency": "USD", "updated_at": 1767225600000,
}


def _landing(spark, payloads):
    return spark.createDataFrame([(i, 0, "u1", p, None) for i, p in enumerate(payloads)], LANDING_SCHEMA)


def _payload(**changes):
    msg = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            msg.pop(k)
        else:
            msg[k] = v
    return json.dumps(msg)


def _parse_one(spark, payload):
    return messages.parse_with_reason(_landing(spark, [payload])).first()


def test_numbers_as_text_and_empty_strings(spark):
    r = _parse_one(spark, _payload(level="7", duration_sec="", revenue_usd=""))
    assert r.reason is None and r.level == 7 and r.duration_sec is None and r.revenue_usd is None
    r = _parse_one(spark, _payload(revenue_usd=KeyError, extra={"nested": [1, 2]}))
    assert r.reason is None and r.revenue_usd is None and r.event_id == "e08"


@pytest.mark.parametrize(
    "payload,reason",
    [
        (None, "null_payload"),
        ("not-json:abc", "not_json"),
        (_payload()[:-20], "not_json"),
        ("[1, 2]", "not_json"),
        (_payload() + " trailing", "not_json"),
        (_payload(level="1.5"), "bad_number"),
        (_payload(event_ts=""), "bad_number"),
        (_payload(revenue_usd="abc"), "bad_number"),
        (_payload(updated_at="soon"), "bad_number"),
    ],
)
def test_invalid_messages_are_flagged(spark, payload, reason):
    r = _parse_one(spark, payload)
    assert r.reason == reason and r.event_id is None and r.updated_at is None


def test_strings_kept_exactly_then_cleaned(spark):
    # Made-up dirty strings: odd case and edge white space of several kinds.
    raw = messages.parse_with_reason(
        _landing(spark, [_payload(event_name=" Session_Start\t", platform="IOS ", country="　us", user_id=" u1 ")])
    ).select(*RAW_SCHEMA.fieldNames())
    parsed = raw.first()
    assert parsed.event_name == " Session_Start\t" and parsed.user_id == " u1 "
    staged = cleaning.stage_events(raw).first()
    assert (staged.event_name, staged.platform, staged.country, staged.user_id) == ("session_start", "ios", "US", " u1 ")


def test_staging_edge_rules(spark):
    rows = [
        ("a", "u", None, "x", 1767311999999, None, None, None, None, 1, None, None, Decimal(-1), None, 10),
        ("b", "u", None, "x", 1767312000000, None, None, None, None, 1, None, None, None, None, 10),
        ("c", "u", None, "x", 9300000000000, None, None, None, None, 1, None, None, None, None, 10),
        ("d", None, None, "x", 1767312000000, None, None, None, None, 1, None, None, None, None, 10),
        ("e", "u", None, "x", 1767312000000, None, None, None, None, 1, None, None, None, None, 20),
        ("e", None, None, "x", 1767312000000, None, None, None, None, 1, None, None, None, None, 30),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {r.event_id: r for r in cleaning.stage_events(raw).collect()}
    assert str(got["a"].event_date) == "2026-01-01" and got["a"].revenue_usd is None
    assert str(got["b"].event_date) == "2026-01-02" and got["b"].revenue_usd == 0
    assert got["c"].event_ts is None and got["c"].event_date is None
    assert "d" not in got
    assert "e" not in got  # the newest version is invalid and hides the older one


def test_publish_round_trip(spark):
    raw = tables.raw_events(spark, table_folder("odd"))
    encoded = topic.encode_events(raw)
    sample = json.loads(encoded.where(F.col("value").contains('"result":null')).first().value)
    assert set(sample) == set(RAW_SCHEMA.fieldNames())
    landing = encoded.select(
        F.monotonically_increasing_id().alias("arrival_seq"),
        F.lit(0).alias("topic_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        F.lit(None).cast("timestamp").alias("published_at"),
    )
    back = messages.parse_messages(landing)
    assert back.where(~F.col("valid")).count() == 0
    cols = RAW_SCHEMA.fieldNames()
    assert back.select(*cols).exceptAll(raw).count() == 0 and raw.exceptAll(back.select(*cols)).count() == 0


def test_sketch_dau_within_bounds(spark):
    ev = reports.staged(spark, table_folder("sf0.1"))
    exact = {r.event_date: r.dau for r in marts.daily_kpis(ev).collect()}
    approx = {r.event_date: r.dau_estimate for r in engagement.approx_daily_active_users(ev).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        tolerance = 2 if n < 40 else 0.05 * n
        assert abs(approx[d] - n) <= tolerance, (d, n, approx[d])


def test_sketches_merge_across_batches(spark):
    ev = reports.staged(spark, table_folder("sf0.01"))
    a, b = ev.randomSplit([0.5, 0.5], seed=7)
    merged = engagement.merge_sketches(engagement.daily_user_sketches(a).unionByName(engagement.daily_user_sketches(b)))
    est = {r.event_date: r.e for r in merged.select("event_date", F.hll_sketch_estimate("sketch").alias("e")).collect()}
    whole = {r.event_date: r.dau_estimate for r in engagement.approx_daily_active_users(ev).collect()}
    assert est == whole


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_plan_without_expand_or_python(spark):
    ev = reports.staged(spark, table_folder("sf0.001"))
    for df in (marts.daily_kpis(ev), marts.level_funnel_daily(ev), marts.churn_daily(ev)):
        plan = _plan(df)
        assert "Expand" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_never_use_python_udfs(spark):
    import inspect

    folder = table_folder("sf0.001")
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ != reports.__name__ or name in ("staged", "completion_matrix"):
            continue
        plan = _plan(fn(spark, folder))
        assert "EvalPython" not in plan, name


def test_cursor_filter_reaches_the_scan(spark):
    plan = _plan(reports.pending_raw_rows(spark, table_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at," in plan


def test_report_scans_are_pruned(spark):
    plan = _plan(reports.daily_kpis(spark, table_folder("sf0.001")))
    assert "device_model" not in plan and "app_version" not in plan


def test_fail_mode_stops_on_a_bad_message(spark):
    good = messages.parse_messages(_landing(spark, [_payload()]), on_error="fail").collect()
    assert good[0].valid
    with pytest.raises(Exception, match="unparseable message at arrival_seq 1: not_json"):
        messages.parse_messages(_landing(spark, [_payload(), "not-json"]), on_error="fail").collect()
