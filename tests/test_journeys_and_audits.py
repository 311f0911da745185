"""Player journeys, churn risk, message audits and exports against plain counts in Python."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from playpulse.operators import audits, churn_risk, cleaning, journeys, marts, messages
from playpulse.plans import reports, runs
from playpulse.sources import tables
from playpulse.sources.schemas import STAGING_SCHEMA
from tests.conftest import table_folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = table_folder(request.param)
    return folder, tables.staged_events(spark, folder).collect()


def test_player_sessions(spark, case):
    folder, rows = case
    sessions = defaultdict(list)
    for r in rows:
        if r.session_id is not None:
            sessions[r.user_id, r.session_id].append(r)
    found = reports.player_sessions(spark, folder).collect()
    assert {(r.user_id, r.session_id) for r in found} == set(sessions) and len(found) == len(sessions)
    for r in found:
        own = sessions[r.user_id, r.session_id]
        names = Counter((e.event_name, e.result if e.event_name == "level_complete" else None) for e in own)
        times = [e.event_ts for e in own if e.event_ts]
        assert (r.first_event_ts, r.last_event_ts) == (min(times, default=None), max(times, default=None))
        assert (r.wins, r.fails) == (names["level_complete", "win"], names["level_complete", "fail"])
        assert (r.level_starts, r.ad_impressions, r.purchases) == tuple(names[n, None] for n in ("level_start", "ad_impression", "iap_purchase"))
        ends = [e.duration_sec for e in own if e.event_name == "session_end"]
        assert r.is_closed == bool(ends) and r.duration_sec == max((d for d in ends if d is not None), default=None)
        assert r.revenue_usd == sum(e.revenue_usd or 0 for e in own if e.event_name in ("ad_impression", "iap_purchase"))


def test_reinstall_users(spark, case):
    folder, rows = case
    registered = defaultdict(list)
    for r in rows:
        if r.event_name == "user_register":
            registered[r.user_id].append((r.event_ts is None, r.event_ts or dt.datetime.min, r.event_id, r.platform, r.country))
    want = {u: [x[3:] for x in sorted(own, key=lambda x: x[:3])] for u, own in registered.items() if len(own) > 1}
    found = reports.reinstall_users(spark, folder).collect()
    assert {r.user_id: list(zip(r.platforms, r.countries, strict=True)) for r in found} == want
    assert all(r.registrations == len(r.platforms) for r in found)


def test_weekly_player_growth(spark, case):
    folder, rows = case
    latest = max(r.event_date for r in rows if r.event_date)
    active = defaultdict(set)
    for r in rows:
        if r.event_name == "session_start" and r.event_date:
            active[(latest - r.event_date).days // 7].add(r.user_id)
    want, known = {}, set()
    for week in range(max(active), -1, -1):
        now, before = active[week], active[week + 1]
        want[latest - dt.timedelta(7 * week)] = (len(now), len(now - known), len(now & before), len((now & known) - before), len(before - now))
        known |= now
    found = {r.week_end: tuple(r)[1:] for r in reports.weekly_player_growth(spark, folder).collect()}
    assert found == want
    assert found[latest][-1] == reports.rolling_churn(spark, folder).first().churned_7d


def test_weeks_without_activity_are_listed(spark):
    rows = [("e1", "a", dt.date(2026, 1, 1)), ("e2", "a", dt.date(2026, 1, 22))]
    values = [{"event_id": e, "user_id": u, "event_name": "session_start", "event_date": d} for e, u, d in rows]
    ev = spark.createDataFrame([tuple(v.get(f.name) for f in STAGING_SCHEMA) for v in values], STAGING_SCHEMA)
    found = sorted(tuple(r)[1:] for r in journeys.weekly_player_growth(ev).collect())
    assert found == sorted([(1, 1, 0, 0, 0), (0, 0, 0, 0, 1), (0, 0, 0, 0, 0), (1, 0, 0, 1, 0)])
    assert journeys.weekly_player_growth(ev.limit(0)).count() == 0


def test_onboarding_funnel(spark, case):
    folder, rows = case
    times = defaultdict(list)
    for r in rows:
        if r.event_ts and (r.event_name != "level_complete" or r.result == "win"):
            times[r.user_id, r.event_name].append(r.event_ts)
    want = Counter()
    for user in {r.user_id for r in rows}:
        since, cohort = dt.datetime.min, None
        for step, name in enumerate(journeys.ONBOARDING, 1):
            since = min((t for t in times[user, name] if t >= since), default=None)
            if since is None:
                break
            cohort = cohort or since.date()
            want[cohort, step] += 1
    found = reports.onboarding_funnel(spark, folder).collect()
    assert {(r.cohort_date, r.step): r.users for r in found if r.users} == dict(want)
    assert len(found) == 5 * len({r.cohort_date for r in found})


def test_churn_risk_does_not_know_the_last_week(spark):
    ev = tables.staged_events(spark, table_folder("sf0.01"))
    latest = ev.agg(F.max("event_date")).first()[0]
    split = latest - dt.timedelta(7)
    changed = ev.where((F.col("event_date") <= F.lit(split)) | (F.col("event_name") != "session_start"))
    scores = {r.user_id: r.churn_probability for r in churn_risk.churn_risk_scores(ev).collect()}
    later = churn_risk.churn_risk_scores(changed).collect()
    assert scores and all(0 <= p <= 1 for p in scores.values())
    assert {r.user_id: pytest.approx(r.churn_probability, abs=1e-6) for r in later} == scores
    assert all(r.churned for r in later)
    assert churn_risk.churn_risk_scores(ev.limit(0)).count() == 0


def test_churn_risk_after_an_observed_query(spark):
    start = dt.date(2024, 1, 1)
    # Ten players a week for eight weeks, every other one of whom comes back in the next.
    days = [(f"{week}-{i}", start + dt.timedelta(7 * w)) for week in range(8) for i in range(10) for w in (week, week + i % 2)]
    ev = spark.createDataFrame([(u, d, "session_start") for u, d in days], "user_id string, event_date date, event_name string")
    seen = Observation()
    ev.observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get == {"n": len(days)}
    scores = churn_risk.churn_risk_scores(ev).collect()
    assert {r.churned for r in scores} == {True, False} and all(0 < r.churn_probability < 1 for r in scores)


def test_kpi_restatement_equals_reports_of_each_midnight(spark):
    landing = tables.landing(spark, table_folder("sf0.001")).checkpoint()

    def report(messages_known):
        daily = marts.daily_kpis(cleaning.stage_events(messages.backfill_raw(messages_known)))
        return {r.event_date: (r.dau, r.total_revenue_usd or 0) for r in daily.collect()}

    found = {r.event_date: r for r in audits.kpi_restatement(landing).collect()}
    final = report(landing)
    assert {d: (r.final_dau, r.final_revenue_usd) for d, r in found.items() if d in final} == {d: v for d, v in final.items() if d}
    for day in sorted(found)[::12]:
        midnight = F.lit(f"{day + dt.timedelta(1)} 00:00:00").cast("timestamp")
        first = report(landing.where(F.col("published_at") < midnight)).get(day, (0, 0))
        assert (found[day].first_dau, found[day].first_revenue_usd) == first
        assert found[day].revenue_change_usd == found[day].final_revenue_usd - found[day].first_revenue_usd


def test_raw_load_gaps(spark, case):
    folder, _ = case
    found = reports.raw_load_gaps(spark, folder).collect()
    events = {r.event_id: r.updated_at for r in messages.backfill_raw(tables.landing(spark, folder)).collect()}
    raw = {r.event_id: r.updated_at for r in tables.raw_events(spark, folder).collect()}
    cursor = {r.asset_key: r.last_updated_at for r in tables.load_state(spark, folder).collect()}["raw.game_events"]
    want = Counter()
    for event, version in events.items():
        current = event in raw and (version is None or raw[event] >= version)
        want["current" if current else "pending" if version is not None and version > cursor - 300_000 else "lost"] += 1
    assert [sum(r[f"{k}_events"] for r in found) for k in ("current", "pending", "lost")] == [want[k] for k in ("current", "pending", "lost")]
    assert sum(r.landed_events for r in found) == len(events)


def test_message_schema_profile(spark):
    # Payloads made up for the test.
    payloads = [
        '{"level": "7", "a b": 1, "x": {"y": 1, "y": 2}}',
        ' {"level": 7, "level": null, "\\u0041": [1], "x": true} ',
        '{"level": 1.5, "big": 1e400, "long": 123456789012345678901234567890123456789012345678901234567890}',
        "{}", "[1]", '{"cut": ', None,
    ]
    time = dt.datetime(2026, 1, 1)
    landing = spark.createDataFrame([(i, 0, "k", p, time) for i, p in enumerate(payloads)], "arrival_seq long, topic_partition int, msg_key string, payload string, published_at timestamp")
    found = {(r.field, r.json_type): (r.messages, r.is_parsed) for r in audits.message_schema_profile(landing).collect()}
    assert found == {
        ("level", "string"): (1, True), ("level", "null"): (1, True), ("level", "number"): (1, True),
        ("a b", "number"): (1, False), ("x", "object"): (1, False), ("x", "boolean"): (1, False),
        ("A", "array"): (1, False), ("big", "number"): (1, False), ("long", "number"): (1, False),
    }


def test_message_schema_profile_counts_every_key(spark, case):
    folder, _ = case
    bad = {r.arrival_seq for r in reports.malformed_messages(spark, folder).where("reason != 'bad_number'").collect()}
    keys = Counter(k for r in tables.landing(spark, folder).collect() if r.arrival_seq not in bad for k in json.loads(r.payload))
    found = Counter()
    for r in reports.message_schema_profile(spark, folder).collect():
        found[r.field] += r.messages
    assert found == keys


def test_exports_hold_the_reports(spark, case):
    folder, _ = case
    for export, report in ((runs.export_churn_csv, reports.churn_daily), (runs.export_level_funnel_csv, reports.level_funnel_daily), (runs.export_latest_events_csv, reports.latest_events)):
        def text(value):
            if isinstance(value, dt.datetime):
                return value.isoformat(timespec="microseconds")
            return None if value in (None, "") else str(value)

        want = Counter(tuple(map(text, r)) for r in report(spark, folder).collect())
        assert Counter(map(tuple, export(spark, folder).collect())) == want


def test_export_keeps_odd_text(spark):
    from playpulse.sources import sinks
    from playpulse.sources.workspace import new_run_dir

    odd = [(' a,"b"\\', Decimal("1.50")), ("line\r\nbreak\\\"", None), ("", Decimal("0.00")), ("\tş ", None)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(odd)], "id int, text string, amount decimal(9,2)")
    run = new_run_dir(spark, "odd-text")
    back = sinks.read_csv_text(spark, sinks.export_csv(spark, frame, f"{run}/odd.csv", f"{run}/parts"), frame.columns)
    assert [(r.text, r.amount) for r in back.orderBy("id").collect()] == [(t or None, None if a is None else str(a)) for t, a in odd]
