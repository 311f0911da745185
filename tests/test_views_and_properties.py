"""Completion matrix, mart refresh, text timestamps and order/partition invariance."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playpulse.operators import cleaning, kpis, marts
from playpulse.plans import reports, runs
from playpulse.sources.schemas import STAGING_SCHEMA
from tests.conftest import table_folder


def test_completion_matrix_matches_funnel_cells(spark):
    folder = table_folder("odd")
    funnel = reports.level_funnel_daily(spark, folder)
    grid = kpis.completion_matrix(funnel)
    dated = funnel.where(F.col("event_date").isNotNull() & F.col("level").isNotNull()).collect()
    expected = {(r.level, str(r.event_date)): r.completion_rate for r in dated}
    assert grid.columns[0] == "level" and grid.columns[1:] == sorted({d for _, d in expected})
    seen = 0
    for row in grid.collect():
        for day in grid.columns[1:]:
            want = expected.get((row.level, day))
            assert row[day] == pytest.approx(want) if want is not None else row[day] is None
            seen += want is not None
    assert seen == len(expected)


def test_refresh_marts_writes_all_three(spark):
    folder = table_folder("sf0.001")
    counts = {r.mart: r.rows for r in runs.refresh_marts(spark, folder).collect()}
    ev = reports.staged(spark, folder)
    assert counts == {
        "daily_kpis": marts.daily_kpis(ev).count(),
        "level_funnel_daily": marts.level_funnel_daily(ev).count(),
        "churn_daily": marts.churn_daily(ev).count(),
    }


def test_text_to_timestamp(spark):
    df = spark.createDataFrame([("2026-01-01T10:00:00Z",), ("2026-01-01 12:30:00.123456",), ("not a time",), (None,)], "t string")
    got = [r.t for r in cleaning.text_to_timestamp(df, ("t",)).collect()]
    assert got[0] == dt.datetime(2026, 1, 1, 10, 0) and got[1] == dt.datetime(2026, 1, 1, 12, 30, 0, 123456)
    assert got[2] is None and got[3] is None


names = st.sampled_from(["user_register", "session_start", "session_end", "iap_purchase", "ad_impression", "level_start"])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 20), names, st.integers(-2, 900), st.booleans()),
        min_size=0,
        max_size=40,
    )
)
def test_daily_kpis_against_brute_force(spark, events):
    """Random made-up staging rows: the mart equals a direct Python count."""
    rows = []
    for i, (user, day, name, amount, has_duration) in enumerate(events):
        date = dt.date(2026, 1, 1) + dt.timedelta(days=day)
        ts = dt.datetime.combine(date, dt.time(0, 0))
        rev = None if amount < 0 else Decimal(amount) / 100
        dur = amount if has_duration else None
        rows.append((f"e{i}", f"u{user}", None, name, ts, "ios", "US", "1", "X", 1, None, dur, rev, None, date, ts))
    ev = spark.createDataFrame(rows, STAGING_SCHEMA)
    got = {r.event_date: r for r in marts.daily_kpis(ev).collect()}
    days = {r[14] for r in rows}
    assert set(got) == days
    for d in days:
        day_rows = [r for r in rows if r[14] == d]
        starts = [r for r in day_rows if r[3] == "session_start"]
        dau = len({r[1] for r in starts})
        assert got[d].dau == dau and got[d].sessions == len(starts)
        assert got[d].payers == len({r[1] for r in day_rows if r[3] == "iap_purchase"})
        amounts = [r[12] for r in day_rows if r[3] in ("iap_purchase", "ad_impression") and r[12] is not None]
        assert got[d].total_revenue_usd == (sum(amounts) if amounts else None)
        durations = [r[11] for r in day_rows if r[3] == "session_end" and r[11] is not None and r[11] > 0]
        assert got[d].avg_session_duration_sec == pytest.approx(sum(durations) / len(durations) if durations else 0.0)


def test_segment_revenue_adds_up_to_daily_totals(spark):
    from playpulse.operators import revenue

    ev = reports.staged(spark, table_folder("odd"))
    seg = revenue.revenue_by_segment(ev).groupBy("event_date").agg(F.sum("revenue").alias("r"))
    by_day = {r.event_date: r.r for r in seg.collect()}
    for row in marts.daily_kpis(ev).collect():
        assert by_day.get(row.event_date) == row.total_revenue_usd
