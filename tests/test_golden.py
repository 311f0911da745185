"""Hand-worked answers on a 23-event staging fixture (made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from playpulse.operators import engagement, kpis, marts, revenue
from playpulse.sources.schemas import STAGING_SCHEMA

D = dt.date
# (event_id, user_id, month, day, event_name, platform, country, result, duration_sec, revenue)
EVENTS = [
    ("e01", "u1", 1, 1, "user_register", "ios", "US", None, None, None),
    ("e02", "u2", 1, 1, "user_register", "android", "DE", None, None, None),
    ("e03", "u3", 1, 1, "user_register", "ios", "US", None, None, None),
    ("e04", "u1", 1, 1, "session_start", "ios", "US", None, None, None),
    ("e05", "u1", 1, 1, "level_start", "ios", "US", None, None, None),
    ("e06", "u1", 1, 1, "level_complete", "ios", "US", "fail", 30, None),
    ("e07", "u1", 1, 1, "level_complete", "ios", "US", "win", 40, None),
    ("e08", "u1", 1, 1, "iap_purchase", "ios", "US", None, None, "4.99"),
    ("e09", "u1", 1, 1, "ad_impression", "ios", "US", None, None, "0.03"),
    ("e10", "u1", 1, 1, "session_end", "ios", "US", None, 600, None),
    ("e11", "u1", 1, 1, "session_start", "ios", "US", None, None, None),
    ("e12", "u1", 1, 1, "session_end", "ios", "US", None, 0, None),
    ("e13", "u2", 1, 1, "session_start", "android", "DE", None, None, None),
    ("e14", "u2", 1, 1, "level_start", "android", "DE", None, None, None),
    ("e15", "u2", 1, 2, "level_complete", "android", "DE", "win", 50, None),
    ("e16", "u1", 1, 2, "user_register", "android", "TR", None, None, None),
    ("e17", "u1", 1, 2, "session_start", "ios", "US", None, None, None),
    ("e18", "u1", 1, 8, "session_start", "ios", "US", None, None, None),
    ("e19", "u2", 1, 22, "session_start", "android", "DE", None, None, None),
    ("e20", "u2", 1, 23, "iap_purchase", "android", "DE", None, None, "9.99"),
    ("e21", "u1", 1, 31, "session_start", "ios", "US", None, None, None),
    ("e22", "u4", 1, 31, "user_register", "android", "DE", None, None, None),
    ("e23", "u4", 2, 1, "session_start", "android", "DE", None, None, None),
]


@pytest.fixture(scope="module")
def ev(spark):
    rows = []
    for eid, uid, m, d, name, plat, ctry, res, dur, rev in EVENTS:
        ts = dt.datetime(2026, m, d, 0, int(eid[1:]))
        rows.append(
            (eid, uid, None, name, ts, plat, ctry, "1.0", "X", 1, res, dur, Decimal(rev) if rev else Decimal(0), None, D(2026, m, d), ts)
        )
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def _rows(df, cols=None):
    return [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]


def test_daily_kpis(ev):
    got = {r["event_date"]: r for r in marts.daily_kpis(ev).collect()}
    assert sorted(got) == [D(2026, 1, 1), D(2026, 1, 2), D(2026, 1, 8), D(2026, 1, 22), D(2026, 1, 23), D(2026, 1, 31), D(2026, 2, 1)]
    first = got[D(2026, 1, 1)]
    assert (first.dau, first.sessions, first.new_users, first.payers) == (2, 3, 3, 1)
    assert (first.iap_revenue_usd, first.ad_revenue_usd, first.total_revenue_usd) == (Decimal("4.99"), Decimal("0.03"), Decimal("5.02"))
    assert first.arpdau == pytest.approx(2.51) and first.arppu == pytest.approx(4.99)
    assert first.sessions_per_user == 1.5 and first.avg_session_duration_sec == 600
    second = got[D(2026, 1, 2)]
    assert (second.dau, second.sessions, second.new_users, second.payers) == (1, 1, 1, 0)
    assert second.total_revenue_usd is None and second.arpdau is None and second.arppu == 0
    assert second.avg_session_duration_sec == 0
    pay = got[D(2026, 1, 23)]
    assert (pay.dau, pay.payers, pay.arpdau, pay.arppu, pay.sessions_per_user) == (0, 1, 0, 9.99, 0)
    assert pay.ad_revenue_usd is None and pay.total_revenue_usd == Decimal("9.99")


def test_level_funnel(ev):
    got = sorted(_rows(marts.level_funnel_daily(ev)))
    assert got == [(D(2026, 1, 1), 1, 2, 1, 1, 1, 0.5, 0.5), (D(2026, 1, 2), 1, 0, 1, 1, 0, 0.0, 1.0)]
    rollup = _rows(kpis.level_rollup(marts.level_funnel_daily(ev)))
    assert rollup[0][:6] == (1, 2, 2, 2, 1, 1.0) and rollup[0][6] == pytest.approx(2 / 3)


def test_churn_daily(ev):
    got = sorted(_rows(marts.churn_daily(ev)))
    assert got == [
        (D(2026, 1, 1), 3, 1, 66.67, 1, 66.67, 1, 66.67),
        (D(2026, 1, 31), 1, 1, 0.0, None, None, None, None),
    ]


def test_kpi_and_revenue_views(ev):
    k = marts.daily_kpis(ev)
    conv = {r.event_date: r.payer_pct for r in kpis.payer_conversion(k).collect()}
    assert conv[D(2026, 1, 1)] == 50.0 and all(v == 0 for d, v in conv.items() if d != D(2026, 1, 1))
    assert sorted(_rows(revenue.revenue_split(k))) == [("Ad", 0.03), ("IAP", pytest.approx(14.98))]
    cum = [r.cum_revenue for r in revenue.cumulative_revenue(k).orderBy("event_date").collect()]
    assert cum[0] == pytest.approx(5.02) and cum[1:4] == [None, None, None]
    assert cum[4] == pytest.approx(15.01) and cum[5:] == [None, None]
    by_country = _rows(revenue.revenue_by_country(revenue.revenue_by_segment(ev)))
    assert by_country == [("DE", pytest.approx(9.99)), ("US", pytest.approx(5.02))]


def test_rolling_active_users(ev):
    series = {r.event_date: r for r in engagement.rolling_active_users(ev).collect()}
    assert len(series) == 32  # 2026-01-01 .. 2026-02-01, gaps included
    assert (series[D(2026, 1, 1)].dau, series[D(2026, 1, 1)].wau, series[D(2026, 1, 1)].mau) == (2, 2, 2)
    assert (series[D(2026, 1, 9)].dau, series[D(2026, 1, 9)].wau) == (0, 1)
    assert series[D(2026, 1, 31)].mau == 2  # u1 (01-31) and u2 (01-22)
    assert series[D(2026, 2, 1)].mau == 3
