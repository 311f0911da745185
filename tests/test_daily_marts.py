"""Daily marts and the reports over them against a plain count in Python over collected staging rows."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from playpulse.plans import reports
from playpulse.sources import tables
from tests.conftest import table_folder

REVENUE = {"iap_purchase": "iap_revenue_usd", "ad_impression": "ad_revenue_usd"}


def ratio(part, whole):
    """Null stays null, and a share of nothing is 0."""
    return 0.0 if whole == 0 else None if part is None else float(part) / whole


def by_day(day):
    return (day is None, day or date.min)


class Days:
    """What happened on each date and on each level of a date."""

    def __init__(self, events):
        self.users = defaultdict(lambda: defaultdict(set))
        self.sessions, self.lengths = defaultdict(int), defaultdict(list)
        self.revenue = defaultdict(lambda: defaultdict(list))
        self.levels = defaultdict(lambda: defaultdict(set))
        for e in events:
            day = e.event_date
            self.users[day][e.event_name].add(e.user_id)
            self.sessions[day] += e.event_name == "session_start"
            if e.event_name == "session_end" and (e.duration_sec or 0) > 0:
                self.lengths[day].append(e.duration_sec)
            if e.event_name in REVENUE and e.revenue_usd is not None:
                for column in (REVENUE[e.event_name], "total_revenue_usd"):
                    self.revenue[day][column].append(e.revenue_usd)
            if e.event_name in ("level_start", "level_complete") and e.level is not None:
                self.levels[day, e.level][e.event_name].add(e.user_id)
                self.levels[day, e.level][e.event_name, e.result].add(e.user_id)

    def kpis(self, day):
        users, lengths = self.users[day], self.lengths[day]
        money = {c: sum(v, Decimal(0)) if (v := self.revenue[day][c]) else None for c in (*REVENUE.values(), "total_revenue_usd")}
        dau, payers = len(users["session_start"]), len(users["iap_purchase"])
        return {
            "event_date": day,
            "dau": dau,
            "sessions": self.sessions[day],
            "new_users": len(users["user_register"]),
            "payers": payers,
            **money,
            "arpdau": ratio(money["total_revenue_usd"], dau),
            "arppu": ratio(money["iap_revenue_usd"], payers),
            "sessions_per_user": ratio(self.sessions[day], dau),
            "avg_session_duration_sec": sum(lengths) / len(lengths) if lengths else 0.0,
        }

    def funnel(self, places):
        """Funnel counts summed over (date, level) places, with their rates."""
        steps = ("level_start", "level_complete", ("level_complete", "win"), ("level_complete", "fail"))
        started, done, won, failed = (sum(len(self.levels[p][step]) for p in places) for step in steps)
        return started, done, won, failed, ratio(done, started), ratio(won, won + failed)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, spark):
    folder = table_folder(request.param)
    return folder, Days(tables.staged_events(spark, folder).collect())


def same(got, wanted):
    return got == pytest.approx(wanted, rel=1e-9) if isinstance(wanted, float) else got == wanted and type(got) is type(wanted)


def test_daily_kpis_and_their_trend(spark, case):
    folder, days = case
    rows = {r.event_date: r.asDict() for r in reports.daily_kpis(spark, folder).collect()}
    assert rows.keys() == days.users.keys()
    trend = reports.kpi_trend(spark, folder).collect()
    assert [r.event_date for r in trend] == sorted(rows, key=by_day)
    for line in trend:
        wanted = days.kpis(line.event_date)
        row = rows[line.event_date]
        assert list(row) == list(wanted) and all(same(row[c], v) for c, v in wanted.items()), (row, wanted)
        shown = {c: 0.0 if v is None else float(v) if isinstance(v, Decimal) else v for c, v in wanted.items() if c != "event_date"}
        assert all(same(line[c], v) for c, v in shown.items()), (line, shown)


def test_headline_and_payer_conversion(spark, case):
    folder, days = case
    ordered = [days.kpis(day) for day in sorted(days.users, key=by_day)]
    tiles = {r.metric: (r.latest, r.delta_pct) for r in reports.kpi_headline(spark, folder).collect()}
    for metric in ("dau", "sessions", "total_revenue_usd", "arpdau", "new_users"):
        before, last = (float(row[metric] or 0) for row in ordered[-2:])
        assert tiles[metric] == (pytest.approx(last), pytest.approx((last - before) / abs(before) * 100) if before else None)
    shares = {row["event_date"]: row["payers"] / row["dau"] * 100 if row["dau"] else 0.0 for row in ordered}
    assert tiles["payer_pct"] == (pytest.approx(shares[ordered[-1]["event_date"]]), None) and len(tiles) == 6
    assert {r.event_date: r.payer_pct for r in reports.payer_conversion(spark, folder).collect()} == pytest.approx(shares)


def test_revenue_split_and_running_total(spark, case):
    folder, days = case
    totals = {c: float(sum(sum(day[c], Decimal(0)) for day in days.revenue.values())) for c in REVENUE.values()}
    split = {r.source: r.revenue_usd for r in reports.revenue_split(spark, folder).collect()}
    assert split == {"IAP": pytest.approx(totals["iap_revenue_usd"]), "Ad": pytest.approx(totals["ad_revenue_usd"])}
    rows = {r.event_date: r for r in reports.cumulative_revenue(spark, folder).collect()}
    running = Decimal(0)
    for day in sorted(days.users, key=by_day):
        total = days.kpis(day)["total_revenue_usd"]
        running += total or 0
        assert rows[day].cum_revenue == (None if total is None else pytest.approx(float(running)))


def test_level_funnel_and_its_views(spark, case):
    folder, days = case
    places = list(days.levels)
    funnel = {(r[0], r[1]): tuple(r)[2:] for r in reports.level_funnel_daily(spark, folder).collect()}
    assert funnel == {place: pytest.approx(days.funnel([place])) for place in places}
    rollup = {r.level: tuple(r)[1:] for r in reports.level_rollup(spark, folder).collect()}
    assert rollup == {level: pytest.approx(days.funnel([p for p in places if p[1] == level])) for level in {p[1] for p in places}}
    dates = sorted({day for day, _ in places if day})
    assert [r.event_date for r in reports.level_funnel_dates(spark, folder).collect()] == dates
    newest = {(r[0], r[1]): tuple(r)[2:] for r in reports.level_funnel_for_date(spark, folder).collect()}
    assert newest == {p: pytest.approx(days.funnel([p])) for p in places if p[0] == dates[-1]}


def test_table_row_counts(spark, case):
    folder, days = case
    counts = {r.tbl: r.rows for r in reports.table_row_counts(spark, folder).collect()}
    assert counts == {
        "raw.game_events": tables.raw_events(spark, folder).count(),
        "staging.game_events": tables.staged_events(spark, folder).count(),
        "marts.daily_kpis": len(days.users),
        "marts.level_funnel_daily": len(days.levels),
        "marts.churn_daily": reports.churn_daily(spark, folder).count(),
    }
