"""Install cohorts, retention and churn against a plain count in Python, and hand-worked rows."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from math import floor

import pytest

from playpulse.functions.numeric import half_up_pct
from playpulse.plans import reports
from tests.conftest import table_folder


def percent(part, whole, places):
    """Rounded half up from the exact ratio."""
    return floor(Fraction(100 * part * 10**places, whole) + Fraction(1, 2)) / 10**places if whole else None


class Players:
    """Install days and active days of every player, from collected staging rows."""

    def __init__(self, spark, folder):
        rows = spark.read.parquet(f"{folder}/staged_game_events.parquet").select("user_id", "event_name", "event_date").collect()
        self.latest = max(r.event_date for r in rows if r.event_date)
        self.installed, self.active = {}, defaultdict(set)
        for user, name, day in rows:
            if day and name == "user_register":
                self.installed[user] = min(day, self.installed.get(user, day))
            if day and name == "session_start":
                self.active[user].add(day)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def case(request, spark):
    folder = table_folder(request.param)
    return folder, Players(spark, folder)


def test_churn_daily(spark, case):
    folder, players = case
    rows = {r["cohort_date"] if "cohort_date" in r else r[0]: r.asDict() for r in reports.churn_daily(spark, folder).collect()}
    sizes = Counter(players.installed.values())
    assert {day: r["installs"] for day, r in rows.items() if day} == dict(sizes)
    for day, row in rows.items():
        for after in (1, 7, 30):
            if day and day + timedelta(after) <= players.latest:
                stayed = sum(d == day and day + timedelta(after) in players.active[u] for u, d in players.installed.items())
                assert row[f"d{after}_churn_pct"] == percent(sizes[day] - stayed, sizes[day], 2)
            elif day:
                assert row[f"d{after}_churn_pct"] is None


def test_cohort_retention_and_its_views(spark, case):
    folder, players = case
    kept = Counter((d, (day - d).days) for u, d in players.installed.items() for day in players.active[u] if 0 <= (day - d).days <= 14)
    rows = reports.cohort_retention(spark, folder).collect()
    assert {(r.cohort_date, r.day_n): r.retained for r in rows if r.retained} == dict(kept)
    assert all(r.retention_pct == percent(r.retained, r.cohort_size, 1) for r in rows)
    sizes = {r.cohort_date: r.cohort_size for r in reports.cohort_sizes(spark, folder).collect()}
    assert sizes == {r.cohort_date: r.cohort_size for r in rows if r.day_n == 0}
    newest = {r.cohort_date for r in reports.recent_cohort_curves(spark, folder).collect()}
    assert newest == set(sorted({r.cohort_date for r in rows})[-5:])


def test_time_to_churn(spark, case):
    folder, players = case
    spans = Counter((max(days) - players.installed[u]).days for u, days in players.active.items() if days and u in players.installed and max(days) < players.latest)
    rows = reports.time_to_churn(spark, folder).collect()
    assert {r[0]: r[1] for r in rows} == {n: c for n, c in spans.items() if n >= 0}


def test_percentages_are_exact_for_large_counts(spark):
    pairs = [(557_407, 1_234_567), (1, 3), (23, 160), (999_999_999, 1_000_000_000), (123_456_789, 987_654_321), (0, 5), (5, 0)]
    frame = spark.createDataFrame(pairs, "part long, whole long")
    for places in (1, 2):
        got = [r[0] for r in frame.select(half_up_pct("part", "whole", places)).collect()]
        assert got == [percent(part, whole, places) for part, whole in pairs]


def test_days_are_dates(case):
    assert isinstance(case[1].latest, date)
