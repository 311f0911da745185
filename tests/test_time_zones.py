"""Results do not depend on the session time zone."""

import pytest

from playpulse.operators import cleaning
from playpulse.plans import reports
from tests.compare import rows_of_spark
from tests.conftest import table_folder

JOBS = ("stage_events", "daily_kpis", "watermark_lag", "late_messages", "hourly_activity", "cohort_retention")


@pytest.fixture
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_ignore_session_zone(spark):
    folder = table_folder("odd")
    in_utc = {name: sorted(rows_of_spark(getattr(reports, name)(spark, folder)), key=str) for name in JOBS}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for name in JOBS:
            assert sorted(rows_of_spark(getattr(reports, name)(spark, folder)), key=str) == in_utc[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_without_offset_is_utc(other_zone):
    df = other_zone.createDataFrame([("2026-01-01 12:30:00",), ("2026-01-01T12:30:00+02:00",)], "t string")
    got = [str(r.t) for r in cleaning.text_to_timestamp(df, ("t",)).collect()]
    assert got == ["2026-01-01 12:30:00", "2026-01-01 10:30:00"]
