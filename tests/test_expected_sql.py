"""Every report job against expected-result SQL run by DuckDB on the same tables."""

import pytest

from playpulse.operators import cleaning, engagement, health, marts, messages, revenue, users
from playpulse.plans import reports
from tests.compare import assert_same
from tests.conftest import duck_for, table_folder

CASES = {
    "segment_daily_kpis": (reports.segment_daily_kpis, marts.SEGMENT_DAILY_KPIS_SQL),
    "app_version_daily_kpis": (reports.app_version_daily_kpis, marts.APP_VERSION_DAILY_KPIS_SQL),
    "session_length_histogram": (reports.session_length_histogram, marts.SESSION_LENGTH_HISTOGRAM_SQL),
    "level_attempts": (reports.level_attempts, marts.LEVEL_ATTEMPTS_SQL),
    "hourly_activity": (reports.hourly_activity, marts.HOURLY_ACTIVITY_SQL),
    "latest_event_date": (reports.latest_event_date, users.LATEST_EVENT_DATE_SQL),
    "user_installs": (reports.user_installs, users.USER_INSTALLS_SQL),
    "first_registration": (reports.first_registration, users.FIRST_REGISTRATION_SQL),
    "user_active_days": (reports.user_active_days, users.USER_ACTIVE_DAYS_SQL),
    "user_last_seen": (reports.user_last_seen, users.USER_LAST_SEEN_SQL),
    "user_lifecycle": (reports.user_lifecycle, users.USER_LIFECYCLE_SQL),
    "rolling_active_users": (reports.rolling_active_users, engagement.ROLLING_ACTIVE_USERS_SQL),
    "revenue_by_segment": (reports.revenue_by_segment, revenue.REVENUE_BY_SEGMENT_SQL),
    "revenue_by_platform": (reports.revenue_by_platform, revenue.REVENUE_BY_PLATFORM_SQL),
    "revenue_by_country": (reports.revenue_by_country, revenue.REVENUE_BY_COUNTRY_SQL),
    "revenue_by_country_source": (reports.revenue_by_country_source, revenue.REVENUE_BY_COUNTRY_SOURCE_SQL),
    "payers_by_platform": (reports.payers_by_platform, revenue.PAYERS_BY_PLATFORM_SQL),
    "staging_checks": (reports.staging_checks, health.STAGING_CHECKS_SQL),
    "watermark_lag": (reports.watermark_lag, health.WATERMARK_LAG_SQL),
    "event_distribution": (reports.event_distribution, health.EVENT_DISTRIBUTION_SQL),
    "latest_events": (reports.latest_events, health.LATEST_EVENTS_SQL),
    "pending_raw_rows": (reports.pending_raw_rows, health.PENDING_RAW_ROWS_SQL),
    "parse_messages": (reports.parse_messages, messages.PARSE_MESSAGES_SQL),
    "malformed_messages": (reports.malformed_messages, messages.MALFORMED_MESSAGES_SQL),
    "late_messages": (reports.late_messages, messages.LATE_MESSAGES_SQL),
    "duplicate_event_versions": (reports.duplicate_event_versions, messages.DUPLICATE_EVENT_VERSIONS_SQL),
    "stage_events": (reports.stage_events, cleaning.STAGE_EVENTS_SQL),
}

FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, folder):
    job, sql = CASES[name]
    path = table_folder(folder)
    assert_same(job(spark, path), duck_for(path), sql)


# Column that each of these reports is sorted by, and whether the greatest value comes first.
SORTED = {
    "kpi_trend": ("event_date", False),
    "cumulative_revenue": ("event_date", False),
    "level_rollup": ("level", False),
    "level_funnel_for_date": ("level", False),
    "cohort_sizes": ("cohort_date", False),
    "retention_matrix": ("cohort_date", False),
    "churn_segment_ranking": ("churn_pct", False),
    "churn_by_segment": ("churn_pct", True),
    "event_distribution": ("cnt", True),
    "revenue_by_country": ("revenue", True),
}


@pytest.mark.parametrize("name", sorted(SORTED))
def test_rows_come_in_the_stated_order(spark, name):
    column, descending = SORTED[name]
    values = [r[column] for r in getattr(reports, name)(spark, table_folder("sf0.001")).collect()]
    present = [v for v in values if v is not None]
    assert present and present == sorted(present, reverse=descending)
