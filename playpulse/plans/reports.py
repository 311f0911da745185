"""Read-only jobs over a folder of tables, one per report.

Each job takes ``(spark, folder)``, where ``folder`` holds the landing, raw,
staging and cursor tables as ``<table>.parquet``, and returns a lazy DataFrame.
Reports read only the columns they use, so Parquet scans are pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.operators import audits, churn_risk, cleaning, engagement, health, journeys, kpis, marts, messages, retention, revenue, users
from playpulse.plans import cursors
from playpulse.sources import tables
from playpulse.sources.schemas import DEFAULT_LOOKBACK_MS, RAW_ASSET, STAGING_ASSET


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return tables.staged_events(spark, folder)


# Marts


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date: DAU, sessions, new users, payers, revenue and ratios."""
    return marts.daily_kpis(staged(spark, folder))


def level_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and level: players who started, completed, won and failed."""
    return marts.level_funnel_daily(staged(spark, folder))


def churn_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per install cohort: installs, D1/D7/D30 actives and churn %."""
    return marts.churn_daily(staged(spark, folder))


def segment_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs per date, platform and country of the event."""
    return marts.segment_daily_kpis(staged(spark, folder))


def app_version_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily users, sessions, payers and revenue per app version."""
    return marts.app_version_daily_kpis(staged(spark, folder))


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Finished sessions per platform and whole-minute length bucket."""
    return marts.session_length_histogram(staged(spark, folder))


def level_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Per level: attempts, players, wins, win share and mean attempt length."""
    return marts.level_attempts(staged(spark, folder))


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Session starts and players per UTC weekday and hour."""
    return marts.hourly_activity(staged(spark, folder))


# KPI and level analysis


def kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_trend(daily_kpis(spark, folder))


def kpi_headline(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_headline(daily_kpis(spark, folder))


def payer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payer_conversion(daily_kpis(spark, folder))


def level_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.level_rollup(level_funnel_daily(spark, folder))


def level_funnel_for_date(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.level_funnel_for_date(staged(spark, folder))


def level_funnel_dates(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.level_funnel_dates(level_funnel_daily(spark, folder))


def completion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.completion_matrix(level_funnel_daily(spark, folder))


# Retention and churn


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention(staged(spark, folder))


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_sizes(cohort_retention(spark, folder))


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_matrix(cohort_retention(spark, folder))


def recent_cohort_curves(spark: SparkSession, folder: str) -> DataFrame:
    return retention.recent_cohort_curves(cohort_retention(spark, folder))


def churn_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return retention.churn_by_segment(staged(spark, folder))


def churn_segment_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return retention.churn_segment_ranking(churn_by_segment(spark, folder))


def time_to_churn(spark: SparkSession, folder: str) -> DataFrame:
    return retention.time_to_churn(staged(spark, folder))


def rolling_churn(spark: SparkSession, folder: str) -> DataFrame:
    return retention.rolling_churn(staged(spark, folder))


def churn_headline(spark: SparkSession, folder: str) -> DataFrame:
    ev = staged(spark, folder)
    return kpis.churn_headline(marts.churn_daily(ev), retention.rolling_churn(ev))


def churn_by_last_level(spark: SparkSession, folder: str) -> DataFrame:
    return retention.churn_by_last_level(staged(spark, folder))


def cohort_revenue_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_revenue_ltv(staged(spark, folder))


def days_to_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return retention.days_to_first_purchase(staged(spark, folder))


def cohort_payer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each install cohort that has paid by each day since install."""
    return retention.cohort_payer_conversion(staged(spark, folder))


# Players


def latest_event_date(spark: SparkSession, folder: str) -> DataFrame:
    return users.latest_date(staged(spark, folder))


def user_installs(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_installs(staged(spark, folder))


def first_registration(spark: SparkSession, folder: str) -> DataFrame:
    return users.first_registration(staged(spark, folder))


def user_active_days(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_active_days(staged(spark, folder))


def user_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_last_seen(staged(spark, folder))


def user_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_lifecycle(staged(spark, folder))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.rolling_active_users(staged(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.approx_daily_active_users(staged(spark, folder))


# Revenue


def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_segment(staged(spark, folder))


def revenue_split(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_split(daily_kpis(spark, folder))


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.cumulative_revenue(daily_kpis(spark, folder))


def revenue_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_platform(revenue_by_segment(spark, folder))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_country(revenue_by_segment(spark, folder))


def revenue_by_country_source(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_country_source(revenue_by_segment(spark, folder))


def payers_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.payers_by_platform(revenue_by_segment(spark, folder))


# Pipeline health


def staging_checks(spark: SparkSession, folder: str) -> DataFrame:
    return health.staging_checks(staged(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    ev = staged(spark, folder)
    return health.table_row_counts(
        {
            "raw.game_events": tables.raw_events(spark, folder),
            "staging.game_events": ev,
            **marts.mart_keys(ev),
        }
    )


def watermark_lag(spark: SparkSession, folder: str) -> DataFrame:
    return health.watermark_lag(tables.load_state(spark, folder))


def event_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return health.event_distribution(staged(spark, folder))


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    return health.latest_events(staged(spark, folder))


# Messages and raw events


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.parse_messages(tables.landing(spark, folder))


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.malformed_messages(tables.landing(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.late_messages(tables.landing(spark, folder), DEFAULT_LOOKBACK_MS)


def duplicate_event_versions(spark: SparkSession, folder: str) -> DataFrame:
    return messages.duplicate_event_versions(tables.landing(spark, folder))


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.stage_events(tables.raw_events(spark, folder))


def pending_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the next incremental staging run will read."""
    bound = cursors.lower_bound(tables.load_state(spark, folder), STAGING_ASSET, DEFAULT_LOOKBACK_MS)
    return cursors.incremental_slice(tables.raw_events(spark, folder), bound)


def kpi_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's players and revenue as first reported and as known now."""
    return audits.kpi_restatement(tables.landing(spark, folder))


def raw_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events that the raw table lacks or holds in an older version."""
    bound = cursors.lower_bound(tables.load_state(spark, folder), RAW_ASSET, DEFAULT_LOOKBACK_MS)
    return audits.raw_load_gaps(tables.landing(spark, folder), tables.raw_events(spark, folder), bound)


def message_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level field that clients send, with its JSON types."""
    return audits.message_schema_profile(tables.landing(spark, folder))


# Player journeys


def player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.player_sessions(staged(spark, folder))


def reinstall_users(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.reinstall_users(staged(spark, folder))


def weekly_player_growth(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.weekly_player_growth(staged(spark, folder))


def onboarding_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.onboarding_funnel(staged(spark, folder))


def churn_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return churn_risk.churn_risk_scores(staged(spark, folder))
