"""Revenue reports: by segment, source, platform, country and over time.

Money is summed as exact decimals and cast to double only for display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.operators.users import AD, PURCHASE
from playpulse.sources.schemas import REVENUE_SUM_TYPE

SEGMENT_KEYS = ("event_date", "platform", "country", "event_name")


def revenue_by_segment(ev: DataFrame) -> DataFrame:
    """Revenue and distinct players per (date, platform, country, revenue source)."""
    return (
        ev.where(F.col("event_name").isin(PURCHASE, AD))
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum("revenue_usd").cast(REVENUE_SUM_TYPE).alias("revenue"),
            F.count_distinct("user_id").cast("long").alias("users"),
        )
    )


def _summed_revenue(seg: DataFrame, keys: list[str]) -> DataFrame:
    """Sum segment revenue over ``keys`` after dropping NULL keys; NULL counts as 0."""
    zero = F.lit(0).cast(REVENUE_SUM_TYPE)
    return (
        seg.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.coalesce(F.sum("revenue"), zero).cast("double").alias("revenue"))
    )


def revenue_by_platform(seg: DataFrame) -> DataFrame:
    return _summed_revenue(seg, ["event_date", "platform"])


def revenue_by_country(seg: DataFrame) -> DataFrame:
    return _summed_revenue(seg, ["country"]).orderBy(F.col("revenue").desc(), F.col("country"))


def revenue_by_country_source(seg: DataFrame) -> DataFrame:
    return _summed_revenue(seg, ["country", "event_name"])


def payers_by_platform(seg: DataFrame) -> DataFrame:
    """Paying players per (date, platform), summed over countries."""
    return (
        seg.where(F.col("event_name") == PURCHASE)
        .dropna(subset=["event_date", "platform"])
        .groupBy("event_date", "platform")
        .agg(F.sum("users").cast("long").alias("payers"))
    )


def revenue_split(kpis: DataFrame) -> DataFrame:
    """Two rows, IAP and Ad: all-time revenue per source, NULL days as 0."""
    zero = F.lit(0).cast(REVENUE_SUM_TYPE)
    totals = kpis.agg(
        F.coalesce(F.sum("iap_revenue_usd"), zero).cast("double").alias("IAP"),
        F.coalesce(F.sum("ad_revenue_usd"), zero).cast("double").alias("Ad"),
    )
    return totals.unpivot([], ["IAP", "Ad"], "source", "revenue_usd")


def cumulative_revenue(kpis: DataFrame) -> DataFrame:
    """Running revenue total by date; NULL on days without revenue, carried past them."""
    running = Window.orderBy(F.col("event_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("total_revenue_usd")
    return kpis.select(
        "event_date",
        total.cast("double").alias("total_revenue_usd"),
        F.when(total.isNotNull(), F.sum(total).over(running).cast("double")).alias("cum_revenue"),
    )


# Expected-result SQL for DuckDB, over the tables registered as views under their names,
# written from the definitions; the tests compare the operators with it.

REVENUE_BY_SEGMENT_SQL = """
SELECT event_date, platform, country, event_name, SUM(revenue_usd)::DECIMAL(28,6) AS revenue,
  COUNT(DISTINCT user_id)::BIGINT AS users
FROM staged_game_events WHERE event_name IN ('iap_purchase', 'ad_impression')
GROUP BY event_date, platform, country, event_name
"""

REVENUE_BY_PLATFORM_SQL = (
    "SELECT event_date, platform, COALESCE(SUM(revenue), 0)::DOUBLE AS revenue FROM (" + REVENUE_BY_SEGMENT_SQL + ") "
    "WHERE event_date IS NOT NULL AND platform IS NOT NULL GROUP BY event_date, platform"
)

REVENUE_BY_COUNTRY_SQL = (
    "SELECT country, COALESCE(SUM(revenue), 0)::DOUBLE AS revenue FROM (" + REVENUE_BY_SEGMENT_SQL + ") "
    "WHERE country IS NOT NULL GROUP BY country"
)

REVENUE_BY_COUNTRY_SOURCE_SQL = (
    "SELECT country, event_name, COALESCE(SUM(revenue), 0)::DOUBLE AS revenue FROM (" + REVENUE_BY_SEGMENT_SQL + ") "
    "WHERE country IS NOT NULL AND event_name IS NOT NULL GROUP BY country, event_name"
)

PAYERS_BY_PLATFORM_SQL = (
    "SELECT event_date, platform, SUM(users)::BIGINT AS payers FROM (" + REVENUE_BY_SEGMENT_SQL + ") "
    "WHERE event_name = 'iap_purchase' AND event_date IS NOT NULL AND platform IS NOT NULL GROUP BY event_date, platform"
)
