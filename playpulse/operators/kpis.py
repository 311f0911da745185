"""KPI series, headline tiles and level analysis over the marts.

These operators read marts with one row per day (or per day and level), so a
window or sort without a partition key only ever sees a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.numeric import ratio_or_zero, to_double
from playpulse.operators.marts import level_funnel_daily
from playpulse.operators.users import LEVEL_COMPLETE, LEVEL_START

TREND_ZERO_FILLED = ("iap_revenue_usd", "ad_revenue_usd", "total_revenue_usd", "arpdau", "arppu")
HEADLINE_METRICS = ("dau", "sessions", "total_revenue_usd", "arpdau", "new_users")


def _order_key(order_col: str) -> Column:
    """Struct that orders rows ascending with NULL last."""
    return F.struct(F.col(order_col).isNull(), F.col(order_col))


def period_delta(
    df: DataFrame, order_col: str, metrics: tuple[str, ...] | list[str], last_only: tuple[str, ...] = ()
) -> DataFrame:
    """(metric, latest, delta_pct) per metric: last value and % change on the previous row.

    Rows with a NULL metric value are skipped.  With no value, latest is 0;
    with one value, or a previous value of 0, delta_pct is NULL.  Metrics in
    ``last_only`` report their last value with a NULL delta.  The series is
    unpivoted once and each metric keeps its two last rows through a window
    partitioned by metric, so the input is computed a single time.
    """
    names = list(metrics) + [m for m in last_only if m not in metrics]
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), to_double(m).alias("v")) for m in names])
    long = (
        df.select(_order_key(order_col).alias("_k"), F.explode(cells).alias("x"))
        .select("_k", "x.metric", "x.v")
        .where(F.col("v").isNotNull())
    )
    ranked = long.withColumn("_rn", F.row_number().over(Window.partitionBy("metric").orderBy(F.col("_k").desc())))
    top = (
        ranked.where(F.col("_rn") <= 2)
        .groupBy("metric")
        .agg(
            F.max(F.when(F.col("_rn") == 1, F.col("v"))).alias("latest"),
            F.max(F.when(F.col("_rn") == 2, F.col("v"))).alias("previous"),
        )
    )
    # Every metric gets a row, even over an empty series.
    labels = df.sparkSession.createDataFrame([(m,) for m in names], "metric string")
    prev = F.col("previous")
    delta = F.when(prev.isNotNull() & (prev != 0), (F.col("latest") - prev) / F.abs(prev) * 100)
    if last_only:
        delta = F.when(~F.col("metric").isin(*last_only), delta)
    return labels.join(F.broadcast(top), "metric", "left").select(
        "metric",
        F.coalesce(F.col("latest"), F.lit(0.0)).alias("latest"),
        delta.cast("double").alias("delta_pct"),
    )


def last_row_value(df: DataFrame, order_col: str, value: Column, metric: str) -> DataFrame:
    """(metric, latest, NULL) from the last row in ascending, NULL-last order; 0 if empty."""
    return period_delta(df.select(order_col, value.alias(metric)), order_col, [], last_only=(metric,))


def kpi_trend(kpis: DataFrame) -> DataFrame:
    """Daily KPIs for charting: revenue and revenue ratios as doubles, NULL shown as 0."""
    return kpis.withColumns({c: F.coalesce(to_double(c), F.lit(0.0)) for c in TREND_ZERO_FILLED}).orderBy(
        F.col("event_date").asc_nulls_last()
    )


def payer_pct(payers: Column | str, dau: Column | str) -> Column:
    p, d = to_double(payers), to_double(dau)
    return F.when(d > 0, p / d * 100).otherwise(F.lit(0.0))


def payer_conversion(kpis: DataFrame) -> DataFrame:
    """Per day, paying players as a percentage of daily active players."""
    return kpis.select("event_date", payer_pct("payers", "dau").alias("payer_pct"))


def kpi_headline(kpis: DataFrame) -> DataFrame:
    """Six tiles: five KPIs with their change on the previous day-row, plus payer %."""
    trend = kpi_trend(kpis).withColumn("payer_pct", payer_pct("payers", "dau"))
    return period_delta(trend, "event_date", HEADLINE_METRICS, last_only=("payer_pct",))


def level_rollup(funnel: DataFrame) -> DataFrame:
    """Per level: daily funnel counts summed over all dates, rates recomputed."""
    counts = ("level_start_users", "level_complete_users", "win_users", "fail_users")
    summed = funnel.groupBy("level").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    return summed.select(
        "level",
        *counts,
        ratio_or_zero("level_complete_users", "level_start_users").alias("completion_rate"),
        ratio_or_zero("win_users", F.col("win_users") + F.col("fail_users")).alias("win_rate"),
    ).orderBy(F.col("level").asc_nulls_last())


def level_funnel_for_date(ev: DataFrame, day: str | None = None) -> DataFrame:
    """One day's funnel ordered by level; by default the newest day with level events.

    Only that day's events are aggregated.
    """
    levels = ev.where(F.col("event_name").isin(LEVEL_START, LEVEL_COMPLETE) & F.col("level").isNotNull())
    if day is None:
        newest = levels.agg(F.max("event_date").alias("event_date"))
        levels = levels.join(F.broadcast(newest), "event_date", "left_semi")
    else:
        levels = levels.where(F.col("event_date") == F.to_date(F.lit(day)))
    return level_funnel_daily(levels).orderBy(F.col("level").asc_nulls_last())


def level_funnel_dates(funnel: DataFrame) -> DataFrame:
    """Sorted distinct dates that have level data."""
    return funnel.where(F.col("event_date").isNotNull()).select("event_date").distinct().orderBy("event_date")


def completion_matrix(funnel: DataFrame, dates: list | None = None) -> DataFrame:
    """Level x date grid of completion rates; one column per ISO date, absent cells NULL.

    The date list is the only thing brought to the driver: one value per
    calendar day.
    """
    dated = funnel.where(F.col("event_date").isNotNull() & F.col("level").isNotNull())
    if dates is None:
        dates = [r[0] for r in level_funnel_dates(funnel).collect()]
    labels = [str(d) for d in dates]
    keyed = dated.withColumn("_day", F.date_format("event_date", "yyyy-MM-dd"))
    grid = keyed.groupBy("level").pivot("_day", labels).agg(F.avg("completion_rate"))
    return grid.orderBy("level")


def churn_headline(churn: DataFrame, rolling: DataFrame) -> DataFrame:
    """Four churn tiles: D1 and D7 churn with change on the previous mature cohort,
    the newest cohort's installs, and the seven-day rolling churn rate (NULL as 0)."""
    series = churn.withColumn("latest_installs", F.col("installs"))
    deltas = period_delta(series, "event_date", ["d1_churn_pct", "d7_churn_pct"], last_only=("latest_installs",))
    rolling_tile = rolling.select(
        F.lit("rolling_churn_7d").alias("metric"),
        F.coalesce(F.col("churn_rate_7d"), F.lit(0.0)).cast("double").alias("latest"),
        F.lit(None).cast("double").alias("delta_pct"),
    )
    return deltas.unionByName(rolling_tile)
