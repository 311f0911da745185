"""Writing jobs over a folder of tables, one per operation.

Each job takes ``(spark, folder)``.  The folder's tables are read in place and
never written: the job writes its results to a fresh run folder under the
cluster's shared folder (``spark.checkpoint.dir``) and returns the resulting
table read back from storage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.operators import health, marts
from playpulse.plans import cursors, loads
from playpulse.sources import sinks, tables, topic
from playpulse.sources.schemas import DEFAULT_LOOKBACK_MS
from playpulse.sources.workspace import new_run_dir


def _new_layout(spark: SparkSession, folder: str, name: str) -> loads.Layout:
    """A fresh layout that starts from the folder's load cursors."""
    layout = loads.Layout.under(new_run_dir(spark, name))
    cursors.write_state(spark, layout.state, cursors.state_as_dict(tables.load_state(spark, folder)))
    return layout


def load_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental landing -> raw run; returns the raw table afterwards."""
    layout = _new_layout(spark, folder, "load_raw_events")
    landing = tables.table_path(folder, tables.LANDING)
    loads.load_raw(spark, landing, layout, DEFAULT_LOOKBACK_MS, tables.raw_events(spark, folder))
    return loads.read_raw(spark, layout.raw)


def load_staging_events(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental raw -> staging run with checks; returns staging afterwards."""
    layout = replace(_new_layout(spark, folder, "load_staging_events"), raw=tables.table_path(folder, tables.RAW))
    loads.load_staging(spark, layout, DEFAULT_LOOKBACK_MS, tables.staged_events(spark, folder))
    return loads.read_staging(spark, layout.staging)


def scheduled_load_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Raw load, staging load with checks and mart rebuild; returns staging afterwards."""
    layout = _new_layout(spark, folder, "scheduled_load_cycle")
    stored = tables.raw_events(spark, folder), tables.staged_events(spark, folder)
    loads.scheduled_cycle(spark, tables.table_path(folder, tables.LANDING), layout, DEFAULT_LOOKBACK_MS, *stored)
    return loads.read_staging(spark, layout.staging)


def backfill_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rebuilt from every landing message, cursor reset; returns raw afterwards."""
    layout = _new_layout(spark, folder, "backfill_raw_events")
    loads.backfill_raw(spark, tables.table_path(folder, tables.LANDING), layout)
    return loads.read_raw(spark, layout.raw)


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every raw event to a topic kept as files; returns its messages."""
    messages = f"{new_run_dir(spark, 'publish_events')}/topic"
    topic.publish_events(tables.raw_events(spark, folder), lambda encoded: encoded.write.parquet(messages))
    return spark.read.parquet(messages)


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three marts from staging; returns (mart, rows) read back from storage."""
    layout = loads.Layout.under(new_run_dir(spark, "refresh_marts"))
    written = loads.refresh_marts(spark, tables.staged_events(spark, folder), layout.marts)
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("mart"), "rows")
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _exported(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a report as one CSV file and read it back with every column as text."""
    run = new_run_dir(spark, f"export_{name}")
    path = sinks.export_csv(spark, frame, f"{run}/{name}.csv", f"{run}/_scratch")
    return sinks.read_csv_text(spark, path, frame.columns)


def export_mart_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The daily KPI mart as one CSV file, by date."""
    mart = marts.daily_kpis(tables.staged_events(spark, folder))
    return _exported(spark, mart.orderBy(F.col("event_date").asc_nulls_last()), "daily_kpis")


def export_level_funnel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The level funnel mart as one CSV file."""
    return _exported(spark, marts.level_funnel_daily(tables.staged_events(spark, folder)), "level_funnel_daily")


def export_churn_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The churn mart as one CSV file; cohorts that are too young have empty fields."""
    return _exported(spark, marts.churn_daily(tables.staged_events(spark, folder)), "churn_daily")


def export_latest_events_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently updated staging rows as one CSV file, newest first."""
    return _exported(spark, health.latest_events(tables.staged_events(spark, folder)), "latest_events")
