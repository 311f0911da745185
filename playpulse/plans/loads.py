"""Incremental and full loads between the landing, raw and staging tables.

Stored layout (all Parquet, all paths given by the caller):

* raw table      - partitioned by ``updated_day``, the UTC date of
  ``updated_at``, so an incremental slice above a cursor prunes whole
  partitions.
* staging table  - partitioned by ``event_date``.
* cursor table   - one row per asset (see :mod:`playpulse.plans.cursors`).
* quarantine     - messages that could not be parsed, with the reason.
* checks         - staging check results written by the streaming job.
* arrivals       - how far the raw loader has read the landing table, per
  topic partition, so each run parses only newer messages.

Every load writes its table first and moves the cursor afterwards, so a
crash between the two only repeats work: a repeated batch merges to the same
result.  Cursors never move backwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.time import epoch_ms_to_date, ts_to_epoch_ms
from playpulse.operators import cleaning, health, marts, messages, users
from playpulse.plans import cursors
from playpulse.sources import sinks
from playpulse.sources.schemas import (
    DEFAULT_LOOKBACK_MS,
    EVENT_FIELDS,
    LANDING_SCHEMA,
    PLAYER_DAYS_SCHEMA,
    QUARANTINE_SCHEMA,
    RAW_ASSET,
    RAW_SCHEMA,
    STAGING_ASSET,
    STAGING_SCHEMA,
)
from playpulse.sources.tables import conform, read_or_empty, spread

RAW_PARTITION = "updated_day"
# Marts that a stream refreshes date by date; batch runs keep them in the same layout.
DAILY_MARTS = ("daily_kpis", "level_funnel_daily")
# What churn needs to know of each date, kept beside the marts; and the dates that changed since the marts were renewed.
PLAYER_DAYS = "player_days"
CHANGED_DATES = "changed_dates"
DAILY_MART_PARTITION = ["event_date"]
STAGING_PARTITION = "event_date"


@dataclass(frozen=True)
class Layout:
    """Where one deployment keeps its tables."""

    raw: str
    staging: str
    state: str
    quarantine: str
    marts: str
    checks: str
    arrivals: str
    root: str = ""

    @classmethod
    def under(cls, root: str) -> "Layout":
        root = root.rstrip("/")
        return cls(
            raw=f"{root}/raw_game_events",
            staging=f"{root}/staged_game_events",
            state=f"{root}/load_state",
            quarantine=f"{root}/quarantine",
            marts=f"{root}/marts",
            checks=f"{root}/staging_checks",
            arrivals=f"{root}/landing_arrivals",
            root=root,
        )


# Reading stored tables


def read_raw(spark: SparkSession, path: str, above_ms: int | None = None) -> DataFrame:
    """The raw table, or only its rows with ``updated_at`` above a bound, which skips older partitions."""
    raw = sinks.read_upserted(spark, path, RAW_SCHEMA, RAW_PARTITION)
    if above_ms is not None:
        # A table that is not partitioned by day has no day to go by.
        day = F.col(RAW_PARTITION)
        raw = cursors.incremental_slice(raw.where(day.isNull() | (day >= epoch_ms_to_date(F.lit(above_ms)))), above_ms)
    return raw.drop(RAW_PARTITION)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_upserted(spark, path, STAGING_SCHEMA, STAGING_PARTITION)


def read_player_days(spark: SparkSession, marts_root: str) -> DataFrame:
    """Registrations and active days of all players, see :func:`playpulse.operators.users.player_days`."""
    return read_or_empty(spark, sinks.in_use(spark, f"{marts_root}/{PLAYER_DAYS}"), PLAYER_DAYS_SCHEMA)


def with_raw_partition(raw: DataFrame) -> DataFrame:
    return raw.withColumn(RAW_PARTITION, epoch_ms_to_date("updated_at"))


# Seeding


def seed_raw(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Store an existing raw table in the partitioned raw layout."""
    sinks.replace_table(with_raw_partition(conform(raw, RAW_SCHEMA)), path, [RAW_PARTITION], "event_id")


def seed_staging(spark: SparkSession, staging: DataFrame, path: str) -> None:
    """Store an existing staging table in the partitioned staging layout.

    Where marts of an older staging table exist, rebuild them with :func:`refresh_marts`.
    """
    sinks.replace_table(conform(staging, STAGING_SCHEMA), path, [STAGING_PARTITION], "event_id")


# Upserts


def upsert_raw(spark: SparkSession, batch: DataFrame, path: str, base: DataFrame | None = None) -> list:
    """Merge parsed events into the raw table by event_id.

    Greatest updated_at wins; on equal updated_at a batch row beats a stored
    row, and among batch rows the greatest arrival_seq wins.  ``base`` is an
    existing raw table to start from where none is stored at ``path``.
    """
    if "arrival_seq" not in batch.columns:
        batch = batch.withColumn("arrival_seq", F.lit(None).cast("long"))
    newest = messages.newest_versions(batch.where(F.col("event_id").isNotNull()))
    order = [F.col("updated_at").desc_nulls_last(), F.col("_from_batch").desc()]
    base = None if base is None else with_raw_partition(conform(base, RAW_SCHEMA))
    rows = with_raw_partition(newest.select(*EVENT_FIELDS))
    return sinks.upsert_partitions(spark, rows, path, RAW_SCHEMA, "event_id", order, RAW_PARTITION, base=base)


def upsert_staging(
    spark: SparkSession,
    cleaned: DataFrame,
    path: str,
    deletes: DataFrame | None = None,
    base: DataFrame | None = None,
    changed: str | None = None,
) -> list:
    """Merge cleaned events into staging by event_id; greater updated_at wins, batch wins ties.

    ``deletes`` lists event_ids to remove, for events whose newest version no
    longer passes validation; ``base`` is an existing staging table to start from
    where none is stored at ``path``.  The dates that change are noted in ``changed``.
    """
    order = [F.col("updated_at").desc_nulls_last(), F.col("_from_batch").desc()]
    base = None if base is None else conform(base, STAGING_SCHEMA)
    rows = conform(cleaned, STAGING_SCHEMA)
    return sinks.upsert_partitions(spark, rows, path, STAGING_SCHEMA, "event_id", order, STAGING_PARTITION, deletes, base, changed)


def _stored_with_newest(df: DataFrame, version_ms: Column) -> tuple[DataFrame, int | None]:
    """Checkpoint the rows and take their greatest version in the same pass."""
    newest = Observation("newest version")
    stored = df.observe(newest, F.max(version_ms).alias("newest")).checkpoint(eager=True)
    return stored, newest.get["newest"]


# Incremental runs


def load_raw(
    spark: SparkSession,
    landing_path: str,
    layout: Layout,
    lookback_ms: int = DEFAULT_LOOKBACK_MS,
    base: DataFrame | None = None,
) -> dict:
    """One incremental landing -> raw run.

    Parses the messages that arrived since the last run, quarantines the
    unparseable ones, upserts the valid ones with ``updated_at`` above
    max(0, cursor - lookback) into raw and then advances the raw cursor and
    the arrival cursors.  A missing landing table is an empty batch.

    Messages read by earlier runs are skipped: they were merged then, or lie at or
    below the lowest bound applied so far.  A run with a lower bound than that (a
    longer lookback, or a cursor that was reset) reads the whole landing table.
    The first run into a new layout starts from the raw table ``base``, if given.
    """
    bound = cursors.lower_bound(cursors.read_state(spark, layout.state), RAW_ASSET, lookback_ms)
    arrivals = cursors.read_arrivals(spark, layout.arrivals)
    landing = read_or_empty(spark, landing_path, LANDING_SCHEMA)
    reread = bound < arrivals.lowest_bound
    scanned = landing if reread else cursors.after_arrivals(landing, arrivals.last)
    # One parse of the new messages; what the quarantine and the merge need is
    # materialised once (payload text kept only for bad messages).
    bad = F.col("reason").isNotNull()
    loaded = F.col("event_id").isNotNull() & (F.col("updated_at") > F.lit(bound))
    parsed = messages.parse_with_reason(spread(scanned)).withColumn("payload", F.when(bad, F.col("payload")))
    kept, newest = _stored_with_newest(parsed.where(bad | loaded), F.when(~bad, F.col("updated_at")))
    store_quarantine(cursors.after_arrivals(kept.where(bad), arrivals.last), layout.quarantine, f"load-{arrivals.runs}")
    batch = kept.where(~bad).select("arrival_seq", *EVENT_FIELDS)
    touched = upsert_raw(spark, batch, layout.raw, base)
    new_cursor = cursors.advance_watermark(spark, layout.state, RAW_ASSET, newest)
    lowest = min(bound, arrivals.lowest_bound) if arrivals.last else bound
    last = cursors.merged_arrivals(arrivals.last, scanned)
    cursors.write_arrivals(spark, layout.arrivals, cursors.Arrivals(last, arrivals.runs + 1, lowest))
    return {"bound": bound, "partitions": len(touched), "cursor": new_cursor}


def store_quarantine(bad: DataFrame, path: str, part: str) -> None:
    """Record newly arrived messages that cannot be parsed.

    Every run, and every batch of a stream, has a part of its own, so repeating
    one rewrites its own rows only.
    """
    rows = conform(bad, QUARANTINE_SCHEMA).withColumn("part", F.lit(part))
    writer = sinks.balanced(rows, ["part"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("part").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Every quarantined message, whichever run recorded it."""
    return read_or_empty(spark, path, QUARANTINE_SCHEMA)


def load_staging(
    spark: SparkSession,
    layout: Layout,
    lookback_ms: int = DEFAULT_LOOKBACK_MS,
    base: DataFrame | None = None,
) -> dict:
    """One incremental raw -> staging run, followed by the staging checks.

    Raw rows with ``updated_at`` above max(0, cursor - lookback) are cleaned
    (newest version per event first, invalid rows dropped after) and upserted
    into staging; the cursor then moves to the greatest surviving updated_at.
    The first run into a new layout starts from the staging table ``base``, if given.
    """
    bound = cursors.lower_bound(cursors.read_state(spark, layout.state), STAGING_ASSET, lookback_ms)
    cleaned, newest = _stored_with_newest(cleaning.stage_events(read_raw(spark, layout.raw, above_ms=bound)), ts_to_epoch_ms("updated_at"))
    touched = upsert_staging(spark, cleaned, layout.staging, base=base, changed=f"{layout.marts}/{CHANGED_DATES}")
    new_cursor = cursors.advance_watermark(spark, layout.state, STAGING_ASSET, newest)
    checks = [r.asDict() for r in health.staging_checks(read_staging(spark, layout.staging)).collect()]
    return {"bound": bound, "partitions": len(touched), "cursor": new_cursor, "checks": checks}


def refresh_marts(spark: SparkSession, staging: DataFrame, marts_root: str) -> dict[str, str]:
    """Rebuild the three marts from staging, replacing each in full; returns the folders of their rows.

    Churn is built from the player days, which are kept for later refreshes.
    """
    root = marts_root.rstrip("/")
    out = {}
    for name, build in (("daily_kpis", marts.daily_kpis), ("level_funnel_daily", marts.level_funnel_daily)):
        out[name] = sinks.replace_table(build(staging), f"{root}/{name}", DAILY_MART_PARTITION)
    sinks.replace_table(users.player_days(staging), f"{root}/{PLAYER_DAYS}", DAILY_MART_PARTITION)
    out["churn_daily"] = refresh_churn(staging.sparkSession, root)
    sinks.clear_changed(staging.sparkSession, f"{root}/{CHANGED_DATES}")
    return out


def refresh_churn(spark: SparkSession, marts_root: str) -> str:
    """Rebuild the churn mart from the player days; returns the folder of its rows."""
    return sinks.replace_table(marts.churn_daily(read_player_days(spark, marts_root)), f"{marts_root}/churn_daily")


def scheduled_cycle(
    spark: SparkSession,
    landing_path: str,
    layout: Layout,
    lookback_ms: int = DEFAULT_LOOKBACK_MS,
    raw_base: DataFrame | None = None,
    staging_base: DataFrame | None = None,
) -> dict:
    """One scheduled cycle: raw load, staging load with checks, marts rebuilt.

    Each step writes its table before its cursor, so a failure leaves earlier
    tables and cursors consistent and a rerun picks up where it stopped.
    """
    raw_run = load_raw(spark, landing_path, layout, lookback_ms, raw_base)
    staging_run = load_staging(spark, layout, lookback_ms, staging_base)
    mart_paths = refresh_marts(spark, read_staging(spark, layout.staging), layout.marts)
    return {"raw": raw_run, "staging": staging_run, "marts": mart_paths}


def backfill_raw(spark: SparkSession, landing_path: str, layout: Layout) -> dict:
    """Rebuild raw in full from every landing message and reset the raw cursor.

    The landing table is parsed once; the parsed rows (payload kept only for
    bad messages) are materialised for the quarantine, the rebuild and the
    arrival cursors, which move to the end of the landing table.
    """
    landing = spread(read_or_empty(spark, landing_path, LANDING_SCHEMA))
    bad = F.col("reason").isNotNull()
    loaded = ~bad & F.col("event_id").isNotNull()
    parsed = messages.parse_with_reason(landing).withColumn("payload", F.when(bad, F.col("payload")))
    kept, newest = _stored_with_newest(parsed, F.when(loaded, F.col("updated_at")))
    arrivals = cursors.read_arrivals(spark, layout.arrivals)
    store_quarantine(cursors.after_arrivals(kept.where(bad), arrivals.last), layout.quarantine, f"load-{arrivals.runs}")
    valid = kept.where(loaded).select("arrival_seq", *EVENT_FIELDS)
    rebuilt = messages.newest_versions(valid).select(*EVENT_FIELDS)
    sinks.replace_table(with_raw_partition(rebuilt), layout.raw, [RAW_PARTITION], "event_id")
    cursors.save_cursor(spark, layout.state, RAW_ASSET, newest or 0)
    last = cursors.merged_arrivals({}, kept)
    cursors.write_arrivals(spark, layout.arrivals, cursors.Arrivals(last, arrivals.runs + 1, 0))
    return {"cursor": newest or 0}


# Expected-result SQL for DuckDB, over the tables registered as views under their names,
# written from the definitions; the tests compare the jobs with it.

_RAW_COLS = ", ".join(EVENT_FIELDS)
_STAGING_COLS = ", ".join(f.name for f in STAGING_SCHEMA.fields)


def _bound_sql(asset: str) -> str:
    return (
        "SELECT GREATEST(0, COALESCE(MAX(last_updated_at) FILTER (WHERE asset_key = '"
        + asset
        + "'), 0) - 300000) AS b FROM load_state"
    )


def load_raw_sql() -> str:
    return f"""
WITH c AS ({_bound_sql(RAW_ASSET)}),
p AS ({messages.PARSED_MESSAGES_SQL}),
cand AS (
  SELECT {_RAW_COLS}, arrival_seq, 1 AS src FROM p CROSS JOIN c
  WHERE reason IS NULL AND event_id IS NOT NULL AND updated_at > c.b
  UNION ALL SELECT {_RAW_COLS}, NULL AS arrival_seq, 0 AS src FROM raw_game_events),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id
    ORDER BY updated_at DESC NULLS LAST, src DESC, arrival_seq DESC NULLS LAST) AS rn FROM cand)
SELECT {_RAW_COLS} FROM ranked WHERE rn = 1
"""


def load_staging_sql(raw_source: str) -> str:
    return f"""
WITH c AS ({_bound_sql(STAGING_ASSET)}),
slice AS (SELECT r.* FROM {raw_source} r CROSS JOIN c WHERE r.updated_at > c.b),
cleaned AS ({cleaning.stage_events_sql('slice')}),
cand AS (
  SELECT {_STAGING_COLS}, 1 AS src FROM cleaned
  UNION ALL SELECT {_STAGING_COLS}, 0 AS src FROM staged_game_events),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST, src DESC) AS rn FROM cand)
SELECT {_STAGING_COLS} FROM ranked WHERE rn = 1
"""


LOAD_RAW_EVENTS_SQL = load_raw_sql()
LOAD_STAGING_EVENTS_SQL = load_staging_sql("raw_game_events")
SCHEDULED_LOAD_CYCLE_SQL = load_staging_sql("(" + LOAD_RAW_EVENTS_SQL + ")")
BACKFILL_RAW_EVENTS_SQL = messages.BACKFILL_RAW_EVENTS_SQL
