"""Table maintenance: retention, the UTC-column migration, backfill and de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import as_of_utc

#: Offset the legacy naive times carry relative to UTC (5 hours 30 minutes ahead).
LEGACY_OFFSET = dt.timedelta(hours=5, minutes=30)


def retention_cutoff(as_of, days_to_keep: int) -> dt.datetime:
    """The naive cutoff: the run clock's UTC wall clock minus the retention period."""
    return as_of_utc(as_of).replace(tzinfo=None) - dt.timedelta(days=days_to_keep)


def expired(cutoff: dt.datetime):
    """TRUE for rows whose naive timestamp is strictly before the cutoff; NULL time stays."""
    return F.coalesce(F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))


def apply_retention(obs: DataFrame, as_of, days_to_keep: int = 30) -> tuple[DataFrame, DataFrame]:
    """(kept rows, one-row counts of deleted and kept) for a retention run."""
    cond = expired(retention_cutoff(as_of, days_to_keep))
    counts = obs.agg(F.count_if(cond).alias("deleted_count"),
                     F.count_if(~cond).alias("kept_count"))
    return obs.where(~cond), counts


def add_utc_column(legacy: DataFrame, default=None) -> DataFrame:
    """Add ``timestamp_utc`` when absent, NULL unless a default is given.

    The column goes after ``timestamp``, where the observation table has it.
    """
    if "timestamp_utc" in legacy.columns:
        return legacy
    value = F.lit(default).cast("timestamp") if default is not None else F.lit(None).cast("timestamp")
    cols = []
    for c in legacy.columns:
        cols.append(F.col(c))
        if c == "timestamp":
            cols.append(value.alias("timestamp_utc"))
    if "timestamp" not in legacy.columns:
        cols.append(value.alias("timestamp_utc"))
    return legacy.select(*cols)


def backfill_utc(obs: DataFrame, offset: dt.timedelta = LEGACY_OFFSET) -> DataFrame:
    """Where ``timestamp_utc`` is NULL, set it to the instant whose UTC wall clock is
    ``timestamp`` minus ``offset``; rows with a UTC time keep it. Idempotent."""
    seconds = int(offset.total_seconds())
    filled = F.timestamp_add("SECOND", F.lit(-seconds), F.col("timestamp")).cast("timestamp")
    return obs.withColumn("timestamp_utc", F.coalesce(F.col("timestamp_utc"), filled))


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """One row per exact (city_name, country, timestamp_utc), keeping the lowest id.

    Rows with a NULL ``timestamp_utc`` are never duplicates and all stay. The
    keep-one step is an aggregate (``min_by`` of the whole row by id), so copies
    are collapsed map-side before the shuffle.
    """
    timed = obs.where(F.col("timestamp_utc").isNotNull())
    untimed = obs.where(F.col("timestamp_utc").isNull())
    keys = ["city_name", "country", "timestamp_utc"]
    row = F.struct(*[c for c in obs.columns if c not in keys])
    kept = (
        timed.groupBy(*keys)
        .agg(F.min_by(row, F.col("id")).alias("r"))
        .select(*keys, "r.*")
        .select(*obs.columns)
    )
    return kept.unionByName(untimed)


# Reference SQL (DuckDB) for the maintenance queries with their defaults.

_OBS_COLUMNS = (
    'id, city_name, country, latitude, longitude, temperature, feels_like, humidity, pressure, '
    'windspeed, winddirection, visibility, uv_index, cloud_cover, weathercode, '
    'weather_description, sunrise, sunset, timezone, "timestamp"'
)

DEDUPE_OBSERVATIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name, country, timestamp_utc ORDER BY id) AS rn
  FROM weather_data WHERE timestamp_utc IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM weather_data WHERE timestamp_utc IS NULL
"""

BACKFILL_MISSING_UTC_SQL = """
SELECT id, "timestamp",
       COALESCE(timestamp_utc, ("timestamp" - INTERVAL '5 hours 30 minutes') AT TIME ZONE 'UTC')
         AS timestamp_utc
FROM weather_data
"""

UTC_MIGRATION_SQL = f"""
SELECT {_OBS_COLUMNS},
       ("timestamp" - INTERVAL '5 hours 30 minutes') AT TIME ZONE 'UTC' AS timestamp_utc,
       created_at
FROM weather_legacy
"""

RETENTION_CLEANUP_SQL = """
SELECT COUNT_IF(COALESCE("timestamp" < TIMESTAMP '2025-05-31 12:00:00', FALSE)) AS deleted_count,
       COUNT_IF(COALESCE("timestamp" IS NULL OR "timestamp" >= TIMESTAMP '2025-05-31 12:00:00', FALSE)) AS kept_count
FROM weather_data
"""
