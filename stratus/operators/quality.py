"""Data-quality checks and reports over the observation table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import iso_instant_text
from stratus.functions.time import is_known_zone, readable_zone
from stratus.operators.dashboard import filter_trailing
from stratus.session import as_of_utc

DAY = dt.timedelta(hours=24)
HOUR = dt.timedelta(hours=1)
WEEK = dt.timedelta(days=7)


def records_last_24h(obs: DataFrame, as_of) -> DataFrame:
    """Rows with timestamp_utc in the trailing 24 hours; future rows count, NULL does not."""
    return filter_trailing(obs, as_of, DAY).agg(F.count(F.lit(1)).alias("records"))


def _timestamp_measures(as_of: dt.datetime, window: dt.timedelta, old_after: dt.timedelta):
    """Conditional counts of the timestamp check over rows in a trailing window."""
    since = F.lit(as_of - window)
    in_window = F.col("timestamp_utc") >= since
    return [
        F.count_if(in_window).alias("total_records"),
        F.count_if(in_window & (F.col("timestamp_utc") > F.lit(as_of))).alias("future_records"),
        F.count_if(in_window & (F.col("timestamp_utc") < F.lit(as_of - old_after))).alias("old_records"),
    ]


def _temperature_measures(as_of: dt.datetime, window: dt.timedelta, low: float, high: float):
    """Conditional min, max and extreme count of temperatures in a trailing window."""
    in_window = F.col("timestamp_utc") >= F.lit(as_of - window)
    t = F.when(in_window, F.col("temperature"))
    return [
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.count_if((t < F.lit(low)) | (t > F.lit(high))).alias("extreme_temperatures"),
    ]


def quality_timestamps(obs: DataFrame, as_of, window: dt.timedelta = DAY,
                       old_after: dt.timedelta = WEEK) -> DataFrame:
    """Total, future and old rows in the trailing window; passes when none is in the future.

    ``old_records`` counts rows older than ``old_after`` inside a window that
    already excludes them, so with the defaults it is always 0, as in the
    reports already published.
    """
    t = as_of_utc(as_of)
    rows = filter_trailing(obs, t, window)
    return rows.agg(*_timestamp_measures(t, window, old_after)).withColumn(
        "passed", F.col("future_records") == 0)


def quality_temperature(obs: DataFrame, as_of, low: float = -50.0, high: float = 60.0,
                        window: dt.timedelta = HOUR) -> DataFrame:
    """Min, max and count strictly outside [low, high] over the trailing hour; passes at 0."""
    t = as_of_utc(as_of)
    rows = filter_trailing(obs, t, window)
    return rows.agg(*_temperature_measures(t, window, low, high)).withColumn(
        "passed", F.col("extreme_temperatures") == 0)


def quality_report(obs: DataFrame, as_of, low: float = -50.0, high: float = 60.0) -> DataFrame:
    """Both checks in one scan, the score 'passed/total' and whether all passed.

    The two checks read overlapping trailing windows, so one conditional
    aggregate over the wider window computes both. Reporting only: a failed
    check never fails the run.
    """
    t = as_of_utc(as_of)
    rows = filter_trailing(obs, t, DAY)
    m = rows.agg(*_timestamp_measures(t, DAY, WEEK), *_temperature_measures(t, HOUR, low, high))
    utc_passed = F.col("future_records") == 0
    temp_passed = F.col("extreme_temperatures") == 0
    return m.select(
        iso_instant_text(F.lit(t)).alias("timestamp"),
        F.col("total_records").alias("utc_total_records"),
        F.col("future_records").alias("utc_future_records"),
        F.col("old_records").alias("utc_old_records"),
        utc_passed.alias("utc_passed"),
        F.col("min_temperature").alias("temperature_min"),
        F.col("max_temperature").alias("temperature_max"),
        F.col("extreme_temperatures").alias("temperature_extremes"),
        temp_passed.alias("temperature_passed"),
        F.concat((utc_passed.cast("int") + temp_passed.cast("int")).cast("string"),
                 F.lit("/2")).alias("overall_score"),
        (utc_passed & temp_passed).alias("all_passed"),
    )


def quality_completeness(obs: DataFrame, locations: DataFrame, as_of) -> DataFrame:
    """Per active location: rows in the trailing 24 hours and NULLs per measure.

    Observations are aggregated per (city_name, country) first, so the join
    with the locations sees one row per place rather than the raw history.
    """
    t = as_of_utc(as_of)
    measures = ("temperature", "humidity", "pressure", "windspeed")
    counts = filter_trailing(obs, t, DAY).groupBy("city_name", "country").agg(
        F.count(F.lit(1)).alias("rows_24h"),
        *[F.count_if(F.col(m).isNull()).alias(f"null_{m}") for m in measures],
    )
    joined = locations.select("city_key", "city_name", "country").join(
        counts, ["city_name", "country"], "left")
    return joined.select(
        "city_key", "city_name", "country",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["rows_24h"] + [f"null_{m}" for m in measures]],
    )


def data_freshness(obs: DataFrame, as_of, max_age: dt.timedelta = dt.timedelta(hours=2)
                   ) -> DataFrame:
    """Per city: newest UTC time, its age in whole minutes (floored) and a stale flag."""
    t = as_of_utc(as_of)
    newest = obs.groupBy("city_name").agg(F.max("timestamp_utc").alias("newest_utc"))
    micros = F.lit(t).cast("timestamp")
    age = F.floor((F.unix_micros(micros) - F.unix_micros("newest_utc")) / F.lit(60_000_000))
    limit = int(max_age.total_seconds() // 60)
    return newest.select(
        "city_name", "newest_utc", age.cast("bigint").alias("age_minutes"),
    ).withColumn("stale", F.col("newest_utc").isNull() | (F.col("age_minutes") > F.lit(limit)))


def quality_utc_consistency(obs: DataFrame) -> DataFrame:
    """Per (city_name, timezone): rows whose naive time, read in the zone, is not the UTC time.

    A row is consistent when the stored instant, shown as a wall clock in the
    row's zone, equals the naive time; this also accepts either instant of a
    wall clock that occurs twice. Unknown zone ids are counted, never converted.
    """
    known = is_known_zone(F.col("timezone"))
    checked = known & F.col("timestamp").isNotNull() & F.col("timestamp_utc").isNotNull()
    wall = F.when(checked, F.convert_timezone(
        F.lit("UTC"), readable_zone(F.col("timezone")), F.col("timestamp_utc").cast("timestamp_ntz")))
    return obs.groupBy("city_name", "timezone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (wall != F.col("timestamp"))).alias("inconsistent"),
        F.count_if(~known).alias("unknown_zone"),
    )


# Reference SQL (DuckDB) for the checks with the run clock 2025-06-30T12:00Z.

RECORDS_LAST_24H_SQL = """
SELECT COUNT(*) AS records FROM weather_data
WHERE timestamp_utc >= TIMESTAMPTZ '2025-06-29 12:00:00+00'
"""

QUALITY_TIMESTAMPS_SQL = """
SELECT COUNT(*) AS total_records,
       COUNT_IF(COALESCE(timestamp_utc > TIMESTAMPTZ '2025-06-30 12:00:00+00', FALSE)) AS future_records,
       COUNT_IF(COALESCE(timestamp_utc < TIMESTAMPTZ '2025-06-23 12:00:00+00', FALSE)) AS old_records,
       COUNT_IF(COALESCE(timestamp_utc > TIMESTAMPTZ '2025-06-30 12:00:00+00', FALSE)) = 0 AS passed
FROM weather_data
WHERE timestamp_utc >= TIMESTAMPTZ '2025-06-29 12:00:00+00'
"""

QUALITY_TEMPERATURE_SQL = """
SELECT MIN(temperature) AS min_temperature,
       MAX(temperature) AS max_temperature,
       COUNT_IF(COALESCE(temperature < -50 OR temperature > 60, FALSE)) AS extreme_temperatures,
       COUNT_IF(COALESCE(temperature < -50 OR temperature > 60, FALSE)) = 0 AS passed
FROM weather_data
WHERE timestamp_utc >= TIMESTAMPTZ '2025-06-30 11:00:00+00'
"""

QUALITY_REPORT_SQL = f"""
SELECT '2025-06-30T12:00:00+00:00' AS "timestamp",
       t.total_records AS utc_total_records,
       t.future_records AS utc_future_records,
       t.old_records AS utc_old_records,
       t.passed AS utc_passed,
       m.min_temperature AS temperature_min,
       m.max_temperature AS temperature_max,
       m.extreme_temperatures AS temperature_extremes,
       m.passed AS temperature_passed,
       CAST(CAST(t.passed AS INTEGER) + CAST(m.passed AS INTEGER) AS VARCHAR) || '/2' AS overall_score,
       t.passed AND m.passed AS all_passed
FROM ({QUALITY_TIMESTAMPS_SQL}) t, ({QUALITY_TEMPERATURE_SQL}) m
"""

HUMIDITY_BAND_SQL = """
SELECT id, humidity,
       CASE WHEN humidity IS NULL THEN NULL
            WHEN humidity < 30 THEN 'blue'
            WHEN humidity < 60 THEN 'green'
            WHEN humidity < 80 THEN 'yellow'
            ELSE 'red' END AS band
FROM weather_data
"""

QUALITY_COMPLETENESS_SQL = """
WITH active AS (
  SELECT city_key, city_name, country FROM (
    SELECT replace(lower(city_name), ' ', '_') AS city_key, *,
           row_number() OVER (PARTITION BY replace(lower(city_name), ' ', '_') ORDER BY id DESC) AS rn
    FROM cities_config WHERE is_active
  ) WHERE rn = 1
), recent AS (
  SELECT city_name, country, COUNT(*) AS rows_24h,
         COUNT_IF(COALESCE(temperature IS NULL, FALSE)) AS null_temperature,
         COUNT_IF(COALESCE(humidity IS NULL, FALSE)) AS null_humidity,
         COUNT_IF(COALESCE(pressure IS NULL, FALSE)) AS null_pressure,
         COUNT_IF(COALESCE(windspeed IS NULL, FALSE)) AS null_windspeed
  FROM weather_data WHERE timestamp_utc >= TIMESTAMPTZ '2025-06-29 12:00:00+00'
  GROUP BY city_name, country
)
SELECT a.city_key, a.city_name, a.country,
       COALESCE(r.rows_24h, 0) AS rows_24h,
       COALESCE(r.null_temperature, 0) AS null_temperature,
       COALESCE(r.null_humidity, 0) AS null_humidity,
       COALESCE(r.null_pressure, 0) AS null_pressure,
       COALESCE(r.null_windspeed, 0) AS null_windspeed
FROM active a LEFT JOIN recent r ON a.city_name = r.city_name AND a.country = r.country
"""

DATA_FRESHNESS_SQL = """
SELECT city_name, newest_utc,
       CAST(FLOOR((epoch_us(TIMESTAMPTZ '2025-06-30 12:00:00+00') - epoch_us(newest_utc)) / 60000000.0) AS BIGINT)
         AS age_minutes,
       newest_utc IS NULL
         OR FLOOR((epoch_us(TIMESTAMPTZ '2025-06-30 12:00:00+00') - epoch_us(newest_utc)) / 60000000.0) > 120
         AS stale
FROM (SELECT city_name, MAX(timestamp_utc) AS newest_utc FROM weather_data GROUP BY city_name)
"""

QUALITY_UTC_CONSISTENCY_SQL = """
WITH z AS (SELECT DISTINCT name FROM pg_timezone_names()),
rows AS (
  SELECT w.*, z.name IS NOT NULL AS known FROM weather_data w LEFT JOIN z ON w.timezone = z.name
)
SELECT city_name, timezone, COUNT(*) AS rows,
       COUNT_IF(COALESCE(known AND "timestamp" IS NOT NULL AND timestamp_utc IS NOT NULL, FALSE)) AS checked,
       COUNT_IF(COALESCE(known AND "timestamp" IS NOT NULL AND timestamp_utc IS NOT NULL
                AND timezone(CASE WHEN known THEN timezone ELSE 'UTC' END, timestamp_utc)
                    <> "timestamp", FALSE)) AS inconsistent,
       COUNT_IF(COALESCE(NOT known, FALSE)) AS unknown_zone
FROM rows GROUP BY city_name, timezone
"""
