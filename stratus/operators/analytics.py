"""Current conditions and per-city statistics over the observation table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 16 columns of the current-conditions view.
LATEST_COLUMNS = [
    "city_name", "country", "latitude", "longitude", "temperature", "feels_like", "humidity",
    "pressure", "windspeed", "winddirection", "visibility", "uv_index", "cloud_cover",
    "weather_description", "timestamp", "timestamp_utc",
]


def newest_first_key(ts: str = "timestamp_utc", tie: str = "id") -> Column:
    """Ordering key under which the newest row is the greatest.

    A NULL time counts as newer than any time; ties go to the highest ``tie``.
    """
    return F.struct(F.col(ts).isNull(), F.col(ts), F.col(tie))


def latest_by_city(obs: DataFrame, columns: list[str] | None = None, tie: str = "id") -> DataFrame:
    """The newest whole row per exact city_name (country is not part of the key).

    Written as an aggregate, ``max_by(row, key)``, so each task keeps only its
    newest row per city before the shuffle: a city holding a third of the table
    costs one row per task, not a third of the data in one task. The same plan
    runs unchanged on a stream.
    """
    cols = columns or LATEST_COLUMNS
    row = F.struct(*[c for c in cols if c != "city_name"])
    return (
        obs.groupBy("city_name")
        .agg(F.max_by(row, newest_first_key(tie=tie)).alias("r"))
        .select("city_name", "r.*")
    )


def weather_analytics(obs: DataFrame) -> DataFrame:
    """Per exact (city_name, country): averages, extremes, row count, first and last naive time."""
    return obs.groupBy("city_name", "country").agg(
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("pressure").alias("avg_pressure"),
        F.avg("windspeed").alias("avg_windspeed"),
        F.count(F.lit(1)).alias("record_count"),
        F.min("timestamp").alias("first_record"),
        F.max("timestamp").alias("last_record"),
    )


def distinct_cities(obs: DataFrame) -> DataFrame:
    """Sorted distinct city names (binary order, which is code-point order)."""
    return obs.select("city_name").distinct().orderBy("city_name")


def latest_summary(latest: DataFrame) -> DataFrame:
    """One-row summary over current conditions; an empty input gives 0 and NULLs."""
    return latest.agg(
        F.count(F.lit(1)).alias("total_cities"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("pressure").alias("avg_pressure"),
        F.min("timestamp_utc").alias("earliest_data_utc"),
        F.max("timestamp_utc").alias("latest_data_utc"),
    )


def approx_distinct_cities(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct city names.

    Each task builds a small sketch and only the sketches are merged, so the
    cost does not grow with the number of cities the way an exact distinct does.
    """
    return obs.agg(F.approx_count_distinct("city_name", rsd).cast("double").alias("cities"))


def daily_city_rollup(obs: DataFrame) -> DataFrame:
    """Per exact (city_name, country) and UTC day: temperature range and mean, mean humidity, rows.

    Rows without a UTC time belong to no day and are left out. This is the
    small table a long-range dashboard reads instead of the raw history; at
    one row per city and day it grows with time, not with the polling rate.
    """
    return (
        obs.where(F.col("timestamp_utc").isNotNull())
        .groupBy("city_name", "country", F.to_date("timestamp_utc").alias("day"))
        .agg(
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the queries above return with their default parameters.

WEATHER_ANALYTICS_SQL = f"""
SELECT city_name, country,
       AVG(temperature) AS avg_temperature,
       MIN(temperature) AS min_temperature,
       MAX(temperature) AS max_temperature,
       AVG(humidity) AS avg_humidity,
       AVG(pressure) AS avg_pressure,
       AVG(windspeed) AS avg_windspeed,
       COUNT(*) AS record_count,
       MIN("timestamp") AS first_record,
       MAX("timestamp") AS last_record
FROM weather_data
GROUP BY city_name, country
"""

DISTINCT_CITIES_SQL = """
SELECT DISTINCT city_name FROM weather_data ORDER BY city_name
"""

LATEST_BY_CITY_SQL = """
SELECT city_name, country, latitude, longitude, temperature, feels_like, humidity, pressure,
       windspeed, winddirection, visibility, uv_index, cloud_cover, weather_description,
       "timestamp", timestamp_utc
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name
                               ORDER BY timestamp_utc DESC NULLS FIRST, id DESC) AS rn
  FROM weather_data
) WHERE rn = 1
"""

LATEST_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total_cities,
       AVG(temperature) AS avg_temperature,
       MIN(temperature) AS min_temperature,
       MAX(temperature) AS max_temperature,
       AVG(humidity) AS avg_humidity,
       AVG(pressure) AS avg_pressure,
       MIN(timestamp_utc) AS earliest_data_utc,
       MAX(timestamp_utc) AS latest_data_utc
FROM ({LATEST_BY_CITY_SQL}) latest
"""

DAILY_CITY_ROLLUP_SQL = f"""
SELECT city_name, country, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day,
       MIN(temperature) AS min_temperature,
       MAX(temperature) AS max_temperature,
       AVG(temperature) AS avg_temperature,
       AVG(humidity) AS avg_humidity,
       COUNT(*) AS observations
FROM weather_data WHERE timestamp_utc IS NOT NULL
GROUP BY 1, 2, 3
"""
