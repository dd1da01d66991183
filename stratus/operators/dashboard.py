"""Dashboard datasets: time-range and city filters, series, current conditions, rankings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.analytics import latest_by_city, newest_first_key, weather_analytics
from stratus.session import as_of_utc


def default_range(as_of: dt.datetime | None = None) -> tuple[dt.datetime, dt.datetime]:
    """The dashboard's default time range: seven days back to six hours ahead."""
    t = as_of_utc(as_of)
    return t - dt.timedelta(days=7), t + dt.timedelta(hours=6)


def _date_partition_filter(obs: DataFrame, start: dt.datetime | None, end: dt.datetime | None):
    """A predicate on the UTC-date partition column, when the table has one.

    Spark cannot derive the partition predicate from the time predicate, so it
    is added explicitly; it prunes whole partitions before any file is opened.
    """
    if "dt" not in obs.columns:
        return None
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("dt") >= F.lit(start.date()))
    if end is not None:
        cond = cond & (F.col("dt") <= F.lit(end.date()))
    return cond


def filter_time_range(obs: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with start <= timestamp_utc <= end (NULL is out); pushed into the scan."""
    start, end = as_of_utc(start), as_of_utc(end)
    out = obs.where(F.col("timestamp_utc").between(F.lit(start), F.lit(end)))
    part = _date_partition_filter(obs, start, end)
    return out.where(part) if part is not None else out


def filter_trailing(obs: DataFrame, as_of: dt.datetime, interval: dt.timedelta) -> DataFrame:
    """Rows with timestamp_utc >= as_of - interval, with no upper bound."""
    since = as_of_utc(as_of) - interval
    out = obs.where(F.col("timestamp_utc") >= F.lit(since))
    part = _date_partition_filter(obs, since, None)
    return out.where(part) if part is not None else out


def filter_cities(obs: DataFrame, cities: Sequence[str] | DataFrame | None) -> DataFrame:
    """Rows of the selected cities by exact name; an empty selection keeps every row.

    Names are passed as values, never spliced into SQL text, so quotes and
    pipes match literally. A selection given as a DataFrame is applied with a
    semi join.
    """
    if cities is None:
        return obs
    if isinstance(cities, DataFrame):
        return obs.join(cities.select("city_name").distinct(), "city_name", "left_semi")
    names = list(cities)
    if not names:
        return obs
    return obs.where(F.col("city_name").isin(names))


def _selected(obs, start, end, cities):
    return filter_cities(filter_time_range(obs, start, end), cities)


def temperature_series(obs, start, end, cities=None) -> DataFrame:
    """(time, value, metric) of temperatures in range and selection, ordered by time; NULLs kept."""
    return (
        _selected(obs, start, end, cities)
        .select(F.col("timestamp_utc").alias("time"), F.col("temperature").alias("value"),
                F.col("city_name").alias("metric"))
        .orderBy("time")
    )


def humidity_series(obs, start, end, cities=None) -> DataFrame:
    """(time, value, metric) of humidities in range and selection, NULLs dropped."""
    return (
        _selected(obs, start, end, cities)
        .where(F.col("humidity").isNotNull())
        .select(F.col("timestamp_utc").alias("time"), F.col("humidity").alias("value"),
                F.col("city_name").alias("metric"))
        .orderBy("time")
    )


def series_wide(obs: DataFrame, start, end, cities: Sequence[str], measure: str = "temperature"
                ) -> DataFrame:
    """One row per time, one column per selected city, as the graph draws a series.

    Several rows of one city at one time resolve to the highest id. The city
    list names the pivot columns, so Spark needs no extra pass to find them.
    """
    names = list(cities)
    rows = _selected(obs, start, end, names or None).where(F.col("timestamp_utc").isNotNull())
    grouped = rows.groupBy(F.col("timestamp_utc").alias("time"))
    pivoted = grouped.pivot("city_name", names) if names else grouped.pivot("city_name")
    return pivoted.agg(F.max_by(measure, "id")).orderBy("time")


def round_half_away(x, places: int = 1):
    """Round half away from zero on the shortest decimal text of a double (1.45 gives 1.5)."""
    return F.coalesce(F.round(x.cast("string").try_cast("decimal(38,20)"), places).cast("double"), x)


def latest_conditions(obs: DataFrame, cities=None) -> DataFrame:
    """Newest row per selected city, ignoring the time range; ordered by city."""
    latest = filter_cities(latest_by_city(filter_cities(obs, cities)), cities)
    return latest.select(
        F.col("city_name").alias("city"),
        round_half_away(F.col("temperature")).alias("temp"),
        "humidity",
        round_half_away(F.col("windspeed")).alias("wind"),
        F.col("weather_description").alias("condition"),
        F.col("timestamp_utc").alias("last_update"),
    ).orderBy("city")


def top_temperatures(obs, start, end, cities=None, k: int = 10) -> DataFrame:
    """The k cities with the highest maximum temperature; NULL (all-NULL city) ranks first."""
    per_city = _selected(obs, start, end, cities).groupBy("city_name").agg(
        F.max("temperature").alias("value"))
    return per_city.orderBy(F.desc_nulls_first("value"), F.asc("city_name")).limit(k)


def gauge_humidity(obs: DataFrame, city: str) -> DataFrame:
    """Humidity of one city's newest row, at any age (NULL when that row has none)."""
    newest = (
        obs.where(F.col("city_name") == F.lit(city))
        .agg(F.max_by(F.col("humidity"), newest_first_key()).alias("humidity"),
             F.count(F.lit(1)).alias("_n"))
    )
    return newest.where(F.col("_n") > 0).select("humidity")


def weather_analytics_range(obs, start, end, cities=None) -> DataFrame:
    """The per-city analytics restricted to the time range and selection."""
    return weather_analytics(_selected(obs, start, end, cities))


# Reference SQL (DuckDB) for the dashboard queries with their defaults: the
# range 2025-06-23T12:00Z to 2025-06-30T18:00Z and an empty city selection.

_IN_RANGE = ("timestamp_utc BETWEEN TIMESTAMPTZ '2025-06-23 12:00:00+00' "
             "AND TIMESTAMPTZ '2025-06-30 18:00:00+00'")

FILTER_TIME_RANGE_SQL = f"""
SELECT id, city_name, timestamp_utc FROM weather_data WHERE {_IN_RANGE}
"""

FILTER_TRAILING_SQL = """
SELECT id, timestamp_utc FROM weather_data
WHERE timestamp_utc >= TIMESTAMPTZ '2025-06-29 12:00:00+00'
"""

FILTER_CITIES_SQL = """
SELECT id, city_name FROM weather_data
"""

TEMPERATURE_SERIES_SQL = f"""
SELECT timestamp_utc AS "time", temperature AS value, city_name AS metric
FROM weather_data WHERE {_IN_RANGE} ORDER BY "time"
"""

HUMIDITY_SERIES_SQL = f"""
SELECT timestamp_utc AS "time", humidity AS value, city_name AS metric
FROM weather_data WHERE {_IN_RANGE} AND humidity IS NOT NULL ORDER BY "time"
"""

LATEST_CONDITIONS_SQL = """
SELECT city_name AS city,
       CAST(ROUND(CAST(CAST(temperature AS VARCHAR) AS DECIMAL(38,10)), 1) AS DOUBLE) AS temp,
       humidity,
       CAST(ROUND(CAST(CAST(windspeed AS VARCHAR) AS DECIMAL(38,10)), 1) AS DOUBLE) AS wind,
       weather_description AS condition,
       timestamp_utc AS last_update
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name
                               ORDER BY timestamp_utc DESC NULLS FIRST, id DESC) AS rn
  FROM weather_data
) WHERE rn = 1
ORDER BY city
"""

TOP_TEMPERATURES_SQL = f"""
SELECT city_name, MAX(temperature) AS value
FROM weather_data WHERE {_IN_RANGE}
GROUP BY city_name
ORDER BY value DESC NULLS FIRST, city_name
LIMIT 10
"""

GAUGE_HUMIDITY_SQL = """
SELECT humidity FROM weather_data
WHERE city_name = 'Velmaris Harbor'
ORDER BY timestamp_utc DESC NULLS FIRST, id DESC
LIMIT 1
"""

WEATHER_ANALYTICS_RANGE_SQL = f"""
SELECT city_name, country,
       CAST(SUM(CAST(temperature AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(COUNT(temperature), 0) AS avg_temperature,
       MIN(temperature) AS min_temperature,
       MAX(temperature) AS max_temperature,
       CAST(SUM(CAST(humidity AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(COUNT(humidity), 0) AS avg_humidity,
       CAST(SUM(CAST(pressure AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(COUNT(pressure), 0) AS avg_pressure,
       CAST(SUM(CAST(windspeed AS DECIMAL(18,6))) AS DOUBLE) / NULLIF(COUNT(windspeed), 0) AS avg_windspeed,
       COUNT(*) AS record_count,
       MIN("timestamp") AS first_record,
       MAX("timestamp") AS last_record
FROM weather_data WHERE {_IN_RANGE}
GROUP BY city_name, country
"""
