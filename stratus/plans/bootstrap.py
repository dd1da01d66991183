"""First start: create the tables, seed the default locations, publish the SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators.analytics import latest_by_city, weather_analytics
from stratus.operators.locations import seed_locations
from stratus.plans.observations import append_observations
from stratus.schemas import LOADED_OBSERVATION_DDL, LOCATION_DDL, OBSERVATION_DDL, struct_of
from stratus.session import as_of_utc, pin_utc
from stratus.sources.versioned import current_path, read_current, write_next

#: Names under which the two analytic views are published to SQL users.
LATEST_VIEW = "latest_weather_by_city"
ANALYTICS_VIEW = "weather_analytics"


def publish_sql_views(obs: DataFrame) -> list[str]:
    """Register current conditions and per-city analytics as temporary SQL views."""
    latest_by_city(obs).createOrReplaceTempView(LATEST_VIEW)
    weather_analytics(obs).createOrReplaceTempView(ANALYTICS_VIEW)
    return [LATEST_VIEW, ANALYTICS_VIEW]


def run_bootstrap(spark: SparkSession, root: str, config: DataFrame, defaults: DataFrame,
                  as_of=None) -> DataFrame:
    """Create both tables if absent, seed the defaults idempotently, publish the views.

    Returns the location table after seeding. Seeding compares (city_name,
    country) exactly and adds only missing defaults, so a second run adds
    nothing.
    """
    pin_utc(spark)
    t = as_of_utc(as_of)
    obs_root, loc_root = f"{root}/observations", f"{root}/cities_config"
    if current_path(spark, obs_root) is None:
        append_observations(spark.createDataFrame([], struct_of(LOADED_OBSERVATION_DDL)), obs_root)
    existing = read_current(spark, loc_root, LOCATION_DDL) if current_path(spark, loc_root) else config
    seeded = seed_locations(existing, defaults, created_at=t)
    if current_path(spark, loc_root) is None or seeded.count() != existing.count():
        write_next(seeded, loc_root)
    publish_sql_views(read_current(spark, obs_root, OBSERVATION_DDL))
    return read_current(spark, loc_root, LOCATION_DDL)


# Reference SQL (DuckDB): the location table after seeding, with the run clock
# 2025-06-30T12:00Z as the new rows' load time.
SEEDED_LOCATIONS_SQL = """
WITH missing AS (
  SELECT d.* FROM default_locations d
  WHERE NOT EXISTS (SELECT 1 FROM cities_config c
                    WHERE c.city_name = d.city_name AND c.country = d.country)
), top AS (SELECT COALESCE(MAX(id), 0) AS top FROM cities_config)
SELECT id, city_name, country, latitude, longitude, timezone, is_active, created_at FROM cities_config
UNION ALL
SELECT top.top + row_number() OVER (ORDER BY m.city_name, m.country), m.city_name, m.country,
       m.latitude, m.longitude, m.timezone, TRUE, TIMESTAMP '2025-06-30 12:00:00'
FROM missing m, top
"""

# Reference SQL (DuckDB): the row count of each published view.
PUBLISHED_VIEW_ROWS_SQL = """
SELECT 'latest_weather_by_city' AS view, COUNT(*) AS rows
FROM (SELECT DISTINCT city_name FROM weather_data)
UNION ALL
SELECT 'weather_analytics', COUNT(*) FROM (SELECT DISTINCT city_name, country FROM weather_data)
"""
