"""Places behind the configured locations: entries with equal coordinates denote one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def places(config: DataFrame) -> DataFrame:
    """(latitude, longitude, place) with the name, country and zone of each place's entry with the lowest id."""
    return config.groupBy("latitude", "longitude").agg(
        F.min_by(F.struct("city_name", "country", "timezone"), "id").alias("place"))


def merge_locations(config: DataFrame) -> DataFrame:
    """One entry for each place: that with the lowest id, active if any of the place's entries is."""
    merged = config.groupBy("latitude", "longitude").agg(
        F.min_by(F.struct(*config.columns), "id").alias("entry"), F.bool_or("is_active").alias("any_active"))
    return merged.select(*[F.col("any_active").alias(c) if c == "is_active" else F.col(f"entry.{c}") for c in config.columns])


def rename_observations(observations: DataFrame, config: DataFrame) -> DataFrame:
    """Observations under the name of their place, with ``renamed`` for those whose name or country changes.

    Observations at no configured coordinates keep their names. No row is
    dropped or merged, and a second pass renames nothing.
    """
    same = F.col("city_name").eqNullSafe(F.col("place.city_name")) & F.col("country").eqNullSafe(F.col("place.country"))
    known = F.col("place").isNotNull()
    return observations.join(places(config), ["latitude", "longitude"], "left").select(
        *[F.when(known, F.col(f"place.{c}")).otherwise(F.col(c)).alias(c) if c in ("city_name", "country") else F.col(c)
          for c in observations.columns], (known & ~same).alias("renamed"))


# Reference SQL (DuckDB): each observation with the name of its place.
RENAMED_OBSERVATIONS_SQL = """
WITH named AS (
  SELECT latitude, longitude, city_name AS place_name, country AS place_country FROM cities_config
  QUALIFY ROW_NUMBER() OVER (PARTITION BY latitude, longitude ORDER BY id) = 1
)
SELECT id, COALESCE(place_name, city_name) AS city_name, COALESCE(place_country, country) AS country,
       COALESCE(place_name <> city_name OR place_country <> country, FALSE) AS renamed
FROM weather_data LEFT JOIN named USING (latitude, longitude)
"""
