"""Declared schemas of every stored table. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Observation table: 22 columns, append-only history.
OBSERVATION_DDL = (
    "id BIGINT, city_name STRING, country STRING, latitude DOUBLE, longitude DOUBLE, "
    "temperature DOUBLE, feels_like DOUBLE, humidity INT, pressure DOUBLE, windspeed DOUBLE, "
    "winddirection DOUBLE, visibility DOUBLE, uv_index DOUBLE, cloud_cover INT, weathercode INT, "
    "weather_description STRING, sunrise STRING, sunset STRING, timezone STRING, "
    "timestamp TIMESTAMP_NTZ, timestamp_utc TIMESTAMP, created_at TIMESTAMP_NTZ"
)

# Observations from before the UTC column existed: the same without timestamp_utc.
LEGACY_OBSERVATION_DDL = OBSERVATION_DDL.replace("timestamp_utc TIMESTAMP, ", "")

# Configured locations.
LOCATION_DDL = (
    "id BIGINT, city_name STRING, country STRING, latitude DOUBLE, longitude DOUBLE, "
    "timezone STRING, is_active BOOLEAN, created_at TIMESTAMP_NTZ"
)

# The five default locations, used when no configured location is active.
DEFAULT_LOCATION_DDL = (
    "city_name STRING, country STRING, latitude DOUBLE, longitude DOUBLE, timezone STRING"
)

# One landed forecast fetch of the hourly job.
LANDING_DDL = (
    "response_id BIGINT, batch_id BIGINT, city_key STRING, url STRING, status INT, "
    "body STRING, error STRING, elapsed_ms BIGINT, fetched_at TIMESTAMP"
)

# One landed fetch of the basic daily job; coordinates are text.
BASIC_LANDING_DDL = (
    "response_id BIGINT, batch_id BIGINT, latitude STRING, longitude STRING, url STRING, "
    "status INT, body STRING, error STRING, elapsed_ms BIGINT, fetched_at TIMESTAMP"
)

# Basic observation table written by the daily job.
BASIC_OBSERVATION_DDL = (
    "response_id BIGINT, latitude DOUBLE, longitude DOUBLE, temperature DOUBLE, "
    "windspeed DOUBLE, winddirection DOUBLE, weathercode INT, timestamp TIMESTAMP_NTZ"
)

# Landed fetches of the crew roster and the fixed fallback roster.
ROSTER_LANDING_DDL = (
    "response_id BIGINT, fetched_at TIMESTAMP, status INT, body STRING, error STRING"
)
ROSTER_FALLBACK_DDL = "name STRING, craft STRING"

# Observations as the hourly job appends them: the 22 columns plus lineage.
LOADED_OBSERVATION_DDL = (
    "id BIGINT, response_id BIGINT, batch_id BIGINT, city_name STRING, country STRING, "
    "latitude DOUBLE, longitude DOUBLE, temperature DOUBLE, feels_like DOUBLE, humidity INT, "
    "pressure DOUBLE, windspeed DOUBLE, winddirection DOUBLE, visibility DOUBLE, "
    "uv_index DOUBLE, cloud_cover INT, weathercode INT, weather_description STRING, "
    "sunrise STRING, sunset STRING, timezone STRING, timestamp TIMESTAMP_NTZ, "
    "timestamp_utc TIMESTAMP, created_at TIMESTAMP_NTZ"
)

# Column length limits of the observation table, in Unicode code points.
MAX_LENGTH = {"city_name": 100, "country": 100, "timezone": 50}

TABLE_DDL = {
    "weather_data": OBSERVATION_DDL,
    "weather_legacy": LEGACY_OBSERVATION_DDL,
    "cities_config": LOCATION_DDL,
    "default_locations": DEFAULT_LOCATION_DDL,
    "api_responses": LANDING_DDL,
    "basic_responses": BASIC_LANDING_DDL,
    "roster_responses": ROSTER_LANDING_DDL,
    "roster_fallback": ROSTER_FALLBACK_DDL,
}


def struct_of(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType (needs an active Spark session)."""
    return T.StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]
