"""Configured locations: keys, the active set, defaults, seeding and hygiene checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import city_key, shortest_decimal_text
from stratus.functions.time import is_known_zone
from stratus.schemas import MAX_LENGTH

LOCATION_COLUMNS = ["city_key", "id", "city_name", "country", "latitude", "longitude", "timezone"]

# The forecast variables the hourly job requests.
CURRENT_VARIABLES = (
    "temperature_2m,relative_humidity_2m,apparent_temperature,is_day,precipitation,rain,"
    "showers,snowfall,weather_code,cloud_cover,pressure_msl,surface_pressure,wind_speed_10m,"
    "wind_direction_10m,wind_gusts_10m"
)
DAILY_VARIABLES = "sunrise,sunset,uv_index_max"


def location_keys(config: DataFrame) -> DataFrame:
    """The location key of every configured row: (id, city_name, city_key)."""
    return config.select("id", "city_name", city_key("city_name").alias("city_key"))


def active_locations(config: DataFrame) -> DataFrame:
    """Active configured locations, one per location key.

    Keeps rows whose ``is_active`` is TRUE (NULL is out). Rows sharing a key
    collapse to the one with the highest id, all attributes from that row. The
    collapse is an aggregate (``max_by`` over a struct) rather than a window, so
    a key held by many rows is combined map-side before the shuffle.
    """
    keyed = config.where(F.col("is_active")).withColumn("city_key", city_key("city_name"))
    row = F.struct("id", "city_name", "country", "latitude", "longitude", "timezone")
    return (
        keyed.groupBy("city_key")
        .agg(F.max_by(row, F.col("id")).alias("r"))
        .select("city_key", "r.*")
    )


def default_locations_keyed(defaults: DataFrame) -> DataFrame:
    """The default locations in the shape of :func:`active_locations`, with a NULL id."""
    return defaults.select(
        city_key("city_name").alias("city_key"), F.lit(None).cast("bigint").alias("id"),
        "city_name", "country", "latitude", "longitude", "timezone",
    )


def locations_or_default(read_config: Callable[[], DataFrame], defaults: DataFrame) -> DataFrame:
    """The locations to poll: the active ones, else the five defaults; never a mix.

    ``read_config`` returns the configuration table; when it raises, or no
    configured location is active, the defaults are used. The choice is made
    once per run with a cheap existence check (``isEmpty`` stops at the first
    active row).
    """
    try:
        active = active_locations(read_config())
        use_defaults = active.isEmpty()
    except Exception:
        active, use_defaults = None, True
    if use_defaults or active is None:
        return default_locations_keyed(defaults).withColumn("from_defaults", F.lit(True))
    return active.withColumn("from_defaults", F.lit(False))


def forecast_requests(locations: DataFrame) -> DataFrame:
    """The request of each location: (city_key, path, basic_path); coordinates read back as the same doubles."""
    lat, lon = shortest_decimal_text(F.col("latitude")), shortest_decimal_text(F.col("longitude"))
    coords = F.concat(F.lit("/v1/forecast?latitude="), lat, F.lit("&longitude="), lon)
    path = F.concat(coords, F.lit(f"&current={CURRENT_VARIABLES}&daily={DAILY_VARIABLES}&timezone="),
                    F.col("timezone"), F.lit("&forecast_days=1"))
    return locations.select("city_key", path.alias("path"),
                            F.concat(coords, F.lit("&current_weather=true")).alias("basic_path"))


def location_key_conflicts(config: DataFrame) -> DataFrame:
    """Keys that several active rows map to, so one silently overwrites the others."""
    keyed = config.where(F.col("is_active")).withColumn("city_key", city_key("city_name"))
    return (
        keyed.groupBy("city_key")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("city_name").alias("name_count"),
            F.count_distinct("country").alias("country_count"),
            F.max("id").alias("kept_id"),
            F.array_sort(F.collect_set("city_name")).alias("names"),
        )
        .where(F.col("row_count") >= 2)
    )


def location_audit(config: DataFrame, landing: DataFrame) -> DataFrame:
    """Problems of active locations before they are polled: (id, problem, city_name), one row per problem.

    'out_of_range' coordinates, an 'unknown_zone', text that is 'too_long' for
    the observation table, a row 'overwritten' by another of the same key, and
    a polled row whose key was 'never_answered' with status 200.
    """
    rows = config.where("is_active").withColumn("city_key", city_key("city_name"))
    polled = active_locations(config).select("id", F.lit(True).alias("polled"))
    answered = landing.where("status = 200").select("city_key", F.lit(True).alias("answered")).distinct()
    problems = {
        "out_of_range": "NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)",
        "unknown_zone": ~is_known_zone(F.col("timezone")),
        "too_long": " OR ".join(f"char_length({c}) > {limit}" for c, limit in MAX_LENGTH.items()),
        "overwritten": "polled IS NULL",
        "never_answered": "polled AND answered IS NULL",
    }
    found = F.array_compact(F.array(*(
        F.when(F.expr(c) if isinstance(c, str) else c, F.lit(name)) for name, c in problems.items())))
    return rows.join(polled, "id", "left").join(answered, "city_key", "left").select(
        "id", F.explode(found).alias("problem"), "city_name")


def seed_locations(config: DataFrame, defaults: DataFrame,
                   created_at: dt.datetime | None = None) -> DataFrame:
    """Add each default whose (city_name, country) is not configured yet; idempotent.

    New rows get ids above the current maximum, ``is_active`` TRUE and
    ``created_at`` as given (a UTC wall clock; NULL when not given). Existing
    rows, duplicates included, are left as they are.
    """
    missing = defaults.join(config.select("city_name", "country"), ["city_name", "country"],
                            "left_anti")
    top = config.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    ranked = missing.withColumn("id", top + F.row_number().over(_name_order()))
    added = ranked.select(
        "id", "city_name", "country", "latitude", "longitude", "timezone",
        F.lit(True).alias("is_active"),
        F.lit(created_at.replace(tzinfo=None) if created_at else None).cast("timestamp_ntz")
        .alias("created_at"),
    )
    return config.unionByName(added)


def _name_order():
    from pyspark.sql import Window

    # The default list is fixed at five rows, so this single-partition window
    # only ever numbers those few rows.
    return Window.orderBy("city_name", "country")


def fill_load_defaults(df: DataFrame, as_of: dt.datetime, table: str = "locations",
                       id_from: str = "response_id") -> DataFrame:
    """Fill columns a writer omitted with the table defaults; present columns stay.

    Locations: ``is_active`` defaults to TRUE and ``created_at`` to the run
    clock as a UTC wall clock. Observations: ``timestamp`` and ``created_at``
    default to the run clock's UTC wall clock, ``timestamp_utc`` to the run
    clock, and ``id`` to the ``id_from`` column (a stable key, so a retried
    task assigns the same ids; without one the id cannot be defaulted). A
    column that is present is never overwritten, even when NULL.
    """
    wall = F.lit(as_of.replace(tzinfo=None) if as_of.tzinfo is None
                 else as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    if table == "locations":
        defaults = {"is_active": F.lit(True), "created_at": wall}
    elif table == "observations":
        defaults = {"timestamp": wall, "timestamp_utc": F.lit(as_of).cast("timestamp"),
                    "created_at": wall}
        if "id" not in df.columns:
            if id_from not in df.columns:
                raise ValueError(f"cannot default id: no {id_from!r} column to derive it from")
            defaults["id"] = F.col(id_from).cast("bigint")
    else:
        raise ValueError(f"unknown table {table!r}")
    fills = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(fills) if fills else df


# Reference SQL (DuckDB) for the location queries.

_KEY_SQL = "replace(lower(city_name), ' ', '_')"

LOCATION_KEYS_SQL = f"""
SELECT id, city_name, {_KEY_SQL} AS city_key FROM cities_config
"""

ACTIVE_LOCATIONS_SQL = f"""
SELECT city_key, id, city_name, country, latitude, longitude, timezone FROM (
  SELECT {_KEY_SQL} AS city_key, *,
         row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY id DESC) AS rn
  FROM cities_config WHERE is_active
) WHERE rn = 1
"""

LOCATIONS_OR_DEFAULT_SQL = f"""
WITH active AS ({ACTIVE_LOCATIONS_SQL})
SELECT *, FALSE AS from_defaults FROM active
UNION ALL
SELECT {_KEY_SQL} AS city_key, CAST(NULL AS BIGINT) AS id, city_name, country, latitude,
       longitude, timezone, TRUE AS from_defaults
FROM default_locations WHERE NOT EXISTS (SELECT 1 FROM active)
"""

LOCATION_KEY_CONFLICTS_SQL = f"""
SELECT {_KEY_SQL} AS city_key, COUNT(*) AS row_count,
       COUNT(DISTINCT city_name) AS name_count, COUNT(DISTINCT country) AS country_count,
       MAX(id) AS kept_id, list_sort(list(DISTINCT city_name)) AS names
FROM cities_config WHERE is_active
GROUP BY 1 HAVING COUNT(*) >= 2
"""

FILL_LOAD_DEFAULTS_SQL = """
SELECT id, city_name, country, latitude, longitude, timezone, TRUE AS is_active,
       TIMESTAMP '2025-06-30 12:00:00' AS created_at
FROM cities_config
"""

FORECAST_REQUESTS_SQL = f"""
WITH locs AS ({LOCATIONS_OR_DEFAULT_SQL})
SELECT city_key,
       '/v1/forecast?latitude=' || CAST(latitude AS VARCHAR) || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&current=temperature_2m,relative_humidity_2m,apparent_temperature,is_day,precipitation,'
       || 'rain,showers,snowfall,weather_code,cloud_cover,pressure_msl,surface_pressure,'
       || 'wind_speed_10m,wind_direction_10m,wind_gusts_10m&daily=sunrise,sunset,uv_index_max'
       || '&timezone=' || timezone || '&forecast_days=1' AS path,
       '/v1/forecast?latitude=' || CAST(latitude AS VARCHAR) || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&current_weather=true' AS basic_path
FROM locs
"""
