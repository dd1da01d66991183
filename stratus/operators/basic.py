"""The basic daily job: strict reading of current-weather responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.json import at, json_kind, parse_body

BASIC_KEYS = ("temperature", "windspeed", "winddirection", "weathercode")


def basic_violations(landing: DataFrame) -> DataFrame:
    """Rows that break the strict read, with the reason: any one fails the whole run."""
    v = F.when(F.col("status") == 200, parse_body(F.col("body")))
    cw = at(v, "$.current_weather")
    missing_key = F.lit(False)
    for k in BASIC_KEYS:
        missing_key = missing_key | at(cw, f"$.{k}").isNull()
    reason = (
        F.when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit("status"))
        .when(F.coalesce(json_kind(v) != "object", F.lit(True)), F.lit("invalid_json"))
        .when(F.coalesce(json_kind(cw) != "object", F.lit(True)), F.lit("missing_current_weather"))
        .when(missing_key, F.lit("missing_key"))
    )
    return landing.select("response_id", "status", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def transform_basic(landing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Coordinates read as numbers, four current-weather values (JSON null stays NULL)
    and the load time as a UTC wall clock."""
    v = parse_body(F.col("body"))
    cw = at(v, "$.current_weather")
    return landing.select(
        "response_id",
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.try_variant_get(cw, "$.temperature", "double").alias("temperature"),
        F.try_variant_get(cw, "$.windspeed", "double").alias("windspeed"),
        F.try_variant_get(cw, "$.winddirection", "double").alias("winddirection"),
        F.round(F.try_variant_get(cw, "$.weathercode", "double"), 0).try_cast("int").alias("weathercode"),
        F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz").alias("timestamp"),
    )


# Reference SQL (DuckDB) for a basic run that passes the strict read, load time 2025-06-30T12:00Z.
DAILY_BASIC_INGEST_SQL = """
SELECT response_id,
       TRY_CAST(latitude AS DOUBLE) AS latitude,
       TRY_CAST(longitude AS DOUBLE) AS longitude,
       CAST(json_extract(body, '$.current_weather.temperature') AS DOUBLE) AS temperature,
       CAST(json_extract(body, '$.current_weather.windspeed') AS DOUBLE) AS windspeed,
       CAST(json_extract(body, '$.current_weather.winddirection') AS DOUBLE) AS winddirection,
       CAST(ROUND(CAST(json_extract(body, '$.current_weather.weathercode') AS DOUBLE)) AS INTEGER)
         AS weathercode,
       TIMESTAMP '2025-06-30 12:00:00' AS "timestamp"
FROM basic_responses
"""
