"""Bring the basic daily job's observations into the main observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.json import at, json_kind, parse_body
from stratus.operators.places import places
from stratus.plans.hourly import read_quarantine
from stratus.plans.observations import append_observations, read_observations
from stratus.schemas import LOADED_OBSERVATION_DDL, struct_of
from stratus.session import as_of_utc, pin_utc, stored

_MINUTE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def located_basic_observations(landing: DataFrame, config: DataFrame) -> DataFrame:
    """Each basic response with the location at its coordinates, its measures, and ``reason`` if it is unusable.

    The basic request names no zone, so its times are UTC; a response without a
    usable time was observed when it was fetched. Values that are no JSON
    numbers are NULL. Reasons are 'status', 'invalid_json',
    'missing_current_weather' and 'unknown_location'.
    """
    body = landing.select(
        "response_id", "batch_id", "status", "fetched_at", F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"), parse_body("body").alias("body"))
    names = ("temperature", "windspeed", "winddirection", "weathercode", "time")
    values = body.withColumn("weather", at(F.col("body"), "$.current_weather")).select(
        "*", *[at(F.col("weather"), f"$.{name}").alias(f"_{name}") for name in names])

    def number(name: str):
        return F.when(json_kind(f"_{name}") == "number", F.try_variant_get(F.col(f"_{name}"), "$", "double"))

    written = F.when(json_kind("_time") == "string", F.try_variant_get(F.col("_time"), "$", "string"))
    instant = F.coalesce(F.when(written.rlike(_MINUTE), written.try_cast("timestamp_ntz")).cast("timestamp"), F.col("fetched_at"))
    reason = (F.when(F.coalesce(F.col("status") != 200, F.lit(True)), "status")
              .when(F.coalesce(json_kind("body") != "object", F.lit(True)), "invalid_json")
              .when(F.coalesce(json_kind("weather") != "object", F.lit(True)), "missing_current_weather")
              .when(F.col("place").isNull(), "unknown_location"))
    return values.join(places(config), ["latitude", "longitude"], "left").select(
        "response_id", "batch_id", reason.alias("reason"), "place.city_name", "place.country", "latitude", "longitude",
        *[number(name).alias(name) for name in names[:3]],
        F.round(number("weathercode")).try_cast("int").alias("weathercode"), "place.timezone",
        instant.cast("timestamp_ntz").alias("timestamp"), instant.alias("timestamp_utc"))


def append_basic_history(spark: SparkSession, landing: DataFrame, config: DataFrame, root: str, quarantine: str,
                         as_of=None) -> DataFrame:
    """Append the usable basic responses to the observation table at ``root`` and return the rows appended.

    Ids count down from -1 with the response id, apart from those of the hourly
    job, whose response ids are of another landing table; the lineage columns
    stay NULL for that reason. Unusable responses go to the table at
    ``quarantine``. A second run appends nothing to either.
    """
    pin_utc(spark)
    created = F.lit(as_of_utc(as_of).replace(tzinfo=None)).cast("timestamp_ntz")
    read = stored(located_basic_observations(landing, config).withColumn("id", -1 - F.col("response_id")), "basic-records")
    held = read_observations(spark, root).where("id < 0").select("id")
    new = stored(read.where("reason IS NULL").join(held, "id", "left_anti"), "basic-observations")
    rows = new.drop("response_id", "batch_id").withColumn("created_at", created)
    append_observations(rows.select(*[
        F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in struct_of(LOADED_OBSERVATION_DDL)]), root)
    refused = read.where("reason IS NOT NULL").join(
        read_quarantine(spark, quarantine).select("response_id"), "response_id", "left_anti")
    stored(refused.select("response_id", "batch_id", "reason", "city_name", "country", "timezone",
                          created.alias("quarantined_at")), "basic-refused").write.mode("append").parquet(quarantine)
    return new.drop("id", "batch_id", "reason")
