"""Add the measures that every forecast request asks for but the observation table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.json import at, parse_body
from stratus.operators.responses import DECODED_RESPONSES_CTE
from stratus.plans.observations import by_date
from stratus.schemas import LOADED_OBSERVATION_DDL
from stratus.session import pin_utc
from stratus.sources.versioned import read_current, rewrite

AMOUNTS = ("precipitation", "rain", "showers", "snowfall", "surface_pressure", "wind_gusts_10m")
MEASURES = ("is_day", *AMOUNTS)
WIDE_OBSERVATION_DDL = f"{LOADED_OBSERVATION_DDL}, is_day BOOLEAN, " + ", ".join(f"{name} DOUBLE" for name in AMOUNTS)


def further_measures(landing: DataFrame) -> DataFrame:
    """(response_id, is_day, precipitation, ...) of each answered request; what is no JSON number is NULL."""
    body = landing.where("status = 200").select("response_id", parse_body("body").alias("body"))
    values = body.select("response_id", *[at(F.col("body"), f"$.current.{name}").alias(name) for name in MEASURES])
    numbers = values.select("response_id", *[
        F.expr(f"CASE WHEN schema_of_variant({name}) NOT IN ('STRING', 'BOOLEAN') "
               f"THEN try_variant_get({name}, '$', 'double') END").alias(name) for name in MEASURES])
    day = F.when(F.col("is_day") == 1, True).when(F.col("is_day") == 0, False)
    return numbers.withColumn("is_day", day).dropDuplicates(["response_id"])


def add_measures(spark: SparkSession, landing: DataFrame, root: str) -> str:
    """Write the next version of the observation table at ``root`` with seven more columns; returns its folder.

    The other columns stay as they are. Rows without a landed response keep
    what they have in the new columns, which is NULL at first, so the job can
    run again once more responses have landed. Readers that name the former
    columns are not affected, and rows that the hourly job appends later have
    NULL in the new ones until the next run.
    """
    pin_utc(spark)
    found = further_measures(landing).select("response_id", F.struct(*MEASURES).alias("found"))

    def widen(rows: DataFrame) -> DataFrame:
        filled = rows.where("response_id IS NOT NULL").join(found, "response_id", "left").select(
            *[F.coalesce(f"found.{c}", c).alias(c) if c in MEASURES else F.col(c) for c in rows.columns])
        return by_date(filled.union(rows.where("response_id IS NULL")))

    return rewrite(spark, root, WIDE_OBSERVATION_DDL, widen, ["dt"])


def read_wide_observations(spark: SparkSession, root: str) -> DataFrame:
    """The observation table with the further measures."""
    return read_current(spark, root, WIDE_OBSERVATION_DDL)


def _amount_sql(name: str) -> str:
    return (f"CASE WHEN json_type(body, '$.current.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract(body, '$.current.{name}') AS DOUBLE) END")


# Reference SQL (DuckDB): the further measures of every record that the hourly job loads.
FURTHER_MEASURES_SQL = f"""
WITH {DECODED_RESPONSES_CTE}, bodies AS (
  SELECT DISTINCT response_id, body FROM api_responses WHERE status = 200 AND json_valid(body)
)
SELECT response_id, city_name, timestamp_utc,
       CASE {_amount_sql('is_day')} WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS is_day,
       {', '.join(f'{_amount_sql(name)} AS {name}' for name in AMOUNTS)}
FROM validated JOIN bodies USING (response_id) WHERE load_reason IS NULL
"""
