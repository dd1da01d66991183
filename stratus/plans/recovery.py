"""Recover observations that the hourly job drops whole because one detail is unusable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.load import loadable, validate_records
from stratus.operators.responses import attach_location, decode_responses, transform_observations
from stratus.plans.observations import append_observations, read_observations
from stratus.session import as_of_utc, pin_utc, stored


def without_unusable_details(attached: DataFrame) -> DataFrame:
    """The matched responses that the hourly job loses over a detail, as records in which that detail is NULL.

    Details are a bad sunrise or sunset, a UV list without a first value, a
    daily section that is no object, and measures of the wrong JSON type. A
    response whose current section is unusable has no observation to recover.
    """
    lost = F.when(F.col("reject_reason").isNull(), F.col("type_error")).otherwise(F.col("reject_reason") != "current_null")
    return transform_observations(attached.where(lost).withColumns({
        "sunrise": F.when(~F.col("sunrise_bad"), F.col("sunrise")),
        "sunset": F.when(~F.col("sunset_bad"), F.col("sunset")),
        "reject_reason": F.lit(None).cast("string"),
        "type_error": F.lit(False),
    }))


def recover_observations(spark: SparkSession, landing: DataFrame, locations: DataFrame, root: str, as_of=None) -> DataFrame:
    """Append the recovered records to the observation table at ``root`` and return them.

    Records without a required field or with a text that is too long stay out,
    as in the hourly job. A response that the table holds already is not
    appended again, so a second run appends nothing.
    """
    pin_utc(spark)
    t = as_of_utc(as_of)
    records = validate_records(without_unusable_details(attach_location(decode_responses(landing, t), locations)))
    held = read_observations(spark, root).select("response_id")
    new = stored(loadable(records, t).join(held, "response_id", "left_anti"), "recovered")
    append_observations(new, root)
    return new
