"""The basic daily job: strict read of current-weather responses, all rows or none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators.basic import basic_violations, transform_basic
from stratus.schemas import BASIC_OBSERVATION_DDL, struct_of
from stratus.session import as_of_utc, pin_utc


class StrictReadError(RuntimeError):
    """A basic response broke the strict read; the run wrote nothing."""


def run_daily_basic(spark: SparkSession, landing: DataFrame, target: str, as_of=None) -> DataFrame:
    """Check every response, then append all rows to the basic table at ``target``.

    Any non-200 status, non-object body or missing key fails the run before
    anything is written. The append is one write job, committed as a whole.
    The basic table is created (empty, declared schema) if absent.
    """
    pin_utc(spark)
    t = as_of_utc(as_of)
    bad = basic_violations(landing).limit(1).collect()
    if bad:
        row = bad[0]
        raise StrictReadError(f"response {row['response_id']} failed the strict read: {row['reason']}")
    rows = transform_basic(landing, t)
    schema = struct_of(BASIC_OBSERVATION_DDL)
    spark.createDataFrame([], schema).write.mode("append").parquet(target)
    rows.write.mode("append").parquet(target)
    return spark.read.schema(schema).parquet(target)
