"""Rebuild the observation history from the landed responses, with true UTC times.

The service answers in each location's own wall clock. The hourly job stores
that clock as if it were UTC, so rows east of Greenwich lie hours in the future.
The body says how far the location's clock is ahead of UTC, which is all that is
needed to mend the times, even across a change to summer time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.load import loadable, validate_records
from stratus.operators.responses import (
    DECODED_RESPONSES_CTE,
    RECORD_SELECT_SQL,
    attach_location,
    decode_responses,
    transform_observations,
)
from stratus.plans.observations import by_date
from stratus.session import as_of_utc, pin_utc
from stratus.sources.versioned import committed_versions, write_next


def with_true_times(attached: DataFrame) -> DataFrame:
    """Matched responses with ``timestamp`` as the location's wall clock and ``timestamp_utc`` as its instant.

    A time written without an offset is the wall clock; one with an offset is
    the instant. A response without a usable time was observed when it was
    fetched. The two columns always differ by the body's own offset.
    """
    ahead = F.make_dt_interval(secs=F.col("utc_offset").cast("decimal(18,6)"))
    local = F.col("time_source") == "naive"
    instant = F.when(local, (F.col("timestamp") - ahead).cast("timestamp")).when(
        F.col("time_source") == "offset", F.col("timestamp_utc")).otherwise(F.col("fetched_at"))
    timed = attached.withColumn("timestamp_utc", instant)
    return timed.withColumn("timestamp", F.col("timestamp_utc").cast("timestamp_ntz") + ahead)


def rebuild_history(spark: SparkSession, landing: DataFrame, locations: DataFrame, root: str, as_of=None) -> str:
    """Write all records that the hourly job would load, with true times, as a new table at ``root``.

    The rules for records are those of the hourly job. Nothing is changed in
    any older table: a ``root`` that holds one is refused. Returns the folder of
    the version written.
    """
    pin_utc(spark)
    if committed_versions(spark, root):
        raise ValueError(f"{root} already holds a table; rebuild the history in a new folder")
    t = as_of_utc(as_of)
    attached = attach_location(decode_responses(landing, t), locations)
    records = validate_records(transform_observations(with_true_times(attached)))
    return write_next(by_date(loadable(records, t)), root, ["dt"])


# Reference SQL (DuckDB): the rebuilt history for run clock 2025-06-30T12:00Z.
TRUE_UTC_HISTORY_SQL = f"""
WITH {DECODED_RESPONSES_CTE}, ahead AS (
  SELECT DISTINCT response_id, fetched_at,
    CASE WHEN json_type(body, '$.utc_offset_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.utc_offset_seconds') AS DOUBLE) ELSE 0 END AS seconds
  FROM api_responses WHERE status = 200 AND json_valid(body)
), timed_records AS (
  SELECT v.*, a.seconds * INTERVAL 1 SECOND AS lead_time,
    CASE time_source WHEN 'naive' THEN "timestamp" - a.seconds * INTERVAL 1 SECOND
         WHEN 'offset' THEN "timestamp" ELSE a.fetched_at AT TIME ZONE 'UTC' END AS utc_wall
  FROM validated v JOIN ahead a USING (response_id) WHERE load_reason IS NULL
)
SELECT {RECORD_SELECT_SQL}
FROM (SELECT * REPLACE (utc_wall + lead_time AS "timestamp", utc_wall AT TIME ZONE 'UTC' AS timestamp_utc)
      FROM timed_records)
"""
