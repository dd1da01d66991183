"""Hourly fetch reliability per location key, computed continuously over the landing stream.

Landed copies are removed by streaming de-duplication on response_id within a
watermark on ``fetched_at`` (copies share it), which keeps the state bounded.
Each micro-batch then adds its counts per (city_key, hour) to a table of
increments, one folder per epoch; the reliability table is their sum, so a
late row still lands in its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.session import pin_utc
from stratus.streaming.epochs import read_epochs, write_epoch

INCREMENT_DDL = "city_key STRING, window_start TIMESTAMP, requests BIGINT, failures BIGINT"


def hourly_counts(fetches: DataFrame) -> DataFrame:
    """Requests and failures per (city_key, UTC hour of fetched_at)."""
    return fetches.groupBy("city_key", F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(F.col("status") != 200, F.lit(True))).alias("failures"),
    )


def stream_reliability(spark: SparkSession, root: str) -> DataFrame:
    """The reliability table: the sum of all epoch increments."""
    from stratus.schemas import struct_of

    inc = read_epochs(spark, root, struct_of(INCREMENT_DDL))
    return inc.groupBy("city_key", "window_start").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("failures").cast("bigint").alias("failures"),
    )


def start_fetch_reliability(spark: SparkSession, landing_stream: DataFrame, root: str,
                            checkpoint: str, lateness: str = "72 hours",
                            available_now: bool = True) -> StreamingQuery:
    """Start the reliability stream writing hourly increments under ``root``."""
    pin_utc(spark)
    unique = (
        landing_stream.select("response_id", "city_key", "status", "fetched_at")
        .withWatermark("fetched_at", lateness)
        .dropDuplicatesWithinWatermark(["response_id"])
    )

    def add_counts(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(hourly_counts(batch), root, epoch_id)

    writer = unique.writeStream.foreachBatch(add_counts).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 hour")
    return writer.start()


# Reference SQL (DuckDB): hourly requests and failures per key over distinct responses.
HOURLY_FETCH_RELIABILITY_SQL = """
SELECT city_key,
       date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       COUNT(*) AS requests,
       COUNT_IF(COALESCE(status IS NULL OR status <> 200, FALSE)) AS failures
FROM (SELECT DISTINCT response_id, city_key, status, fetched_at FROM api_responses)
GROUP BY 1, 2
"""
