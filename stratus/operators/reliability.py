"""Fetch reliability over the landing table: error rates, outages, stale and busy locations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import as_of_utc


#: Microseconds in a minute.
MINUTE = 60_000_000


def _failed():
    return F.coalesce(F.col("status") != 200, F.lit(True))


def distinct_fetches(landing: DataFrame) -> DataFrame:
    """One row per response_id with the columns reliability needs (copies are identical)."""
    return landing.select("response_id", "batch_id", "city_key", "status", "elapsed_ms",
                          "fetched_at").distinct()


def fetch_reliability(landing: DataFrame) -> DataFrame:
    """Per location key: requests, failures, error rate, mean and max response time."""
    return (
        distinct_fetches(landing).groupBy("city_key")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(_failed()).alias("failures"),
            F.avg("elapsed_ms").alias("avg_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
        .select("city_key", "requests", "failures",
                (F.col("failures") / F.col("requests")).alias("error_rate"),
                "avg_elapsed_ms", "max_elapsed_ms")
    )


def poll_outages(landing: DataFrame) -> DataFrame:
    """Each maximal run of consecutive failed batches per location key.

    Responses are first reduced to one row per (city_key, batch_id), so the
    window that follows holds one row per hourly batch of a key: its size is
    bounded by the number of batches, however skewed the responses are. Runs
    are found with the difference of two row numbers (gaps and islands).
    """
    per_batch = distinct_fetches(landing).groupBy("city_key", "batch_id").agg(
        (F.count_if(F.col("status") == 200) == 0).alias("failed"),
        F.count(F.lit(1)).alias("requests"),
    )
    by_key = Window.partitionBy("city_key").orderBy("batch_id")
    by_state = Window.partitionBy("city_key", "failed").orderBy("batch_id")
    runs = per_batch.withColumn(
        "run", F.row_number().over(by_key) - F.row_number().over(by_state)
    ).where(F.col("failed"))
    return runs.groupBy("city_key", "run").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count(F.lit(1)).alias("failed_batches"),
        F.sum("requests").alias("failed_requests"),
    ).drop("run")


def request_rate(landing: DataFrame) -> DataFrame:
    """Per UTC hour: requests, refusals for too many requests (status 429), and the busiest 60 seconds.

    A response_id is one request; retries count, landed copies do not. The
    busiest minute is the largest number of requests in any 60 seconds that
    begin with a request of the hour, and may reach into the next hour.

    Requests are first summed by time, so a burst is one row. Time is then cut
    into minutes, and each minute also gets the sums of the next one, which is
    as far as its own 60-second spans can reach. Minutes are counted apart, so
    no task holds a whole day, however many requests there are.
    """
    requests = landing.select("response_id", "fetched_at", "status").dropDuplicates(["response_id"])
    moments = requests.groupBy(F.unix_micros("fetched_at").alias("at")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 429).alias("rate_limited"))
    minute = F.floor(F.col("at") / F.lit(MINUTE))
    seen = moments.withColumn("own", minute).withColumn("minute", F.explode(F.array("own", F.col("own") - 1)))
    span = Window.partitionBy("minute").orderBy("at").rangeBetween(0, MINUTE - 1)
    counted = seen.withColumn("next_minute", F.sum("requests").over(span)).where(F.col("own") == F.col("minute"))
    return counted.groupBy(F.date_trunc("hour", F.timestamp_micros("at")).alias("hour")).agg(
        F.sum("requests").alias("requests"), F.sum("rate_limited").alias("rate_limited"),
        F.max("next_minute").alias("peak_minute"))


def stale_active_locations(landing: DataFrame, locations: DataFrame, as_of,
                           max_age: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Active locations whose last successful fetch is missing or older than max_age."""
    t = as_of_utc(as_of)
    last_ok = (
        landing.where((F.col("status") == 200) & (F.col("fetched_at") <= F.lit(t)))
        .groupBy("city_key").agg(F.max("fetched_at").alias("last_ok"))
    )
    joined = locations.select("city_key", "city_name").join(last_ok, "city_key", "left")
    return joined.where(
        F.col("last_ok").isNull() | (F.col("last_ok") < F.lit(t - max_age))
    ).select("city_key", "city_name", "last_ok")


def approx_busy_locations(landing: DataFrame, threshold: float = 0.01, rsd: float = 0.01
                          ) -> DataFrame:
    """Location keys whose share of distinct responses is at least about ``threshold``.

    One pass: each key's distinct responses are estimated with a mergeable
    HyperLogLog++ sketch, so landed copies count once without a shuffle of the
    response ids. A response id belongs to one key, so the total is the sum of
    the per-key estimates, read as a scalar subquery.
    Keys are reported from 0.9 x threshold of estimated share, which keeps
    every key at 1.2 x threshold and none below 0.8 x threshold within the
    sketch's error.
    """
    per_key = landing.groupBy("city_key").agg(
        F.approx_count_distinct("response_id", rsd).alias("n"))
    total = per_key.agg(F.sum("n")).scalar()
    shares = per_key.select("city_key", (F.col("n") / total).alias("share"))
    return shares.where(F.col("share") >= F.lit(0.9 * threshold))


# Reference SQL (DuckDB) for the reliability queries with their defaults.

_DISTINCT_FETCHES = """
  SELECT DISTINCT response_id, batch_id, city_key, status, elapsed_ms, fetched_at FROM api_responses
"""

FETCH_RELIABILITY_SQL = f"""
SELECT city_key, COUNT(*) AS requests,
       COUNT_IF(COALESCE(status IS NULL OR status <> 200, FALSE)) AS failures,
       COUNT_IF(COALESCE(status IS NULL OR status <> 200, FALSE)) / COUNT(*) AS error_rate,
       AVG(elapsed_ms) AS avg_elapsed_ms, MAX(elapsed_ms) AS max_elapsed_ms
FROM ({_DISTINCT_FETCHES}) GROUP BY city_key
"""

REQUEST_RATE_SQL = """
WITH requests AS (SELECT DISTINCT response_id, fetched_at, status FROM api_responses),
spans AS (
  SELECT *, COUNT(*) OVER (ORDER BY fetched_at RANGE BETWEEN CURRENT ROW
                           AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS in_minute
  FROM requests
)
SELECT date_trunc('hour', fetched_at) AS hour, COUNT(*) AS requests,
       COUNT_IF(COALESCE(status = 429, FALSE)) AS rate_limited, MAX(in_minute) AS peak_minute
FROM spans GROUP BY hour
"""

POLL_OUTAGES_SQL = f"""
WITH per_batch AS (
  SELECT city_key, batch_id, COUNT_IF(COALESCE(status = 200, FALSE)) = 0 AS failed, COUNT(*) AS requests
  FROM ({_DISTINCT_FETCHES}) GROUP BY city_key, batch_id
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY batch_id)
            - row_number() OVER (PARTITION BY city_key, failed ORDER BY batch_id) AS run
  FROM per_batch
)
SELECT city_key, MIN(batch_id) AS first_batch_id, MAX(batch_id) AS last_batch_id,
       COUNT(*) AS failed_batches, SUM(requests) AS failed_requests
FROM runs WHERE failed GROUP BY city_key, run
"""

STALE_ACTIVE_LOCATIONS_SQL = """
WITH active AS (
  SELECT city_key, city_name FROM (
    SELECT replace(lower(city_name), ' ', '_') AS city_key, *,
           row_number() OVER (PARTITION BY replace(lower(city_name), ' ', '_') ORDER BY id DESC) AS rn
    FROM cities_config WHERE is_active
  ) WHERE rn = 1
), ok AS (
  SELECT city_key, MAX(fetched_at) AS last_ok FROM api_responses
  WHERE status = 200 AND fetched_at <= TIMESTAMPTZ '2025-06-30 12:00:00+00'
  GROUP BY city_key
)
SELECT a.city_key, a.city_name, ok.last_ok
FROM active a LEFT JOIN ok ON a.city_key = ok.city_key
WHERE ok.last_ok IS NULL OR ok.last_ok < TIMESTAMPTZ '2025-06-30 06:00:00+00'
"""
