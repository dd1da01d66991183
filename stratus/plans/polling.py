"""The whole hourly run: poll every location, land the answers, ingest them, say what became of each location."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.load import response_stages
from stratus.operators.locations import forecast_requests, locations_or_default
from stratus.operators.responses import decode_responses, distinct_responses
from stratus.plans.hourly import IngestPaths, run_hourly_ingest
from stratus.plans.observations import read_observations
from stratus.schemas import LANDING_DDL, column_names, struct_of
from stratus.session import as_of_utc, pin_utc, stored
from stratus.sources.fetch import next_attempt, request_urls

#: A service takes (response_id, batch_id, city_key, url) and returns a landing row for each.
Service = Callable[[DataFrame], DataFrame]

OUTCOMES = {"fetch": "fetch_failed", "match": "rejected", "transform": "rejected", "load": "quarantined", "loaded": "appended"}


def _land(requests: DataFrame, service: Service, base_url: str, batch_id: int, path: str) -> DataFrame:
    """Land an answer for each request that has none with status 200 in this batch; the batch's landed rows."""
    spark = requests.sparkSession
    spark.createDataFrame([], struct_of(LANDING_DDL)).write.mode("append").partitionBy("batch_id").parquet(path)

    def batch() -> DataFrame:
        return spark.read.schema(struct_of(LANDING_DDL)).parquet(path).where(F.col("batch_id") == batch_id).select(
            *column_names(LANDING_DDL))

    last = batch().agg(F.max("response_id")).first()[0]
    answered = batch().where("status = 200").select(F.col("city_key").alias("answered")).distinct()
    open_requests = requests.join(answered, F.col("city_key").eqNullSafe(F.col("answered")), "left_anti")
    if not open_requests.isEmpty():
        urls = stored(request_urls(open_requests, base_url, batch_id, attempt=next_attempt(last, batch_id)), "requests")
        service(urls).select(*column_names(LANDING_DDL)).write.mode("append").partitionBy("batch_id").parquet(path)
    return batch()


def run_hourly(spark: SparkSession, read_config: Callable[[], DataFrame], defaults: DataFrame, service: Service,
               base_url: str, target: str, as_of=None) -> DataFrame:
    """Poll each location once and return (city_key, path, status, outcome, reason, temperature, timestamp_utc).

    Every answer is landed under ``target``, failures included, before anything
    reads it; the ingest then appends observations, quarantines refused records
    and writes the run summary and the quality report. outcome is
    'fetch_failed', 'rejected', 'quarantined' or 'appended', and reason says why
    a location has no new observation. The hour of ``as_of`` names the batch:
    when an hour is run again, only locations without an answer of status 200
    are polled again, and no location gets a second observation. A run that
    stopped after landing is finished in the same way.
    """
    pin_utc(spark)
    t = as_of_utc(as_of)
    batch_id = int(t.strftime("%Y%m%d%H"))
    locations = stored(locations_or_default(read_config, defaults), "locations")
    requests = forecast_requests(locations).select("city_key", "path")
    landed = _land(requests, service, base_url, batch_id, f"{target.rstrip('/')}/landing")
    run_hourly_ingest(spark, landed, read_config, defaults, target, t)

    latest = landed.groupBy("city_key").agg(F.max_by(F.struct("response_id", "status"), "response_id").alias("r")).select(
        F.col("city_key").alias("polled"), "r.*")
    stages = response_stages(distinct_responses(decode_responses(landed, t)), locations).select(
        "response_id", "stage", "reason")
    loaded = read_observations(spark, IngestPaths(target.rstrip("/")).observations).where(
        F.col("batch_id") == batch_id).select("response_id", "temperature", "timestamp_utc")
    outcome = F.create_map(*(F.lit(x) for pair in OUTCOMES.items() for x in pair))[F.col("stage")]
    return requests.join(latest, F.col("city_key").eqNullSafe(F.col("polled")), "left").join(
        stages, "response_id", "left").join(loaded, "response_id", "left").select(
        "city_key", "path", "status", outcome.alias("outcome"), "reason", "temperature", "timestamp_utc")
