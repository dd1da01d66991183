"""Poll every location within the service's request limit, and try failed polls again after growing waits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.operators.locations import forecast_requests
from stratus.operators.ordering import numbered
from stratus.operators.responses import decode_responses
from stratus.plans.polling import Service
from stratus.schemas import LANDING_DDL, column_names, struct_of
from stratus.session import as_of_utc, pin_utc, stored
from stratus.sources.fetch import next_attempt, request_urls

#: How long a failed poll rests before it is sent again, for each retry.
WAITS = (dt.timedelta(minutes=5), dt.timedelta(minutes=10), dt.timedelta(minutes=20))


def poll_with_retries(locations: DataFrame, service: Service, base_url: str, batch_id: int, landing: str, as_of=None,
                      per_minute: int = 600, waits: Sequence[dt.timedelta] = WAITS) -> DataFrame:
    """Poll ``locations`` until each has answered or has failed once more than there are ``waits``.

    Returns (city_key, attempt, sent_at, status, ok), one row per attempt. An
    answer is ok if its status is 200 and its body a JSON object.

    Polls go out in rounds. A round begins when the wait after the last attempt
    is over, and ``service`` gets its requests with their number in the round
    (``place``), ``attempt`` and the time ``send_at``, which spaces them evenly
    at ``per_minute``. :func:`stratus.sources.fetch.fetch_on_time` keeps to
    these times over HTTP. Every answer is landed in the table at ``landing``,
    failures included, and the next round is planned from what has landed. So a
    run that stopped goes on where it was, and a finished one sends nothing.
    """
    spark = pin_utc(locations.sparkSession)
    start = as_of_utc(as_of)
    requests = stored(forecast_requests(locations).select("city_key", "path"), "requests")
    spark.createDataFrame([], struct_of(LANDING_DDL)).write.mode("append").partitionBy("batch_id").parquet(landing)

    def attempts() -> DataFrame:
        landed = spark.read.schema(struct_of(LANDING_DDL)).parquet(landing).where(F.col("batch_id") == batch_id)
        in_turn = Window.partitionBy("city_key").orderBy("response_id")
        sent_at = F.timestamp_micros(F.unix_micros("fetched_at") - 1000 * F.col("elapsed_ms"))
        return landed.select("response_id", sent_at.alias("sent_at")).join(
            decode_responses(landed, start).select("response_id", "city_key", "status", "ok"), "response_id").select(
            "response_id", "city_key", F.row_number().over(in_turn).alias("attempt"), "sent_at", "status", "ok")

    while True:
        past = attempts().groupBy("city_key").agg(
            F.max("attempt").alias("tried"), F.max("ok").alias("answered"), F.max("sent_at").alias("last"))
        open_ = stored(requests.join(past, "city_key", "left").where("answered IS NOT TRUE").withColumn(
            "tried", F.coalesce("tried", F.lit(0))).where(F.col("tried") <= len(waits)), "open-polls")
        tried, last = open_.agg(F.max("tried"), F.unix_micros(F.max("last"))).first()
        if tried is None:
            return attempts().drop("response_id")
        begin = int(start.timestamp() * 1_000_000)
        if tried:
            begin = max(begin, last + waits[tried - 1] // dt.timedelta(microseconds=1))
        latest = attempts().agg(F.max("response_id")).first()[0]
        urls = numbered(request_urls(open_, base_url, batch_id, attempt=next_attempt(latest, batch_id)), F.col("response_id"))
        due = urls.join(open_.select("city_key", (F.col("tried") + 1).alias("attempt")), "city_key").withColumn(
            "send_at", F.timestamp_micros(F.lit(begin) + F.ceil((F.col("place") - 1) * 60_000_000 / F.lit(per_minute))))
        service(due).select(*column_names(LANDING_DDL)).write.mode("append").partitionBy("batch_id").parquet(landing)
