"""Fetch forecast requests in parallel on the executors and land the raw responses.

Requests are spread over ``partitions`` tasks and each task issues its
requests through a small thread pool, so concurrency is ``partitions x
threads`` rather than one request at a time. Every request becomes one landed
row with status, body, error and elapsed time; a failure (non-200 status,
timeout, connection error) only affects its own row. Downstream steps read the
landed table, never the service, so a retried task cannot fetch twice into the
data that is kept.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.schemas import LANDING_DDL, column_names

#: A transport takes a URL and returns (status, body); it raises on transport errors.
Transport = Callable[[str], tuple[int, str]]


def http_transport(timeout: float = 30.0) -> Transport:
    """A transport over HTTP(S) with a per-request timeout."""

    def get(url: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return get


def _request(transport: Transport) -> Callable[[str], tuple]:
    """A function that fetches one URL: (status, body, error, elapsed milliseconds, end)."""
    def one(url: str) -> tuple:
        start = time.perf_counter()
        try:
            status, body = transport(url)
            error = None if status == 200 else f"HTTP {status}"
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        elapsed = int(round((time.perf_counter() - start) * 1000))
        return status, body, error, elapsed, dt.datetime.now(dt.timezone.utc)

    return one


def _landed(requests: pd.DataFrame, results: list[tuple]) -> pd.DataFrame:
    """Requests with their results as landing rows."""
    out = requests[["response_id", "batch_id", "city_key", "url"]].copy()
    out["status"] = pd.array([r[0] for r in results], dtype="Int32")
    out["body"] = [r[1] for r in results]
    out["error"] = [r[2] for r in results]
    out["elapsed_ms"] = pd.array([r[3] for r in results], dtype="Int64")
    out["fetched_at"] = pd.to_datetime([r[4] for r in results], utc=True)
    return out


def _fetch_rows(transport: Transport, threads: int):
    one = _request(transport)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                yield _landed(pdf, list(pool.map(one, pdf["url"].tolist())))

    return run


def next_attempt(last_response_id: int | None, batch_id: int) -> int:
    """The attempt after the one that ``last_response_id``, a batch's highest, belongs to; 0 for a new batch."""
    return 0 if last_response_id is None else last_response_id // 2 ** 24 - batch_id * 256 + 1


def request_urls(requests: DataFrame, base_url: str, batch_id: int, path: str = "path",
                 attempt: int = 0) -> DataFrame:
    """(response_id, batch_id, city_key, url) for one attempt (0 to 255) at a run of requests.

    ``response_id`` holds the batch, the attempt, and the request's place within
    one of 256 groups of location keys. It is unique, the same when the attempt
    is planned again, and higher in later batches and attempts. A group with
    more than 65,536 requests raises an error.
    """
    if not 0 <= attempt < 256:
        raise ValueError("attempt must be between 0 and 255")
    group = F.pmod(F.xxhash64("city_key"), F.lit(256))
    place = F.row_number().over(Window.partitionBy("_group").orderBy("city_key", path)) - 1
    first = (batch_id * 256 + attempt) * 2 ** 24
    return requests.withColumn("_group", group).withColumn("_place", place).select(
        F.when(F.col("_place") < 65536, F.lit(first) + F.col("_group") * 65536 + F.col("_place")).otherwise(
            F.raise_error(F.lit("too many requests in one batch")).cast("bigint")).alias("response_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "city_key",
        F.concat(F.lit(base_url.rstrip("/")), F.col(path)).alias("url"),
    )


def fetch_forecasts(urls: DataFrame, transport: Transport, partitions: int = 8, threads: int = 8
                    ) -> DataFrame:
    """Fetch every URL and return the landed rows (status, body, error, elapsed time).

    The result is lazy; write it to the landing table once and read the table
    afterwards, since every evaluation calls the service again.
    """
    return urls.repartition(partitions).mapInPandas(_fetch_rows(transport, threads), LANDING_DDL)


def fetch_on_time(due: DataFrame, transport: Transport, per_minute: int, tasks: int = 8, threads: int = 8) -> DataFrame:
    """Fetch every URL of ``due`` at its time ``send_at``, and never more than ``per_minute`` in any 60 seconds.

    The allowance is shared out: each task has an equal part of it and sends
    its requests at least so far apart, in order of ``send_at``. So a task that
    starts late, or runs again, cannot make up time by a burst. Lazy, like
    :func:`fetch_forecasts`.
    """
    tasks = min(tasks, per_minute)
    apart, one = 60 / (per_minute // tasks), _request(transport)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free = 0.0
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                sent = []
                for url, at in zip(pdf["url"], pdf["send_at"]):
                    time.sleep(max(0.0, max(free, at / 1e6) - time.time()))
                    free = time.time() + apart
                    sent.append(pool.submit(one, url))
                yield _landed(pdf, [answer.result() for answer in sent])

    turns = due.withColumn("send_at", F.unix_micros("send_at")).repartitionById(tasks, F.pmod("place", F.lit(tasks)).cast("int"))
    return turns.sortWithinPartitions("send_at").mapInPandas(run, LANDING_DDL)


class FetchFailed(RuntimeError):
    """A strict fetch got a status other than 200; the responses were landed first."""


def fetch_strict(urls: DataFrame, transport: Transport, landing_path: str, partitions: int = 8,
                 threads: int = 8) -> DataFrame:
    """Land every response, then fail the run when any status of this attempt is not 200.

    The landing table is partitioned by batch, so only this batch is read back.
    A failed batch can be tried again with the next ``attempt`` of :func:`request_urls`.
    """
    fetch_forecasts(urls, transport, partitions, threads).write.mode("append").partitionBy("batch_id").parquet(
        landing_path)
    batches = [r[0] for r in urls.select("batch_id").distinct().collect()]
    landed = urls.sparkSession.read.schema(LANDING_DDL).parquet(landing_path).where(
        F.col("batch_id").isin(batches)).join(urls.select("response_id"), "response_id", "left_semi").select(
        *column_names(LANDING_DDL))
    bad = landed.where(F.coalesce(F.col("status") != 200, F.lit(True))).limit(1).collect()
    if bad:
        raise FetchFailed(f"{bad[0]['city_key']}: status {bad[0]['status']} ({bad[0]['error']})")
    return landed
