"""Fetching with fake transports: failures stay per location, the strict fetch fails the run, retries keep to the rate."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from pyspark.sql import functions as F

from stratus.operators.locations import active_locations
from stratus.plans.retries import poll_with_retries
from stratus.sources.fetch import FetchFailed, fetch_forecasts, fetch_on_time, fetch_strict, request_urls
from tests.rows import config


def _requests(spark, n):
    return spark.createDataFrame([(f"city_{i}", f"/v1/forecast?latitude={i}.0") for i in range(n)],
                                 "city_key STRING, path STRING")


def fake_service(url: str) -> tuple[int, str]:
    # Made-up answers for the test: one location errors, one is down, the rest answer.
    if url.endswith("=3.0"):
        raise ConnectionError("refused")
    if url.endswith("=5.0"):
        return 500, '{"error": true}'
    return 200, '{"current": {"temperature_2m": 1.5}}'


def test_fetch_lands_every_request_and_isolates_failures(spark):
    urls = request_urls(_requests(spark, 10), "http://service.invalid", 2025063012)
    rows = {r["city_key"]: r for r in fetch_forecasts(urls, fake_service, partitions=3, threads=2).collect()}
    assert len(rows) == 10
    assert rows["city_3"]["status"] is None and rows["city_3"]["error"].startswith("ConnectionError")
    assert rows["city_5"]["status"] == 500 and rows["city_5"]["error"] == "HTTP 500"
    assert rows["city_1"]["status"] == 200 and rows["city_1"]["body"].startswith('{"current"')
    assert rows["city_1"]["url"] == "http://service.invalid/v1/forecast?latitude=1.0"
    assert len({r["response_id"] for r in rows.values()}) == 10
    assert all(r["batch_id"] == 2025063012 and r["elapsed_ms"] >= 0 for r in rows.values())


def test_strict_fetch_lands_then_fails(spark, scratch):
    urls = request_urls(_requests(spark, 6), "http://service.invalid", 20250630)
    with pytest.raises(FetchFailed):
        fetch_strict(urls, fake_service, f"{scratch}/landing", partitions=2)
    assert spark.read.parquet(f"{scratch}/landing").count() == 6
    ok = request_urls(_requests(spark, 3), "http://service.invalid", 20250701)
    landed = fetch_strict(ok, fake_service, f"{scratch}/landing2", partitions=2)
    assert landed.count() == 3


def test_a_refused_poll_is_tried_again_within_the_rate(spark, scratch):
    places = active_locations(config(spark, [(n, f"Town {n}", "X", float(n), 0.0, "UTC", True) for n in range(12)]))

    def service(url: str) -> tuple[int, str]:
        # Made-up answers for the test: every third town is refused once, one town always.
        town = int(float(url.split("latitude=")[1].split("&")[0]))
        with open(f"{scratch}/sent-{town}-{time.time_ns()}", "w"):
            pass
        before = sum(name.startswith(f"sent-{town}-") for name in os.listdir(scratch)) - 1
        return (429, "too many requests") if town == 5 or town % 3 == 0 and not before else (200, "{}")

    found = poll_with_retries(
        places, lambda due: fetch_on_time(due, service, per_minute=1200, tasks=4), "http://service.invalid", 2025063012,
        f"{scratch}/landing", dt.datetime.now(dt.timezone.utc), per_minute=1200, waits=[dt.timedelta(seconds=s) for s in (0.2, 0.4, 0.8)])
    attempts: dict[str, list] = {}
    for row in found.orderBy("city_key", "attempt").collect():
        attempts.setdefault(row["city_key"], []).append((row["attempt"], row["status"], row["ok"]))
    assert attempts == {f"town_{n}": [(i, 429, False) for i in range(1, 5)] if n == 5 else
                        [(1, 429, False), (2, 200, True)] if n % 3 == 0 else [(1, 200, True)] for n in range(12)}
    assert spark.read.parquet(f"{scratch}/landing").count() == found.count()
    times = sorted(int(name.split("-")[2]) for name in os.listdir(scratch) if name.startswith("sent-"))
    assert all(b - a >= 0.19e9 for a, b in zip(times, times[4:]))  # each of four tasks sends at most every 0.2 seconds
    again = poll_with_retries(places, lambda due: 1 / 0, "http://service.invalid", 2025063012, f"{scratch}/landing",
                              dt.datetime.now(dt.timezone.utc))
    assert sorted(again.collect()) == sorted(found.collect())


def test_planned_times_keep_the_waits_and_the_rate(spark, scratch):
    places = active_locations(config(spark, [(n, f"Town {n}", "X", float(n % 90), 0.0, "UTC", True) for n in range(130)]))
    start = dt.datetime(2025, 6, 30, 12, tzinfo=dt.timezone.utc)

    def service(due):  # made-up answers: one town in four never answers
        return due.selectExpr("response_id", "batch_id", "city_key", "url", "IF(hash(city_key) % 4 = 0, NULL, 200) AS status",
                              "'{}' AS body", "string(NULL) AS error", "0L AS elapsed_ms", "send_at AS fetched_at")

    rows = poll_with_retries(places, service, "http://service.invalid", 2025063012, f"{scratch}/landing", start, per_minute=7).select(
        "city_key", "attempt", F.unix_micros("sent_at").alias("at")).collect()
    times = sorted(r["at"] for r in rows)
    assert times[0] == start.timestamp() * 1e6 and all(b - a >= 60e6 for a, b in zip(times, times[7:]))
    assert times[-1] - times[0] <= (40 + 2 * len(rows) / 7) * 60e6
    by_place = {(r["city_key"], r["attempt"]): r["at"] for r in rows}
    waited = [(by_place[key, n + 1] - at) / 60e6 - (5, 10, 20)[n - 1] for (key, n), at in by_place.items() if (key, n + 1) in by_place]
    assert len(waited) > 60 and min(waited) >= 0
