"""The whole hourly run with a service that answers from a table."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratus.plans.hourly import IngestPaths
from stratus.plans.observations import read_observations
from stratus.plans.polling import run_hourly
from stratus.schemas import DEFAULT_LOCATION_DDL, LOCATION_DDL
from tests.rows import utc

AS_OF = utc(2025, 6, 30, 12)


def test_each_location_has_an_outcome_and_one_observation(spark, scratch):
    names = ["Ayr", "Bex", "Cam", "Dol", "Elm"]
    config = spark.createDataFrame(
        [(n, name, None if name == "Dol" else "X", 1.5, 2.0, "UTC", True, None) for n, name in enumerate(names)], LOCATION_DDL)
    # Made-up answers for the test.
    good = '{"current": {"time": "2025-06-30T11:00", "temperature_2m": 7.5}}'
    answers = {"ayr": (200, good), "bex": (503, None), "cam": (200, '{"current": null}'), "dol": (200, good)}
    polled = []

    def service(urls):
        polled.append(sorted(r["city_key"] for r in urls.collect()))
        given = spark.createDataFrame([(k, *v) for k, v in answers.items()], "city_key string, status int, body string")
        return urls.join(given, "city_key", "left").withColumns({
            "error": F.lit(None).cast("string"), "elapsed_ms": F.lit(1).cast("bigint"), "fetched_at": F.lit(AS_OF).cast("timestamp")})

    def run():
        rows = run_hourly(spark, lambda: config, spark.createDataFrame([], DEFAULT_LOCATION_DDL), service,
                          "http://service.invalid", scratch, AS_OF).collect()
        return {r["city_key"]: (r["status"], r["outcome"], r["reason"], r["temperature"]) for r in rows}

    expected = {
        "ayr": (200, "appended", None, 7.5), "bex": (503, "fetch_failed", "status_503", None),
        "cam": (200, "rejected", "current_null", None), "dol": (200, "quarantined", "missing_required", None),
        "elm": (None, "fetch_failed", "no_response", None)}
    assert run() == expected
    answers["bex"] = (200, good)
    assert run() == expected | {"bex": (200, "appended", None, 7.5)}
    assert polled == [["ayr", "bex", "cam", "dol", "elm"], ["bex", "elm"]]
    assert read_observations(spark, IngestPaths(scratch).observations).count() == 2
