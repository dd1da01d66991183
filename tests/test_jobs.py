"""Whole jobs: writes, reruns, strict failures and the accounting laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratus.plans import runs
from stratus.plans.bootstrap import run_bootstrap
from stratus.plans.daily_basic import StrictReadError, run_daily_basic
from stratus.plans.hourly import read_quarantine, run_hourly_ingest
from stratus.plans.maintenance import import_table, run_backfill, run_retention, run_utc_migration
from stratus.plans.observations import read_observations
from stratus.schemas import BASIC_LANDING_DDL, LEGACY_OBSERVATION_DDL, OBSERVATION_DDL
from stratus.sources.tables import read_table
from stratus.sources.versioned import committed_versions, current_path, read_current
from tests.rows import FETCHED, utc

AS_OF = utc(2025, 6, 30, 12)


def test_hourly_rerun_appends_nothing_and_counts_reconcile(spark, sf001, scratch):
    landing = read_table(spark, sf001, "api_responses")
    def cfg():
        return read_table(spark, sf001, "cities_config")

    defaults = read_table(spark, sf001, "default_locations")
    first = run_hourly_ingest(spark, landing, cfg, defaults, scratch, AS_OF)
    n = first.appended.count()
    second = run_hourly_ingest(spark, landing, cfg, defaults, scratch, AS_OF + dt.timedelta(hours=1))
    assert second.appended.count() == 0
    stored = read_observations(spark, first.paths.observations)
    assert stored.count() == n and stored.select("response_id").distinct().count() == n
    quarantined = read_quarantine(spark, first.paths.quarantine)
    assert quarantined.count() == quarantined.select("response_id").distinct().count()
    assert set(r["reason"] for r in quarantined.collect()) <= {"type_error", "missing_required", "too_long"}
    summary = spark.read.parquet(first.paths.run_summary).orderBy("etl_timestamp_utc").collect()
    assert len(summary) == 2 and summary[0]["loaded_records"] == n
    assert summary[1]["loaded_records"] == 0
    assert spark.read.parquet(first.paths.quality_report).count() == 2
    rec = runs.ingest_reconciliation(spark, sf001)
    bad = rec.where(F.col("responses") != F.col("fetch_failures") + F.col("unmatched")
                    + F.col("transform_rejects") + F.col("load_rejects") + F.col("loaded"))
    assert bad.count() == 0
    assert rec.agg(F.sum("loaded")).first()[0] == n
    assert any(name.startswith("dt=") for name in os.listdir(current_path(spark, first.paths.observations)))


def test_load_counts_law(spark, sf001):
    counts = runs.load_counts(spark, sf001)
    assert counts.where(F.col("loaded_records") + F.col("failed_records") != F.col("total_records")).count() == 0
    batches = read_table(spark, sf001, "api_responses").select("batch_id").distinct().count()
    assert counts.count() == batches


def test_transform_rejects_and_records_partition_the_matches(spark, sf001):
    attached = {r[0] for r in runs.attach_location(spark, sf001).select("response_id").collect()}
    records = {r[0] for r in runs.transform_observations(spark, sf001).select("response_id").collect()}
    rejects = {r[0] for r in runs.transform_rejects(spark, sf001).select("response_id").collect()}
    assert records | rejects == attached and not (records & rejects)


def _basic(spark, items):
    rows = [(i, 20250615, "1.5", "-2.25", "/v1/forecast", status, body, None, 10, FETCHED)
            for i, (status, body) in enumerate(items)]
    return spark.createDataFrame(rows, BASIC_LANDING_DDL)


def test_daily_basic_is_all_or_nothing(spark, scratch):
    good = '{"current_weather": {"temperature": 7.2, "windspeed": null, "winddirection": 230, "weathercode": 61}}'
    target = os.path.join(scratch, "basic")
    out = run_daily_basic(spark, _basic(spark, [(200, good), (200, good)]), target, AS_OF).collect()
    assert len(out) == 2 and out[0]["latitude"] == 1.5 and out[0]["windspeed"] is None
    assert out[0]["timestamp"] == dt.datetime(2025, 6, 30, 12)
    missing = '{"current_weather": {"temperature": 7.2, "windspeed": 1, "winddirection": 230}}'
    for bad in [(500, good), (200, "{oops"), (200, missing), (200, '{"other": 1}')]:
        with pytest.raises(StrictReadError):
            run_daily_basic(spark, _basic(spark, [(200, good), bad]), target, AS_OF)
    assert spark.read.parquet(target).count() == 2


def test_bootstrap_twice_adds_nothing_and_publishes_views(spark, sf001, scratch):
    cfg = read_table(spark, sf001, "cities_config")
    defaults = read_table(spark, sf001, "default_locations")
    first = run_bootstrap(spark, scratch, cfg, defaults, AS_OF).count()
    second = run_bootstrap(spark, scratch, cfg, defaults, AS_OF).count()
    assert first == second >= cfg.count()
    assert spark.table("latest_weather_by_city").count() == 0
    assert spark.table("weather_analytics").count() == 0
    assert read_current(spark, f"{scratch}/observations", OBSERVATION_DDL).columns == [
        c.split(" ")[0] for c in OBSERVATION_DDL.split(", ")]


def test_migration_and_backfill_are_idempotent(spark, sf001, scratch):
    root = f"{scratch}/legacy"
    import_table(read_table(spark, sf001, "weather_legacy"), root)
    run_utc_migration(spark, root, LEGACY_OBSERVATION_DDL)
    once = read_current(spark, root, OBSERVATION_DDL).orderBy("id").collect()
    run_utc_migration(spark, root, OBSERVATION_DDL)
    assert run_backfill(spark, root) is None  # no time is missing, so no version is written
    assert read_current(spark, root, OBSERVATION_DDL).orderBy("id").collect() == once
    assert len(committed_versions(spark, root)) == 3


def test_retention_second_run_deletes_nothing(spark, sf001, scratch):
    root = f"{scratch}/obs"
    obs = read_table(spark, sf001, "weather_data")
    import_table(obs, root)
    first = run_retention(spark, root, AS_OF, 14).first()
    assert first["deleted_count"] + first["kept_count"] == obs.count() and first["deleted_count"] > 0
    assert run_retention(spark, root, AS_OF, 14).first()["deleted_count"] == 0


def test_roster_fallback_and_messages(spark, sf001):
    out = runs.roster_greetings(spark, sf001)
    rows = out.collect()
    fallback = read_table(spark, sf001, "roster_fallback").count()
    by_response = {}
    for r in rows:
        by_response.setdefault(r["response_id"], []).append(r)
        assert r["message"] == f"{r['name']} is currently in space flying on the {r['craft']}! Hello! :)"
    for rid, people in by_response.items():
        if people[0]["used_fallback"]:
            assert len(people) == fallback and people[0]["number"] == fallback


def test_roster_passes_number_through(spark):
    from stratus.operators.roster import roster_greetings
    from stratus.schemas import ROSTER_FALLBACK_DDL, ROSTER_LANDING_DDL

    # Made-up crew names for the test.
    body = '{"number": 7, "people": [{"craft": "Alpha", "name": " Ann "}, {"name": "NoCraft"}]}'
    responses = spark.createDataFrame([(1, FETCHED, 200, body, None), (2, FETCHED, 503, None, "down")],
                                      ROSTER_LANDING_DDL)
    fallback = spark.createDataFrame([("Bo", "Beta"), ("Cy", "Beta")], ROSTER_FALLBACK_DDL)
    rows = sorted((r["response_id"], r["used_fallback"], r["number"], r["name"])
                  for r in roster_greetings(responses, fallback).collect())
    assert rows == [(1, False, 7, " Ann "), (2, True, 2, "Bo"), (2, True, 2, "Cy")]


def test_a_second_writer_is_refused(spark, scratch):
    from stratus.sources.versioned import WriterBusy, write_next, writer_lock

    df = spark.range(3)
    with writer_lock(spark, f"{scratch}/t"):
        with pytest.raises(WriterBusy):
            write_next(df, f"{scratch}/t")
    write_next(df, f"{scratch}/t")
    assert committed_versions(spark, f"{scratch}/t") == [1]


def test_dashboard_panels_match_the_queries(spark, sf001, scratch):
    from stratus.plans.dashboard import refresh_dashboard

    panels = {r["panel"]: r["rows"] for r in
              refresh_dashboard(spark, read_table(spark, sf001, "weather_data"), scratch, AS_OF).collect()}
    assert panels["temperature_series"] == runs.temperature_series(spark, sf001).count()
    assert panels["humidity_series"] == runs.humidity_series(spark, sf001).count()
    assert panels["latest_conditions"] == runs.latest_conditions(spark, sf001).count()
    assert panels["top_temperatures"] == 10 and panels["gauge_humidity"] == 1
    assert panels["cities"] == runs.distinct_cities(spark, sf001).count()
