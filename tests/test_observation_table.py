"""One observation table through ingest, retention and backfill, and runs after a crash."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from stratus.operators.maintenance import expired, retention_cutoff
from stratus.plans import runs
from stratus.plans.bootstrap import run_bootstrap
from stratus.plans.hourly import BUCKETS, handled_ids, new_responses, run_hourly_ingest
from stratus.plans.maintenance import import_table, run_backfill, run_retention
from stratus.plans.observations import append_observations, read_observations
from stratus.sources import versioned
from stratus.sources.fetch import FetchFailed, fetch_strict, request_urls
from stratus.sources.tables import read_table
from stratus.sources.versioned import WriterBusy, append_current, current_path, read_current, versions_in_use, write_next
from stratus.streaming.latest import start_latest_conditions
from tests.rows import observations, utc

AS_OF = utc(2025, 6, 30, 12)


def test_all_jobs_share_one_table(spark, sf0001, scratch):
    landing, config, defaults = (read_table(spark, sf0001, t) for t in ("api_responses", "cities_config", "default_locations"))
    run_bootstrap(spark, scratch, config, defaults, AS_OF)

    def ingest():
        return run_hourly_ingest(spark, landing, lambda: config, defaults, scratch, AS_OF)

    first = ingest()
    table, appended = first.paths.observations, first.appended.count()
    assert appended == read_observations(spark, table).count() > 0
    old = first.appended.where(expired(retention_cutoff(AS_OF, 10))).count()
    assert tuple(run_retention(spark, table, AS_OF, 10).first()) == (old, appended - old) and old > 0
    assert ingest().appended.count() == 0
    assert read_observations(spark, table).count() == appended - old
    run_backfill(spark, table)
    assert read_observations(spark, table).where("timestamp_utc IS NULL OR response_id IS NULL").count() == 0
    assert read_observations(spark, table).count() == appended - old


def test_loading_writes_the_passing_records(spark, sf0001):
    refused = {r["response_id"] for r in runs.quarantine_report(spark, sf0001).collect()}
    loaded = {r["response_id"] for r in runs.load_observations(spark, sf0001).collect()}
    records = {r["response_id"] for r in runs.transform_observations(spark, sf0001).collect()}
    assert loaded | refused == records and not loaded & refused


def test_audit_names_each_problem(spark):
    config = spark.createDataFrame(
        [(1, "Ayr", "X", 91.0, 0.0, "UTC", True), (2, "Ayr", "X", 1.0, 0.0, "Mars/Base", True),
         (3, "B" * 101, "X", 1.0, 180.0, "UTC", True), (4, "Off", "X", 99.0, 0.0, "UTC", False)],
        "id long, city_name string, country string, latitude double, longitude double, timezone string, is_active boolean")
    landing = spark.createDataFrame([("ayr", 200), ("b" * 101, 503)], "city_key string, status int")
    from stratus.operators.locations import location_audit

    found = {(r["id"], r["problem"]) for r in location_audit(config, landing).collect()}
    assert found == {(1, "out_of_range"), (1, "overwritten"), (2, "unknown_zone"), (3, "too_long"), (3, "never_answered")}


def test_a_second_run_does_not_shuffle_the_handled_ids(spark, scratch):
    landing = spark.range(1000).select(F.col("id").alias("response_id"), (F.col("id") % 9).alias("batch_id"))
    handled = handled_ids(spark, f"{scratch}/handled")
    landing.where("response_id < 700").select("response_id").repartition(BUCKETS, "response_id").write.insertInto(handled)
    landing.where("response_id >= 900").select("response_id").repartition(BUCKETS, "response_id").write.insertInto(handled)
    new = new_responses(landing.union(landing), spark.table(handled_ids(spark, f"{scratch}/handled")))
    assert sorted(r[0] for r in new.collect()) == list(range(700, 900))
    history = new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[1].partition("SortMergeJoin")[2]
    history = re.split(r"\n *\+- Sort", history)[-1]  # the right side of the join
    assert "Bucketed: true" in history and "Exchange" not in history


def test_retention_and_backfill_leave_other_dates_alone(spark, scratch):
    days = [dt.datetime(2025, 6, day, 12) for day in (1, 1, 2, 3, 4)]
    rows = [{"id": n, "city_name": "A", "country": "B", "timestamp": day, "timestamp_utc": day.replace(tzinfo=dt.timezone.utc)}
            for n, day in enumerate(days)]
    rows += [{"id": 7, "city_name": "A", "country": "B", "timestamp": dt.datetime(2025, 6, 4, 3)},
             {"id": 8, "city_name": "A", "country": "B"}]
    rows[1]["timestamp"] = days[3]  # an old date with a row that is not old
    root = f"{scratch}/table"
    import_table(observations(spark, rows), root)

    def files():
        return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
                for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")}

    def ids():
        return sorted((r["id"], str(r["dt"])) for r in read_observations(spark, root).collect())

    before, all_ids = files(), ids()
    assert tuple(run_retention(spark, root, utc(2025, 6, 12, 12), 10).first()) == (1, 6)
    after = files()
    assert before.items() <= after.items() and [f for f in after.keys() - before.keys() if "dt=2025-06-01" not in f] == []
    assert ids() == [x for x in all_ids if x[0] != 0]
    newest = run_backfill(spark, root)
    assert {re.search("dt=([^/]*)", f)[1] for f in files().keys() - after.keys()} == {"2025-06-03", "__HIVE_DEFAULT_PARTITION__"}
    assert (7, "2025-06-03") in ids() and (8, "None") in ids() and len(ids()) == 6
    assert run_backfill(spark, root) is None and versions_in_use(spark, root) == [3, 2, 1]
    append_observations(read_observations(spark, root).where("id = 2").drop("dt"), root)
    assert len(ids()) == 7
    whole = ids()
    os.remove(f"{newest}/_SUCCESS")  # as if the backfill had stopped before its end
    assert (7, "None") in ids() and len(ids()) == 6
    open(f"{newest}/_SUCCESS", "w").close()
    assert ids() == whole


def test_many_small_rewrites_end_in_a_whole_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(versioned, "MOST_LAYERS", 2)
    root = f"{scratch}/table"
    rows = [{"id": n, "city_name": "A", "country": "B", "timestamp": dt.datetime(2025, 6, n, 12), "timestamp_utc": utc(2025, 6, n, 12)}
            for n in range(1, 6)]
    import_table(observations(spark, rows), root)
    for day in (2, 3, 4):
        run_retention(spark, root, utc(2025, 6, 10 + day, 0), 10)
        assert sorted(r["id"] for r in read_observations(spark, root).collect()) == list(range(day, 6))
    assert versions_in_use(spark, root) == [4, 3]


def test_writers_pass_over_what_a_crash_left(spark, scratch):
    root = f"{scratch}/table"
    write_next(spark.range(3), root)
    os.makedirs(f"{root}/v000002")  # a version without its success marker
    lock = f"{root}/_writer-1"
    open(lock, "w").close()
    with pytest.raises(WriterBusy):
        append_current(spark.range(3, 5), root)
    os.utime(lock, (time.time() - 3600,) * 2)
    append_current(spark.range(3, 5), root)
    assert read_current(spark, root, "id long").count() == 5
    assert write_next(spark.range(9), root).endswith("v000003") and current_path(spark, root).endswith("v000003")


def test_stream_starts_over_a_partial_version(spark, sf0001, scratch):
    from stratus.sources.tables import stream_table

    os.makedirs(f"{scratch}/current/v000000")
    open(f"{scratch}/current/v000000/part-0.parquet", "w").close()
    start_latest_conditions(spark, stream_table(spark, sf0001, "weather_data"), f"{scratch}/current",
                            f"{scratch}/checkpoint").awaitTermination()
    assert read_current(spark, f"{scratch}/current", "city_name string").count() == runs.latest_by_city(spark, sf0001).count()


def test_a_failed_batch_passes_when_tried_again(spark, scratch):
    requests = spark.createDataFrame([(f"city_{n}", f"/{n}") for n in range(5)], "city_key string, path string")

    def urls(attempt):
        return request_urls(requests, "http://service.invalid", 2025063012, attempt=attempt)

    # Made-up answers for the test.
    with pytest.raises(FetchFailed):
        fetch_strict(urls(0), lambda url: (503, ""), f"{scratch}/landing", partitions=2)
    landed = fetch_strict(urls(1), lambda url: (200, "{}"), f"{scratch}/landing", partitions=2)
    assert landed.count() == 5
    assert landed.agg({"response_id": "min"}).first()[0] > urls(0).agg({"response_id": "max"}).first()[0]
