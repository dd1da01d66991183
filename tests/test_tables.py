"""Small made-up tables for the rules that the stored data rarely exercises."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.functions.bands import humidity_band
from stratus.operators import analytics, dashboard, locations, maintenance, quality, reports
from stratus.schemas import DEFAULT_LOCATION_DDL, OBSERVATION_DDL
from tests.rows import config, observations, utc

AS_OF = utc(2025, 6, 30, 12)
T0 = utc(2025, 6, 30, 10)


def test_latest_ties_go_to_highest_id_and_null_time_is_newest(spark):
    obs = observations(spark, [
        {"id": 1, "city_name": "A", "country": "X", "timestamp_utc": T0, "temperature": 1.0},
        {"id": 2, "city_name": "A", "country": "X", "timestamp_utc": T0, "temperature": 2.0},
        {"id": 3, "city_name": "B", "country": "X", "timestamp_utc": T0, "temperature": 3.0},
        {"id": 4, "city_name": "B", "country": "X", "timestamp_utc": None, "temperature": 4.0},
        {"id": 5, "city_name": "C", "country": "X", "timestamp_utc": T0, "temperature": 5.0},
        {"id": 6, "city_name": "C", "country": "Y", "timestamp_utc": T0 - dt.timedelta(hours=1)},
    ])
    latest = {r["city_name"]: r["temperature"] for r in analytics.latest_by_city(obs).collect()}
    assert latest == {"A": 2.0, "B": 4.0, "C": 5.0}
    assert analytics.weather_analytics(obs).where("city_name = 'C'").count() == 2


def test_top_temperatures_rank_all_null_city_first(spark):
    obs = observations(spark, [
        {"id": 1, "city_name": "A", "country": "X", "timestamp_utc": T0, "temperature": 30.0},
        {"id": 2, "city_name": "B", "country": "X", "timestamp_utc": T0, "temperature": None},
        {"id": 3, "city_name": "C", "country": "X", "timestamp_utc": T0, "temperature": 30.0},
        {"id": 4, "city_name": "D", "country": "X", "timestamp_utc": T0, "temperature": 10.0},
    ])
    start, end = dashboard.default_range(AS_OF)
    top = [(r["city_name"], r["value"]) for r in dashboard.top_temperatures(obs, start, end, None, 3).collect()]
    assert top == [("B", None), ("A", 30.0), ("C", 30.0)]


def test_gauge_reads_the_newest_row_even_when_null(spark):
    obs = observations(spark, [
        {"id": 1, "city_name": "A", "country": "X", "timestamp_utc": T0, "humidity": None},
        {"id": 2, "city_name": "A", "country": "X", "timestamp_utc": T0 - dt.timedelta(hours=1), "humidity": 55},
    ])
    assert [r["humidity"] for r in dashboard.gauge_humidity(obs, "A").collect()] == [None]
    assert dashboard.gauge_humidity(obs, "Nowhere").count() == 0


def test_wide_series_has_a_column_for_each_city(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [(1, "A", T0, 1.0), (2, "A", T0, 2.0), (3, "B", T0, 3.0), (4, "B", later, None), (5, "A", later, 5.5), (6, "C", T0, 9.0),
            (7, "A", None, 7.0), (8, "A", AS_OF + dt.timedelta(days=400), 8.0)]
    obs = observations(spark, [{"id": n, "city_name": city, "country": "X", "timestamp_utc": at, "temperature": value}
                               for n, city, at, value in rows])
    wide = dashboard.series_wide(obs, *dashboard.default_range(AS_OF), ["B", "A", "Nowhere"])
    assert wide.columns == ["time", "B", "A", "Nowhere"]
    assert [tuple(r)[1:] for r in wide.collect()] == [(3.0, 2.0, None), (None, 5.5, None)]


def test_temperature_check_bounds_and_window_edges(spark):
    temps = [-50.0, 60.0, -50.1, 60.1, None]
    obs = observations(spark, [
        {"id": i, "city_name": "A", "country": "X", "temperature": t, "timestamp_utc": AS_OF}
        for i, t in enumerate(temps)
    ] + [{"id": 10, "city_name": "A", "country": "X", "timestamp_utc": AS_OF - dt.timedelta(hours=24)}])
    t = quality.quality_temperature(obs, AS_OF).first()
    assert t["extreme_temperatures"] == 2 and t["passed"] is False
    ts = quality.quality_timestamps(obs, AS_OF).first()
    assert ts["total_records"] == 6 and ts["future_records"] == 0 and ts["passed"] is True
    assert quality.records_last_24h(obs, AS_OF).first()["records"] == 6


def test_empty_table_reports(spark):
    obs = spark.createDataFrame([], OBSERVATION_DDL)
    s = analytics.latest_summary(analytics.latest_by_city(obs)).first()
    assert s["total_cities"] == 0 and s["avg_temperature"] is None
    q = quality.quality_report(obs, AS_OF).first()
    assert q["utc_total_records"] == 0 and q["temperature_min"] is None
    assert q["overall_score"] == "2/2" and q["all_passed"] is True


def test_run_summary_average_of_zero(spark):
    obs = observations(spark, [
        {"id": 1, "city_name": "A", "country": "X", "timestamp_utc": T0, "temperature": -5.0},
        {"id": 2, "city_name": "B", "country": "X", "timestamp_utc": T0, "temperature": 5.0},
    ])
    counts = spark.createDataFrame([(1, 2, 0, 2)], "batch_id BIGINT, loaded_records BIGINT, "
                                                  "failed_records BIGINT, total_records BIGINT")
    r = reports.run_summary(spark, obs, counts, AS_OF).first()
    assert r["avg_temperature"] == 0.0 and r["total_cities"] == 2 and r["loaded_records"] == 2
    assert r["latest_data_utc"] == "2025-06-30T10:00:00+00:00"
    assert reports.run_summary(spark, obs, counts, AS_OF, zero_as_null=True).first()["avg_temperature"] is None


def test_conditions_round_half_away_from_zero(spark):
    obs = observations(spark, [
        {"id": 1, "city_name": "A", "country": "X", "timestamp_utc": T0, "temperature": 1.45, "windspeed": 0.15},
        {"id": 2, "city_name": "B", "country": "X", "timestamp_utc": T0, "temperature": -0.25, "windspeed": 2.675},
    ])
    rows = [(r["city"], r["temp"], r["wind"]) for r in dashboard.latest_conditions(obs, []).collect()]
    assert rows == [("A", 1.5, 0.2), ("B", -0.3, 2.7)]


def test_humidity_bands(spark):
    df = spark.createDataFrame([(29,), (30,), (60,), (80,), (None,)], "h INT")
    assert [r[0] for r in df.select(humidity_band(F.col("h"))).collect()] == [
        "blue", "green", "yellow", "red", None]


def test_location_keys_collapse_case_but_not_spaces(spark):
    cfg = config(spark, [
        (1, "New York", "US", 1.0, 1.0, "UTC", True),
        (2, "new york", "US", 2.0, 2.0, "UTC", True),
        (3, "New York ", "US", 3.0, 3.0, "UTC", True),
        (4, "Paris", "FR", 4.0, 4.0, "UTC", None),
        (5, "Rome", "IT", 5.0, 5.0, "UTC", False),
    ])
    active = {r["city_key"]: r["id"] for r in locations.active_locations(cfg).collect()}
    assert active == {"new_york": 2, "new_york_": 3}
    conflicts = locations.location_key_conflicts(cfg).collect()
    assert [(r["city_key"], r["row_count"], r["kept_id"], r["names"]) for r in conflicts] == [
        ("new_york", 2, 2, ["New York", "new york"])]


def test_defaults_when_nothing_is_active_or_config_fails(spark):
    defaults = spark.createDataFrame([("Alba Bay", "Norland", 1.0, 2.0, "UTC")], DEFAULT_LOCATION_DDL)
    inactive = config(spark, [(1, "Rome", "IT", 5.0, 5.0, "UTC", False)])
    out = locations.locations_or_default(lambda: inactive, defaults).collect()
    assert [(r["city_key"], r["id"], r["from_defaults"]) for r in out] == [("alba_bay", None, True)]

    def broken():
        raise OSError("configuration unavailable")

    assert locations.locations_or_default(broken, defaults).first()["from_defaults"] is True


def test_seeding_twice_adds_defaults_once(spark):
    defaults = spark.createDataFrame([("Alba Bay", "Norland", 1.0, 2.0, "UTC"),
                                      ("Rome", "IT", 5.0, 5.0, "UTC")], DEFAULT_LOCATION_DDL)
    cfg = config(spark, [(7, "Rome", "IT", 5.0, 5.0, "UTC", False)])
    once = locations.seed_locations(cfg, defaults, AS_OF)
    twice = locations.seed_locations(once, defaults, AS_OF)
    assert once.count() == 2 and twice.count() == 2
    added = once.where("city_name = 'Alba Bay'").first()
    assert added["id"] == 8 and added["is_active"] is True


def test_fill_defaults_keeps_present_columns(spark):
    cfg = config(spark, [(1, "A", "X", 1.0, 1.0, "UTC", None)])
    assert locations.fill_load_defaults(cfg, AS_OF).collect() == cfg.collect()
    filled = locations.fill_load_defaults(cfg.drop("is_active", "created_at"), AS_OF).first()
    assert filled["is_active"] is True and filled["created_at"] == dt.datetime(2025, 6, 30, 12)


def test_retention_keeps_cutoff_and_null_times(spark):
    cutoff = dt.datetime(2025, 5, 31, 12)
    obs = observations(spark, [
        {"id": 1, "city_name": "A", "country": "X", "timestamp": cutoff},
        {"id": 2, "city_name": "A", "country": "X", "timestamp": None},
        {"id": 3, "city_name": "A", "country": "X", "timestamp": cutoff - dt.timedelta(seconds=1)},
    ])
    kept, counts = maintenance.apply_retention(obs, AS_OF, 30)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2]
    assert counts.first().asDict() == {"deleted_count": 1, "kept_count": 2}
    assert maintenance.apply_retention(kept, AS_OF, 30)[1].first()["deleted_count"] == 0


def test_backfill_subtracts_five_thirty_and_is_idempotent(spark):
    obs = observations(spark, [
        {"id": 1, "city_name": "A", "country": "X", "timestamp": dt.datetime(2025, 6, 1, 12)},
        {"id": 2, "city_name": "A", "country": "X", "timestamp": None},
        {"id": 3, "city_name": "A", "country": "X", "timestamp": dt.datetime(2025, 6, 1, 12),
         "timestamp_utc": T0},
    ])
    once = maintenance.backfill_utc(obs)
    got = {r["id"]: r["timestamp_utc"] for r in once.collect()}
    assert got == {1: dt.datetime(2025, 6, 1, 6, 30), 2: None, 3: dt.datetime(2025, 6, 30, 10)}
    assert maintenance.backfill_utc(once).collect() == once.collect()


def test_dedupe_keeps_lowest_id_and_every_null_time(spark):
    obs = observations(spark, [
        {"id": 5, "city_name": "A", "country": "X", "timestamp_utc": T0},
        {"id": 3, "city_name": "A", "country": "X", "timestamp_utc": T0},
        {"id": 4, "city_name": "a", "country": "X", "timestamp_utc": T0},
        {"id": 6, "city_name": "A", "country": "X", "timestamp_utc": None},
        {"id": 7, "city_name": "A", "country": "X", "timestamp_utc": None},
    ])
    once = maintenance.dedupe_observations(obs)
    assert sorted(r["id"] for r in once.collect()) == [3, 4, 6, 7]
    assert sorted(r["id"] for r in maintenance.dedupe_observations(once).collect()) == [3, 4, 6, 7]


def test_city_filter_matches_names_literally(spark):
    obs = observations(spark, [
        {"id": 1, "city_name": "O'Neil|Bay", "country": "X"},
        {"id": 2, "city_name": "O'Neil", "country": "X"},
    ])
    assert [r["id"] for r in dashboard.filter_cities(obs, ["O'Neil|Bay"]).collect()] == [1]
    assert dashboard.filter_cities(obs, []).count() == 2


def test_freshness_floors_negative_ages(spark):
    obs = observations(spark, [
        {"id": 1, "city_name": "A", "country": "X", "timestamp_utc": AS_OF + dt.timedelta(seconds=90)},
        {"id": 2, "city_name": "B", "country": "X", "timestamp_utc": AS_OF - dt.timedelta(minutes=121)},
        {"id": 3, "city_name": "C", "country": "X", "timestamp_utc": None},
    ])
    got = {r["city_name"]: (r["age_minutes"], r["stale"]) for r in quality.data_freshness(obs, AS_OF).collect()}
    assert got == {"A": (-2, False), "B": (121, True), "C": (None, True)}


def test_describe_code_on_a_stored_column(spark):
    from stratus.functions.codes import describe_code

    df = spark.createDataFrame([(0,), (61,), (42,), (None,)], "c INT")
    assert [r[0] for r in df.select(describe_code(F.col("c"))).collect()] == [
        "Clear sky", "Slight rain", "Unknown (42)", "Unknown (None)"]


def test_fill_defaults_for_observations(spark):
    import pytest

    given = spark.createDataFrame([(7, "A", "X", None)], "response_id BIGINT, city_name STRING, "
                                                         "country STRING, timestamp TIMESTAMP_NTZ")
    out = locations.fill_load_defaults(given, AS_OF, table="observations").first()
    assert out["id"] == 7 and out["timestamp"] is None
    assert out["timestamp_utc"] == dt.datetime(2025, 6, 30, 12)
    assert out["created_at"] == dt.datetime(2025, 6, 30, 12)
    with pytest.raises(ValueError):
        locations.fill_load_defaults(given.drop("response_id"), AS_OF, table="observations")
