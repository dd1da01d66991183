"""Physical plans: filters and columns reach the scan, no Python runs outside the fetch."""

from __future__ import annotations

from stratus.plans import runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_and_columns_are_pushed_into_the_scan(spark, sf001):
    plan = _plan(runs.filter_time_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp_utc), GreaterThanOrEqual(timestamp_utc" in plan
    assert "ReadSchema: struct<id:bigint,city_name:string,timestamp_utc:timestamp>" in plan


def test_trailing_filter_is_pushed(spark, sf001):
    assert "GreaterThanOrEqual(timestamp_utc" in _plan(runs.records_last_24h(spark, sf001))


def test_gauge_filter_is_pushed(spark, sf001):
    assert "EqualTo(city_name,Velmaris Harbor)" in _plan(runs.gauge_humidity(spark, sf001))


def test_no_python_evaluation_in_the_queries(spark, sf001):
    for run in (runs.transform_observations, runs.latest_by_city, runs.weather_analytics,
                runs.ingest_reconciliation, runs.roster_greetings, runs.poll_outages,
                runs.temperature_outlier_model):
        plan = _plan(run(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_latest_by_city_combines_before_the_shuffle(spark, sf001):
    plan = _plan(runs.latest_by_city(spark, sf001))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_each_sun_time_is_parsed_once(spark, sf001):
    setting = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1000")
    try:
        plan = runs.sun_times(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("HH:mm[:ss][.SSSSSS],") == 2
