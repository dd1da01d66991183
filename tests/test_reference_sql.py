"""Every query with a reference SQL statement returns what DuckDB returns over the same tables."""

from __future__ import annotations

import os

import pytest

from stratus.functions import time as time_functions
from stratus.plans import bootstrap, history, lifecycle, measures
from stratus.plans.daily_basic import StrictReadError
from stratus.streaming import reliability as stream_reliability
from stratus.operators import (
    analytics,
    basic,
    dashboard,
    identity,
    locations,
    maintenance,
    places,
    quality,
    reliability,
    reports,
    responses,
    roster,
)
from stratus.plans import runs
from tests.compare import diff
from tests.conftest import tables_root

CASES = {
    "weather_analytics": (runs.weather_analytics, analytics.WEATHER_ANALYTICS_SQL),
    "daily_city_rollup": (runs.daily_city_rollup, analytics.DAILY_CITY_ROLLUP_SQL),
    "local_to_utc": (runs.local_to_utc_times, time_functions.LOCAL_TO_UTC_SQL),
    "roster_greetings": (runs.roster_greetings, roster.ROSTER_GREETINGS_SQL),
    "stream_fetch_reliability": (runs.stream_fetch_reliability,
                                 stream_reliability.HOURLY_FETCH_RELIABILITY_SQL),
    "schema_bootstrap": (runs.schema_bootstrap, bootstrap.SEEDED_LOCATIONS_SQL),
    "daily_basic_ingest": (runs.daily_basic_ingest, basic.DAILY_BASIC_INGEST_SQL),
    "run_summary": (runs.run_summary, reports.RUN_SUMMARY_SQL),
    "publish_sql_views": (runs.publish_sql_views, bootstrap.PUBLISHED_VIEW_ROWS_SQL),
    "location_identity_groups": (runs.location_identity_groups, identity.LOCATION_IDENTITY_GROUPS_SQL),
    "distinct_cities": (runs.distinct_cities, analytics.DISTINCT_CITIES_SQL),
    "latest_by_city": (runs.latest_by_city, analytics.LATEST_BY_CITY_SQL),
    "latest_summary": (runs.latest_summary, analytics.LATEST_SUMMARY_SQL),
    "records_last_24h": (runs.records_last_24h, quality.RECORDS_LAST_24H_SQL),
    "quality_timestamps": (runs.quality_timestamps, quality.QUALITY_TIMESTAMPS_SQL),
    "quality_temperature": (runs.quality_temperature, quality.QUALITY_TEMPERATURE_SQL),
    "quality_report": (runs.quality_report, quality.QUALITY_REPORT_SQL),
    "humidity_band": (runs.humidity_bands, quality.HUMIDITY_BAND_SQL),
    "filter_time_range": (runs.filter_time_range, dashboard.FILTER_TIME_RANGE_SQL),
    "filter_trailing": (runs.filter_trailing, dashboard.FILTER_TRAILING_SQL),
    "filter_cities": (runs.filter_cities, dashboard.FILTER_CITIES_SQL),
    "temperature_series": (runs.temperature_series, dashboard.TEMPERATURE_SERIES_SQL),
    "humidity_series": (runs.humidity_series, dashboard.HUMIDITY_SERIES_SQL),
    "latest_conditions": (runs.latest_conditions, dashboard.LATEST_CONDITIONS_SQL),
    "top_temperatures": (runs.top_temperatures, dashboard.TOP_TEMPERATURES_SQL),
    "gauge_humidity": (runs.gauge_humidity, dashboard.GAUGE_HUMIDITY_SQL),
    "weather_analytics_range": (runs.weather_analytics_range, dashboard.WEATHER_ANALYTICS_RANGE_SQL),
    "observation_table_lifecycle": (runs.observation_table_lifecycle, lifecycle.FINAL_OBSERVATIONS_SQL),
    "utc_migration": (runs.utc_migration, maintenance.UTC_MIGRATION_SQL),
    "retention_cleanup": (runs.retention_cleanup, maintenance.RETENTION_CLEANUP_SQL),
    "dedupe_observations": (runs.deduped_observations, maintenance.DEDUPE_OBSERVATIONS_SQL),
    "backfill_missing_utc": (runs.backfill_missing_utc, maintenance.BACKFILL_MISSING_UTC_SQL),
    "active_locations": (runs.active_locations, locations.ACTIVE_LOCATIONS_SQL),
    "locations_or_default": (runs.locations_or_default, locations.LOCATIONS_OR_DEFAULT_SQL),
    "location_keys": (runs.location_keys, locations.LOCATION_KEYS_SQL),
    "location_key_conflicts": (runs.location_key_conflicts, locations.LOCATION_KEY_CONFLICTS_SQL),
    "forecast_requests": (runs.forecast_requests, locations.FORECAST_REQUESTS_SQL),
    "fill_load_defaults": (runs.fill_load_defaults, locations.FILL_LOAD_DEFAULTS_SQL),
    "quality_completeness": (runs.quality_completeness, quality.QUALITY_COMPLETENESS_SQL),
    "data_freshness": (runs.data_freshness, quality.DATA_FRESHNESS_SQL),
    "quality_utc_consistency": (runs.quality_utc_consistency, quality.QUALITY_UTC_CONSISTENCY_SQL),
    "fetch_reliability": (runs.fetch_reliability, reliability.FETCH_RELIABILITY_SQL),
    "request_rate": (runs.request_rate, reliability.REQUEST_RATE_SQL),
    "rebuild_history_true_utc": (runs.rebuild_history_true_utc, history.TRUE_UTC_HISTORY_SQL),
    "poll_outages": (runs.poll_outages, reliability.POLL_OUTAGES_SQL),
    "stale_active_locations": (runs.stale_active_locations, reliability.STALE_ACTIVE_LOCATIONS_SQL),
    "parse_responses": (runs.parse_responses, responses.PARSE_RESPONSES_SQL),
    "attach_location": (runs.attach_location, responses.ATTACH_LOCATION_SQL),
    "transform_observations": (runs.transform_observations, responses.TRANSFORM_OBSERVATIONS_SQL),
    "transform_rejects": (runs.transform_rejects, responses.TRANSFORM_REJECTS_SQL),
    "describe_weather_code": (runs.describe_weather_code, responses.DESCRIBE_WEATHER_CODE_SQL),
    "sun_times": (runs.sun_times, responses.SUN_TIMES_SQL),
    "observation_timestamps": (runs.observation_timestamps, responses.OBSERVATION_TIMESTAMPS_SQL),
    "daily_uv_index": (runs.daily_uv_index, responses.DAILY_UV_INDEX_SQL),
    "load_observations": (runs.load_observations, responses.LOAD_OBSERVATIONS_SQL),
    "merge_duplicate_locations": (runs.merge_duplicate_locations, places.RENAMED_OBSERVATIONS_SQL),
    "add_unstored_measures": (runs.add_unstored_measures, measures.FURTHER_MEASURES_SQL),
    "load_counts": (runs.load_counts, responses.LOAD_COUNTS_SQL),
    "ingest_reconciliation": (runs.ingest_reconciliation, responses.INGEST_RECONCILIATION_SQL),
    "reject_summary": (runs.reject_summary, responses.REJECT_SUMMARY_SQL),
    "hourly_weather_ingest": (runs.hourly_weather_ingest, responses.LOAD_OBSERVATIONS_SQL),
    "incremental_weather_ingest": (runs.incremental_weather_ingest, responses.LOAD_OBSERVATIONS_SQL),
    "stream_latest_conditions": (runs.stream_latest_conditions, analytics.LATEST_BY_CITY_SQL),
    "stream_dedupe_observations": (runs.stream_dedupe_observations,
                                   maintenance.DEDUPE_OBSERVATIONS_SQL),
    "stream_current_conditions_from_landing": (runs.stream_current_conditions_from_landing,
                                               responses.CURRENT_FROM_LANDING_SQL),
}

# Queries whose row order is part of the result.
ORDERED = {"distinct_cities", "latest_conditions", "top_temperatures"}


def _folders():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return ["sf0.01"]
    return [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, f))]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(tables_root(), folder)
    run, sql = CASES[name]
    if name == "daily_basic_ingest" and folder == "odd":
        # The odd tables hold basic responses that break the strict read: the run must refuse.
        with pytest.raises(StrictReadError):
            run(spark, tables)
        return
    assert diff(run(spark, tables), tables, sql, ordered=name in ORDERED) is None


def test_series_are_ordered_by_time(spark, sf001):
    for run in (runs.temperature_series, runs.humidity_series):
        times = [r["time"] for r in run(spark, sf001).collect()]
        assert times == sorted(times)
