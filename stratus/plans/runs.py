"""Runnable queries over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables
(``weather_data.parquet``, ``api_responses.parquet``, ...) and returns the
query's result as a DataFrame, with the default parameters of the job it
belongs to (run clock 2025-06-30T12:00:00Z, the dashboard's default range and
an empty city selection). Jobs that write tables run in a new folder under the
session's checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import (
    analytics,
    dashboard,
    identity,
    load,
    locations,
    outliers,
    quality,
    reliability,
    reports,
    responses,
    roster,
)
from stratus.operators.maintenance import dedupe_observations
from stratus.functions.bands import humidity_band
from stratus.functions.time import local_to_utc
from stratus.plans.basic_history import append_basic_history
from stratus.plans.history import rebuild_history
from stratus.plans.hourly import IngestPaths, append_records, run_hourly_ingest
from stratus.plans.measures import MEASURES, add_measures, read_wide_observations
from stratus.plans.observations import read_observations
from stratus.plans.places import merge_places
from stratus.plans.recovery import recover_observations
from stratus.schemas import LEGACY_OBSERVATION_DDL, OBSERVATION_DDL, column_names
from stratus.session import DEFAULT_AS_OF, pin_utc, run_folder, stored
from stratus.sources.tables import read_table, stream_table
from stratus.sources.versioned import read_current

AS_OF = DEFAULT_AS_OF
GAUGE_CITY = "Velmaris Harbor"


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "weather_data")


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return locations.locations_or_default(
        lambda: read_table(spark, tables_dir, "cities_config"),
        read_table(spark, tables_dir, "default_locations"),
    )


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return responses.decode_responses(read_table(spark, tables_dir, "api_responses"), AS_OF)


def _attached(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.attach_location(_decoded(spark, tables_dir), _locations(spark, tables_dir))


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.validate_records(responses.transform_observations(_attached(spark, tables_dir)))


# Observation analytics and the dashboard.

def weather_analytics(spark, tables_dir):
    return analytics.weather_analytics(_obs(spark, tables_dir))


def distinct_cities(spark, tables_dir):
    return analytics.distinct_cities(_obs(spark, tables_dir))


def latest_by_city(spark, tables_dir):
    return analytics.latest_by_city(_obs(spark, tables_dir))


def latest_summary(spark, tables_dir):
    return analytics.latest_summary(analytics.latest_by_city(_obs(spark, tables_dir)))


def daily_city_rollup(spark, tables_dir):
    return analytics.daily_city_rollup(_obs(spark, tables_dir))


def approx_distinct_cities(spark, tables_dir):
    return analytics.approx_distinct_cities(_obs(spark, tables_dir))


def humidity_bands(spark, tables_dir):
    obs = _obs(spark, tables_dir)
    return obs.select("id", "humidity", humidity_band(F.col("humidity")).alias("band"))


def filter_time_range(spark, tables_dir):
    start, end = dashboard.default_range(AS_OF)
    return dashboard.filter_time_range(_obs(spark, tables_dir), start, end).select(
        "id", "city_name", "timestamp_utc")


def filter_trailing(spark, tables_dir):
    return dashboard.filter_trailing(_obs(spark, tables_dir), AS_OF, quality.DAY).select(
        "id", "timestamp_utc")


def filter_cities(spark, tables_dir):
    return dashboard.filter_cities(_obs(spark, tables_dir), []).select("id", "city_name")


def temperature_series(spark, tables_dir):
    start, end = dashboard.default_range(AS_OF)
    return dashboard.temperature_series(_obs(spark, tables_dir), start, end)


def humidity_series(spark, tables_dir):
    start, end = dashboard.default_range(AS_OF)
    return dashboard.humidity_series(_obs(spark, tables_dir), start, end)


def series_wide(spark, tables_dir):
    """Temperatures of the five default locations, one column per city."""
    start, end = dashboard.default_range(AS_OF)
    names = [r["city_name"] for r in read_table(spark, tables_dir, "default_locations")
             .select("city_name").distinct().orderBy("city_name").collect()]
    return dashboard.series_wide(_obs(spark, tables_dir), start, end, names)


def latest_conditions(spark, tables_dir):
    return dashboard.latest_conditions(_obs(spark, tables_dir), [])


def top_temperatures(spark, tables_dir):
    start, end = dashboard.default_range(AS_OF)
    return dashboard.top_temperatures(_obs(spark, tables_dir), start, end, [], 10)


def gauge_humidity(spark, tables_dir):
    return dashboard.gauge_humidity(_obs(spark, tables_dir), GAUGE_CITY)


def weather_analytics_range(spark, tables_dir):
    start, end = dashboard.default_range(AS_OF)
    return dashboard.weather_analytics_range(_obs(spark, tables_dir), start, end, [])


def dashboard_refresh(spark, tables_dir):
    from stratus.plans.dashboard import refresh_dashboard

    return refresh_dashboard(spark, _obs(spark, tables_dir), run_folder(spark, "dashboard"), AS_OF)


# Reports and quality checks.

def records_last_24h(spark, tables_dir):
    return quality.records_last_24h(_obs(spark, tables_dir), AS_OF)


def quality_timestamps(spark, tables_dir):
    return quality.quality_timestamps(_obs(spark, tables_dir), AS_OF)


def quality_temperature(spark, tables_dir):
    return quality.quality_temperature(_obs(spark, tables_dir), AS_OF)


def quality_report(spark, tables_dir):
    return quality.quality_report(_obs(spark, tables_dir), AS_OF)


def run_summary(spark, tables_dir):
    counts = load.load_counts(read_table(spark, tables_dir, "api_responses"),
                              _validated(spark, tables_dir))
    return reports.run_summary(spark, _obs(spark, tables_dir), counts, AS_OF)


def quality_completeness(spark, tables_dir):
    active = locations.active_locations(read_table(spark, tables_dir, "cities_config"))
    return quality.quality_completeness(_obs(spark, tables_dir), active, AS_OF)


def data_freshness(spark, tables_dir):
    return quality.data_freshness(_obs(spark, tables_dir), AS_OF)


def quality_utc_consistency(spark, tables_dir):
    return quality.quality_utc_consistency(_obs(spark, tables_dir))


def local_to_utc_times(spark, tables_dir):
    obs = _obs(spark, tables_dir)
    return obs.select("id", "timestamp", local_to_utc(F.col("timestamp"), "Asia/Kolkata").alias("utc"))


def temperature_outlier_model(spark, tables_dir):
    return outliers.temperature_outlier_model(_obs(spark, tables_dir))


# Locations.

def location_keys(spark, tables_dir):
    return locations.location_keys(read_table(spark, tables_dir, "cities_config"))


def location_audit(spark, tables_dir):
    """Active locations that would be refused, overwritten or never answered."""
    return locations.location_audit(read_table(spark, tables_dir, "cities_config"),
                                    read_table(spark, tables_dir, "api_responses"))


def active_locations(spark, tables_dir):
    pin_utc(spark)
    return locations.active_locations(read_table(spark, tables_dir, "cities_config"))


def locations_or_default(spark, tables_dir):
    return _locations(spark, tables_dir)


def location_key_conflicts(spark, tables_dir):
    return locations.location_key_conflicts(read_table(spark, tables_dir, "cities_config"))


def location_identity_groups(spark, tables_dir):
    return identity.location_identity_groups(read_table(spark, tables_dir, "cities_config"))


def fill_load_defaults(spark, tables_dir):
    pin_utc(spark)
    given = read_table(spark, tables_dir, "cities_config").drop("is_active", "created_at")
    return locations.fill_load_defaults(given, AS_OF)


def forecast_requests(spark, tables_dir):
    return locations.forecast_requests(_locations(spark, tables_dir))


# The landing table: parsing, matching, transform, load and reconciliation.

def parse_responses(spark, tables_dir):
    return responses.parse_responses(_decoded(spark, tables_dir))


def attach_location(spark, tables_dir):
    return _attached(spark, tables_dir).select(*responses.ATTACHED_KEYS)


def transform_observations(spark, tables_dir):
    return responses.transform_observations(_attached(spark, tables_dir))


def transform_rejects(spark, tables_dir):
    return responses.transform_rejects(_attached(spark, tables_dir))


def describe_weather_code(spark, tables_dir):
    return responses.describe_weather_code(_attached(spark, tables_dir))


def sun_times(spark, tables_dir):
    return responses.sun_times(_attached(spark, tables_dir))


def observation_timestamps(spark, tables_dir):
    return responses.observation_timestamps(_attached(spark, tables_dir))


def daily_uv_index(spark, tables_dir):
    return responses.daily_uv_index(_attached(spark, tables_dir))


def rebuild_history_true_utc(spark, tables_dir):
    """Write the history with true UTC times to a new table, and read it without its load columns."""
    root = f"{run_folder(spark, 'history')}/observations"
    rebuild_history(spark, read_table(spark, tables_dir, "api_responses"), _locations(spark, tables_dir), root, AS_OF)
    return read_observations(spark, root).drop("id", "created_at", "dt")


def load_observations(spark, tables_dir):
    """Append the records that pass to a new observation table, quarantine the others, and read the table."""
    paths = IngestPaths(run_folder(spark, "load"))
    append_records(stored(_validated(spark, tables_dir), "records"), paths, AS_OF)
    return read_observations(spark, paths.observations).drop("dt")


def merge_duplicate_locations(spark, tables_dir):
    """Write the history with one name for each place, and list its rows with their new names."""
    history, _ = merge_places(spark, _obs(spark, tables_dir), read_table(spark, tables_dir, "cities_config"),
                              run_folder(spark, "places"))
    return read_current(spark, history, "id BIGINT, city_name STRING, country STRING, renamed BOOLEAN")


def recover_lost_observations(spark, tables_dir):
    """Append what the hourly job dropped over one unusable detail to an observation table."""
    recovered = recover_observations(spark, read_table(spark, tables_dir, "api_responses"), _locations(spark, tables_dir),
                                     f"{run_folder(spark, 'recovery')}/observations", AS_OF)
    return recovered.drop("id", "created_at")


def basic_into_main_history(spark, tables_dir):
    """Append the basic job's responses to an observation table, each under its location's name."""
    root = run_folder(spark, "basic-history")
    return append_basic_history(spark, read_table(spark, tables_dir, "basic_responses"),
                                read_table(spark, tables_dir, "cities_config"),
                                f"{root}/observations", f"{root}/quarantine", AS_OF)


def add_unstored_measures(spark, tables_dir):
    """Load the observations, then widen their table by seven measures of the same responses."""
    paths = IngestPaths(run_folder(spark, "measures"))
    append_records(stored(_validated(spark, tables_dir), "records"), paths, AS_OF)
    add_measures(spark, read_table(spark, tables_dir, "api_responses"), paths.observations)
    return read_wide_observations(spark, paths.observations).select("response_id", "city_name", "timestamp_utc", *MEASURES)


def quarantine_report(spark, tables_dir):
    """Records that the loader refuses, with the reason and their location."""
    return load.quarantine_report(_stages(spark, tables_dir), _attached(spark, tables_dir))


def load_counts(spark, tables_dir):
    return load.load_counts(read_table(spark, tables_dir, "api_responses"),
                            _validated(spark, tables_dir))


def _stages(spark, tables_dir):
    distinct = responses.distinct_responses(_decoded(spark, tables_dir))
    return load.response_stages(distinct, _locations(spark, tables_dir))


def ingest_reconciliation(spark, tables_dir):
    return load.ingest_reconciliation(_stages(spark, tables_dir))


def reject_summary(spark, tables_dir):
    return load.reject_summary(_stages(spark, tables_dir))


def fetch_reliability(spark, tables_dir):
    return reliability.fetch_reliability(read_table(spark, tables_dir, "api_responses"))


def request_rate(spark, tables_dir):
    pin_utc(spark)
    return reliability.request_rate(read_table(spark, tables_dir, "api_responses"))


def poll_outages(spark, tables_dir):
    return reliability.poll_outages(read_table(spark, tables_dir, "api_responses"))


def stale_active_locations(spark, tables_dir):
    pin_utc(spark)
    active = locations.active_locations(read_table(spark, tables_dir, "cities_config"))
    return reliability.stale_active_locations(read_table(spark, tables_dir, "api_responses"),
                                              active, AS_OF)


def approx_busy_locations(spark, tables_dir):
    return reliability.approx_busy_locations(read_table(spark, tables_dir, "api_responses"))


# Jobs that write tables.

def hourly_weather_ingest(spark, tables_dir):
    pin_utc(spark)
    run = run_hourly_ingest(
        spark, read_table(spark, tables_dir, "api_responses"),
        lambda: read_table(spark, tables_dir, "cities_config"),
        read_table(spark, tables_dir, "default_locations"),
        run_folder(spark, "hourly"), AS_OF)
    return run.appended


def incremental_weather_ingest(spark, tables_dir):
    from stratus.streaming.ingest import start_incremental_ingest, stream_observations

    root = run_folder(spark, "incremental")
    q = start_incremental_ingest(spark, stream_table(spark, tables_dir, "api_responses"),
                                 _locations(spark, tables_dir), root, f"{root}/_checkpoint", AS_OF)
    q.awaitTermination()
    return stream_observations(spark, root)


def stream_current_conditions_from_landing(spark, tables_dir):
    from stratus.streaming.ingest import current_conditions, start_incremental_ingest

    root = run_folder(spark, "landing-latest")
    q = start_incremental_ingest(spark, stream_table(spark, tables_dir, "api_responses"),
                                 _locations(spark, tables_dir), root, f"{root}/_checkpoint", AS_OF,
                                 keep_current=True)
    q.awaitTermination()
    return current_conditions(spark, root).select(*analytics.LATEST_COLUMNS)


def stream_latest_conditions(spark, tables_dir):
    from stratus.streaming.latest import start_latest_conditions

    pin_utc(spark)
    root = run_folder(spark, "stream-latest")
    q = start_latest_conditions(spark, stream_table(spark, tables_dir, "weather_data"),
                                f"{root}/current", f"{root}/_checkpoint")
    q.awaitTermination()
    return read_current(spark, f"{root}/current", OBSERVATION_DDL).select(*analytics.LATEST_COLUMNS)


def stream_dedupe_observations(spark, tables_dir):
    from stratus.streaming.dedupe import start_dedupe_observations, stream_deduped

    pin_utc(spark)
    root = run_folder(spark, "stream-dedupe")
    q = start_dedupe_observations(spark, stream_table(spark, tables_dir, "weather_data"),
                                  f"{root}/kept", f"{root}/_checkpoint")
    q.awaitTermination()
    return stream_deduped(spark, f"{root}/kept")


def stream_fetch_reliability(spark, tables_dir):
    from stratus.streaming.reliability import start_fetch_reliability, stream_reliability

    pin_utc(spark)
    root = run_folder(spark, "stream-reliability")
    q = start_fetch_reliability(spark, stream_table(spark, tables_dir, "api_responses"),
                                f"{root}/counts", f"{root}/_checkpoint")
    q.awaitTermination()
    return stream_reliability(spark, f"{root}/counts")


def daily_basic_ingest(spark, tables_dir):
    from stratus.plans.daily_basic import run_daily_basic

    return run_daily_basic(spark, read_table(spark, tables_dir, "basic_responses"),
                           f"{run_folder(spark, 'basic')}/weather_basic", AS_OF)


def roster_greetings(spark, tables_dir):
    return roster.roster_greetings(read_table(spark, tables_dir, "roster_responses"),
                                   read_table(spark, tables_dir, "roster_fallback"))


def schema_bootstrap(spark, tables_dir):
    from stratus.plans.bootstrap import run_bootstrap

    return run_bootstrap(spark, run_folder(spark, "bootstrap"),
                         read_table(spark, tables_dir, "cities_config"),
                         read_table(spark, tables_dir, "default_locations"), AS_OF)


def publish_sql_views(spark, tables_dir):
    """Publish both views over the observation table and list them with their row counts."""
    from stratus.plans.bootstrap import publish_sql_views as publish

    names = publish(_obs(spark, tables_dir))
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("view"), "rows") for n in names]
    return parts[0].unionByName(parts[1])


def utc_migration(spark, tables_dir):
    from stratus.plans.maintenance import import_table, run_utc_migration

    pin_utc(spark)
    root = f"{run_folder(spark, 'migration')}/weather_legacy"
    import_table(read_table(spark, tables_dir, "weather_legacy"), root)
    run_utc_migration(spark, root, LEGACY_OBSERVATION_DDL)
    return read_current(spark, root, OBSERVATION_DDL).select(*column_names(OBSERVATION_DDL))


def backfill_missing_utc(spark, tables_dir):
    from stratus.plans.maintenance import import_table, run_backfill

    pin_utc(spark)
    root = f"{run_folder(spark, 'backfill')}/weather_data"
    import_table(_obs(spark, tables_dir), root)
    run_backfill(spark, root)
    return read_current(spark, root, OBSERVATION_DDL).select("id", "timestamp", "timestamp_utc")


def retention_cleanup(spark, tables_dir):
    from stratus.plans.maintenance import import_table, run_retention

    root = f"{run_folder(spark, 'retention')}/weather_data"
    import_table(_obs(spark, tables_dir), root)
    return run_retention(spark, root, AS_OF, 30)


def observation_table_lifecycle(spark, tables_dir):
    """The final rows of one table that took in all observations and was maintained."""
    from stratus.plans.lifecycle import run_table_lifecycle

    return run_table_lifecycle(
        spark, read_table(spark, tables_dir, "weather_legacy"), _obs(spark, tables_dir),
        read_table(spark, tables_dir, "api_responses"), lambda: read_table(spark, tables_dir, "cities_config"),
        read_table(spark, tables_dir, "default_locations"), run_folder(spark, "lifecycle"), AS_OF)


def deduped_observations(spark, tables_dir):
    return dedupe_observations(_obs(spark, tables_dir))
