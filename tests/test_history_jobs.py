"""Jobs that mend or extend the stored history: merged places, recovered records, basic observations, further measures."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stratus.operators.locations import active_locations
from stratus.operators.places import merge_locations, rename_observations
from stratus.plans.basic_history import append_basic_history
from stratus.plans.hourly import read_quarantine, run_hourly_ingest
from stratus.plans.measures import add_measures, read_wide_observations
from stratus.plans.observations import read_observations
from stratus.plans.places import merge_places
from stratus.plans.recovery import recover_observations
from stratus.schemas import BASIC_LANDING_DDL, LOADED_OBSERVATION_DDL, column_names
from stratus.sources.versioned import read_current
from tests.rows import FETCHED, config, landing, main_body, observations, utc, with_current, with_daily

PLACE = (1, "Anyville", "X", 1.0, 2.0, "UTC", True)


def _ingest(spark, rows, places, target):
    run_hourly_ingest(spark, rows, lambda: places, places.limit(0), target)
    return f"{target}/observations"


def test_entries_with_equal_coordinates_become_one_place(spark, scratch):
    entries = config(spark, [(3, "anyville ", "X", 1.0, 2.0, "UTC", True), (2, " Anyville", "Y", 1.0, 2.0, "UTC", False),
                             (4, " Anyville", "Y", 1.0, 2.5, "UTC", False)])
    rows = observations(spark, [
        {"id": n, "city_name": name, "country": country, "latitude": 1.0, "longitude": east, "timestamp_utc": FETCHED}
        for n, (name, country, east) in enumerate([("anyville ", "X", 2.0), (" Anyville", "Y", 2.0), (" Anyville", "X", 2.0),
                                                   ("anyville ", "X", 9.0), ("anyville ", "X", 9.0)])])
    renamed = rename_observations(rows, entries)
    assert {r.id: (r.city_name, r.country, r.renamed) for r in renamed.collect()} == {
        0: (" Anyville", "Y", True), 1: (" Anyville", "Y", False), 2: (" Anyville", "Y", True),
        3: ("anyville ", "X", False), 4: ("anyville ", "X", False)}
    assert rename_observations(renamed.drop("renamed"), entries).where("renamed").count() == 0
    merged = merge_locations(entries)
    assert merged.columns == entries.columns
    assert {(r.id, r.is_active) for r in merged.collect()} == {(2, True), (4, False)}
    history, places = merge_places(spark, rows, entries, scratch)
    assert read_current(spark, history, "id BIGINT").count() == 5 and read_current(spark, places, "id BIGINT").count() == 2
    with pytest.raises(ValueError, match="already holds"):
        merge_places(spark, rows, entries, scratch)


def test_records_lost_over_a_detail_are_recovered_once(spark, scratch):
    bodies = [main_body(), with_daily(sunrise=["soon"]), with_daily(uv_index_max=[]), main_body(daily=None),
              with_current(temperature_2m="7"), main_body(current=None),
              with_daily(sunset=[None], uv_index_max=None) | {"current": {"time": "2025-06-15T12:00", "cloud_cover": True}}]
    rows = landing(spark, [(n, "anyville", 200, body) for n, body in enumerate(bodies)])
    rows, entries = rows.union(rows), config(spark, [PLACE])
    root = _ingest(spark, rows, entries, scratch)
    loaded = {r.response_id for r in read_observations(spark, root).collect()}
    found = {r.response_id: r for r in recover_observations(spark, rows, active_locations(entries), root).collect()}
    assert loaded == {0} and set(found) == {1, 2, 3, 4, 6}
    details = {n: (r.temperature, r.sunrise, r.sunset, r.uv_index) for n, r in found.items()}
    whole = read_observations(spark, root).where("response_id = 0").first()
    assert details == {1: (7.25, None, whole.sunset, 0.9), 2: (7.25, whole.sunrise, whole.sunset, None),
                       3: (7.25, None, None, None), 4: (None, whole.sunrise, whole.sunset, 0.9),
                       6: (None, whole.sunrise, None, None)}
    assert recover_observations(spark, rows, active_locations(entries), root).count() == 0
    assert read_observations(spark, root).count() == 6


def test_basic_observations_join_the_history_under_their_location(spark, scratch):
    def row(n, weather, status=200, latitude="1.0", body=None):
        text = body or json.dumps({"current_weather": weather})
        return n, 1, latitude, "2", "u", status, text, None, 5, FETCHED

    weather = {"temperature": 3, "windspeed": "4", "weathercode": 61, "time": "2025-06-15T11:00"}
    rows = spark.createDataFrame([
        row(0, weather), row(1, weather), row(2, weather | {"time": "2025-06-15T11:00Z", "winddirection": None}),
        row(3, weather | {"time": "2025-02-30T11:00"}), row(4, weather, status=500), row(5, None, body="{"),
        row(6, []), row(7, weather, latitude="north")], BASIC_LANDING_DDL)
    entries = config(spark, [(5, "Other", "X", 1.0, 2.0, "UTC", True), (1, "Anyville", "X", 1.0, 2.0, "Asia/Tokyo", False)])
    root, refused = _ingest(spark, landing(spark, [(0, "other", 200, main_body())]), entries, scratch), f"{scratch}/refused"
    found = append_basic_history(spark, rows, entries, root, refused).collect()
    eleven = utc(2025, 6, 15, 11)
    assert {r.response_id: r.timestamp_utc.replace(tzinfo=dt.timezone.utc) for r in found} == {
        0: eleven, 1: eleven, 2: FETCHED, 3: FETCHED}
    assert {(r.city_name, r.timezone, r.temperature, r.windspeed, r.winddirection, r.weathercode) for r in found} == {
        ("Anyville", "Asia/Tokyo", 3.0, None, None, 61)}
    assert {r.response_id: r.reason for r in read_quarantine(spark, refused).collect()} == {
        4: "status", 5: "invalid_json", 6: "missing_current_weather", 7: "unknown_location"}
    assert append_basic_history(spark, rows, entries, root, refused).count() == 0
    assert read_observations(spark, root).count() == 5 and read_quarantine(spark, refused).count() == 4


def test_further_measures_leave_the_rest_of_the_table_alone(spark, scratch):
    entries = config(spark, [PLACE])
    rows = landing(spark, [(0, "anyville", 200, with_current(is_day=1, rain=0.25, snowfall="2", showers=None)),
                           (1, "anyville", 200, with_current(is_day=True, rain=3)),
                           (2, "anyville", 200, with_current(is_day=0))])
    root = _ingest(spark, rows, entries, scratch)
    former = column_names(LOADED_OBSERVATION_DDL)
    before = sorted(read_observations(spark, root).select(former).collect())
    add_measures(spark, rows.where("response_id < 2").union(rows.where("response_id < 2")), root)
    wide = {r.response_id: (r.is_day, r.rain, r.snowfall, r.showers) for r in read_wide_observations(spark, root).collect()}
    assert wide == {0: (True, 0.25, None, None), 1: (None, 3.0, None, None), 2: (None, None, None, None)}
    add_measures(spark, rows.where("response_id = 2"), root)
    again = {r.response_id: (r.is_day, r.rain) for r in read_wide_observations(spark, root).collect()}
    assert again == {0: (True, 0.25), 1: (None, 3.0), 2: (False, None)}
    assert sorted(read_observations(spark, root).select(former).collect()) == before
