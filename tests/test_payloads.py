"""Each payload case changes one thing in a made-up forecast body and checks the outcome."""

from __future__ import annotations

import datetime as dt

import pytest
from stratus.operators.locations import active_locations
from stratus.operators.responses import (
    attach_location,
    decode_responses,
    parse_responses,
    transform_observations,
    transform_rejects,
)
from tests.rows import config, landing, main_body, utc, with_current, with_daily

AS_OF = utc(2025, 6, 30, 12)
RUN_WALL = dt.datetime(2025, 6, 30, 12)

CASES = {
    # name: (status, body)
    "plain": (200, main_body()),
    "status_500": (500, '{"error": true}'),
    "timeout": (None, None),
    "invalid_json": (200, '{"current": {"time": "2025-06-15T12:00"'),
    "empty_body": (200, {}),
    "current_null": (200, main_body(current=None)),
    "daily_null": (200, main_body(daily=None)),
    "code_missing": (200, with_current(weather_code=...)),
    "code_null": (200, with_current(weather_code=None)),
    "code_42": (200, with_current(weather_code=42)),
    "uv_missing": (200, with_daily(uv_index_max=...)),
    "uv_list_null": (200, with_daily(uv_index_max=[None])),
    "uv_empty": (200, with_daily(uv_index_max=[])),
    "uv_null": (200, with_daily(uv_index_max=None)),
    "sunrise_missing": (200, with_daily(sunrise=...)),
    "sunrise_null": (200, with_daily(sunrise=None)),
    "sunrise_empty": (200, with_daily(sunrise=[])),
    "sunrise_false": (200, with_daily(sunrise=False)),
    "sunrise_zero": (200, with_daily(sunrise=0)),
    "sunrise_zero_decimal": (200, with_daily(sunrise=0.0)),
    "sunrise_no_text": (200, with_daily(sunrise="")),
    "sunrise_no_fields": (200, with_daily(sunrise={})),
    "sunrise_true": (200, with_daily(sunrise=True)),
    "sunrise_number": (200, with_daily(sunrise=7)),
    "sunrise_text": (200, with_daily(sunrise="2025-06-15T06:50")),
    "sunrise_said_false": (200, with_daily(sunrise="false")),
    "sunrise_fields": (200, with_daily(sunrise={"at": 1})),
    "sunrise_bad": (200, with_daily(sunrise=["bad"])),
    "sunrise_list_null": (200, with_daily(sunrise=[None])),
    "sunrise_offset": (200, with_daily(sunrise=["2025-06-15T06:50+09:00"])),
    "sunrise_space_seconds": (200, with_daily(sunrise=["2025-06-15 06:50:30.25"])),
    "sunrise_bare_date": (200, with_daily(sunrise=["2025-06-15"])),
    "sunset_bad": (200, with_daily(sunset=["2025-13-01T10:00"])),
    "time_z": (200, with_current(time="2025-06-15T12:00Z")),
    "time_offset": (200, with_current(time="2025-06-15T12:00+09:00")),
    "time_negative_offset": (200, with_current(time="2025-06-15T12:00:30.5-03:30")),
    "time_missing": (200, with_current(time=...)),
    "time_empty": (200, with_current(time="")),
    "time_space": (200, with_current(time="2025-06-15 12:00")),
    "time_garbage": (200, with_current(time="Tbad")),
    "time_impossible": (200, with_current(time="2025-02-30T12:00")),
    "temperature_text": (200, with_current(temperature_2m="warm")),
    "temperature_true": (200, with_current(temperature_2m=True)),
    "temperature_hot": (200, with_current(temperature_2m=75)),
    "humidity_fraction": (200, with_current(relative_humidity_2m=64.5)),
    "extra_keys": (200, main_body(extra={"a": 1}, generationtime_ms=0.5)),
}


def test_worker_zone_and_location_reading_of_naive_times(spark):
    tokyo = active_locations(config(spark, [(1, "Ishi Bay", "Kaitoa", 35.0, 139.0, "Asia/Tokyo", True)]))
    items = [(1, "ishi_bay", 200, with_current(time="2025-06-15T12:00")),
             (2, "ishi_bay", 200, with_current(time="2025-06-15T12:00+09:00")),
             (3, "ishi_bay", 200, with_current(time="bad"))]
    dec = decode_responses(landing(spark, items), AS_OF, worker_tz="Asia/Kolkata")
    attached = attach_location(dec, tokyo)
    as_given = {r["response_id"]: (r["timestamp"], r["timestamp_utc"])
                for r in transform_observations(attached).collect()}
    assert as_given[1] == (dt.datetime(2025, 6, 15, 12), dt.datetime(2025, 6, 15, 12))
    assert as_given[2] == (dt.datetime(2025, 6, 15, 8, 30), dt.datetime(2025, 6, 15, 3))
    assert as_given[3] == (dt.datetime(2025, 6, 30, 17, 30), dt.datetime(2025, 6, 30, 12))
    local = {r["response_id"]: (r["timestamp"], r["timestamp_utc"])
             for r in transform_observations(attached, naive_as="location").collect()}
    assert local[1] == (dt.datetime(2025, 6, 15, 3), dt.datetime(2025, 6, 15, 3))
    assert local[2] == as_given[2] and local[3] == as_given[3]
