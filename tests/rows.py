"""Small made-up inputs for tests: landed responses, locations and observations."""

from __future__ import annotations

import datetime as dt
import json

from stratus.schemas import LANDING_DDL, LOCATION_DDL, OBSERVATION_DDL, column_names

FETCHED = dt.datetime(2025, 6, 15, 12, 5, tzinfo=dt.timezone.utc)


def main_body(**changes) -> dict:
    """A forecast body in the main job's shape (values made up), with top-level changes."""
    body = {
        "current": {"time": "2025-06-15T12:00", "temperature_2m": 7.25, "apparent_temperature": 4.1,
                    "relative_humidity_2m": 81, "pressure_msl": 1012.3, "wind_speed_10m": 14.45,
                    "wind_direction_10m": 230, "cloud_cover": 75, "weather_code": 61},
        "daily": {"sunrise": ["2025-06-15T07:59"], "sunset": ["2025-06-15T16:20"],
                  "uv_index_max": [0.9]},
    }
    body.update(changes)
    return body


def with_current(**fields) -> dict:
    body = main_body()
    for k, v in fields.items():
        if v is ...:
            body["current"].pop(k, None)
        else:
            body["current"][k] = v
    return body


def with_daily(**fields) -> dict:
    body = main_body()
    for k, v in fields.items():
        if v is ...:
            body["daily"].pop(k, None)
        else:
            body["daily"][k] = v
    return body


def landing(spark, items):
    """Landing rows from (response_id, city_key, status, body) with body a dict or raw text."""
    rows = []
    for rid, key, status, body in items:
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((rid, 2025061512, key, f"/v1/forecast?k={key}", status, text, None, 100, FETCHED))
    return spark.createDataFrame(rows, LANDING_DDL)


def config(spark, items):
    """Location rows from (id, city_name, country, lat, lon, timezone, is_active)."""
    rows = [(*it, dt.datetime(2025, 1, 1)) for it in items]
    return spark.createDataFrame(rows, LOCATION_DDL)


def observations(spark, items):
    """Observation rows from dicts; missing columns are NULL."""
    cols = column_names(OBSERVATION_DDL)
    rows = [tuple(it.get(c) for c in cols) for it in items]
    return spark.createDataFrame(rows, OBSERVATION_DDL)


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
