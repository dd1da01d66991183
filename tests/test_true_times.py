"""The history rebuilt with true UTC times, and the request load per hour."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stratus.operators.locations import active_locations
from stratus.operators.reliability import request_rate
from stratus.plans.history import rebuild_history
from stratus.plans.observations import read_observations
from stratus.schemas import LANDING_DDL
from tests.rows import FETCHED, config, landing, main_body, utc, with_current


def _rebuilt(spark, root, bodies):
    places = active_locations(config(spark, [(1, "Anyville", "X", 1.0, 2.0, "Asia/Tokyo", True)]))
    rows = landing(spark, [(n, "anyville", 200, body) for n, body in enumerate(bodies)])
    rebuild_history(spark, rows.union(rows), places, root)
    return {r["response_id"]: (r["timestamp"], r["timestamp_utc"].replace(tzinfo=dt.timezone.utc))
            for r in read_observations(spark, root).collect()}


def test_the_offset_of_the_body_gives_the_instant(spark, scratch):
    nine = {"utc_offset_seconds": 32400}
    found = _rebuilt(spark, f"{scratch}/new", [
        with_current(time="2025-06-01T09:00") | nine, with_current(time="2025-06-01T09:00"),
        with_current(time="2025-06-01T09:00+02:00") | nine, with_current(time="soon") | nine,
        with_current(time=...) | {"utc_offset_seconds": -12600}, with_current(time="2025-06-01T09:00") | {"utc_offset_seconds": "32400"},
        with_current(time="2025-06-01T09:00") | {"utc_offset_seconds": None}])
    wall, fetched = dt.datetime(2025, 6, 1, 9), FETCHED.replace(tzinfo=None)
    assert found == {
        0: (wall, utc(2025, 6, 1, 0)), 1: (wall, utc(2025, 6, 1, 9)),
        2: (dt.datetime(2025, 6, 1, 16), utc(2025, 6, 1, 7)), 3: (fetched + dt.timedelta(hours=9), FETCHED),
        4: (fetched - dt.timedelta(hours=3, minutes=30), FETCHED), 5: (wall, utc(2025, 6, 1, 9)), 6: (wall, utc(2025, 6, 1, 9))}


def test_an_existing_table_is_left_alone(spark, scratch):
    root = f"{scratch}/history"
    before = _rebuilt(spark, root, [main_body()])
    with pytest.raises(ValueError, match="already holds a table"):
        _rebuilt(spark, root, [main_body(), main_body()])
    assert len(before) == read_observations(spark, root).count() == 1


def test_request_rate_equals_a_plain_count(spark):
    random.seed(4)
    start = utc(2025, 6, 1, 10)
    times = [start + dt.timedelta(seconds=s) for s in (0, 0, 0, 59.999999, 60, 3599.5, 3600, 3659.499999, 3659.5, 7300)]
    times += [start + dt.timedelta(seconds=3500 + random.randrange(2000) / 10) for _ in range(300)]
    rows = [(n, n % 3, "k", "u", random.choice([200, 429, None]), None, None, 1, t) for n, t in enumerate(times)]
    table = spark.createDataFrame(rows + rows[::5], LANDING_DDL)
    expected = {}
    for row in rows:
        hour = row[8].replace(minute=0, second=0, microsecond=0)
        busy = sum(row[8] <= t < row[8] + dt.timedelta(seconds=60) for t in times)
        n, refused, peak = expected.get(hour, (0, 0, 0))
        expected[hour] = (n + 1, refused + (row[4] == 429), max(peak, busy))
    found = {r[0].replace(tzinfo=dt.timezone.utc): tuple(r)[1:] for r in request_rate(table).collect()}
    assert found == expected and len(expected) == 3
    assert request_rate(table.limit(0)).count() == 0
