"""Values that earlier rounding, casts or limits could change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.functions.text import shortest_decimal_text
from stratus.functions.time import is_known_zone, known_zones, local_to_utc
from stratus.operators.analytics import weather_analytics
from stratus.operators.components import connected_components
from stratus.operators.dashboard import round_half_away
from stratus.operators.identity import location_identity_groups
from stratus.operators.quality import quality_utc_consistency
from stratus.operators.reports import round_half_even
from tests.rows import config, observations, utc


def one(spark, value, expression):
    return spark.createDataFrame([(value,)], "x double").select(expression(F.col("x"))).first()[0]


def test_rounding_in_one_step(spark):
    assert one(spark, 2.665000000000001, round_half_even) == 2.67
    assert one(spark, 1.44999999999999, round_half_away) == 1.4 and one(spark, 1.45, round_half_away) == 1.5
    assert str(one(spark, float("nan"), round_half_away)) == "nan"


@pytest.mark.parametrize("value", [1.2345678901234567e-05, -3e-7, 5e-324, 12345678.9, 2.0, -0.1278])
def test_coordinates_read_back(spark, value):
    text = one(spark, value, shortest_decimal_text)
    assert float(text) == value and "E" not in text


def test_averages_are_not_rounded(spark):
    rows = [{"id": n, "city_name": "A", "country": "B", "temperature": t, "timestamp_utc": utc(2025, 6, 1)}
            for n, t in enumerate([1e-7, 3e-7])]
    assert weather_analytics(observations(spark, rows)).first()["avg_temperature"] == pytest.approx(2e-7)


def test_zone_that_the_jvm_lacks(spark):
    row = spark.sql("SELECT TIMESTAMP_NTZ '2025-06-01 08:00:00' AS t, 'ROC' AS z").select(
        is_known_zone(F.col("z")), F.unix_seconds(local_to_utc(F.col("t"), F.col("z")))).first()
    assert tuple(row) == (True, int(utc(2025, 6, 1).timestamp()))


def test_every_known_zone_can_be_converted(spark):
    zones = [*known_zones(), "localtime", "Mars/Base", None]
    rows = observations(spark, [{"id": n, "city_name": "A", "country": "B", "timezone": z, "timestamp_utc": utc(2025, 6, 1),
                                 "timestamp": dt.datetime(2025, 6, 1)} for n, z in enumerate(zones)])
    found = {r["timezone"]: (r["checked"], r["inconsistent"], r["unknown_zone"]) for r in quality_utc_consistency(rows).collect()}
    assert {z for z, counts in found.items() if counts[2]} == {"localtime", "Mars/Base", None}
    assert {z: found[z] for z in ("Factory", "UTC", "EST", "ROC")} == {
        "Factory": (1, 0, 0), "UTC": (1, 0, 0), "EST": (1, 1, 0), "ROC": (1, 1, 0)}


def test_long_chain_of_places_is_one_group(spark):
    """Each row shares its name with the next and its coordinates with the one before."""
    rows = [(n, f"Town {(n + 1) // 2}", "X", float(n // 2 % 90), float(n // 2), "UTC", True) for n in range(1000)]
    found = location_identity_groups(config(spark, rows)).collect()
    assert {(r.group_id, r.group_size) for r in found} == {(0, 1000)}


def test_components_ignore_null_and_own_links(spark):
    links = spark.createDataFrame([(1, None), (2, 2), (5, 4), (4, 3)], "a long, b long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(3, 3), (4, 3), (5, 3)]
