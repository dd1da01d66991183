"""Location groups against a brute-force union-find; estimates within their error bounds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stratus.operators.identity import location_identity_groups
from stratus.operators.outliers import temperature_outlier_model
from stratus.plans import runs
from stratus.sources.tables import read_table
from tests.rows import config, observations, utc


def _union_find_groups(rows):
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for r in rows:
        key = r["city_name"].lower().replace(" ", "_")
        for hub in (("k", key), ("c", r["latitude"] + 0.0, r["longitude"] + 0.0)):
            by_hub.setdefault(hub, []).append(r["id"])
    for ids in by_hub.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for r in rows:
        groups.setdefault(find(r["id"]), []).append(r["id"])
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_groups_match_union_find_on_a_chain(spark):
    # A chain linked alternately by key and by coordinates, plus a loner.
    cfg = config(spark, [
        (10, "Alba", "X", 1.0, 1.0, "UTC", True),
        (11, "ALBA", "Y", 2.0, 2.0, "UTC", False),
        (12, "Brig", "Y", 2.0, 2.0, "UTC", True),
        (13, "brig", "Z", 3.0, -0.0, "UTC", None),
        (14, "Cove", "Z", 3.0, 0.0, "UTC", True),
        (15, "Dale", "Z", 9.0, 9.0, "UTC", True),
    ])
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in location_identity_groups(cfg).collect()}
    assert got == _union_find_groups(cfg.collect())
    assert got[14] == (10, 5) and got[15] == (15, 1)


def test_groups_match_union_find_on_random_configs(spark):
    rng = random.Random(7)
    names = ["Alba", "Brig", "Cove", "Dale", "Eske", "Fenn"]
    items = []
    for i in range(1, 120):
        name = rng.choice(names) + str(rng.randrange(25))
        if rng.random() < 0.3:
            name = name.upper()
        items.append((i, name, "X", float(rng.randrange(30)), float(rng.randrange(3)), "UTC", True))
    cfg = config(spark, items)
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in location_identity_groups(cfg).collect()}
    assert got == _union_find_groups(cfg.collect())


def test_groups_over_stored_configuration(spark, sf001):
    cfg = read_table(spark, sf001, "cities_config")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in runs.location_identity_groups(spark, sf001).collect()}
    assert got == _union_find_groups(cfg.collect())


def test_approx_distinct_cities_within_five_percent(spark, sf001):
    exact = runs.distinct_cities(spark, sf001).count()
    est = runs.approx_distinct_cities(spark, sf001).first()["cities"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_busy_locations_bounds(spark, sf001):
    landing = read_table(spark, sf001, "api_responses").select("response_id", "city_key").distinct()
    total = landing.count()
    true = {r["city_key"]: r["n"] / total for r in landing.groupBy("city_key").agg(F.count("*").alias("n")).collect()}
    got = {r["city_key"]: r["share"] for r in runs.approx_busy_locations(spark, sf001).collect()}
    threshold = 0.01
    for key, share in true.items():
        if share >= 1.2 * threshold:
            assert key in got
        if share < 0.8 * threshold:
            assert key not in got
    for key, share in got.items():
        assert abs(share - true[key]) <= 0.05 * true[key]
    assert "velmaris_harbor" in got


def test_outlier_model_flags_held_out_spikes(spark):
    # Made-up history: steady temperatures per city, then a few injected spikes.
    rng = random.Random(3)
    rows, spikes = [], set()
    rid = 0
    for city, base in (("A", 10.0), ("B", 25.0)):
        for h in range(200):
            rid += 1
            rows.append({"id": rid, "city_name": city, "country": "X", "temperature": base + rng.uniform(-3, 3),
                         "timestamp_utc": utc(2025, 6, 1 + h // 24, h % 24)})
        for spike in (base + 30, base - 30):
            rid += 1
            spikes.add(rid)
            rows.append({"id": rid, "city_name": city, "country": "X", "temperature": spike,
                         "timestamp_utc": utc(2025, 6, 20)})
    rows.append({"id": 999, "city_name": "C", "country": "X", "temperature": 80.0, "timestamp_utc": utc(2025, 6, 20)})
    found = {r["id"]: r for r in temperature_outlier_model(observations(spark, rows)).collect()}
    scored = {i: r["is_outlier"] for i, r in found.items()}
    assert {i for i, flag in scored.items() if flag} == spikes
    assert scored[999] is False and found[999]["observations"] == 1 and found[1]["observations"] == 202
