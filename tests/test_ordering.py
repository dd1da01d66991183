"""Places of rows in an order over the whole table."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratus.operators.ordering import numbered


def test_places_follow_the_order_without_gaps(spark):
    rows = spark.range(0, 5000, numPartitions=7).select(F.pmod(F.xxhash64("id"), F.lit(90)).alias("score"), "id")
    found = numbered(rows, F.desc("score"), F.asc("id")).collect()
    expected = sorted(((-r["score"], r["id"]) for r in rows.collect()))
    assert [(-r["score"], r["id"]) for r in sorted(found, key=lambda r: r["place"])] == expected
    assert sorted(r["place"] for r in found) == list(range(1, 5001))


def test_equal_rows_and_nulls_each_get_a_place(spark):
    rows = spark.createDataFrame([(1,), (None,), (1,), (None,), (0,)], "x int")
    found = sorted((r["place"], r["x"]) for r in numbered(rows, F.col("x").asc_nulls_last()).collect())
    assert found == [(1, 0), (2, 1), (3, 1), (4, None), (5, None)]
    assert numbered(rows.where("x = 7"), F.col("x")).collect() == []
