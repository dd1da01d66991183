"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import remove_folder, run_folder, shuffles_removed


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.where("b > a").join(smallest, "a").select(
        F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; links have a > b."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose two columns name linked nodes.

    The component is the smallest node reachable. Alternating large-star and
    small-star steps turn each component into a star around that node; the
    number of rounds grows with the logarithm of a component's size, whatever
    its shape, and there is no limit on rounds. A node with very many links is
    reduced by a combining aggregate and a join that adaptive execution can
    split, never gathered in one task. Each round is written to the shared
    checkpoint folder, and the round before is removed. Links with a null end
    and links from a node to itself are ignored.
    """
    spark = links.sparkSession
    first, second = links.columns
    root = run_folder(spark, "components")
    current = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where(
        F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second))).distinct()
    schema, state, turn = current.schema, None, 0
    while True:
        path = f"{root}/round-{turn}"
        with shuffles_removed(spark):
            current.write.parquet(path)
        current = spark.read.schema(schema).parquet(path)
        if turn:
            remove_folder(spark, f"{root}/round-{turn - 1}")
        seen = tuple(current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if seen == state or not seen[0]:
            break
        state, turn = seen, turn + 1
        current = _small_star(_large_star(current))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
