"""Group configuration rows that denote the same place (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import city_key
from stratus.operators.components import connected_components


def _link_edges(config: DataFrame) -> DataFrame:
    """(id, hub) pairs: every row links to its key hub and to its coordinate hub.

    Two rows are linked when they share a hub, so the rows and hubs form a
    bipartite graph whose components are the groups. Hubs replace the pairwise
    row-to-row edges, which would be quadratic in a large group.
    """
    key_hub = F.concat(F.lit("k:"), city_key("city_name"))
    # Adding 0.0 turns -0.0 into 0.0, so equal coordinates always give one hub text.
    coord_hub = F.concat(F.lit("c:"), (F.col("latitude") + 0.0).cast("string"), F.lit(","),
                         (F.col("longitude") + 0.0).cast("string"))
    return config.select("id", F.explode(F.array(key_hub, coord_hub)).alias("hub")).where(
        F.col("hub").isNotNull())


def location_identity_groups(config: DataFrame) -> DataFrame:
    """Per configured row: group_id (smallest id in its group) and group_size.

    Each row is linked to the smallest id that shares a hub with it, so a hub
    with a third of all rows costs one partial minimum per task and one link
    per row, and the linked rows are joined into connected components.
    """
    edges = _link_edges(config)
    first = edges.groupBy("hub").agg(F.min("id").alias("first"))
    components = connected_components(edges.join(first, "hub").select("id", "first"))
    labels = config.select("id").join(components, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "id", F.col("label").alias("group_id"), "group_size")


# Reference SQL (DuckDB): groups as transitive reachability over rows that share a
# key or exact coordinates. Quadratic in a group's size, so only for small tables.
LOCATION_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE hubs AS (
  SELECT id, 'k:' || replace(lower(city_name), ' ', '_') AS hub FROM cities_config
  UNION ALL
  SELECT id, 'c:' || CAST(latitude + 0.0 AS VARCHAR) || ',' || CAST(longitude + 0.0 AS VARCHAR)
  FROM cities_config
), links AS (
  SELECT DISTINCT a.id AS src, b.id AS dst FROM hubs a JOIN hubs b ON a.hub = b.hub
), reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS id, MIN(dst) AS group_id, COUNT(DISTINCT dst) AS group_size FROM reach GROUP BY src
"""
