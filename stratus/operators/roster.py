"""Crew roster: the fetched roster or the fixed fallback, one greeting line per person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.json import at, json_kind, parse_body

DEFAULT_GREETING = "Hello! :)"


def roster_greetings(responses: DataFrame, fallback: DataFrame,
                     greeting: str = DEFAULT_GREETING) -> DataFrame:
    """One row per response and roster entry with both craft and name.

    A response is used when its status is 200 and its body is a JSON object
    holding ``number`` and a ``people`` list; ``number`` is passed on as given,
    never recounted. Otherwise the fixed fallback roster applies, with number
    12. The fallback (a fixed, twelve-row table) is read as one array through a
    scalar subquery, so no join multiplies the responses.
    """
    v = F.when(F.col("status") == 200, parse_body(F.col("body")))
    parsed = responses.select("response_id", v.alias("_v"))
    people = at(F.col("_v"), "$.people")
    ok = F.coalesce(
        (json_kind(F.col("_v")) == "object")
        & at(F.col("_v"), "$.number").isNotNull()
        & (json_kind(people) == "array"),
        F.lit(False),
    )
    entries = F.transform(
        F.try_variant_get(people, "$", "array<variant>"),
        lambda e: F.struct(F.try_variant_get(e, "$.name", "string").alias("name"),
                           F.try_variant_get(e, "$.craft", "string").alias("craft")),
    )
    spare = fallback.agg(F.collect_list(F.struct("name", "craft"))).scalar()
    spare_size = fallback.agg(F.count(F.lit(1)).cast("int")).scalar()
    chosen = parsed.select(
        "response_id",
        (~ok).alias("used_fallback"),
        F.when(ok, F.try_variant_get(at(F.col("_v"), "$.number"), "$", "int"))
        .otherwise(spare_size).alias("number"),
        F.when(ok, entries).otherwise(spare).alias("_people"),
    )
    rows = chosen.select("response_id", "used_fallback", "number",
                         F.explode("_people").alias("p")).select(
        "response_id", "used_fallback", "number", "p.name", "p.craft")
    rows = rows.where(F.col("name").isNotNull() & F.col("craft").isNotNull())
    message = F.concat(F.col("name"), F.lit(" is currently in space flying on the "),
                       F.col("craft"), F.lit("! "), F.lit(greeting))
    return rows.withColumn("message", message)


# Reference SQL (DuckDB) for the roster greetings with the default greeting.
ROSTER_GREETINGS_SQL = """
WITH parsed AS (
  SELECT response_id,
         CASE WHEN status = 200 AND json_valid(body) THEN
              CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
  FROM roster_responses
), usable AS (
  SELECT response_id, j FROM parsed
  WHERE j IS NOT NULL AND json_type(j, '$.number') IS NOT NULL AND json_type(j, '$.people') = 'ARRAY'
), listed AS (
  SELECT response_id, TRY_CAST(json_extract(j, '$.number') AS INTEGER) AS number,
         unnest(json_extract(j, '$.people[*]')) AS p
  FROM usable
), people AS (
  SELECT response_id, FALSE AS used_fallback, number,
         json_extract_string(p, '$.name') AS name, json_extract_string(p, '$.craft') AS craft
  FROM listed
  UNION ALL
  SELECT r.response_id, TRUE, (SELECT CAST(COUNT(*) AS INTEGER) FROM roster_fallback), f.name, f.craft
  FROM roster_responses r, roster_fallback f
  WHERE r.response_id NOT IN (SELECT response_id FROM usable)
)
SELECT response_id, used_fallback, number, name, craft,
       name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message
FROM people WHERE name IS NOT NULL AND craft IS NOT NULL
"""
