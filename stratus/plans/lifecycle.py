"""One observation table from imported history to published views."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.maintenance import add_utc_column
from stratus.operators.responses import DECODED_RESPONSES_CTE
from stratus.plans.bootstrap import publish_sql_views
from stratus.plans.hourly import IngestPaths, run_hourly_ingest
from stratus.plans.maintenance import run_backfill, run_retention
from stratus.plans.observations import append_observations, read_observations
from stratus.schemas import LOADED_OBSERVATION_DDL, OBSERVATION_DDL, column_names
from stratus.session import pin_utc

#: Imported histories are batches of their own, with ids that no run of the hourly job has.
HISTORY_BATCHES = {"legacy": -2, "stored": -1}


def import_history(rows: DataFrame, table: str, batch_id: int) -> None:
    """Append observations that came from no landed response; a missing ``timestamp_utc`` is NULL."""
    append_observations(add_utc_column(rows).withColumns({
        "response_id": F.lit(None).cast("bigint"), "batch_id": F.lit(batch_id).cast("bigint"),
    }).select(*column_names(LOADED_OBSERVATION_DDL)), table)


def run_table_lifecycle(spark: SparkSession, legacy: DataFrame, history: DataFrame, landing: DataFrame,
                        read_config: Callable[[], DataFrame], defaults: DataFrame, target: str, as_of=None,
                        days_to_keep: int = 30) -> DataFrame:
    """Build the observation table under ``target`` from all its sources, maintain it and publish its views.

    Takes in the rows from before the UTC column, the current history and the
    landed responses, fills missing UTC times and deletes expired rows; the
    counts of deleted and kept rows go to ``retention_report`` under ``target``.
    The responses are then offered once more, which adds nothing, since those
    handled before stay known after their rows expire. Returns the final rows
    with ``source`` ('legacy', 'stored' or 'landed') and the id they have there.
    Equal rows are never merged.
    """
    pin_utc(spark)
    paths = IngestPaths(target.rstrip("/"))
    import_history(legacy, paths.observations, HISTORY_BATCHES["legacy"])
    import_history(history, paths.observations, HISTORY_BATCHES["stored"])
    run_hourly_ingest(spark, landing, read_config, defaults, target, as_of)
    run_backfill(spark, paths.observations)
    run_retention(spark, paths.observations, as_of, days_to_keep).write.mode("append").parquet(
        f"{paths.root}/retention_report")
    run_hourly_ingest(spark, landing, read_config, defaults, target, as_of)
    final = read_observations(spark, paths.observations)
    publish_sql_views(final.select(*column_names(OBSERVATION_DDL)))
    source = F.lit("landed")
    for name, batch_id in HISTORY_BATCHES.items():
        source = F.when(F.col("batch_id") == batch_id, F.lit(name)).otherwise(source)
    return final.select(source.alias("source"), F.coalesce("response_id", "id").alias("source_id"), "city_name", "country",
                        "temperature", "humidity", "timestamp", "timestamp_utc")


# Reference SQL (DuckDB): the final rows, with the run clock 2025-06-30T12:00Z and 30 days kept.
FINAL_OBSERVATIONS_SQL = f"""
WITH {DECODED_RESPONSES_CTE}, history AS (
  SELECT 'legacy' AS source, id AS source_id, city_name, country, temperature, humidity, "timestamp",
         CAST(NULL AS TIMESTAMPTZ) AS timestamp_utc
  FROM weather_legacy
  UNION ALL
  SELECT 'stored', id, city_name, country, temperature, humidity, "timestamp", timestamp_utc FROM weather_data
  UNION ALL
  SELECT 'landed', response_id, city_name, country, temperature, humidity, "timestamp", timestamp_utc
  FROM validated WHERE load_reason IS NULL
)
SELECT source, source_id, city_name, country, temperature, humidity, "timestamp",
       COALESCE(timestamp_utc, ("timestamp" - INTERVAL '5 hours 30 minutes') AT TIME ZONE 'UTC') AS timestamp_utc
FROM history WHERE NOT COALESCE("timestamp" < TIMESTAMP '2025-05-31 12:00:00', FALSE)
"""
