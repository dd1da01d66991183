"""The hourly run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.text import iso_instant_text, iso_wall_text
from stratus.operators.analytics import latest_by_city, latest_summary
from stratus.operators.quality import records_last_24h
from stratus.session import as_of_utc


def round_half_even(x, places: int = 2):
    """Round ties to even on the shortest decimal text of a double (2.675 gives 2.68)."""
    return F.coalesce(F.bround(x.cast("string").try_cast("decimal(38,20)"), places).cast("double"), x)


def run_summary(spark: SparkSession, obs: DataFrame, counts: DataFrame, as_of,
                zero_as_null: bool = False) -> DataFrame:
    """One row: run times, load counts, current-conditions statistics and the 24-hour count.

    ``counts`` is :func:`stratus.operators.load.load_counts` output; it is
    summed over all batches. Statistics come from the current conditions of
    ``obs``; averages are rounded to 2 places (ties to even), and an average of
    exactly 0 stays 0 unless ``zero_as_null`` reports it as NULL for
    consumers that expect that. Each source is a one-row aggregate read once, as a scalar subquery
    returning a struct.
    """
    t = as_of_utc(as_of)
    summary = latest_summary(latest_by_city(obs))
    s = summary.select(F.struct(*summary.columns)).scalar()
    totals = counts.agg(F.struct(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("loaded_records", "failed_records", "total_records")]))
    n = totals.scalar()
    recent = records_last_24h(obs, t).select("records").scalar()

    def avg(c):
        r = round_half_even(s.getField(c))
        return F.when(r != 0, r) if zero_as_null else r

    def iso(c):
        return iso_instant_text(s.getField(c))

    return spark.range(1).select(
        iso_instant_text(F.lit(t)).alias("etl_timestamp_utc"),
        iso_wall_text(F.lit(t.replace(tzinfo=None)).cast("timestamp_ntz")).alias("etl_timestamp_local"),
        n.getField("loaded_records").alias("loaded_records"),
        n.getField("failed_records").alias("failed_records"),
        n.getField("total_records").alias("total_records"),
        s.getField("total_cities").alias("total_cities"),
        avg("avg_temperature").alias("avg_temperature"),
        s.getField("min_temperature").alias("min_temperature"),
        s.getField("max_temperature").alias("max_temperature"),
        avg("avg_humidity").alias("avg_humidity"),
        avg("avg_pressure").alias("avg_pressure"),
        iso("earliest_data_utc").alias("earliest_data_utc"),
        iso("latest_data_utc").alias("latest_data_utc"),
        recent.alias("total_records_24h"),
    )


def _iso_sql(ts: str) -> str:
    """DuckDB text of an instant as ISO with '+00:00', the fraction only when nonzero."""
    return (f"strftime({ts} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN epoch_us({ts}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(epoch_us({ts}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00'")


def _round_sql(x: str) -> str:
    return f"CAST(round_even(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE)"


def _run_summary_sql() -> str:
    from stratus.operators.analytics import LATEST_SUMMARY_SQL
    from stratus.operators.quality import RECORDS_LAST_24H_SQL
    from stratus.operators.responses import DECODED_RESPONSES_CTE

    return f"""
WITH {DECODED_RESPONSES_CTE}, counts AS (
  SELECT COUNT_IF(COALESCE(load_reason IS NULL, FALSE)) AS loaded_records,
         COUNT_IF(COALESCE(load_reason IS NOT NULL, FALSE)) AS failed_records,
         COUNT(*) AS total_records
  FROM validated
), summary AS ({LATEST_SUMMARY_SQL}), recent AS ({RECORDS_LAST_24H_SQL})
SELECT '2025-06-30T12:00:00+00:00' AS etl_timestamp_utc,
       '2025-06-30T12:00:00' AS etl_timestamp_local,
       counts.loaded_records, counts.failed_records, counts.total_records,
       summary.total_cities,
       {_round_sql('summary.avg_temperature')} AS avg_temperature,
       summary.min_temperature, summary.max_temperature,
       {_round_sql('summary.avg_humidity')} AS avg_humidity,
       {_round_sql('summary.avg_pressure')} AS avg_pressure,
       {_iso_sql('summary.earliest_data_utc')} AS earliest_data_utc,
       {_iso_sql('summary.latest_data_utc')} AS latest_data_utc,
       recent.records AS total_records_24h
FROM counts, summary, recent
"""


# Reference SQL (DuckDB) for the run report with the run clock 2025-06-30T12:00Z.
RUN_SUMMARY_SQL = _run_summary_sql()
