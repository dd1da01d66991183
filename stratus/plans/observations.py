"""The observation table that ingest, retention, backfill, views and dashboard share.

It is partitioned by UTC date. Ingest appends to its newest version; a job that
changes stored rows writes the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.schemas import LOADED_OBSERVATION_DDL
from stratus.sources.versioned import append_current, read_current


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The stored observations with their UTC date ``dt``; no rows if there is no table."""
    return read_current(spark, path, LOADED_OBSERVATION_DDL + ", dt DATE")


def by_date(rows: DataFrame) -> DataFrame:
    """Rows with their UTC date ``dt``, laid out for a write partitioned by it.

    A rebalance on the date lets adaptive execution size the write tasks: rows
    of one date go to few tasks (few files), and a date holding a large share
    of the rows is split instead of landing in one task. Rows are sorted by
    date, city and time inside each task, so row groups can be skipped on city
    and time.
    """
    return rows.withColumn("dt", F.to_date("timestamp_utc")).hint("rebalance", "dt").sortWithinPartitions(
        "dt", "city_name", "timestamp_utc")


def append_observations(rows: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``."""
    append_current(by_date(rows), path, ["dt"])
