"""Maintenance jobs: retention and the UTC backfill rewrite the dates that change, the UTC migration the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.maintenance import add_utc_column, apply_retention, backfill_utc, expired, retention_cutoff
from stratus.plans.observations import by_date
from stratus.schemas import LOADED_OBSERVATION_DDL, OBSERVATION_DDL, column_names
from stratus.session import as_of_utc, pin_utc
from stratus.sources.versioned import rewrite, rewrite_dates, write_next


def run_retention(spark: SparkSession, table_root: str, as_of=None, days_to_keep: int = 30
                  ) -> DataFrame:
    """Delete expired rows from the observation table; one row of deleted and kept counts.

    Only the dates that hold expired rows are written anew.
    """
    pin_utc(spark)
    counted = []

    def unexpired(obs: DataFrame) -> tuple[list, DataFrame]:
        kept, counts = apply_retention(obs, as_of_utc(as_of), days_to_keep)
        counted.append(tuple(counts.first()))
        dates = [r[0] for r in obs.where(expired(retention_cutoff(as_of, days_to_keep))).select("dt").distinct().collect()]
        affected = F.col("dt").isin([d for d in dates if d]) | (F.col("dt").isNull() if None in dates else F.lit(False))
        return dates, kept.where(affected)

    rewrite_dates(spark, table_root, LOADED_OBSERVATION_DDL, unexpired, by_date)
    return spark.createDataFrame(counted, "deleted_count BIGINT, kept_count BIGINT")


def run_utc_migration(spark: SparkSession, table_root: str, legacy_ddl: str) -> str:
    """Add ``timestamp_utc`` when absent, backfill it and write the next version."""
    pin_utc(spark)
    return rewrite(spark, table_root, legacy_ddl, lambda legacy: by_date(
        backfill_utc(add_utc_column(legacy)).select(*column_names(OBSERVATION_DDL))), ["dt"])


def run_backfill(spark: SparkSession, table_root: str) -> str | None:
    """Fill missing UTC times of the observation table; None if there is none to fill.

    Rows without a UTC time have no date, so only they are read and written:
    they join the dates to which they now belong.
    """
    pin_utc(spark)

    def filled(obs: DataFrame) -> tuple[list, DataFrame]:
        undated = obs.where("dt IS NULL")
        missing = undated.where("timestamp_utc IS NULL AND timestamp IS NOT NULL")
        return [] if missing.isEmpty() else [None], backfill_utc(undated)

    return rewrite_dates(spark, table_root, LOADED_OBSERVATION_DDL, filled, by_date)


def import_table(df: DataFrame, table_root: str) -> str:
    """Start a versioned table from existing rows (its first version), by UTC date where they have a UTC time."""
    if "timestamp_utc" not in df.columns:
        return write_next(df, table_root)
    return write_next(by_date(df), table_root, ["dt"])
