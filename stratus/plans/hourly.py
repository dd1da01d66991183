"""The main hourly job: locations, parse, flatten, validate, append, quarantine, report.

Landed responses are the only input; every later step reads from them, so a
retried task never fetches twice. A rerun over the same landed rows appends
nothing: each run records the ids of the responses that it handled, rejected
ones included, and the next run leaves them out before it reads their bodies.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.load import load_counts, loadable, quarantined, validate_records
from stratus.operators.locations import locations_or_default
from stratus.operators.quality import quality_report
from stratus.operators.reports import run_summary
from stratus.operators.responses import (
    attach_location,
    decode_responses,
    distinct_responses,
    transform_observations,
)
from stratus.plans.observations import append_observations, read_observations
from stratus.schemas import struct_of
from stratus.session import as_of_utc, pin_utc, stored

#: Buckets that handled response ids are stored in.
BUCKETS = 32

QUARANTINE_DDL = (
    "response_id BIGINT, batch_id BIGINT, reason STRING, city_name STRING, country STRING, "
    "timezone STRING, quarantined_at TIMESTAMP_NTZ"
)


@dataclass
class IngestPaths:
    """Folders of the tables the hourly job writes under one target folder."""

    root: str

    @property
    def observations(self) -> str:
        return f"{self.root}/observations"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def handled(self) -> str:
        return f"{self.root}/handled_responses"

    @property
    def run_summary(self) -> str:
        return f"{self.root}/run_summary"

    @property
    def quality_report(self) -> str:
        return f"{self.root}/quality_report"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined records, or an empty table."""
    schema = struct_of(QUARANTINE_DDL)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def new_responses(landing: DataFrame, handled: DataFrame) -> DataFrame:
    """(response_id, batch_id) of the landed responses whose id is not in ``handled``.

    ``handled`` is stored in buckets by response_id (:func:`handled_ids`), so
    only the landed ids are shuffled, however long the history is.
    """
    return landing.select("response_id", "batch_id").join(handled.hint("merge"), "response_id", "left_anti").distinct()


def unhandled(spark: SparkSession, landing: DataFrame, paths: IngestPaths) -> DataFrame:
    """The landed responses that no earlier run has handled, whatever became of them.

    Only the ids of all landed responses are compared. A run that stopped
    before it noted what it handled may have stored observations or quarantined
    records: those are looked up for the batches that hold a new response.
    Bodies too are read for these batches and no others.
    """
    if not any(_exists(spark, path) for path in (paths.observations, paths.quarantine, paths.handled)):
        return landing
    new = stored(new_responses(landing, spark.table(handled_ids(spark, paths.handled))), "new-responses")
    low, high = new.agg(F.min("batch_id"), F.max("batch_id")).first()
    in_range = F.col("batch_id").isNull() if low is None else F.col("batch_id").isNull() | F.col("batch_id").between(low, high)
    written = read_observations(spark, paths.observations).where(in_range).select("response_id").union(
        read_quarantine(spark, paths.quarantine).where(in_range).select("response_id"))
    rest = new.select("response_id").distinct().join(written, "response_id", "left_anti")
    return landing.where(in_range).join(rest, "response_id", "left_semi")


def handled_ids(spark: SparkSession, path: str) -> str:
    """Name of the table of handled response ids at ``path``, declared in this session and begun if it is new."""
    name = f"stratus_handled_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (response_id BIGINT) USING parquet "
              f"CLUSTERED BY (response_id) SORTED BY (response_id) INTO {BUCKETS} BUCKETS LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return name


def append_records(validated: DataFrame, paths: IngestPaths, as_of: dt.datetime,
                   id_offset: int = 0) -> None:
    """Append passing records to the observation table and quarantine the rest with their reason."""
    append_observations(loadable(validated, as_of, id_offset), paths.observations)
    quarantined(validated, as_of).write.mode("append").parquet(paths.quarantine)


@dataclass
class HourlyRun:
    """What one run of the hourly job wrote."""

    paths: IngestPaths
    appended: DataFrame
    summary: DataFrame
    quality: DataFrame


def run_hourly_ingest(spark: SparkSession, landing: DataFrame,
                      read_config: Callable[[], DataFrame], defaults: DataFrame,
                      target: str, as_of=None, id_offset: int = 0) -> HourlyRun:
    """Run the hourly job over landed responses into the tables under ``target``.

    Writes observations (append, partitioned by UTC date), quarantined records
    with their reason, the run summary and the quality report. Returns the rows
    that this run appended; a rerun over the same responses appends none.
    """
    pin_utc(spark)
    t = as_of_utc(as_of)
    paths = IngestPaths(target.rstrip("/"))
    locations = locations_or_default(read_config, defaults)
    fresh = unhandled(spark, landing, paths)
    decoded = distinct_responses(decode_responses(fresh, t))
    validated = stored(validate_records(transform_observations(attach_location(decoded, locations))), "records")
    append_records(validated, paths, t, id_offset)
    counts = load_counts(landing.select("batch_id"), validated)
    observations = read_observations(spark, paths.observations)
    run_summary(spark, observations, counts, t).write.mode("append").parquet(paths.run_summary)
    quality_report(observations, t).write.mode("append").parquet(paths.quality_report)
    stored(fresh.select("response_id").distinct(), "handled").repartition(BUCKETS, "response_id").write.insertInto(
        handled_ids(spark, paths.handled))
    return HourlyRun(
        paths=paths,
        appended=loadable(validated, t, id_offset),
        summary=spark.read.parquet(paths.run_summary),
        quality=spark.read.parquet(paths.quality_report),
    )
