"""Streaming form of the hourly ingest over the landing table.

Landed responses arrive as a stream; each micro-batch goes through the same
parse, match, transform and validation as the batch job, then is appended.
A response landed twice appends once, also across micro-batches and restarts:
the micro-batch is anti-joined on response_id with everything appended or
quarantined by earlier epochs, read only for the batches it touches. Nothing is
dropped for lateness; no watermark is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.load import loadable, quarantined, validate_records
from stratus.operators.responses import (
    attach_location,
    decode_responses,
    distinct_responses,
    transform_observations,
)
from stratus.plans.hourly import QUARANTINE_DDL
from stratus.schemas import LOADED_OBSERVATION_DDL, struct_of
from stratus.session import as_of_utc, pin_utc
from stratus.operators.analytics import LATEST_COLUMNS, latest_by_city
from stratus.sources.versioned import committed_versions, read_latest_before, write_version
from stratus.streaming.epochs import epoch_folder, path_exists, read_epochs, write_epoch

# Current conditions kept by the stream: the 16 columns plus the tie-breaking response_id.
CURRENT_COLUMNS = LATEST_COLUMNS + ["response_id"]
CURRENT_DDL = ", ".join(
    part for part in LOADED_OBSERVATION_DDL.split(", ") if part.split(" ")[0] in CURRENT_COLUMNS)


def stream_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations appended by the stream under ``root`` (without epoch and date)."""
    df = read_epochs(spark, f"{root}/observations", struct_of(LOADED_OBSERVATION_DDL),
                     {"dt": T.DateType()})
    return df.drop("epoch", "dt")


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/quarantine", struct_of(QUARANTINE_DDL)).drop("epoch")


def current_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Current conditions kept by the stream (when started with ``keep_current``)."""
    versions = committed_versions(spark, f"{root}/current")
    return read_latest_before(spark, f"{root}/current", (versions[-1] + 1) if versions else 0,
                              CURRENT_DDL)


def start_incremental_ingest(spark: SparkSession, landing_stream: DataFrame, locations: DataFrame,
                             root: str, checkpoint: str, as_of=None, available_now: bool = True,
                             processing_time: str = "1 hour", keep_current: bool = False
                             ) -> StreamingQuery:
    """Start the incremental ingest; returns the running query.

    ``available_now`` processes everything landed so far and stops (a
    scheduled run); otherwise it triggers every ``processing_time``. Missed
    hours are not made up: the stream simply resumes from its checkpoint.

    With ``keep_current`` the stream also maintains current conditions per
    city from exactly the rows it appends: epoch N merges its appended rows
    into the table left by the epochs before it (newest time wins, NULL time
    newest, ties to the highest response_id) and writes version N, so a
    replayed epoch recomputes the same version.
    """
    pin_utc(spark)
    t = as_of_utc(as_of)
    obs_root, quar_root = f"{root}/observations", f"{root}/quarantine"
    obs_schema, quar_schema = struct_of(LOADED_OBSERVATION_DDL), struct_of(QUARANTINE_DDL)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        decoded = distinct_responses(decode_responses(batch, t))
        if path_exists(spark, obs_root) or path_exists(spark, quar_root):
            bounds = batch.agg(F.min("batch_id"), F.max("batch_id")).first()
            earlier = (
                read_epochs(spark, obs_root, obs_schema, {"dt": T.DateType()})
                .select("response_id", "batch_id", "epoch")
                .unionByName(read_epochs(spark, quar_root, quar_schema)
                             .select("response_id", "batch_id", "epoch"))
                .where((F.col("epoch") != epoch_id) & F.col("batch_id").between(*bounds))
                .select("response_id")
            )
            decoded = decoded.join(earlier, "response_id", "left_anti")
        validated = validate_records(transform_observations(attach_location(decoded, locations)))
        validated = validated.persist()
        try:
            rows = loadable(validated, t).withColumn("dt", F.to_date("timestamp_utc"))
            write_epoch(rows.hint("rebalance", "dt").sortWithinPartitions("dt", "city_name", "timestamp_utc"),
                        obs_root, epoch_id, ["dt"])
            write_epoch(quarantined(validated, t), quar_root, epoch_id)
        finally:
            validated.unpersist()
        if keep_current:
            added = spark.read.schema(obs_schema).parquet(epoch_folder(obs_root, epoch_id))
            before = read_latest_before(spark, f"{root}/current", epoch_id, CURRENT_DDL)
            merged = latest_by_city(before.unionByName(added.select(*CURRENT_COLUMNS)),
                                    CURRENT_COLUMNS, tie="response_id")
            write_version(merged.select(*CURRENT_COLUMNS), f"{root}/current", epoch_id)

    writer = landing_stream.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()
