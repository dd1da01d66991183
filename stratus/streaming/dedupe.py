"""Drop repeated observations as they stream in, keeping the first arrival per key.

Per micro-batch, copies inside the batch collapse to the lowest id, then the
batch is anti-joined on (city_name, country, timestamp_utc) with the rows kept
by earlier epochs. A copy always carries the same UTC time, so only the kept
rows of the batch's own dates are read, and only dates within ``lateness`` of
the newest time seen so far: older keys are no longer compared, which bounds
the state by lateness. The newest time seen is kept in a one-row-per-epoch
progress table beside the output, so finding it never scans the kept rows.
Rows with a NULL UTC time all pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.schemas import OBSERVATION_DDL, column_names, struct_of
from stratus.session import pin_utc
from stratus.streaming.epochs import read_epochs, write_epoch

KEYS = ["city_name", "country", "timestamp_utc"]


def stream_deduped(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept by the stream under ``root``."""
    return read_epochs(spark, root, struct_of(OBSERVATION_DDL), {"dt": T.DateType()}).select(
        *column_names(OBSERVATION_DDL))


def start_dedupe_observations(spark: SparkSession, obs_stream: DataFrame, root: str,
                              checkpoint: str, lateness: dt.timedelta = dt.timedelta(days=30),
                              available_now: bool = True) -> StreamingQuery:
    """Start the de-duplicating stream writing kept rows under ``root``."""
    pin_utc(spark)
    schema = struct_of(OBSERVATION_DDL)
    cols = column_names(OBSERVATION_DDL)

    progress_root = f"{root.rstrip('/')}/_progress"
    progress_schema = T.StructType([T.StructField("newest_utc", T.TimestampType())])

    def keep_first(batch: DataFrame, epoch_id: int) -> None:
        kept = read_epochs(spark, root, schema, {"dt": T.DateType()}).where(
            F.col("epoch") != epoch_id)
        newest = (read_epochs(spark, progress_root, progress_schema)
                  .where(F.col("epoch") < epoch_id).agg(F.max("newest_utc")).first()[0])
        timed = batch.where(F.col("timestamp_utc").isNotNull())
        row = F.struct(*[c for c in cols if c not in KEYS])
        firsts = timed.groupBy(*KEYS).agg(F.min_by(row, F.col("id")).alias("r")).select(
            *KEYS, "r.*").withColumn("dt", F.to_date("timestamp_utc"))
        if newest is not None:
            horizon = (newest - lateness - dt.timedelta(days=1)).date()
            earlier = kept.where(F.col("dt") >= F.lit(horizon)).select(*KEYS, "dt")
            firsts = firsts.join(earlier, KEYS + ["dt"], "left_anti")
        untimed = batch.where(F.col("timestamp_utc").isNull()).withColumn("dt", F.lit(None).cast("date"))
        out = firsts.select(*cols, "dt").unionByName(untimed.select(*cols, "dt"))
        write_epoch(out, root, epoch_id, ["dt"])
        write_epoch(batch.agg(F.max("timestamp_utc").alias("newest_utc")), progress_root, epoch_id)

    writer = obs_stream.writeStream.foreachBatch(keep_first).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 hour")
    return writer.start()
