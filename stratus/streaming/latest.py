"""Current conditions kept fresh as observations stream in.

The state is the streaming aggregate of :func:`latest_by_city`: one row per
city, combined with ``max_by`` under the newest-first key, so the result does
not depend on arrival order or on how rows fall into micro-batches. There is
no watermark, so a quiet city keeps its last row for ever. Each trigger writes
the complete current table as the version of its epoch, so a restart after a
crash writes that version anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.analytics import LATEST_COLUMNS, latest_by_city
from stratus.session import pin_utc, remove_folder
from stratus.sources.versioned import write_version

#: Versions written by a running stream that it keeps for readers; it removes its older ones.
KEPT_VERSIONS = 3


def start_latest_conditions(spark: SparkSession, obs_stream: DataFrame, table_root: str,
                            checkpoint: str, available_now: bool = True,
                            processing_time: str = "5 minutes", tie: str = "id",
                            columns: list[str] | None = None) -> StreamingQuery:
    """Start the stream; the current conditions are the newest version under ``table_root``."""
    pin_utc(spark)
    cols = columns or LATEST_COLUMNS
    state = latest_by_city(obs_stream, cols, tie=tie)

    written: list[str] = []

    def publish(batch: DataFrame, epoch_id: int) -> None:
        written.append(write_version(batch.select(*cols), table_root, epoch_id))
        while len(written) > KEPT_VERSIONS:
            remove_folder(spark, written.pop(0))

    writer = state.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()
