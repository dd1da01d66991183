"""Session settings and run folders shared by the jobs."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: The run clock used when a caller gives none: noon UTC on the last day of the data.
DEFAULT_AS_OF = dt.datetime(2025, 6, 30, 12, 0, 0, tzinfo=dt.timezone.utc)


def pin_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC.

    Wall-clock columns (TIMESTAMP_NTZ) and instants (TIMESTAMP) are converted
    into each other throughout the library; these conversions use the session
    zone, so every job runs with it set to UTC. A response body that repeats a
    key is valid JSON; its last value counts.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def as_of_utc(as_of: dt.datetime | str | None) -> dt.datetime:
    """Normalise a run clock to an aware UTC datetime.

    Accepts an aware or naive datetime (naive is read as UTC), an ISO string
    such as ``2025-06-30T12:00:00Z``, or None for :data:`DEFAULT_AS_OF`.
    """
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). When neither is set, a local session gets a fresh temporary
    folder, registered as the checkpoint directory. On a cluster the executors
    would each write to their own disk, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[[^-]*\])?$", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="stratus-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/stratus-runs/{name}-{stamp}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Each query that runs in the block removes its shuffle files when it ends.

    Otherwise they stay on the executors' disks until the session's garbage
    collection finds them, so a job of many steps holds those of all its steps.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str, folder: str | None = None, compression: str | None = None) -> DataFrame:
    """``df`` written once to a new folder under the checkpoint root, or under ``folder``, and read back.

    Cuts the lineage like a checkpoint: a lost executor costs no recomputation
    of what led to the table. Unlike a checkpoint it is computed once, later
    reads prune columns, and its true size is known to the planner, so a small
    table is broadcast by Spark's own threshold and a large one is not. The
    shuffle files of the write are removed with it. ``compression`` is Spark's
    own for Parquet unless it is named.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else run_folder(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
