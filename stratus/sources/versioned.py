"""Versioned Parquet tables: rewrite a table by writing a new version beside the old.

Parquet has no UPDATE or DELETE. A rewrite (retention, backfill, migration)
writes the complete new contents to the next version folder; readers always
take the newest version whose write committed (it has a ``_SUCCESS`` marker),
so they see either the old table or the new one, never a mix. Appends go into the
newest version. A rewrite that changes few dates of a table partitioned by ``dt``
writes only those: the new version names the one that it builds on and the dates
that it replaces, and the files of all other dates are read where they are.
A lock keeps writers apart; what a crashed run leaves behind, a
partial version or its lock, does not stop the next one. Older versions are left
in place; :func:`versions_in_use` says which the operator must not prune.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import threading
import time
from collections.abc import Callable
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schemas import struct_of

_VERSION = re.compile(r"^v(\d{6,})$")
_BEGUN = re.compile(r"^(?:v|_layer-)(\d{6,})$")
#: A writer renews its lock this often, in seconds; a lock not renewed for ten times as long is a crashed run's.
RENEWAL = 30
#: Versions that may build on each other; the next rewrite then writes the whole table, so that reads stay simple.
MOST_LAYERS = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write committed, ascending."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None for a table never written."""
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/v{versions[-1]:06d}" if versions else None


def _layer_file(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/_layer-{version:06d}"


def _layers(spark: SparkSession, root: str) -> list[tuple[int, list[str]]]:
    """The versions that make up the table, newest first, each with the dates that newer ones replace ('' for none)."""
    versions = committed_versions(spark, root)
    found, version, replaced = [], versions[-1] if versions else None, []
    while version is not None:
        found.append((version, replaced))
        fs, path, jvm = _fs(spark, _layer_file(root, version))
        if not fs.exists(path):
            break
        stream = fs.open(path)
        layer = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        stream.close()
        version, replaced = layer["base"], sorted({*replaced, *layer["dates"]})
    return found


def versions_in_use(spark: SparkSession, root: str) -> list[int]:
    """The versions that the current table is read from, newest first."""
    return [version for version, _ in _layers(spark, root)]


def _on_dates(dates: list[str]) -> Column:
    return F.coalesce(F.col("dt").cast("string"), F.lit("")).isin(*dates)


def read_current(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """The columns of ``ddl`` from the newest committed version (no rows if there is none)."""
    schema = struct_of(ddl)
    parts = []
    for version, replaced in _layers(spark, root):
        dated = schema if "dt" in schema.names or not replaced else T.StructType([*schema, T.StructField("dt", T.DateType())])
        part = spark.read.schema(dated).parquet(f"{root.rstrip('/')}/v{version:06d}")
        parts.append((part.where(~_on_dates(replaced)) if replaced else part).select(*schema.names))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


class WriterBusy(RuntimeError):
    """Another writer holds the table's lock."""


@contextmanager
def writer_lock(spark: SparkSession, root: str):
    """Hold the single-writer lock of the table at ``root`` while the block runs.

    The lock is a marker file that is created atomically, renewed while the
    block runs, and removed by the run that created it. A crashed run's lock is
    no longer renewed: the next writer leaves it there and takes the next number.
    """
    fs, hpath, jvm = _fs(spark, root)
    fs.mkdirs(hpath)
    locks = [s for s in fs.listStatus(hpath) if s.getPath().getName().startswith("_writer-")]
    oldest_live = 1000 * (time.time() - 10 * RENEWAL)
    number = 1 + max((int(s.getPath().getName()[8:]) for s in locks), default=0)
    lock = jvm.org.apache.hadoop.fs.Path(hpath, f"_writer-{number}")
    if any(s.getModificationTime() > oldest_live for s in locks) or not fs.createNewFile(lock):
        raise WriterBusy(f"{root} is being written by another writer")
    done = threading.Event()

    def renew() -> None:
        while not done.wait(RENEWAL):
            fs.setTimes(lock, int(1000 * time.time()), -1)

    renewing = threading.Thread(target=renew, daemon=True)
    renewing.start()
    try:
        yield
    finally:
        done.set()
        renewing.join()
        fs.delete(lock, False)


def _next_path(spark: SparkSession, root: str) -> str:
    """Folder of a version that no run has begun to write."""
    fs, hpath, _ = _fs(spark, root)
    begun = [int(m.group(1)) for s in fs.listStatus(hpath) if (m := _BEGUN.match(s.getPath().getName()))]
    return f"{root.rstrip('/')}/v{max(begun, default=0) + 1:06d}"


def write_next(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its folder."""
    with writer_lock(df.sparkSession, root):
        path = _next_path(df.sparkSession, root)
        df.write.partitionBy(*partition_by or []).parquet(path)
    return path


def rewrite(spark: SparkSession, root: str, ddl: str, change: Callable[[DataFrame], DataFrame],
            partition_by: list[str] | None = None) -> str:
    """Write the next version as ``change`` of the newest one; no append can fall between the two."""
    with writer_lock(spark, root):
        path = _next_path(spark, root)
        change(read_current(spark, root, ddl)).write.partitionBy(*partition_by or []).parquet(path)
    return path


def rewrite_dates(spark: SparkSession, root: str, ddl: str,
                  change: Callable[[DataFrame], tuple[list[dt.date | None], DataFrame]],
                  layout: Callable[[DataFrame], DataFrame]) -> str | None:
    """Write a version in which only some dates of the table change; returns its folder, or None if none changes.

    ``change`` gets the current rows with their date ``dt`` and returns the
    dates to replace (None for rows without one) and all rows to store in their
    place, which may be of other dates. ``layout`` prepares rows for the write
    and gives them their ``dt``. Readers see the change once it has been
    committed, and the table as it was until then.
    """
    with writer_lock(spark, root):
        current = read_current(spark, root, f"{ddl}, dt DATE")
        dates, rows = change(current)
        if not dates:
            return None
        texts = ["" if date is None else date.isoformat() for date in dates]
        path, used = _next_path(spark, root), versions_in_use(spark, root)
        if len(used) < MOST_LAYERS:
            fs, layer, _ = _fs(spark, _layer_file(root, int(path.rpartition("/v")[2])))
            stream = fs.create(layer, False)
            stream.write(json.dumps({"base": used[0], "dates": texts}).encode())
            stream.close()
        else:
            rows = current.where(~_on_dates(texts)).drop("dt").unionByName(rows.drop("dt"))
        layout(rows.drop("dt")).write.partitionBy("dt").parquet(path)
    return path


def append_current(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Append ``df`` to the newest version of the table at ``root``, or begin the table with it."""
    spark = df.sparkSession
    with writer_lock(spark, root):
        path = current_path(spark, root) or _next_path(spark, root)
        df.write.mode("append").partitionBy(*partition_by or []).parquet(path)
    return path


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version``, replacing an uncommitted or replayed write of it."""
    path = f"{root.rstrip('/')}/v{int(version):06d}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest_before(spark: SparkSession, root: str, version: int, ddl: str) -> DataFrame:
    """The newest committed version below ``version`` (empty if none)."""
    older = [v for v in committed_versions(spark, root) if v < version]
    schema = struct_of(ddl)
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/v{older[-1]:06d}")
