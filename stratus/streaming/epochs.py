"""Replay-safe micro-batch output: one folder per epoch, overwritten on replay.

``foreachBatch`` is at-least-once: after a failure the last epoch runs again
with the same rows. Each epoch writes to its own folder ``epoch=<id>`` with
overwrite, so a replay replaces its earlier partial output instead of adding
to it. Readers read the parent folder, where ``epoch`` is a partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def epoch_folder(root: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/epoch={int(epoch_id)}"


def write_epoch(df: DataFrame, root: str, epoch_id: int, partition_by: list[str] | None = None
                ) -> None:
    """Write one micro-batch's rows to its epoch folder, replacing a replay's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(epoch_folder(root, epoch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """TRUE when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_epochs(spark: SparkSession, root: str, schema: T.StructType,
                partition_types: dict[str, T.DataType] | None = None) -> DataFrame:
    """All committed epoch output under ``root`` (empty when nothing was written yet).

    The result carries an ``epoch`` column (and any other partition columns).
    """
    full = T.StructType(list(schema.fields))
    for name, dtype in (partition_types or {}).items():
        full = full.add(name, dtype)
    full = full.add("epoch", T.LongType())
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(root)
