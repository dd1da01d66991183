"""Read and write the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import TABLE_DDL, struct_of


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (never inferred).

    The scan is lazy: Catalyst prunes columns and pushes filters into the
    Parquet reader for whatever the caller selects afterwards.
    """
    return spark.read.schema(struct_of(TABLE_DDL[name])).parquet(table_path(tables_dir, name))


def stream_parquet(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Read a Parquet table as a stream of its files, with a declared schema.

    ``path`` may be a folder, whose new files become micro-batches, or a
    single file, which is read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(struct_of(ddl))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a stream, with its declared schema."""
    return stream_parquet(spark, table_path(tables_dir, name), TABLE_DDL[name], max_files_per_trigger)
