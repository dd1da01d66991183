"""Read and append the stored tables in an existing relational database over JDBC.

Dashboards often query a relational database rather than Parquet. These
helpers move the location and observation tables between Parquet and such a
database with Spark's JDBC source: appends are batched (``batchsize``) and
written by ``num_partitions`` tasks in parallel; reads can be split on a
numeric column so that several tasks each read a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``; the table is created from the DataFrame's schema if absent."""
    (df.repartition(num_partitions).write.format("jdbc")
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**(properties or {})).mode("append").save())


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read ``table``; with a partition column and bounds, ``num_partitions`` tasks read ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.options(**(properties or {}))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def export_tables(spark: SparkSession, url: str, locations: DataFrame, observations: DataFrame,
                  properties: dict[str, str] | None = None) -> None:
    """Append the location and observation tables as ``cities_config`` and ``weather_data``."""
    write_table(locations, url, "cities_config", properties)
    write_table(observations, url, "weather_data", properties)
