"""The place of each row in an order over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.session import stored


def numbered(rows: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """``rows`` with their place 1, 2, 3, ... in ``order`` as the column ``name`` (long).

    The rows are dealt out by ranges of the order and sorted within each range,
    so no task sees them all. A row's place is its place in its range plus the
    rows of the ranges before; only one count for each range is gathered. The
    sorted rows are written once, so places agree when a task runs again. Rows
    that are equal in the order follow each other as they come.
    """
    at = F.monotonically_increasing_id()
    ordered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, at), "ordered")
    part, inside = F.shiftright(name, 33), F.col(name).bitwiseAND((1 << 33) - 1)
    counts = ordered.groupBy(part.alias("__part")).agg(F.count("*").alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    return ordered.join(F.broadcast(starts), part == F.col("__part")).select(
        *rows.columns, (F.col("__before") + inside + 1).alias(name))
