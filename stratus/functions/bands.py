"""Colour bands the dashboard gauge uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def humidity_band(humidity: Column) -> Column:
    """'blue' below 30, 'green' from 30, 'yellow' from 60, 'red' from 80; NULL stays NULL."""
    return (
        F.when(humidity.isNull(), F.lit(None).cast("string"))
        .when(humidity < 30, F.lit("blue"))
        .when(humidity < 60, F.lit("green"))
        .when(humidity < 80, F.lit("yellow"))
        .otherwise(F.lit("red"))
    )
