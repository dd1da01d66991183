"""Per-location temperature model: learn a normal range from history, flag what falls outside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCATION = ["city_name", "country"]


def fit_temperature_ranges(history: DataFrame, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Per (city_name, country): quartiles of temperature and the fences q1 - k*IQR, q3 + k*IQR.

    Quartiles come from ``percentile_approx``, whose quantile sketches merge
    across tasks, so a location holding a third of the history is summarised
    without gathering its rows in one place. ``observations`` is the number of
    temperatures behind the fences, which tells how far to trust them.
    """
    q = F.percentile_approx("temperature", [0.25, 0.75], accuracy)
    stats = history.where(F.col("temperature").isNotNull()).groupBy(*LOCATION).agg(
        q.alias("q"), F.count(F.lit(1)).alias("observations"))
    iqr = F.col("q")[1] - F.col("q")[0]
    return stats.select(
        *LOCATION, "observations",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"),
        (F.col("q")[0] - F.lit(k) * iqr).alias("low"),
        (F.col("q")[1] + F.lit(k) * iqr).alias("high"),
    )


def flag_temperature_outliers(obs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every observation with its location's fences their number of temperatures, and whether it lies outside.

    ``is_outlier`` is NULL when the temperature is NULL or the ranges lack the
    location. The ranges hold one row per location; adaptive execution broadcasts
    them when their measured size allows and shuffles otherwise.
    """
    scored = obs.select("id", *LOCATION, "timestamp_utc", "temperature").join(
        ranges, LOCATION, "left")
    outside = (F.col("temperature") < F.col("low")) | (F.col("temperature") > F.col("high"))
    return scored.select("id", *LOCATION, "timestamp_utc", "temperature", "low", "high",
                         "observations", outside.alias("is_outlier"))


def temperature_outlier_model(obs: DataFrame, k: float = 1.5) -> DataFrame:
    """Fit the ranges on the observation history and score every observation."""
    return flag_temperature_outliers(obs, fit_temperature_ranges(obs, k))
