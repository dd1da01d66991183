"""The five-minute dashboard refresh: every panel for one city selection and time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import analytics, dashboard
from stratus.session import as_of_utc, pin_utc


def dashboard_panels(obs: DataFrame, as_of=None, cities=None, start=None, end=None,
                     gauge_city: str | None = None, in_range: DataFrame | None = None
                     ) -> dict[str, DataFrame]:
    """The dashboard's datasets: city list, both series, current conditions, gauge, top 10.

    ``in_range`` may hold the rows already filtered to the range (for example
    cached), which the two series and the top list then read. ``gauge_city``
    defaults to the first selected city.
    """
    t = as_of_utc(as_of)
    d_start, d_end = dashboard.default_range(t)
    start, end = start or d_start, end or d_end
    window = in_range if in_range is not None else dashboard.filter_time_range(obs, start, end)
    panels = {
        "cities": analytics.distinct_cities(obs),
        "temperature_series": dashboard.temperature_series(window, start, end, cities),
        "humidity_series": dashboard.humidity_series(window, start, end, cities),
        "latest_conditions": dashboard.latest_conditions(obs, cities),
        "top_temperatures": dashboard.top_temperatures(window, start, end, cities, 10),
    }
    if gauge_city is None:
        gauge_city = cities[0] if cities else None
    if gauge_city is not None:
        panels["gauge_humidity"] = dashboard.gauge_humidity(obs, gauge_city)
    return panels


def refresh_dashboard(spark: SparkSession, obs: DataFrame, target: str, as_of=None, cities=None,
                      start=None, end=None, gauge_city: str = "Velmaris Harbor") -> DataFrame:
    """Materialise every panel under ``target`` and return (panel, rows, path) per panel.

    Only the rows of the time range are cached, since three panels read that
    slice; the city list, current conditions and gauge read the history
    through pruned scans. Each panel is written once, so the dashboard reads
    small precomputed tables instead of querying the history.
    """
    pin_utc(spark)
    t = as_of_utc(as_of)
    d_start, d_end = dashboard.default_range(t)
    start, end = start or d_start, end or d_end
    window = dashboard.filter_time_range(obs, start, end).cache()
    try:
        written = []
        for name, df in dashboard_panels(obs, t, cities, start, end, gauge_city, window).items():
            path = f"{target}/{name}"
            df.write.mode("overwrite").parquet(path)
            written.append((name, path))
    finally:
        window.unpersist()
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("panel"), "rows", F.lit(path).alias("path")) for name, path in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
