"""stratus: weather-observation ingest and analytics on Spark DataFrames.

The library lands forecast responses, flattens them into a typed observation
table, quarantines bad records and serves current conditions, per-city
statistics, dashboard datasets, data-quality reports and table maintenance.
Every operator is a function from DataFrames to DataFrames (or columns to
columns); readers and writers stay at the edges and the run clock is always an
argument, so results can be reproduced.
"""

__all__ = ["session", "schemas"]
