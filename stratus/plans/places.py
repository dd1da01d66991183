"""Merge location entries that denote one place, and rename the stored history alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators.places import merge_locations, rename_observations
from stratus.plans.observations import by_date
from stratus.session import pin_utc
from stratus.sources.versioned import committed_versions, write_next


def merge_places(spark: SparkSession, observations: DataFrame, config: DataFrame, target: str) -> tuple[str, str]:
    """Write the renamed history and the merged locations as new tables under ``target``; returns their folders.

    Statistics then no longer split a place over the spellings of its name.
    The tables that are read stay as they are, and a ``target`` that already
    holds these tables is refused.
    """
    pin_utc(spark)
    history, locations = f"{target.rstrip('/')}/observations", f"{target.rstrip('/')}/locations"
    if committed_versions(spark, history) or committed_versions(spark, locations):
        raise ValueError(f"{target} already holds merged tables; write them to a new folder")
    write_next(merge_locations(config), locations)
    write_next(by_date(rename_observations(observations, config)), history, ["dt"])
    return history, locations
