"""Time functions: ISO date-time parsing, observation clocks, sun times and zones.

ISO texts are parsed with a regular expression and validated by
``try_make_timestamp_ntz``, so an impossible date gives NULL instead of failing
the job under ANSI mode. All functions assume a session pinned to UTC
(:func:`stratus.session.pin_utc`).
"""

from __future__ import annotations

import datetime as dt
import zoneinfo
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Observation time: yyyy-MM-ddTHH:mm, optional :ss and fraction, optional Z or +hh:mm.
OBSERVATION_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?$"
)

# Sunrise and sunset: T or space separator, optional seconds and fraction, optional
# Z or +hh:mm, or a bare date meaning midnight.
SUN_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?$"
)

#: IANA zone ids that the JVM lacks, each with one of the same times that it has.
SAME_TIMES = {
    "EST": "Etc/GMT+5", "Factory": "Etc/UTC", "GMT+0": "Etc/GMT", "GMT-0": "Etc/GMT", "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7", "ROC": "Asia/Taipei",
}


# Parse formats: the wall clock with optional seconds and fraction, with or without an offset.
_ZONED_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXX]"
_LOCAL_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]"
_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
# The same patterns written as SQL string literals (backslashes doubled).
_OFFSET_SUFFIX_SQL = _OFFSET_SUFFIX.replace("\\", "\\\\")
_SUN_PATTERN_SQL = SUN_TIME_PATTERN.replace("\\", "\\\\")
_OBS_PATTERN_SQL = OBSERVATION_TIME_PATTERN.replace("\\", "\\\\")


def observation_clock_sql(time_text: str, as_of: dt.datetime, worker_tz: str = "UTC"
                          ) -> dict[str, str]:
    """SQL text of the observation clock of ``time_text``: instant, timestamp, timestamp_utc, source.

    With an offset the UTC instant is the true one and ``timestamp`` is its UTC
    wall clock (source 'offset'). Without one both columns hold the written
    digits, read as UTC (source 'naive'). A missing, empty or unparsable text,
    or one without 'T', falls back to the run clock (source 'run_clock').
    The text must match the accepted form exactly; ``try_to_timestamp`` then
    rejects impossible dates and times. ``timestamp``, ``timestamp_utc`` and
    ``source`` refer to the parsed instant by the name ``_instant``.

    ``worker_tz`` is the zone whose wall clock the stored times should show: an
    offset time and the run clock are shown as wall clocks in it (UTC by
    default, where they equal the UTC wall clock).
    """
    cut = f"regexp_replace({time_text}, '(\\\\.\\\\d{{6}})\\\\d+', '$1')"
    wall = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    run_utc = f"CAST(TIMESTAMP_NTZ '{wall}' AS TIMESTAMP)"
    zone = worker_tz.replace("'", "")
    shown = f"convert_timezone('UTC', '{zone}', CAST(_instant AS TIMESTAMP_NTZ))"
    run_shown = f"convert_timezone('UTC', '{zone}', TIMESTAMP_NTZ '{wall}')"
    naive = f"NOT coalesce({time_text} RLIKE '{_OFFSET_SUFFIX_SQL}', false)"
    return {
        "_instant": (f"CASE WHEN {time_text} RLIKE '{_OBS_PATTERN_SQL}' "
                     f"THEN try_to_timestamp({cut}, \"{_ZONED_FORMAT}\") END"),
        "timestamp": (f"CASE WHEN _instant IS NULL THEN {run_shown} "
                      f"WHEN {naive} THEN CAST(_instant AS TIMESTAMP_NTZ) ELSE {shown} END"),
        "timestamp_utc": f"coalesce(_instant, {run_utc})",
        "source": (f"CASE WHEN _instant IS NULL THEN 'run_clock' "
                   f"WHEN {time_text} RLIKE '{_OFFSET_SUFFIX_SQL}' THEN 'offset' ELSE 'naive' END"),
    }


def sun_local_sql(text: str) -> str:
    """SQL text of the wall clock written in the sun time ``text``, without its offset; NULL if it has another form."""
    cut = f"regexp_replace({text}, '(\\\\.\\\\d{{6}})\\\\d+', '$1')"
    return (f"CASE WHEN {text} RLIKE '{_SUN_PATTERN_SQL}' "
            f"THEN replace(regexp_replace({cut}, '{_OFFSET_SUFFIX_SQL}', ''), ' ', 'T') END")


def sun_time_sql(local: str) -> str:
    """SQL text of the time of :func:`sun_local_sql`; a bare date means midnight, an impossible date or time gives NULL."""
    return f"try_to_timestamp(CASE WHEN length({local}) = 10 THEN concat({local}, 'T00:00') ELSE {local} END, \"{_LOCAL_FORMAT}\")"


@cache
def known_zones() -> tuple[str, ...]:
    """The IANA zone ids of the Python runtime that the JVM, which converts the times, can read too."""
    readable = set(SparkSession.active().sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    return tuple(sorted(z for z in zoneinfo.available_timezones() if SAME_TIMES.get(z, z) in readable))


def is_known_zone(zone: Column) -> Column:
    """TRUE when ``zone`` is a known IANA zone id (NULL is unknown)."""
    return F.coalesce(zone.isin(*known_zones()), F.lit(False))


def readable_zone(zone: Column) -> Column:
    """A known zone id as one that the JVM reads; other ids stay as they are."""
    names = F.create_map(*(F.lit(x) for pair in SAME_TIMES.items() for x in pair))
    return F.coalesce(F.try_element_at(names, zone), zone)


def local_to_utc(ts: Column, zone: Column | str) -> Column:
    """The UTC instant whose wall clock in ``zone`` equals the naive ``ts``."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(readable_zone(z), F.lit("UTC"), ts).cast("timestamp")


# Reference SQL (DuckDB): naive times of the observation table read in Asia/Kolkata,
# which is always 5 hours 30 minutes ahead of UTC.
LOCAL_TO_UTC_SQL = """
SELECT id, "timestamp", ("timestamp" - INTERVAL '5 hours 30 minutes') AT TIME ZONE 'UTC' AS utc
FROM weather_data
"""
