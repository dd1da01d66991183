"""Weather interpretation codes and their descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather interpretation codes with the descriptions the dashboards show.
WEATHER_CODES = {
    0: "Clear sky", 1: "Mainly clear", 2: "Partly cloudy", 3: "Overcast",
    45: "Fog", 48: "Depositing rime fog", 51: "Light drizzle", 53: "Moderate drizzle",
    55: "Dense drizzle", 56: "Light freezing drizzle", 57: "Dense freezing drizzle",
    61: "Slight rain", 63: "Moderate rain", 65: "Heavy rain", 66: "Light freezing rain",
    67: "Heavy freezing rain", 71: "Slight snow fall", 73: "Moderate snow fall",
    75: "Heavy snow fall", 77: "Snow grains", 80: "Slight rain showers",
    81: "Moderate rain showers", 82: "Violent rain showers", 85: "Slight snow showers",
    86: "Heavy snow showers", 95: "Thunderstorm", 96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}


def code_map_sql() -> str:
    """SQL text of the code dictionary as a literal MAP<INT, STRING>."""
    pairs = ", ".join(f"{code}, '{text}'" for code, text in WEATHER_CODES.items())
    return f"map({pairs})"


def code_map() -> Column:
    """The code dictionary as a literal MAP<INT, STRING> expression."""
    return F.expr(code_map_sql())


def describe_code(code: Column, shown: Column | None = None) -> Column:
    """Description of a weather code, else 'Unknown (<code>)'.

    ``shown`` is the text put between the parentheses (default: the code);
    a NULL code is shown as 'None', giving 'Unknown (None)'.
    """
    label = shown if shown is not None else code.cast("string")
    unknown = F.concat(F.lit("Unknown ("), F.coalesce(label, F.lit("None")), F.lit(")"))
    return F.coalesce(F.try_element_at(code_map(), code), unknown)
