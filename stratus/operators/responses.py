"""Decode landed forecast responses and flatten them into observation records.

The whole body is parsed once per landed row into a VARIANT and every field the
job needs is read from it in the same narrow projection: classification, the
measures, the weather code, sun times, UV index, the observation clock and the
reason a record would be dropped. Only these typed columns (never the raw body)
travel through the shuffles that follow: de-duplication of landed copies by
``response_id`` and the match against the locations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.json import (
    at,
    is_object,
    json_kind,
    parse_body,
    section_state,
)
from stratus.functions.codes import WEATHER_CODES, code_map_sql
from stratus.functions.time import is_known_zone, observation_clock_sql, readable_zone, sun_local_sql, sun_time_sql

# Measures read from the 'current' section: output column -> JSON key.
CURRENT_MEASURES = {
    "temperature": "temperature_2m",
    "feels_like": "apparent_temperature",
    "humidity": "relative_humidity_2m",
    "pressure": "pressure_msl",
    "windspeed": "wind_speed_10m",
    "winddirection": "wind_direction_10m",
    "cloud_cover": "cloud_cover",
}
# Measures stored as integers, rounded half away from zero (64.5 gives 65).
INTEGER_MEASURES = ("humidity", "cloud_cover")

RECORD_COLUMNS = [
    "temperature", "feels_like", "humidity", "pressure", "windspeed", "winddirection",
    "visibility", "uv_index", "cloud_cover", "weathercode", "weather_description",
    "sunrise", "sunset",
]


# Lists read from the 'daily' section; only their first element is used.
DAILY_LISTS = ("sunrise", "sunset", "uv_index_max")


def _paths(v: Column) -> list[Column]:
    """Every JSON value the transform reads, extracted once as VARIANT columns."""
    cols = [at(v, "$.current").alias("_cur"), at(v, "$.daily").alias("_day"),
            at(v, "$.current.weather_code").alias("_code"), at(v, "$.current.time").alias("_time"),
            at(v, "$.utc_offset_seconds").alias("_offset")]
    cols += [at(v, f"$.current.{key}").alias(f"_m_{out}") for out, key in CURRENT_MEASURES.items()]
    for name in DAILY_LISTS:
        cols += [at(v, f"$.daily.{name}").alias(f"_l_{name}"),
                 at(v, f"$.daily.{name}[0]").alias(f"_f_{name}")]
    return cols


def _kinds() -> list[Column]:
    """The JSON kind of every extracted value, each computed once."""
    names = ["_code", "_time"] + [f"_m_{o}" for o in CURRENT_MEASURES]
    names += [f"_l_{n}" for n in DAILY_LISTS] + [f"_f_{n}" for n in DAILY_LISTS]
    cols = [json_kind(n).alias(f"k{n}") for n in names]
    cols += [F.expr(f"CASE WHEN startswith(schema_of_variant(_l_{n}), 'ARRAY') "
                    f"THEN size(try_variant_get(_l_{n}, '$', 'array<variant>')) END").alias(f"n_{n}")
             for n in DAILY_LISTS]
    return cols


def _sun(name: str) -> tuple[Column, Column]:
    """(clock text, bad flag) for the first element of daily.sunrise / daily.sunset.

    Missing, null or an empty list gives (NULL, FALSE), and so does a value that
    is not a list but as good as none: false, 0, an empty text or an empty object.
    A null or unparsable first element, or any other value that is not a list,
    gives (NULL, TRUE). The first element has been parsed to ``_at_<name>``.
    """
    listed = f"coalesce(k_l_{name} = 'array' AND n_{name} > 0, false)"
    other = (f"coalesce(CASE WHEN k_l_{name} = 'number' THEN try_variant_get(_l_{name}, '$', 'double') <> 0 "
             f"WHEN k_l_{name} IN ('string', 'boolean', 'object') "
             f"THEN to_json(_l_{name}) NOT IN ('\"\"', 'false', '{{}}') END, false)")
    return (
        F.expr(f"CASE WHEN {listed} THEN date_format(_at_{name}, 'HH:mm:ss') END"),
        F.expr(f"CASE WHEN {listed} THEN _at_{name} IS NULL WHEN {other} THEN true ELSE false END"),
    )


_WRONG = "('string', 'boolean', 'object', 'array')"
_CUR_USABLE = "current_state IN ('object', 'missing')"
_DAY_USABLE = "daily_state IN ('object', 'missing')"
_CODE_SQL = ("CASE WHEN current_state <> 'object' OR k_code IS NULL THEN 0 "
             "WHEN k_code = 'number' THEN try_cast(round(try_variant_get(_code, '$', 'double'), 0) AS INT) END")


def _record_sql(as_of: dt.datetime, worker_tz: str = "UTC") -> list[str]:
    """SQL expressions of the decoded record, over the classified columns."""
    exprs, errors = [], []
    for out in CURRENT_MEASURES:
        num = f"CASE WHEN k_m_{out} = 'number' THEN try_variant_get(_m_{out}, '$', 'double') END"
        if out in INTEGER_MEASURES:
            num = f"try_cast(round({num}, 0) AS INT)"
        exprs.append(f"CASE WHEN {_CUR_USABLE} THEN {num} END AS {out}")
        errors.append(f"coalesce(k_m_{out} IN {_WRONG}, false)")
    errors.append("coalesce(k_code IN " + _WRONG + ", false)")
    shown = ("coalesce(CASE WHEN k_code = 'string' THEN try_variant_get(_code, '$', 'string') END, "
             "CAST(_weathercode AS STRING))")
    description = (f"coalesce(try_element_at({code_map_sql()}, _weathercode), "
                   f"concat('Unknown (', coalesce({shown}, 'None'), ')'))")
    listed_uv = "coalesce(k_l_uv_index_max = 'array' AND n_uv_index_max > 0, false)"
    uv = (f"CASE WHEN {listed_uv} AND k_f_uv_index_max = 'number' "
          f"THEN try_variant_get(_f_uv_index_max, '$', 'double') END")
    uv_bad = f"CASE WHEN k_l_uv_index_max IS NULL THEN false WHEN {listed_uv} THEN false ELSE true END"
    uv_error = f"CASE WHEN {listed_uv} THEN coalesce(k_f_uv_index_max IN {_WRONG}, false) ELSE false END"
    clock = observation_clock_sql("_time_text", as_of, worker_tz)
    type_error = " OR ".join([f"(CASE WHEN {_CUR_USABLE} THEN {e} ELSE false END)" for e in errors]
                             + [f"(CASE WHEN {_DAY_USABLE} THEN {uv_error} ELSE false END)"])
    exprs += [
        "CAST(NULL AS DOUBLE) AS visibility",
        f"CASE WHEN {_DAY_USABLE} THEN {uv} END AS uv_index",
        f"CASE WHEN {_CUR_USABLE} THEN _weathercode END AS weathercode",
        f"CASE WHEN {_CUR_USABLE} THEN {description} END AS weather_description",
        f"CASE WHEN {_DAY_USABLE} THEN _sunrise END AS sunrise",
        f"CASE WHEN {_DAY_USABLE} THEN _sunset END AS sunset",
        f"CASE WHEN {_DAY_USABLE} THEN _sunrise_bad END AS sunrise_bad",
        f"CASE WHEN {_DAY_USABLE} THEN _sunset_bad END AS sunset_bad",
        f"CASE WHEN {_DAY_USABLE} THEN {uv_bad} END AS uv_bad",
        f"CASE WHEN {_CUR_USABLE} THEN {clock['timestamp']} END AS timestamp",
        f"CASE WHEN {_CUR_USABLE} THEN {clock['timestamp_utc']} END AS timestamp_utc",
        f"CASE WHEN {_CUR_USABLE} THEN {clock['source']} END AS time_source",
        f"CASE WHEN ok THEN {type_error} END AS type_error",
    ]
    return exprs


#: Seconds of the body's utc_offset_seconds; 0 if it is missing, not a number, or beyond any clock on Earth.
_OFFSET_SQL = """coalesce(CASE WHEN abs(try_variant_get(_offset, '$', 'double')) <= 86400
    AND schema_of_variant(_offset) NOT IN ('STRING', 'BOOLEAN')
    THEN try_variant_get(_offset, '$', 'double') END, 0D)"""

_REJECT_REASON_SQL = """CASE WHEN NOT ok THEN CAST(NULL AS STRING)
     WHEN current_state NOT IN ('object', 'missing') THEN 'current_null'
     WHEN daily_state NOT IN ('object', 'missing') THEN 'daily_null'
     WHEN sunrise_bad THEN 'bad_sunrise'
     WHEN sunset_bad THEN 'bad_sunset'
     WHEN uv_bad THEN 'bad_uv_index' END AS reject_reason"""


def decode_responses(landing: DataFrame, as_of: dt.datetime, worker_tz: str = "UTC") -> DataFrame:
    """One decoded row per landed row (copies included), narrow, no shuffle.

    Columns: response_id, batch_id, city_key, status, fetched_at, ok, utc_offset
    (the seconds by which the location's clock is ahead of UTC), current_state,
    daily_state, the record columns, sunrise_bad, sunset_bad, uv_bad,
    timestamp, timestamp_utc, time_source, type_error and reject_reason.

    The work is split into steps (parse, extract paths, classify, compute) so
    every JSON value is extracted and classified once and the generated code
    of each step stays small. The later steps are written as SQL expressions,
    which also keeps the plan cheap to build.
    """
    keys = ["response_id", "batch_id", "city_key", "status", "fetched_at"]
    v = F.col("_v")
    parsed = landing.select(*keys, F.when(F.col("status") == 200, parse_body(F.col("body"))).alias("_v"))
    ok = F.coalesce((F.col("status") == 200) & is_object(v), F.lit(False))
    extracted = parsed.select(*keys, ok.alias("ok"), *_paths(v))
    classified = extracted.select(
        "*",
        F.when(F.col("ok"), section_state("_cur")).alias("current_state"),
        F.when(F.col("ok"), section_state("_day")).alias("daily_state"),
        *_kinds(),
    )
    sunrise, sunrise_bad = _sun("sunrise")
    sunset, sunset_bad = _sun("sunset")
    clock = observation_clock_sql("_time_text", as_of, worker_tz)
    texts = classified.selectExpr("*", *(
        f"CASE WHEN k{value} = 'string' THEN try_variant_get({value}, '$', 'string') END AS {text}"
        for value, text in (("_time", "_time_text"), ("_f_sunrise", "_text_sunrise"), ("_f_sunset", "_text_sunset"))))
    local = texts.selectExpr("*", *(f"{sun_local_sql(f'_text_{name}')} AS _local_{name}" for name in ("sunrise", "sunset")))
    times = local.selectExpr("*", f"{clock['_instant']} AS _instant", f"{_CODE_SQL} AS _weathercode", *(
        f"{sun_time_sql(f'_local_{name}')} AS _at_{name}" for name in ("sunrise", "sunset")))
    timed = times.select("*", sunrise.alias("_sunrise"), sunrise_bad.alias("_sunrise_bad"),
                         sunset.alias("_sunset"), sunset_bad.alias("_sunset_bad"))
    decoded = timed.selectExpr(*keys, "ok", f"{_OFFSET_SQL} AS utc_offset", "current_state", "daily_state",
                               *_record_sql(as_of, worker_tz))
    return decoded.selectExpr("*", _REJECT_REASON_SQL)


def distinct_responses(decoded: DataFrame) -> DataFrame:
    """One row per response_id. Landed copies are identical, so any copy serves.

    ``dropDuplicates`` on the id combines map-side before the shuffle. It is
    keyed on the id alone on purpose: a ``distinct`` over the whole decoded row
    would let later filters on decoded columns (such as the reject reason) be
    pushed below it into the decode, where inlining them repeats the whole
    decode expression in the filter and made the queries many times slower.
    """
    return decoded.dropDuplicates(["response_id"])


def parse_responses(decoded: DataFrame) -> DataFrame:
    """Classification of every distinct response: ok, current_state, daily_state."""
    return distinct_responses(decoded).select(
        "response_id", "batch_id", "city_key", "status", "ok", "current_state", "daily_state"
    )


def attach_location(decoded: DataFrame, locations: DataFrame) -> DataFrame:
    """Ok responses paired with their location by exact city_key (inner join).

    Location columns come from the location row. The location side is small
    next to the landing table; adaptive execution turns this into a broadcast
    join once the location stage's real size is known to be under the
    threshold, and splits a skewed key otherwise.
    """
    ok = distinct_responses(decoded).where(F.col("ok"))
    locs = locations.select("city_key", "city_name", "country", "latitude", "longitude", "timezone")
    return ok.join(locs, "city_key", "inner")


ATTACHED_KEYS = ["response_id", "batch_id", "city_key", "city_name", "country", "latitude",
                 "longitude", "timezone"]


def transform_rejects(attached: DataFrame) -> DataFrame:
    """Matched responses dropped by the transform, with the first reason that applies."""
    return attached.where(F.col("reject_reason").isNotNull()).select(
        "response_id", "batch_id", "city_key", F.col("reject_reason").alias("reason")
    )


OBSERVATION_RECORD_COLUMNS = [
    "response_id", "batch_id", "city_name", "country", "latitude", "longitude",
    "temperature", "feels_like", "humidity", "pressure", "windspeed", "winddirection",
    "visibility", "uv_index", "cloud_cover", "weathercode", "weather_description",
    "sunrise", "sunset", "timezone", "timestamp", "timestamp_utc", "type_error",
]


def localize_naive_times(attached: DataFrame) -> DataFrame:
    """Read offset-less observation times in the location's own zone.

    The forecast service answers in city-local wall clocks without an offset,
    which the stored history labels UTC, so rows east of UTC land in the
    future. This gives those rows the true instant (and its UTC wall clock);
    rows with an offset, the run clock, or an unknown zone are unchanged.
    """
    fix = (F.col("time_source") == "naive") & is_known_zone(F.col("timezone"))
    utc_wall = F.convert_timezone(readable_zone(F.col("timezone")), F.lit("UTC"), F.col("timestamp"))
    return attached.withColumns({
        "timestamp_utc": F.when(fix, utc_wall.cast("timestamp")).otherwise(F.col("timestamp_utc")),
        "timestamp": F.when(fix, utc_wall).otherwise(F.col("timestamp")),
    })


def transform_observations(attached: DataFrame, naive_as: str = "utc") -> DataFrame:
    """Matched responses flattened to the observation columns plus ``type_error``.

    ``naive_as`` says how an offset-less observation time is read: 'utc' (the
    written digits taken as UTC, as the stored history has them) or
    'location' (the location's own zone, see :func:`localize_naive_times`).
    """
    if naive_as not in ("utc", "location"):
        raise ValueError(f"naive_as must be 'utc' or 'location', not {naive_as!r}")
    kept = attached.where(F.col("reject_reason").isNull())
    if naive_as == "location":
        kept = localize_naive_times(kept)
    return kept.select(*OBSERVATION_RECORD_COLUMNS)


def describe_weather_code(attached: DataFrame) -> DataFrame:
    """Weather code and description of every matched response with a usable current."""
    return attached.where(F.col("current_state").isin("object", "missing")).select(
        "response_id", "weathercode", "weather_description"
    )


def sun_times(attached: DataFrame) -> DataFrame:
    """Sunrise and sunset clock texts, with their bad flags."""
    return attached.where(F.col("daily_state").isin("object", "missing")).select(
        "response_id", "sunrise", "sunset", "sunrise_bad", "sunset_bad"
    )


def observation_timestamps(attached: DataFrame) -> DataFrame:
    """Naive and UTC observation times and where they came from."""
    return attached.where(F.col("current_state").isin("object", "missing")).select(
        "response_id", "timestamp", "timestamp_utc", F.col("time_source").alias("source")
    )


def daily_uv_index(attached: DataFrame) -> DataFrame:
    """First element of daily.uv_index_max and whether the list was empty or null."""
    return attached.where(F.col("daily_state").isin("object", "missing")).select(
        "response_id", "uv_index", "uv_bad"
    )


# Reference SQL (DuckDB) for the landing-table queries, run clock 2025-06-30T12:00Z.
# One chain of common table expressions decodes every distinct response; the
# queries select from it.

_NUMBER_KINDS = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_WRONG_KINDS = "('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY')"
_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"
_OBS_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?$"
_SUN_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?$"
_LOCAL_FORMATS = "['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']"


def _state_sql(path: str) -> str:
    k = f"json_type(j, '{path}')"
    return (f"CASE WHEN ok THEN CASE WHEN {k} IS NULL THEN 'missing' WHEN {k} = 'OBJECT' "
            f"THEN 'object' WHEN {k} = 'NULL' THEN 'null' ELSE 'other' END END")


def _local_sql(text: str) -> str:
    cut = f"regexp_replace({text}, '(\\.\\d{{6}})\\d+', '\\1')"
    local = f"replace(regexp_replace({cut}, '{_OFFSET}', ''), ' ', 'T')"
    return f"CASE WHEN length({local}) = 10 THEN {local} || 'T00:00' ELSE {local} END"


def _sun_sql(name: str) -> str:
    kind = f"json_type(j, '$.daily.{name}')"
    first = (f"CASE WHEN json_type(j, '$.daily.{name}[0]') = 'VARCHAR' "
             f"THEN json_extract_string(j, '$.daily.{name}[0]') END")
    return f"""
    {kind} AS k_{name},
    CASE WHEN {kind} = 'ARRAY' THEN json_array_length(j, '$.daily.{name}') END AS n_{name},
    CASE WHEN {kind} IN {_NUMBER_KINDS} THEN CAST(json_extract(j, '$.daily.{name}') AS DOUBLE) <> 0
         WHEN {kind} IN ('VARCHAR', 'BOOLEAN', 'OBJECT')
         THEN CAST(json_extract(j, '$.daily.{name}') AS VARCHAR) NOT IN ('""', 'false', '{{}}')
         ELSE FALSE END AS other_{name},
    CASE WHEN regexp_full_match({first}, '{_SUN_TIME}')
         THEN try_strptime({_local_sql(first)}, {_LOCAL_FORMATS}) END AS t_{name}"""


_MEASURES_SQL = ",\n".join(
    f"    json_type(j, '$.current.{key}') AS k_{out},\n"
    f"    CASE WHEN json_type(j, '$.current.{key}') IN {_NUMBER_KINDS} "
    f"THEN CAST(json_extract(j, '$.current.{key}') AS DOUBLE) END AS v_{out}"
    for out, key in CURRENT_MEASURES.items()
)

def _describe_sql(code: str, shown: str) -> str:
    cases = " ".join(f"WHEN {c} THEN '{t}'" for c, t in WEATHER_CODES.items())
    return f"CASE {code} {cases} ELSE 'Unknown (' || COALESCE({shown}, 'None') || ')' END"


_TIME_TEXT = "CASE WHEN json_type(j, '$.current.time') = 'VARCHAR' THEN json_extract_string(j, '$.current.time') END"

DECODED_RESPONSES_CTE = f"""
resp AS (
  SELECT DISTINCT response_id, batch_id, city_key, status, body FROM api_responses
), parsed AS (
  SELECT response_id, batch_id, city_key, status,
         CASE WHEN status = 200 AND json_valid(body) THEN
              CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
  FROM resp
), classified AS (
  SELECT *, j IS NOT NULL AS ok,
         {_state_sql('$.current').replace('WHEN ok', 'WHEN j IS NOT NULL')} AS current_state,
         {_state_sql('$.daily').replace('WHEN ok', 'WHEN j IS NOT NULL')} AS daily_state
  FROM parsed
), active AS (
  SELECT city_key, id, city_name, country, latitude, longitude, timezone FROM (
    SELECT replace(lower(city_name), ' ', '_') AS city_key, *,
           row_number() OVER (PARTITION BY replace(lower(city_name), ' ', '_') ORDER BY id DESC) AS rn
    FROM cities_config WHERE is_active
  ) WHERE rn = 1
), locs AS (
  SELECT * FROM active
  UNION ALL
  SELECT replace(lower(city_name), ' ', '_'), CAST(NULL AS BIGINT), city_name, country, latitude,
         longitude, timezone
  FROM default_locations WHERE NOT EXISTS (SELECT 1 FROM active)
), attached AS (
  SELECT c.*, l.city_name, l.country, l.latitude, l.longitude, l.timezone
  FROM classified c JOIN locs l ON c.city_key = l.city_key
  WHERE c.ok
), fields AS (
  SELECT *,
{_MEASURES_SQL},
    json_type(j, '$.current.weather_code') AS k_code,
    json_extract(j, '$.current.weather_code') AS v_code,
    {_sun_sql('sunrise')},
    {_sun_sql('sunset')},
    json_type(j, '$.daily.uv_index_max') AS k_uv,
    CASE WHEN json_type(j, '$.daily.uv_index_max') = 'ARRAY'
         THEN json_array_length(j, '$.daily.uv_index_max') END AS n_uv,
    json_type(j, '$.daily.uv_index_max[0]') AS k_uv0,
    CASE WHEN json_type(j, '$.daily.uv_index_max[0]') IN {_NUMBER_KINDS}
         THEN CAST(json_extract(j, '$.daily.uv_index_max[0]') AS DOUBLE) END AS v_uv0,
    {_TIME_TEXT} AS time_text
  FROM attached
), clocked AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '{_OBS_TIME}')
         THEN try_strptime({_local_sql('time_text')}, {_LOCAL_FORMATS}) END AS t_local,
    regexp_extract(time_text, '{_OFFSET}') AS t_offset
  FROM fields
), decoded AS (
  SELECT response_id, batch_id, city_key, city_name, country, latitude, longitude, timezone,
    current_state, daily_state,
    v_temperature AS temperature, v_feels_like AS feels_like,
    CAST(ROUND(v_humidity) AS INTEGER) AS humidity, v_pressure AS pressure,
    v_windspeed AS windspeed, v_winddirection AS winddirection,
    CAST(NULL AS DOUBLE) AS visibility,
    CASE WHEN k_uv = 'ARRAY' AND n_uv > 0 THEN v_uv0 END AS uv_index,
    CAST(ROUND(v_cloud_cover) AS INTEGER) AS cloud_cover,
    CASE WHEN current_state <> 'object' OR k_code IS NULL THEN 0
         WHEN k_code IN {_NUMBER_KINDS} THEN CAST(ROUND(CAST(v_code AS DOUBLE)) AS INTEGER) END
      AS weathercode,
    CASE WHEN k_code = 'VARCHAR' THEN json_extract_string(j, '$.current.weather_code') END AS code_text,
    CASE WHEN k_sunrise = 'ARRAY' AND n_sunrise > 0 THEN strftime(t_sunrise, '%H:%M:%S') END AS sunrise,
    CASE WHEN k_sunset = 'ARRAY' AND n_sunset > 0 THEN strftime(t_sunset, '%H:%M:%S') END AS sunset,
    CASE WHEN k_sunrise = 'ARRAY' AND n_sunrise > 0 THEN t_sunrise IS NULL
         ELSE other_sunrise END AS sunrise_bad,
    CASE WHEN k_sunset = 'ARRAY' AND n_sunset > 0 THEN t_sunset IS NULL
         ELSE other_sunset END AS sunset_bad,
    CASE WHEN k_uv IS NULL THEN FALSE WHEN k_uv = 'ARRAY' AND n_uv > 0 THEN FALSE ELSE TRUE END
      AS uv_bad,
    t_local, t_offset,
    COALESCE(k_temperature IN {_WRONG_KINDS}, FALSE) OR COALESCE(k_feels_like IN {_WRONG_KINDS}, FALSE)
    OR COALESCE(k_humidity IN {_WRONG_KINDS}, FALSE) OR COALESCE(k_pressure IN {_WRONG_KINDS}, FALSE)
    OR COALESCE(k_windspeed IN {_WRONG_KINDS}, FALSE) OR COALESCE(k_winddirection IN {_WRONG_KINDS}, FALSE)
    OR COALESCE(k_cloud_cover IN {_WRONG_KINDS}, FALSE) OR COALESCE(k_code IN {_WRONG_KINDS}, FALSE)
    OR (k_uv = 'ARRAY' AND n_uv > 0 AND COALESCE(k_uv0 IN {_WRONG_KINDS}, FALSE)) AS type_error
  FROM clocked
), timed AS (
  SELECT *,
    t_local - INTERVAL 1 MINUTE * (CASE WHEN t_offset = '' OR t_offset = 'Z' THEN 0
         ELSE (CASE WHEN substr(t_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(t_offset, 2, 2) AS INTEGER) * 60 + CAST(substr(t_offset, 5, 2) AS INTEGER))
         END) AS t_utc_wall
  FROM decoded
), records AS (
  SELECT *,
    COALESCE(t_utc_wall, TIMESTAMP '2025-06-30 12:00:00') AS "timestamp",
    COALESCE(t_utc_wall, TIMESTAMP '2025-06-30 12:00:00') AT TIME ZONE 'UTC' AS timestamp_utc,
    CASE WHEN t_utc_wall IS NULL THEN 'run_clock' WHEN t_offset <> '' THEN 'offset' ELSE 'naive' END
      AS time_source,
    {_describe_sql('weathercode', "COALESCE(code_text, CAST(weathercode AS VARCHAR))")} AS weather_description,
    CASE WHEN current_state NOT IN ('object', 'missing') THEN 'current_null'
         WHEN daily_state NOT IN ('object', 'missing') THEN 'daily_null'
         WHEN sunrise_bad THEN 'bad_sunrise'
         WHEN sunset_bad THEN 'bad_sunset'
         WHEN uv_bad THEN 'bad_uv_index' END AS reject_reason
  FROM timed
), validated AS (
  SELECT *,
    CASE WHEN type_error THEN 'type_error'
         WHEN city_name IS NULL OR country IS NULL OR latitude IS NULL OR longitude IS NULL
           THEN 'missing_required'
         WHEN COALESCE(length(city_name) > 100, FALSE) OR COALESCE(length(country) > 100, FALSE)
              OR COALESCE(length(timezone) > 50, FALSE) THEN 'too_long' END AS load_reason
  FROM records WHERE reject_reason IS NULL
)"""

RECORD_SELECT_SQL = """response_id, batch_id, city_name, country, latitude, longitude, temperature,
       feels_like, humidity, pressure, windspeed, winddirection, visibility, uv_index, cloud_cover,
       weathercode, weather_description, sunrise, sunset, timezone, "timestamp", timestamp_utc"""

PARSE_RESPONSES_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT response_id, batch_id, city_key, status, ok, current_state, daily_state FROM classified
"""

ATTACH_LOCATION_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT response_id, batch_id, city_key, city_name, country, latitude, longitude, timezone FROM attached
"""

TRANSFORM_OBSERVATIONS_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT {RECORD_SELECT_SQL}, type_error FROM records WHERE reject_reason IS NULL
"""

TRANSFORM_REJECTS_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT response_id, batch_id, city_key, reject_reason AS reason FROM records
WHERE reject_reason IS NOT NULL
"""

DESCRIBE_WEATHER_CODE_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT response_id, weathercode, weather_description FROM records
WHERE current_state IN ('object', 'missing')
"""

SUN_TIMES_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT response_id, sunrise, sunset, sunrise_bad, sunset_bad FROM records
WHERE daily_state IN ('object', 'missing')
"""

OBSERVATION_TIMESTAMPS_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT response_id, "timestamp", timestamp_utc, time_source AS source FROM records
WHERE current_state IN ('object', 'missing')
"""

DAILY_UV_INDEX_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT response_id, uv_index, uv_bad FROM records WHERE daily_state IN ('object', 'missing')
"""

LOAD_OBSERVATIONS_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT response_id AS id, {RECORD_SELECT_SQL}, TIMESTAMP '2025-06-30 12:00:00' AS created_at
FROM validated WHERE load_reason IS NULL
"""

LOAD_COUNTS_SQL = f"""
WITH {DECODED_RESPONSES_CTE}, per_batch AS (
  SELECT batch_id, COUNT_IF(COALESCE(load_reason IS NULL, FALSE)) AS loaded_records,
         COUNT_IF(COALESCE(load_reason IS NOT NULL, FALSE)) AS failed_records, COUNT(*) AS total_records
  FROM validated GROUP BY batch_id
)
SELECT b.batch_id, COALESCE(p.loaded_records, 0) AS loaded_records,
       COALESCE(p.failed_records, 0) AS failed_records, COALESCE(p.total_records, 0) AS total_records
FROM (SELECT DISTINCT batch_id FROM api_responses) b LEFT JOIN per_batch p ON b.batch_id = p.batch_id
"""

RESPONSE_STAGES_CTE = f"""{DECODED_RESPONSES_CTE}, stages AS (
  SELECT c.response_id, c.batch_id,
    CASE WHEN NOT c.ok THEN 'fetch' WHEN a.response_id IS NULL THEN 'match'
         WHEN r.reject_reason IS NOT NULL THEN 'transform'
         WHEN v.load_reason IS NOT NULL THEN 'load' ELSE 'loaded' END AS stage,
    CASE WHEN NOT c.ok THEN CASE WHEN c.status IS NULL THEN 'no_response'
                                 WHEN c.status <> 200 THEN 'status_' || CAST(c.status AS VARCHAR)
                                 ELSE 'invalid_json' END
         WHEN a.response_id IS NULL THEN 'unknown_location'
         WHEN r.reject_reason IS NOT NULL THEN r.reject_reason
         ELSE v.load_reason END AS reason
  FROM classified c
  LEFT JOIN attached a ON c.response_id = a.response_id
  LEFT JOIN records r ON c.response_id = r.response_id
  LEFT JOIN validated v ON c.response_id = v.response_id
)"""

INGEST_RECONCILIATION_SQL = f"""
WITH {RESPONSE_STAGES_CTE}
SELECT batch_id, COUNT(*) AS responses,
       COUNT_IF(COALESCE(stage = 'fetch', FALSE)) AS fetch_failures, COUNT_IF(COALESCE(stage = 'match', FALSE)) AS unmatched,
       COUNT_IF(COALESCE(stage = 'transform', FALSE)) AS transform_rejects, COUNT_IF(COALESCE(stage = 'load', FALSE)) AS load_rejects,
       COUNT_IF(COALESCE(stage = 'loaded', FALSE)) AS loaded
FROM stages GROUP BY batch_id
"""

REJECT_SUMMARY_SQL = f"""
WITH {RESPONSE_STAGES_CTE}
SELECT batch_id, stage, reason, COUNT(*) AS count FROM stages
WHERE stage <> 'loaded' GROUP BY batch_id, stage, reason
"""

CURRENT_FROM_LANDING_SQL = f"""
WITH {DECODED_RESPONSES_CTE}, loaded AS (SELECT * FROM validated WHERE load_reason IS NULL)
SELECT city_name, country, latitude, longitude, temperature, feels_like, humidity, pressure,
       windspeed, winddirection, visibility, uv_index, cloud_cover, weather_description,
       "timestamp", timestamp_utc
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name
                               ORDER BY timestamp_utc DESC NULLS FIRST, response_id DESC) AS rn
  FROM loaded
) WHERE rn = 1
"""
