"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["api_responses", "basic_responses", "cities_config", "default_locations",
          "weather_data", "weather_legacy", "roster_responses", "roster_fallback", "embeddings"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return ("f", float(f"{float(v):.12g}"))
    return ("v", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    cols = table.column_names
    return cols, [tuple(r[c] for c in cols) for r in table.to_pylist()]


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def diff(df, tables_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when the DataFrame equals the SQL result (as a multiset, or in order); else a message."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if len(s_rows) != len(d_rows):
        return f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in s_rows]
        b = [tuple(_norm(v) for v in r) for r in d_rows]
    else:
        a, b = normalised(s_rows), normalised(d_rows)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
    return None
