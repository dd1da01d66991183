"""Text functions: location keys, decimal text and ISO renderings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def city_key(name: Column | str) -> Column:
    """Location key of a city name: lower-cased, each U+0020 space turned into '_'.

    Nothing is trimmed and no Unicode normalisation is applied, so tabs stay and
    composed and decomposed spellings give different keys.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.replace(F.lower(col), F.lit(" "), F.lit("_"))


def shortest_decimal_text(x: Column) -> Column:
    """Shortest decimal text of a double that reads back as the same value.

    Plain notation with at least one digit after the point (2.0, -0.1278).
    Spark's own rendering switches to scientific notation below 1e-3 and from
    1e7. For small values the point is then moved in the text, so no digit is
    lost; large ones are rendered through an exact decimal.
    """
    s = x.cast("string")
    digits = F.regexp_replace(F.regexp_replace(s, r"E.*|[-.]", ""), "0+$", "")
    zeros = F.regexp_extract(s, r"E-(\d+)", 1).try_cast("int") - 1
    small = F.concat(F.when(x < 0, "-").otherwise(""), F.lit("0."), F.repeat(F.lit("0"), zeros), digits)
    large = F.regexp_replace(F.regexp_replace(s.try_cast("decimal(38,10)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(s.contains("E-"), small).when(s.contains("E"), large).otherwise(s)


def iso_instant_text(ts: Column) -> Column:
    """An instant as ISO text in UTC with '+00:00', the fraction only when nonzero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(whole, F.coalesce(frac, F.lit("")), F.lit("+00:00"))


def iso_wall_text(ts: Column) -> Column:
    """A wall clock as ISO text without offset, the fraction only when nonzero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.concat(whole, F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
