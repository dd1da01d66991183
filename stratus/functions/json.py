"""Reading landed JSON bodies through the VARIANT type.

A body is parsed once with ``try_parse_json``. Paths are then read with
``variant_get``: a missing key or index gives SQL NULL, while a JSON ``null``
gives a variant null, so the two can be told apart (the ingest rules treat them
differently in several places).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(body: Column | str) -> Column:
    """Parse a JSON text into a VARIANT; invalid or truncated JSON gives NULL."""
    return F.try_parse_json(body)


def at(v: Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT; SQL NULL when the path is missing."""
    return F.variant_get(v, path, "variant")


def is_object(value: Column) -> Column:
    """TRUE when a VARIANT value is a JSON object.

    Casting to a one-field struct succeeds for any object and only reads that
    field, so large objects are not walked.
    """
    return F.coalesce(F.try_variant_get(value, "$", "struct<probe: variant>").isNotNull(),
                      F.lit(False))


def json_kind_sql(x: str) -> str:
    """SQL text of :func:`json_kind` for the SQL expression ``x``."""
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN is_variant_null({x}) THEN 'null' "
        f"WHEN try_variant_get({x}, '$', 'struct<probe: variant>') IS NOT NULL THEN 'object' "
        f"WHEN startswith(schema_of_variant({x}), 'ARRAY') THEN 'array' "
        f"WHEN schema_of_variant({x}) = 'STRING' THEN 'string' "
        f"WHEN schema_of_variant({x}) = 'BOOLEAN' THEN 'boolean' "
        f"ELSE 'number' END"
    )


def section_state_sql(x: str) -> str:
    """SQL text of :func:`section_state` for the SQL expression ``x``."""
    return (
        f"CASE WHEN {x} IS NULL THEN 'missing' WHEN is_variant_null({x}) THEN 'null' "
        f"WHEN try_variant_get({x}, '$', 'struct<probe: variant>') IS NOT NULL THEN 'object' "
        f"ELSE 'other' END"
    )


def json_kind(value: Column | str) -> Column:
    """JSON type of a VARIANT value.

    One of 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL NULL
    when the value itself is missing. Objects are recognised without walking
    them; the schema of other values is a short type name. ``value`` may be a
    column name, which builds the expression in one step.
    """
    if isinstance(value, str):
        return F.expr(json_kind_sql(f"`{value}`"))
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(is_object(value), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def section_state(value: Column | str) -> Column:
    """State of a top-level section: 'object', 'missing', 'null' or 'other'."""
    if isinstance(value, str):
        return F.expr(section_state_sql(f"`{value}`"))
    kind = json_kind(value)
    return (
        F.when(kind.isNull(), F.lit("missing"))
        .when(kind == "object", F.lit("object"))
        .when(kind == "null", F.lit("null"))
        .otherwise(F.lit("other"))
    )
