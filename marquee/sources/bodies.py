"""Stored response bodies: JSON objects and UTF-8 text.

Bodies are parsed on the executors with built-in expressions; malformed
bodies give NULL fields and a ``valid`` flag instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Variant type names of JSON values that fit each requested column type.
_FITS = {"bigint": ["BIGINT"], "double": ["BIGINT", "DOUBLE"], "string": ["STRING"], "boolean": ["BOOLEAN"]}


def _as_text(df: DataFrame, column: str):
    c = F.col(column)
    return c.cast("string") if df.schema[column].dataType.simpleString() == "binary" else c


def json_members(df: DataFrame, column: str, members: dict[str, str]) -> DataFrame:
    """Add typed columns for top-level members of a JSON object body, plus ``valid``.

    A member is NULL when the body is NULL, not JSON, not an object, lacks the
    member, or holds a value of another type (``1.5`` for a bigint member).
    """
    parsed = F.try_parse_json(_as_text(df, column))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    out = {}
    for name, kind in members.items():
        value = F.variant_get(parsed, f"$.{name}", "variant")
        fits = F.schema_of_variant(value).isin(_FITS[kind])
        out[name] = F.when(is_object & fits, F.try_variant_get(parsed, f"$.{name}", kind))
    out["valid"] = is_object
    return df.withColumns(out)


def utf8_bodies(df: DataFrame, column: str) -> DataFrame:
    """Decode a body as UTF-8 text without parsing markup; invalid bytes give NULL."""
    return df.withColumn(column, F.try_validate_utf8(_as_text(df, column)))
