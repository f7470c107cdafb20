"""Screening of message bodies: is the body UTF-8 text holding exactly one JSON object?

Spark's JSON parser stops after the first value and ignores what follows, so
the body is parsed twice more, wrapped once as ``[body]`` and once as
``{"x": body}``. Text after the object cannot survive both wrappers: a
trailing ``]`` breaks the object wrapper and anything else breaks the array
wrapper. So a body without any ``]`` needs only the array wrapper. The body itself is then parsed once into a VARIANT for the
contract checks. Everything stays inside Catalyst expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_in_array(text: Column) -> Column:
    """The text parsed as the body of a JSON array: ``[text]``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def parse_in_object(text: Column) -> Column:
    """The text parsed as the value of a one-field JSON object."""
    return F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))


def is_json_object(value: Column) -> Column:
    """True when the binary body is valid UTF-8 holding one JSON object.

    Never null: a null body, invalid bytes, malformed JSON, trailing text,
    arrays, scalars and ``null`` all give false.
    """
    text = value.cast("string")
    wrapped = parse_in_array(text)
    first = F.variant_get(wrapped, "$[0]", "variant")
    second = F.variant_get(wrapped, "$[1]", "variant")
    ok = (
        value.isNotNull()
        & F.is_valid_utf8(text)
        & first.isNotNull()
        & second.isNull()
        & F.startswith(F.schema_of_variant(first), F.lit("OBJECT"))
        & parse_in_object(text).isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


def parse_body(value: Column) -> Column:
    """The body as a VARIANT (only meaningful where :func:`is_json_object` holds)."""
    return F.try_parse_json(value.cast("string"))


def field(body: Column, name: str) -> Column:
    """A top-level field of a parsed body as a VARIANT; SQL null when absent."""
    return F.variant_get(body, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; null when absent."""
    return F.schema_of_variant(value)
