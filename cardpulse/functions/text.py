"""Byte and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_lossy(binary: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def utf8_lossy_or_empty(binary: Column) -> Column:
    """As :func:`utf8_lossy`, with an empty string for a missing body."""
    return F.coalesce(utf8_lossy(binary), F.lit(""))
