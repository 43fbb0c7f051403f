"""Splitting feed lines into fields.

A feed line is split at every comma, with no quote handling, and trailing
empty fields are removed -- the behaviour of Java's ``String.split``.  An
empty line therefore has no fields at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_array(line) -> Column:
    """The line's fields as an array, trailing empty fields removed."""
    line = F.col(line) if isinstance(line, str) else line
    # Trailing commas only: a trailing carriage return stays a (non-empty)
    # last field.
    stripped = F.rtrim(line, F.lit(","))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1))


def field_count(line) -> Column:
    """Number of fields in the line, as :func:`field_array` splits it."""
    return F.size(field_array(line))
