"""Column expressions shared by the operators."""

from parcelscope.functions.text import (
    MISSING,
    QUOTED_EMPTY,
    NUMBER_PATTERN,
    contains_missing,
    is_missing_marker,
    is_number,
    to_number,
    enforce,
)
from parcelscope.functions.cells import cell, has_cell
from parcelscope.functions.lines import field_array, field_count

__all__ = [
    "MISSING", "QUOTED_EMPTY", "NUMBER_PATTERN", "contains_missing",
    "is_missing_marker", "is_number", "to_number", "enforce", "cell", "has_cell",
    "field_array", "field_count",
]
