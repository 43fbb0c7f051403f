"""Coordinate cells: the text prefix used to match positions to places.

Positions match a place when the first five characters of both latitude
and longitude agree.  The cell is a text prefix, not a rounded number:
``51.3397`` becomes ``51.33``, ``9.9937`` becomes ``9.993`` and
``-73.985`` becomes ``-73.9``.  Keeping text also keeps trailing zeros that
a trip through a double would lose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_WIDTH = 5


def cell(c, width: int = CELL_WIDTH) -> Column:
    """The first ``width`` characters of a coordinate text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, width)


def has_cell(c, width: int = CELL_WIDTH) -> Column:
    """True when the coordinate text is long enough to have a full cell."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.length(c) >= width, F.lit(False))
