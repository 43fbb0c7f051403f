"""Parsing the reading feed: text lines into the 23 reading fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.lines import field_array
from parcelscope.functions.text import enforce
from parcelscope.schemas import READING_FIELDS

N_FIELDS = len(READING_FIELDS)


def parse_lines(feed: DataFrame, on_error: str = "fail", line_col: str = "line",
                keep=("seq", "arrival_ts")) -> DataFrame:
    """Split each feed line into the 23 text fields of a reading.

    Lines split at every comma with no quote handling; trailing empty
    fields are removed; a line left with fewer than 23 fields is malformed
    (fail by default, or drop).  Extra fields are ignored and field text is
    kept exactly.  Works on batch and streaming feeds alike.
    """
    parts = feed.select(*keep, field_array(line_col).alias("_fields"))
    checked = enforce(parts, F.size("_fields") >= N_FIELDS, on_error,
                      "feed line (fewer than 23 fields)", F.col(keep[0]) if keep else None)
    return checked.select(*keep, *[
        F.col("_fields").getItem(i).alias(name) for i, name in enumerate(READING_FIELDS)
    ])


def short_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Feed lines too short to be a reading, with their field count.

    Together with :func:`parse_lines` under ``on_error="drop"`` every line
    lands in exactly one of the two outputs.
    """
    n = F.size(field_array(line_col)).cast("int")
    return (feed.select("seq", "arrival_ts", line_col, n.alias("n_fields"))
            .filter(F.col("n_fields") < N_FIELDS))
