"""Comma-delimited exports with a header line, read as raw text.

Exports put ``\\N`` and ``""`` in fields and never quote, so the reader
turns quote handling off: every field comes back exactly as written,
spaces included.  Spark reads an empty field as null; since a delimited
file cannot hold a null, it is restored to empty text.

A row with more or fewer fields than the declared columns was damaged on
the way.  It fails the job by default; ``on_error="drop"`` leaves it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.functions.text import enforce

# Reader options for unquoted, untrimmed text.
RAW_TEXT_OPTIONS = {
    "sep": ",",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # Without this, rows are cut to the selected columns before their fields
    # can be counted.
    "columnPruning": "false",
    "columnNameOfCorruptRecord": "_damaged",
}


def _restore_empty(df: DataFrame, names) -> DataFrame:
    return df.select([F.coalesce(F.col(n), F.lit("")).alias(n) for n in names])


def _all_rows(spark: SparkSession, path: str, schema: T.StructType, header: bool) -> DataFrame:
    """Every row of the export; ``_damaged`` holds the line where its width is wrong."""
    return (spark.read.options(**RAW_TEXT_OPTIONS)
            .option("header", str(bool(header)).lower())
            .schema(T.StructType([*schema.fields, T.StructField("_damaged", T.StringType())]))
            .csv(path))


def _whole_rows(spark: SparkSession, path: str, schema: T.StructType, header: bool,
                on_error: str) -> DataFrame:
    """The export's rows that have exactly the declared columns."""
    return enforce(_all_rows(spark, path, schema, header), F.col("_damaged").isNull(), on_error,
                   "row width", F.col("_damaged"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = True, on_error: str = "fail") -> DataFrame:
    """Read a delimited export into the text columns of ``schema``.

    The schema is declared, never inferred; with ``header`` the first line of
    each file is skipped.  Fields bind by position.
    """
    return _restore_empty(_whole_rows(spark, path, schema, header, on_error), schema.fieldNames())


def mask_columns(schema: T.StructType, mask: str) -> list[str]:
    """Column names selected by a positional mask.

    Character ``i`` of the mask is ``1`` when zero-based column ``i`` is
    wanted; positions beyond the end of the mask count as ``0``.
    """
    if any(ch not in "01" for ch in mask):
        raise ValueError(f"mask may hold only 0 and 1: {mask!r}")
    names = schema.fieldNames()
    return [n for i, n in enumerate(names) if i < len(mask) and mask[i] == "1"]


def read_masked(spark: SparkSession, path: str, schema: T.StructType, mask: str,
                header: bool = True, on_error: str = "fail") -> DataFrame:
    """Read only the columns a positional mask selects, in file order.

    The full schema binds positions; only the masked columns, and the check
    of the row's width, leave the scan.
    """
    wanted = mask_columns(schema, mask)
    return _restore_empty(_whole_rows(spark, path, schema, header, on_error), wanted)


def split_by_width(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = True) -> tuple[DataFrame, DataFrame]:
    """An export's rows with the declared columns, and the lines set aside.

    Lines set aside come as written, with their number of fields.  Every line
    but the header is in exactly one of the two; blank lines hold no row.  The export is read once and
    stored in the checkpoint folder, from which both are taken.
    """
    rows = _all_rows(spark, path, schema, header).checkpoint()
    damaged = F.col("_damaged").isNotNull()
    aside = rows.filter(damaged).select(
        F.col("_damaged").alias("line"),
        F.size(F.split("_damaged", ",", -1)).cast("int").alias("n_fields"))
    return _restore_empty(rows.filter(~damaged), schema.fieldNames()), aside
