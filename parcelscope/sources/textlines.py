"""Text-line exports: one line of text per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, path: str, columns=None, sep: str = " ",
                     mode: str = "errorifexists") -> None:
    """Write each row as one text line, its columns joined by ``sep``.

    With a single string column the text is written unchanged.  Null columns
    are skipped by the join, so callers validate first where that matters.
    Every task writes its own part file; nothing is gathered on one machine.
    An existing output folder is an error unless ``mode`` says otherwise.
    """
    columns = list(columns or df.columns)
    if len(columns) == 1:
        line = F.col(columns[0]).cast("string")
    else:
        line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text-line export back as a single ``line`` column."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
