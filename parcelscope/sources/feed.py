"""Tables and the reading feed.

The feed is an unbounded, replayable stream of received lines
(``seq``, ``arrival_ts``, ``line``).  It is read from a landing folder of
files, so a restarted query resumes exactly where its checkpoint says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.schemas import FEED_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the line feed as a stream with the fixed feed schema.

    ``max_files_per_trigger`` bounds each micro-batch, which keeps batch
    sizes steady when a backlog builds up.
    """
    reader = spark.readStream.format(fmt).schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)
