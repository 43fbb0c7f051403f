"""Document collections of known locations.

A collection is any Spark data source that holds one document per row;
JSON Lines is the default.  Documents are read with a declared schema, so
an absent field reads as null and text comes back byte for byte.  Queries
are equality filters that Spark pushes into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.schemas import DOCUMENT_SCHEMA


def read_documents(spark: SparkSession, path: str,
                   schema: T.StructType = DOCUMENT_SCHEMA, fmt: str = "json",
                   options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a document collection with a fixed schema of fields."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "json":
        # Keep text exactly: no primitive-to-string coercion surprises and no
        # multi-line records.
        reader = reader.option("multiLine", "false").option("mode", "PERMISSIVE")
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def query_documents(spark: SparkSession, path: str, query: Mapping[str, str],
                    schema: T.StructType = DOCUMENT_SCHEMA, fmt: str = "json",
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """Read only the documents whose fields equal every value of ``query``.

    Comparison is exact (case and spaces matter) and an absent field never
    matches.  The filter is pushed into the source scan.
    """
    df = read_documents(spark, path, schema, fmt, options)
    for field, value in query.items():
        if field not in schema.fieldNames():
            raise ValueError(f"query field {field!r} is not in the document schema")
        df = df.filter(F.col(field) == F.lit(value))
    return df


def append_documents(df: DataFrame, path: str, fmt: str = "json",
                     options: Mapping[str, str] | None = None) -> None:
    """Append rows to a collection as documents; a null becomes an absent field.

    Appending never updates: writing the same rows twice stores them twice.
    """
    writer = df.write.format(fmt).mode("append")
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "true")
    if options:
        writer = writer.options(**options)
    writer.save(path)
