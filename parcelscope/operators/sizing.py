"""Broadcasting a join side only after measuring it.

A side is broadcast when a measured row count and text size stay within
bounds; otherwise it remains an ordinary join input and Spark shuffles it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bounds for broadcasting one side of a join.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only if a measured size check allows it.

    The check is one distributed aggregate -- row count and text bytes,
    combined per partition -- so no task gathers the rows themselves.  Above
    either bound the side stays a normal join input and Spark shuffles it.
    Streaming DataFrames are never broadcast by this helper.
    """
    if df.isStreaming:
        return df, False
    size = F.coalesce(F.sum(F.octet_length(F.concat_ws("\u0001", *[
        F.col(c).cast("string") for c in df.columns]))), F.lit(0))
    n, nbytes = df.agg(F.count(F.lit(1)), size).first()
    if n <= max_rows and nbytes <= max_bytes:
        return F.broadcast(df), True
    return df, False


__all__ = ["BROADCAST_MAX_ROWS", "BROADCAST_MAX_BYTES", "bounded_broadcast"]
