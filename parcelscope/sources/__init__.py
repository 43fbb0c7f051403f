"""Readers and writers for the shipment data."""

from parcelscope.sources.delimited import read_delimited, read_masked, mask_columns
from parcelscope.sources.documents import read_documents, query_documents, append_documents
from parcelscope.sources.textlines import write_text_lines, read_text_lines
from parcelscope.sources.feed import read_feed, read_table

__all__ = [
    "read_delimited", "read_masked", "mask_columns", "read_documents",
    "query_documents", "append_documents", "write_text_lines", "read_text_lines",
    "read_feed", "read_table",
]
