"""Operators for preparing training text: filtering, de-duplicating,
decontaminating, mixing and encoding documents, pages and conversations.

Each operator is a function from DataFrames to DataFrames; ``queries``
applies them to a folder of Parquet tables.
"""
