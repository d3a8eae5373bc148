"""Ingestion library: validate, reshape and load report messages and warehouse
tables into keyed wide-column serving tables, on Spark DataFrames, SQL and
Structured Streaming."""

__version__ = "0.1.0"
