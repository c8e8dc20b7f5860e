"""Readers and writers: Parquet tables, topic records, catalog text and table sinks."""
