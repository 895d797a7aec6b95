"""Readers and writers: Parquet tables, the genre CSV, JDBC sources and sinks."""
