"""Readers and writers: landed inputs, response envelopes, the Parquet warehouse, JDBC."""
