"""Readers and writers: delivered feed files, cleaned Parquet and the stored table."""
