"""Readers and writers: Parquet tables, delimited text, versioned outputs and saved models."""
