"""Readers and writers: object stores, flat files, Parquet tables and the catalog."""
