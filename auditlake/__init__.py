"""Convert gzipped JSON audit logs to flat Parquet tables and analyse them with PySpark."""

__version__ = "0.1.0"
