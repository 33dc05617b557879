"""A sales warehouse on Spark: CSV exports to staging, a Data Vault, marts and reports."""

__version__ = "0.1.0"
