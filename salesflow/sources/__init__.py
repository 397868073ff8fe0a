"""Readers for customer CSV files, fixed-width sales files and the Parquet tables."""
