"""Readers for landed inputs: Parquet exports, CSV file drops and HTML pages."""
