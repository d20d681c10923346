"""Reusable DataFrame operators. They take and return DataFrames and never collect data."""
