"""cantera: raw files to analysis-ready tables, built on Spark DataFrames.

Subpackages:

* ``sources``   - readers for the landed inputs (Parquet tables, CSV file drops, HTML pages).
* ``functions`` - Column-level helpers (names, dates, XML shredding, codes).
* ``operators`` - reusable DataFrame operators (latest-per-key, nesting, audits, components).
* ``plans``     - the warehouse, sales analytics, station ingestion and weather analytics.
* ``streaming`` - Structured Streaming versions of the ingests.
"""

__all__ = ["schemas", "storage", "jobs"]
