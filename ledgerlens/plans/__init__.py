"""Named jobs: each reads the raw tables under a root folder and runs one report.

Every job is a function ``(spark, root) -> DataFrame``.  Reporting windows
default to the span of the extracts (2024-01 to 2025-12) and can be changed
through keyword arguments.
"""
