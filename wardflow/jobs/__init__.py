"""Runnable jobs: each takes a session and the folder holding the raw tables.

The raw tables are Parquet files named after their entity (``billing.parquet``
and so on) with the entity's text columns followed by ``src_file``,
``src_line`` and ``landed_at``.  Reports read the analytics layer, which for
a folder of raw tables is the lenient cleaning rule followed by the publish
rule; both are projections, so Spark fuses them into the scan.
"""
