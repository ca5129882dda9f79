"""wardflow: hospital-operations ELT on Apache Spark.

CSV feeds land under ``landing/<entity>/``, are loaded as text into a raw
layer, cleaned into typed harmonized tables, published unchanged into
analytics dimensions and facts, and summarised by reports.  Every step is a
DataFrame transformation, so the same rule serves a batch rebuild and a
Structured Streaming job that only touches newly arrived rows.
"""

__version__ = "0.1.0"
