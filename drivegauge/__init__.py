"""Analytics for storage-device telemetry on Apache Spark.

Provides column expressions (``functions``), DataFrame transformations (``operators``), readers and
writers (``sources``), batch jobs (``plans``), streaming jobs (``streaming``) and predefined queries
over a data directory (``queries``).
"""

__version__ = "0.1.0"
