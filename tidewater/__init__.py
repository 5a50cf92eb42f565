"""tidewater: order reporting, user ingestion and dataset hand-off jobs on Apache Spark.

Every operator is an ordinary DataFrame function that Catalyst plans and
Spark runs across the cluster; the jobs in :mod:`tidewater.plans` compose
them, and :mod:`tidewater.streaming` runs the same work incrementally with
Structured Streaming.
"""

__version__ = "0.1.0"
