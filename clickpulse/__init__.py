"""clickpulse: clickstream analytics on Spark.

Validates, routes and decodes JSON user events; counts them by type, user,
page and device; tracks per-window throughput, error rate and distinct users
(late arrivals included); and produces top-k lists, drill-down profiles, a
summary report, metric snapshots and a partitioned Parquet archive.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
DataFrame and Structured Streaming API.
"""

__version__ = "0.1.0"
