"""Public-transit delay analytics on Apache Spark.

Realtime feeds are parsed into events, aggregated into one-minute route delays and loaded into a
date-partitioned warehouse used by reports, checks and models.
"""

__version__ = "0.1.0"
