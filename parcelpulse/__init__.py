"""Delivery reliability analytics on Spark.

Turns messy ERP delivery exports into a typed, de-duplicated deliveries table and
computes first-attempt and on-time-in-full rates, failure hotspots, root causes,
lead times, failure cost and the return of fixing failures, as DataFrame
operators, batch jobs and Structured Streaming jobs.
"""

__version__ = "0.1.0"
