"""clicklens: click-log analytics on Spark.

Turns raw pipe-delimited click-log lines into typed hits, flags every hit as a
page view, unique visitor, visit, new IP or new customer, computes session
engagement (bounce rate, mean duration, mean depth), and moves hits between a
day-partitioned Parquet store, a legacy wide-column export and relational
sinks. Every step is a DataFrame or Structured Streaming transformation.
"""

__version__ = "0.1.0"
