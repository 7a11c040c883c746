"""shelfwatch: reading-programme analytics on Spark.

Raw check-in/check-out events become typed staging views, a deduplicated
session fact, a book dimension and a session-book bridge; those feed monthly
reader scores and rankings, daily branch reports, anomaly signals, pipeline
health reports and data-quality assertions.  Every step is a function from
DataFrames to a DataFrame built from Spark's own operators, so Catalyst plans
the whole chain and nothing passes through Python rows.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
