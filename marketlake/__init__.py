"""marketlake: a Spark-native lake for marketplace sales data.

Raw extracts (buyers, merchants, products, category names, purchases,
purchase lines, payments, reviews, geo points) are ingested as all-text
tables, profiled, cleaned into typed tables, joined into a sales fact
table and summarised into reports.  Every step is a DataFrame
transformation built from Spark SQL expressions, so the same code runs
on a laptop and on a cluster.
"""

__all__ = ["session"]
