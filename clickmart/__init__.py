"""clickmart: web-shop clickstream analytics on Spark.

Flattens nested web events, builds session, transaction, item, funnel and
daily-metric tables, keeps them current with keyed incremental merges over
day-partitioned Parquet, checks their quality and answers revenue,
conversion, funnel, product, customer and traffic questions with built-in
DataFrame operations.
"""

__version__ = "0.1.0"
