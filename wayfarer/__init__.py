"""wayfarer: a Spark-native data lake for traveller arrival records.

Parses code lists, stages raw sources, builds a star schema, checks data
quality and answers analytical questions, all as Spark DataFrame jobs.
"""

__all__ = ["schemas"]
