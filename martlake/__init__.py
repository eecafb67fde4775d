"""martlake: a retail warehouse on Spark.

Database change records and app behaviour logs go in; rule-driven dimension
tables, trade and traffic facts, event-time window summaries and reports come
out. Every job is a DataFrame plan, shared by batch and Structured Streaming.
"""

__all__ = ["session", "schemas"]
