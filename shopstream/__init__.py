"""Real-time shop warehouse on Spark.

App log posts and database change entries become typed streams, daily active
devices, hourly revenue, coupon-abuse alerts and a searchable sale-detail index.
Every job is a DataFrame plan that runs in batch over tables or on Structured
Streaming; see README.md for the list of jobs.
"""

__all__ = ["session"]
