"""clickpulse: e-commerce clickstream analytics on Spark.

Events are validated and enriched at ingest, decoded from the event log,
counted per product in tumbling, hopping and record-anchored sliding windows,
grouped into gap-based sessions, and tracked for user presence. Stored metric
history is merged with set-based upserts, and the leaderboard, history,
session and dashboard reads are lazy DataFrames. Every job is a DataFrame
transformation, so the same code serves batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
