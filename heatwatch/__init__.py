"""Building heat monitoring on Apache Spark.

Sensor readings arrive as JSON messages (Kafka records or JSON Lines files).
They are validated, matched to the building footprint that strictly contains
them, summarised per building in 10-minute event-time windows, and windows
whose running average passes a threshold raise latched alerts.  Every job is a
DataFrame-to-DataFrame function so that batch runs and Structured Streaming
runs share one implementation.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
