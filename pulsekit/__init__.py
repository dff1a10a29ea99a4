"""pulsekit: Spark-native analytics for keyed sensor telemetry.

Readings from a fleet of heart-rate monitors arrive as JSON messages on a
topic. The library decodes and validates them, scores data quality against
declarative rules, routes failures to a replayable dead-letter table, watches
each device for spikes, sustained anomalies and silence, evaluates alert rules
over metric series and produces summaries and period reports.

Every operator is a function from DataFrames (and parameters) to a DataFrame,
so the same logic runs in batch jobs and inside Structured Streaming.
"""

__version__ = "0.1.0"
