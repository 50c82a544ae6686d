"""tagstream: sensor tag streams on Spark.

Decodes CSV tag readings from a message topic, quarantines malformed
input, archives every reading as date-partitioned Parquet, classifies
series by name, rolls them up into event-time windows, publishes the
points as batched line protocol and loads that feed into a serving table.
The same DataFrame operators serve batch and Structured Streaming.
"""
