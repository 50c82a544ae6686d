"""Declared schemas of every table the jobs read or write.

Nothing is ever inferred: sources are read with these schemas so that a
missing or retyped column fails fast instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

HEADER = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# A record of the input topic, in the shape Spark's Kafka source returns it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("headers", T.ArrayType(HEADER, True), True),
    ]
)

# The long-term store of decoded readings, partitioned by step_year, step_date.
ARCHIVE = T.StructType(
    [
        T.StructField("step", T.TimestampType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("tag_value", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("step_year", T.IntegerType(), True),
        T.StructField("step_date", T.StringType(), True),
    ]
)

# The alternative archive shape that keeps the two known headers.
HEADER_ARCHIVE = T.StructType(
    [
        T.StructField("contentType", T.StringType(), True),
        T.StructField("controlStreamType", T.StringType(), True),
        T.StructField("step", T.TimestampType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# The serving table: one point per series and time.
SERVED = T.StructType(
    [
        T.StructField("step", T.TimestampType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

# What decoding drops: a whole message (null ``pos``) or one of its records.
REJECT = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("raw", T.StringType(), True),
    ]
)

# A point update of the published feed, with its place in the topic.
UPDATE = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("record_time", T.TimestampType(), True),
        T.StructField("step", T.TimestampType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

ARCHIVE_COLUMNS = [f.name for f in ARCHIVE.fields]
SERVED_COLUMNS = [f.name for f in SERVED.fields]
POINT_COLUMNS = ["step", "name", "type", "value", "event_time"]
