"""Structured Streaming jobs over the message topic and the published feed.

One stream decodes every new message once and fills the archive and the quarantine; another keeps
the rollup. Each has its own checkpoint and restarts where it stopped. The operators are the
batch ones from :mod:`tagstream.operators`. Re-read records (equal topic, partition and offset)
are dropped however late they come, see :mod:`tagstream.sinks.batches`.

The rollup has a single event-time watermark, on the window end of the message timestamp,
attached before any filter so that untyped readings advance it too.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagstream import schemas, sinks
from tagstream.functions.time import interval_micros, window_end_of
from tagstream.operators import ingest, rollup, series, serving

DEFAULT_DELAY = "30 seconds"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def windowed_records(
    records: DataFrame, size: str = "1 minute", delay: str = DEFAULT_DELAY, deduplicate: bool = True
) -> DataFrame:
    """Records with ``window_end``, the end of the window holding their
    timestamp, carrying the query's only watermark; re-reads are dropped
    within it.

    A record is late exactly when its window has closed, for the
    de-duplication and the rollup alike, so no reading of an open window is
    lost. The watermark trails the newest window end by one window plus
    ``delay``: a window closes once a record at least ``delay`` into the
    next window has been seen.
    """
    size_delay = f"{interval_micros(size) + interval_micros(delay)} microseconds"
    windowed = records.withColumn("window_end", window_end_of(F.col("timestamp"), size)).withWatermark(
        "window_end", size_delay
    )
    return windowed.dropDuplicatesWithinWatermark(ingest.MESSAGE_KEY) if deduplicate else windowed


#: The tables that :func:`start_tables` can fill, with their schemas.
TABLES = {
    "messages": schemas.MESSAGE,
    "archive": schemas.ARCHIVE,
    "archive_bucketed": sinks.BUCKETED_SCHEMA,
    "quarantine": schemas.REJECT,
}


def rollup_stream(
    messages: DataFrame,
    size: str = "1 minute",
    delay: str = DEFAULT_DELAY,
    policy: str = "latest",
    deduplicate: bool = True,
) -> DataFrame:
    """Minute rollups of a message stream, each window emitted once after
    the watermark passes its end (append mode)."""
    records = windowed_records(messages, size, delay, deduplicate)
    readings = ingest.decode_readings(records, deduplicate=False, carry=("window_end",))
    return rollup.downsample(series.classify_series(readings), size, policy)


def start_downsample(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    size: str = "1 minute",
    delay: str = DEFAULT_DELAY,
    policy: str = "latest",
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Write the minute rollup stream (append mode) to Parquet at ``out_path``."""
    points = rollup_stream(messages, size, delay, policy)
    writer = (
        points.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def read_published_payloads(spark: SparkSession, publish_path: str) -> DataFrame:
    """Payload records published by :func:`publish_batch`, with their batch folder."""
    schema = "key binary, value binary, topic string, window_end timestamp, batch_no int, n_lines int, batch long"
    return spark.read.schema(schema).parquet(publish_path).select(
        "window_end", "batch_no", "n_lines", F.col("value").cast("string").alias("payload"), "batch"
    )


# Serving table ----------------------------------------------------------------


def _folded(base: DataFrame) -> int:
    """The last micro-batch of the update log that a base table holds."""
    first = base.select("folded").first() if "folded" in base.columns else None
    return first.folded if first else -1


# Late rows ---------------------------------------------------------------------


def start_taken_counts(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    size: str = "1 minute",
    delay: str = DEFAULT_DELAY,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Write how many typed readings each window of the rollup took in, once it has closed."""
    readings = ingest.decode_readings(windowed_records(messages, size, delay), deduplicate=False, carry=("window_end",))
    # Untyped readings stay in, as a filter on them could keep the watermark from advancing.
    counts = series.classify_series(readings).groupBy("window_end").agg(F.count("type").alias("taken"))
    writer = counts.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def late_rows(readings: DataFrame, taken: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per closed window, the typed readings that the rollup dropped as late: all that there are,
    such as those of the archive, less those that it took in (``taken``, of :func:`start_taken_counts`)."""
    typed = series.classify_series(readings).where("type is not null")
    every = typed.groupBy(window_end_of(F.col("event_time"), size).alias("window_end")).agg(F.count("*").alias("readings"))
    closed = taken.agg(F.max("window_end").alias("closed"))
    late = every.join(taken, "window_end", "left").withColumn("dropped", F.col("readings") - F.coalesce("taken", F.lit(0)))
    return late.where((F.col("dropped") > 0) & (F.col("window_end") <= closed.scalar())).select("window_end", "readings", "dropped")
