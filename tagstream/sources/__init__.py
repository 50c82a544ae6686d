"""Readers of the job's inputs, batch or streaming, always with declared schemas.

The input topic can be read from Kafka or from Parquet files holding
records in the same shape (a topic dump). Tables are read with their
declared schema so that ``step_date`` stays text and nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream import schemas


def _split(path: str) -> tuple[str, str | None]:
    """A folder to stream from, plus a file-name filter when ``path`` is one file."""
    if path.endswith(".parquet") and os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages of the input topic dumped to Parquet, as a batch DataFrame."""
    return read_table(spark, path, schemas.MESSAGE)


def read_messages_kafka(
    spark: SparkSession,
    kafka_servers: str,
    topic: str = "time-series",
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """A range of the input topic read from Kafka in batch, for backfills,
    in the same message shape (headers included)."""
    df = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", kafka_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .option("includeHeaders", "true")
        .load()
    )
    return df.select(*[F.col(f.name) for f in schemas.MESSAGE.fields])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The long-term archive. On a ``step_year=/step_date=`` folder layout,
    filters on ``step_date`` prune folders; on a flat file they are pushed
    to the Parquet row-group statistics."""
    return read_table(spark, path, schemas.ARCHIVE)


def read_served(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SERVED)


def stream_messages(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka_servers: str | None = None,
    topic: str = "time-series",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The input topic as a stream.

    With ``kafka_servers`` it subscribes to ``topic`` with headers, starting
    from the earliest record when the checkpoint has no progress yet. With
    ``path`` it reads Parquet files of records in the same shape, each file
    taken once and tracked in the checkpoint. Either way a restarted query
    resumes from its checkpoint without losing or repeating records.
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", "true")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select(*[F.col(f.name) for f in schemas.MESSAGE.fields])
    if path is None:
        raise ValueError("give a path or kafka_servers")
    return _stream_files(spark, path, schemas.MESSAGE, max_files_per_trigger)


def stream_line_records(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka_servers: str | None = None,
    topic: str = "telegraf",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of the published line-protocol topic as a stream."""
    if kafka_servers:
        return stream_messages(spark, kafka_servers=kafka_servers, topic=topic)
    return _stream_files(spark, path, schemas.MESSAGE, max_files_per_trigger)


def _stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    folder, only = _split(path)
    reader = spark.readStream.schema(schema)
    if only:
        reader = reader.option("pathGlobFilter", only)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
