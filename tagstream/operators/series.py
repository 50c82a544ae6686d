"""Series classification and the two archive projections.

All are narrow projections or filters: no shuffle, and Catalyst pushes
them into the decoding stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.series import DEFAULT_PATTERN, NUMERIC, STRING, series_type
from tagstream.operators.ingest import with_calendar

POINT_KEY = ["partition", "offset", "pos"]


def classify_series(readings: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Add ``type``: numeric, string or null, from the first match of the
    name pattern. The value is never looked at."""
    return readings.withColumn("type", series_type(F.col("name"), pattern))


def typed_points(readings: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Readings in point shape, keyed by message position."""
    return classify_series(readings, pattern).select(
        *POINT_KEY, "step", "name", "type", "value", "event_time"
    )


def numeric_series(points: DataFrame) -> DataFrame:
    """Points of numeric series."""
    return points.where(F.col("type") == NUMERIC)


def string_series(points: DataFrame) -> DataFrame:
    """Points of string series."""
    return points.where(F.col("type") == STRING)


def archive_rows(readings: DataFrame) -> DataFrame:
    """Six-column archive shape: the value lands in ``tag_value`` and the
    headers are dropped. Typed, untyped, late and repeated readings all stay."""
    return with_calendar(readings).select(
        "step",
        "name",
        F.col("value").alias("tag_value"),
        "event_time",
        "step_year",
        "step_date",
    )


def header_archive_rows(readings: DataFrame) -> DataFrame:
    """Five-column archive shape that keeps the two known headers."""
    return readings.select(
        F.col("content_type").alias("contentType"),
        F.col("control_stream_type").alias("controlStreamType"),
        "step",
        "name",
        "value",
    )


def archive_as_readings(archive: DataFrame) -> DataFrame:
    """Archive rows seen as readings (``tag_value`` is the value), typed."""
    return archive.withColumnRenamed("tag_value", "value").withColumn("type", series_type(F.col("name")))
