"""Batch speed-layer queries: minute rollups, line export and payloads.

In batch every reading counts, however late its message: nothing is
dropped by a watermark, which is how backfills should run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream import session, sinks
from tagstream.functions.series import NUMERIC
from tagstream.functions.time import window_end_of
from tagstream.operators import export, ingest, reports, rollup, series
from tagstream.plans import tables, topic

ROLLUP_COLUMNS = ["step", "name", "type", "value", "mean", "event_time"]


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.typed_points(ingest.decode_readings(tables.messages(spark, tables_dir)))


def window_average(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    """Mean of each numeric series per window on message time, as Java double text, with the count of values."""
    return rollup.window_average(series.numeric_series(_points(spark, tables_dir)), size)


def window_last_latest(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    """Value with the greatest step of each string series per window."""
    return rollup.window_last_latest(series.string_series(_points(spark, tables_dir)), size)


def window_last_arrival(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    """The legacy arrival-order last value of each string series per window."""
    return rollup.window_last_arrival(series.string_series(_points(spark, tables_dir)), size)


def union_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric average points and string last-value points as one point stream."""
    points = _points(spark, tables_dir)
    return rollup.union_rollups(
        rollup.window_average(series.numeric_series(points)),
        rollup.window_last_latest(series.string_series(points)),
    )


def minute_points(spark: SparkSession, tables_dir: str, policy: str = "latest") -> DataFrame:
    """The minute rollup of the whole message table as one aggregate."""
    return rollup.downsample(_points(spark, tables_dir), "1 minute", policy)


def downsample_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per typed series and minute over the whole message table: mean or latest value."""
    return minute_points(spark, tables_dir).select(*ROLLUP_COLUMNS)


def downsample_minute_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute rollup with the legacy arrival-order rule for string series."""
    return minute_points(spark, tables_dir, "arrival").select(*ROLLUP_COLUMNS)


def rollup_gaps(spark: SparkSession, tables_dir: str, min_missing: int = 5) -> DataFrame:
    """Gaps in each series' minute points; the points feed two branches
    (rows and day summaries), so they are materialized once."""
    points = session.materialize(minute_points(spark, tables_dir).select("name", "step"))
    return reports.rollup_gaps(points, min_missing)


# Export ---------------------------------------------------------------------

# Reference SQL (DuckDB) for the line export and disjoint packing of the
# serving table's points.
_NS = "CAST(CAST(epoch_ms({c}) AS HUGEINT) * 1000000 AS VARCHAR)"
_LINE = (
    "'tags,name=' || regexp_replace(name, '([,= ])', '\\\\\\1', 'g') || ' event_time=' || "
    + _NS.format(c="event_time")
    + " || ',tag_value=\"' || {value} || '\" ' || "
    + _NS.format(c="step")
)
POINT_LINES_SQL = (
    "SELECT name, step, "
    + _LINE.format(value="replace(replace(value, '\\', '\\\\'), '\"', '\\\"')")
    + " AS line FROM served_points"
)
POINT_LINES_LEGACY_SQL = (
    "SELECT name, step, "
    + _LINE.format(value="replace(replace(value, '\"', '\\\"'), '\\', '\\\\')")
    + " AS line FROM served_points"
)
BATCH_LINES_SQL = (
    "WITH l AS (SELECT to_timestamp(((epoch_us(step) - 1000) // 60000000 + 1) * 60) AS window_end, "
    + _LINE.format(value="replace(replace(value, '\\', '\\\\'), '\"', '\\\"')")
    + " AS line FROM served_points), "
    "n AS (SELECT window_end, line, (row_number() OVER (PARTITION BY window_end ORDER BY line) - 1) // 1024 AS b FROM l) "
    "SELECT window_end, 0 AS shard, CAST(b AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS n_lines, "
    "string_agg(line, chr(10) ORDER BY line) AS payload FROM n GROUP BY window_end, b"
)


def export_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table's points as line-protocol lines with correct escaping."""
    return export.export_point_lines(tables.served(spark, tables_dir))


def export_point_lines_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table's points as lines with the legacy quote-before-backslash escaping."""
    return export.export_point_lines(tables.served(spark, tables_dir), legacy_escape=True)


def export_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded reading as a full-resolution line, message time and step kept apart."""
    return export.export_raw_lines(ingest.decode_readings(tables.messages(spark, tables_dir)))


def _served_lines(spark: SparkSession, tables_dir: str, legacy_escape: bool = False) -> DataFrame:
    served = tables.served(spark, tables_dir)
    return export.with_point_lines(served, legacy_escape=legacy_escape).withColumn(
        "window_end", export.point_window_end(F.col("step"))
    )


def batch_lines(spark: SparkSession, tables_dir: str, max_lines: int = 1024, shards: int = 1) -> DataFrame:
    """The serving table's lines packed into disjoint sorted payloads of at most ``max_lines`` per window."""
    return export.batch_lines(_served_lines(spark, tables_dir), max_lines, shards)


def batch_lines_cumulative(spark: SparkSession, tables_dir: str, max_lines: int = 1024) -> DataFrame:
    """The serving table's lines in the legacy cumulative payloads, each line after a newline."""
    return export.batch_lines_cumulative(_served_lines(spark, tables_dir), max_lines)


def publish_payloads(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    *,
    kafka_servers: str | None = None,
    topic: str = "telegraf",
    acks: str = "-1",
) -> DataFrame:
    """Publish the payloads of the serving table's lines and return the
    records as written (one per payload)."""
    payloads = export.batch_lines(_served_lines(spark, tables_dir))
    if kafka_servers:
        sinks.publish_payloads(payloads, kafka_servers=kafka_servers, topic=topic, acks=acks)
        return sinks.payload_records(payloads, topic).select("window_end", "batch_no", "value")
    out = out or session.new_run_folder(spark, "published")
    sinks.publish_payloads(payloads, path=out, batch_id=0, topic=topic)
    return sinks.read_published(spark, out).select("window_end", "batch_no", "value")


def _rollup_payloads(points: DataFrame, legacy: bool, cumulative: bool) -> DataFrame:
    lines = export.with_point_lines(points, legacy_escape=legacy).withColumn("window_end", F.col("step"))
    if cumulative:
        return export.batch_lines_cumulative(lines)
    return export.batch_lines(lines).drop("shard")


def rollup_publish_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Messages to minute rollups, lines and payloads, in batch.

    Rejected records go to ``<out>/quarantine``; payload records to
    ``<out>/published``. Returns the payloads as published.
    """
    out = out or session.new_run_folder(spark, "rollup-publish")
    items = _decoded_once(spark, tables_dir)
    sinks.write_quarantine(items.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), f"{out}/quarantine")
    readings = items.where(F.col("reason").isNull() & F.col("pos").isNotNull()).select(*ingest.READING_COLUMNS)
    points = rollup.downsample(series.typed_points(readings))
    payloads = _rollup_payloads(points, legacy=False, cumulative=False)
    return _publish_and_read(spark, payloads, f"{out}/published")


def rollup_publish_legacy(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The batch speed layer in the legacy publisher's output form: arrival
    last values, legacy escaping, cumulative payloads with leading newlines."""
    out = out or session.new_run_folder(spark, "rollup-publish-legacy")
    messages = tables.messages(spark, tables_dir)
    points = rollup.downsample(series.typed_points(ingest.decode_readings(messages)), policy="arrival")
    payloads = _rollup_payloads(points, legacy=True, cumulative=True)
    return _publish_and_read(spark, payloads, f"{out}/published")


def late_correction_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Minute points that a live rollup published without their late readings, beside the right ones.

    Only messages of minutes with a late message are decoded. The right points are published
    again as payloads under ``<out>/published``.
    """
    out = out or session.new_run_folder(spark, "late-correction")
    messages = tables.messages(spark, tables_dir)
    late = topic.late_records(messages)
    windowed = ingest.distinct_messages(messages).withColumn("window_end", window_end_of(F.col("timestamp"), "1 minute"))
    windowed = windowed.join(late.select("window_end").distinct(), "window_end", "left_semi")
    flagged = windowed.join(late.select(*ingest.MESSAGE_KEY, F.lit(True).alias("late")), ingest.MESSAGE_KEY, "left")
    readings = ingest.decode_readings(flagged, deduplicate=False, carry=("window_end", "late"))
    readings = session.materialize(series.classify_series(readings).where("type is not null"))

    key = ["name", "step"]
    counts = readings.where("late").groupBy("name", F.col("window_end").alias("step")).agg(F.count("*").alias("late_readings"))
    live = rollup.downsample(readings.where("late is null")).select(*key, F.col("value").alias("live_value"), F.col("mean").alias("live_mean"))
    points = session.materialize(rollup.downsample(readings).join(counts, key).join(live, key, "left"))
    _publish_and_read(spark, _rollup_payloads(points.select("step", "name", "value", "event_time"), legacy=False, cumulative=False), f"{out}/published")
    text = lambda column: F.when(F.col("type") != NUMERIC, F.col(column)).alias(column)
    return points.select(*key, "type", "late_readings", text("value"), text("live_value"), "mean", "live_mean")


REJECT_COLUMNS = ["partition", "offset", "pos", "reason", "raw"]


def _decoded_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record and reject of the message table, decoded once and
    materialized, for jobs that write the quarantine and use the readings."""
    messages = tables.messages(spark, tables_dir)
    env = ingest.envelope(ingest.distinct_messages(messages))
    return session.materialize(ingest.decoded_items(env))


def _publish_and_read(spark: SparkSession, payloads: DataFrame, path: str) -> DataFrame:
    records = payloads.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.lit("telegraf").alias("topic"),
        "window_end",
        "batch_no",
        "n_lines",
    )
    records.write.mode("overwrite").parquet(f"{path}/batch=0")
    back = spark.read.schema(
        "key binary, value binary, topic string, window_end timestamp, batch_no int, n_lines int"
    ).parquet(f"{path}/batch=0")
    return back.select("window_end", "batch_no", "n_lines", F.col("value").cast("string").alias("payload"))
