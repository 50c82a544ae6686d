"""Batch queries over the input topic: decoding, typing and reports.

Every function takes a session and a deployment folder (see
:mod:`tagstream.plans.tables`) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream import schemas, session, sinks
from tagstream.functions.series import DEFAULT_PATTERN
from tagstream.functions.time import window_end_of
from tagstream.operators import ingest, ordered, recovery, reports, series
from tagstream.plans import tables
from tagstream.sinks.batches import BatchTables


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_readings(tables.messages(spark, tables_dir))


def _points(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return series.typed_points(_readings(spark, tables_dir), pattern)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with the declared schema, each (topic, partition, offset) once."""
    return ingest.distinct_messages(tables.messages(spark, tables_dir))


def extract_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: payload text, the last Content-Type and X-Control-Stream-Type headers, and the message time."""
    return ingest.extract_envelope(tables.messages(spark, tables_dir))


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid CSV record of every message as a reading, keyed by (partition, offset, pos)."""
    return _readings(spark, tables_dir)


def rejected_readings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Null and unparsable payloads, and records without three fields or a valid step,
    written to a new quarantine table (``out``) and read back."""
    out = out or session.new_run_folder(spark, "quarantine")
    rejects = ingest.rejected_readings(tables.messages(spark, tables_dir))
    sinks.write_quarantine(rejects, out)
    return spark.read.schema(rejects.schema).parquet(out)


def recover_rejects_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Recover rejected readings that can be read without guessing, and return all that there are.

    Under ``out``, the tables ``recovered``, ``archive`` (the same readings in the archive's layout) and
    ``quarantine`` (rejects that stay) grow by what earlier runs didn't have. Read them with
    :class:`~tagstream.sinks.batches.BatchTables`; a run that fails leaves no trace there.
    """
    store = BatchTables(spark, out or session.new_run_folder(spark, "recovered"))
    run, key = store.finished() + 1, ["partition", "offset", "pos"]
    # Messages are decoded once; all that follows works on the rejects.
    rejects = session.written(ingest.rejected_readings(tables.messages(spark, tables_dir), carry=("event_time",)), "rejects")
    found = session.materialize(recovery.recovered_readings(rejects))
    new = session.materialize(found.join(store.read("recovered", found.schema), key, "left_anti"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    rejects = rejects.drop("event_time")
    for known in (store.read("quarantine", schemas.REJECT), found.where("reason = 'bad_timestamp'")):
        rejects = rejects.join(known.select(*(F.col(c).alias(f"_{c}") for c in key)), same, "left_anti")
    store.write(new, "recovered", run)
    store.write(series.archive_rows(new), "archive", run, *sinks.ARCHIVE_PARTITIONS)
    store.write(rejects, "quarantine", run)
    store.finish(run)
    return store.read("recovered", found.schema)


def with_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's UTC year and date of step, the archive's partition values."""
    return ingest.with_calendar(_readings(spark, tables_dir)).select(
        "partition", "offset", "pos", "step", "step_year", "step_date"
    )


def classify_series(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Each reading typed numeric, string or null from the first match of ``pattern`` in its name."""
    return _points(spark, tables_dir, pattern)


def numeric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of numeric series, values unchecked."""
    return series.numeric_series(_points(spark, tables_dir))


def string_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of string series."""
    return series.string_series(_points(spark, tables_dir))


def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading in the six-column date-partitioned archive shape."""
    return series.archive_rows(_readings(spark, tables_dir))


def header_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading in the five-column archive shape that keeps the two headers."""
    return series.header_archive_rows(_readings(spark, tables_dir))


def decode_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and UTC day: messages, empty payloads, readings and rejects by reason."""
    return reports.decode_quality_report(tables.messages(spark, tables_dir))


def reject_rate_by_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway: messages, CSV records, record rejects by reason, whole-message rejects and the reject rate."""
    return reports.reject_rate_by_gateway(tables.messages(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, late messages and readings a zero-delay watermark
    would drop. The per-message counts feed two branches (rows and offset
    blocks), so they are materialized once."""
    counts = session.materialize(
        reports.message_counts(tables.messages(spark, tables_dir)).select(
            "partition", "offset", "event_time", "readings"
        )
    )
    return reports.late_row_report_from_counts(counts)


def late_records(messages: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Keys of the messages whose minute had closed when they came, and the end of that minute."""
    times = session.materialize(messages.select(*ingest.MESSAGE_KEY, "timestamp").distinct())
    marked = ordered.with_running_max_before(times, "partition", "offset", "timestamp")
    marked = marked.withColumn("window_end", window_end_of(F.col("timestamp"), "1 minute"))
    closed = F.col("max_before") - F.expr(f"INTERVAL {delay}") >= F.col("window_end")
    return session.written(marked.where(closed).select(*ingest.MESSAGE_KEY, "window_end"), "late-messages")


def lateness_drop(spark: SparkSession, tables_dir: str, delay: str = "0 seconds") -> DataFrame:
    """Readings that survive an event-time watermark kept per topic
    partition, as the legacy publisher's source did: a reading is dropped
    when a message earlier in its partition had already passed the end of
    the reading's window by more than ``delay``. The batch counterpart of
    :func:`tagstream.streaming.runs.lateness_drop`, whose watermark spans all
    partitions and moves between micro-batches. Late messages are found from offsets and
    times alone; their list is written down and kept out of the decoding."""
    messages = tables.messages(spark, tables_dir)
    late = late_records(messages, delay).select(*ingest.MESSAGE_KEY)
    kept = ingest.distinct_messages(messages).join(late, ingest.MESSAGE_KEY, "left_anti")
    return series.typed_points(ingest.decode_readings(kept, deduplicate=False))


def clock_skew_by_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway: spread of message time minus reading step, readings ahead of their message, replayed history."""
    return reports.clock_skew_by_gateway(tables.messages(spark, tables_dir))


def message_redelivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads sent more than once at different offsets of a partition, with re-read row counts."""
    return reports.message_redelivery(tables.messages(spark, tables_dir))


def header_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header key and value seen, with the messages carrying it and how often keys repeat."""
    return reports.header_usage(tables.messages(spark, tables_dir))


def type_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of step and series type: readings and distinct series."""
    return reports.type_mix_daily(_readings(spark, tables_dir))


def numeric_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric series, each value text that is not a number, with its count."""
    return reports.numeric_parse_failures(series.numeric_series(_points(spark, tables_dir)))


def hot_series_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` series with most readings, with their share of all readings."""
    return reports.hot_series_report(_readings(spark, tables_dir), k)


def stale_series(
    spark: SparkSession, tables_dir: str, as_of: str | None = None, threshold: str = "15 minutes"
) -> DataFrame:
    """Each series' last reading, flagged stale when silent for ``threshold`` before ``as_of`` (default: the newest message)."""
    messages = tables.messages(spark, tables_dir)
    as_of_col = as_of if as_of is not None else messages.agg(F.max("timestamp")).scalar()
    return reports.stale_series(ingest.decode_readings(messages), as_of_col, threshold)


def approx_series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series per UTC day and gateway (HyperLogLog++, about 1% error)."""
    return reports.approx_series_cardinality(reports.keyed_readings(tables.messages(spark, tables_dir)))


def approx_skew_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: approximate median, 95th and 99th percentile of reading delay, to size the watermark."""
    return reports.approx_skew_quantiles(_readings(spark, tables_dir))


def string_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State changes per string series; the string readings feed three
    branches (rows, hour summaries, distinct values), so they are
    materialized once."""
    return reports.string_state_changes(session.materialize(series.string_series(_points(spark, tables_dir))))
