"""The serving table: loading published lines, upserting points, retention.

The published feed is parsed back with one regular-expression pass per
payload. The upsert is a union followed by one aggregate on (name, step),
so it needs a single shuffle and partial aggregation collapses repeated
deliveries of a point before they leave the executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions import lines as lp
from tagstream.functions.time import utc_date_text, utc_timestamp
from tagstream.operators.ingest import distinct_messages
from tagstream.session import written

DEFAULT_RETENTION = "7 days"
# Delivery order of an update: record time, then position in the topic.
DELIVERY = ["record_time", "partition", "offset", "pos"]


def split_records(
    line_records: DataFrame, measurement: str = lp.DEFAULT_MEASUREMENT, *, deduplicate: bool = True
) -> DataFrame:
    """Published records with their ``lines``, each with its text and, if it parses, its valid part."""
    split = lp.payload_line_split_pattern(measurement)
    payload = F.col("value").cast("string")
    source = distinct_messages(line_records) if deduplicate else line_records
    return source.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        F.arrays_zip(
            F.regexp_extract_all(payload, F.lit(split), 1).alias("text"),
            F.regexp_extract_all(payload, F.lit(split), 2).alias("valid"),
        ).alias("lines"),
    )


def _non_empty_lines(records: DataFrame) -> DataFrame:
    return records.select(
        "partition",
        "offset",
        "record_time",
        F.posexplode(F.filter("lines", lambda x: x["text"] != F.lit(""))).alias("pos", "l"),
    )


def load_lines(
    line_records: DataFrame, measurement: str = lp.DEFAULT_MEASUREMENT, *, deduplicate: bool = True
) -> DataFrame:
    """Points parsed from published payload records, one per valid line.

    Lines start at the payload start or after a newline; a valid line may
    hold newlines inside its quoted value, an invalid one runs to the next
    newline and is skipped. ``pos`` numbers the non-empty lines of a record.
    Re-read records count once; ``deduplicate=False`` skips that step for
    consumers where a repeated update is harmless (the newest delivery wins).
    """
    return points_of(split_records(line_records, measurement, deduplicate=deduplicate), measurement)


def points_of(records: DataFrame, measurement: str = lp.DEFAULT_MEASUREMENT) -> DataFrame:
    """The points of records already split into lines; see :func:`load_lines`."""
    pattern = lp.line_pattern(measurement)
    parsed = _non_empty_lines(records).where(F.col("l.valid") != "")
    line = F.col("l.valid")
    return parsed.select(
        "partition",
        "offset",
        "pos",
        "record_time",
        lp.nanos_to_timestamp(F.regexp_extract(line, pattern, 4)).alias("step"),
        lp.unescape_name(F.regexp_extract(line, pattern, 1)).alias("name"),
        lp.unescape_value(F.regexp_extract(line, pattern, 3)).alias("value"),
        lp.nanos_to_timestamp(F.regexp_extract(line, pattern, 2)).alias("event_time"),
    )


def line_skips(line_records: DataFrame, measurement: str = lp.DEFAULT_MEASUREMENT) -> DataFrame:
    """Per record: non-empty lines and how many of them were skipped as
    invalid. Computed on the line array of each record, without a shuffle."""
    return skips_of(split_records(line_records, measurement))


def skips_of(records: DataFrame) -> DataFrame:
    """The counts of :func:`line_skips` for records already split into lines."""
    non_empty = F.filter("lines", lambda x: x["text"] != F.lit(""))
    return records.select(
        "partition",
        "offset",
        "record_time",
        F.coalesce(F.size(non_empty).cast("bigint"), F.lit(0)).alias("lines"),
        F.coalesce(F.size(F.filter(non_empty, lambda x: x["valid"] == F.lit(""))).cast("bigint"), F.lit(0)).alias("skipped"),
    )


def redelivered_payloads(line_records: DataFrame, measurement: str = lp.DEFAULT_MEASUREMENT) -> DataFrame:
    """Payloads that a topic holds in two or more records, whatever their partitions.

    Payloads are compared by their SHA-256; blank ones don't count. Only the
    first delivery of each is split into lines, for its number of valid lines
    and their latest step.
    """
    records = distinct_messages(line_records)
    groups = records.where(F.col("value").cast("string").rlike(r"\S")).groupBy("topic", F.sha2("value", 256).alias("digest")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.count("*").alias("deliveries"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    repeated = written(
        groups.where("deliveries > 1").select(
            "topic",
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
            "deliveries",
            "first_time",
            "last_time",
        ),
        "redelivered",
    )
    first = repeated.select("topic", F.col("first_partition").alias("partition"), F.col("first_offset").alias("offset"))
    firsts = records.join(first, ["topic", "partition", "offset"], "left_semi")
    firsts = split_records(firsts, measurement, deduplicate=False)
    pattern = lp.line_pattern(measurement)
    valid = F.filter("lines", lambda x: x["valid"] != "")
    steps = F.transform(valid, lambda x: lp.nanos_to_timestamp(F.regexp_extract(x["valid"], pattern, 4)))
    facts = firsts.select(
        "topic",
        F.col("partition").alias("first_partition"),
        F.col("offset").alias("first_offset"),
        F.size(valid).cast("bigint").alias("lines"),
        F.array_max(steps).alias("window_end"),
    )
    return repeated.join(facts, ["topic", "first_partition", "first_offset"]).select(
        "topic", "first_partition", "first_offset", "deliveries", "first_time", "last_time", "lines", "window_end"
    )


def _ranked(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Current rows and updates with one delivery key; current rows rank
    below every update. A current table that kept the key of the update it
    came from (``_delivery``) keeps that rank, which makes repeated and
    reordered upserts give the same table."""
    if "_delivery" in current.columns:
        cur = current.select("name", "step", "value", "event_time", "_delivery")
    else:
        cur = current.select(
            "name",
            "step",
            "value",
            "event_time",
            F.lit(None).cast(_delivery_type()).alias("_delivery"),
        )
    upd = updates.select("name", "step", "value", "event_time", F.struct(*DELIVERY).alias("_delivery"))
    return cur.unionByName(upd)


def _delivery_type() -> str:
    return "struct<record_time:timestamp,partition:int,offset:bigint,pos:int>"


def upsert_state(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The upsert keeping each point's winning delivery key in ``_delivery``,
    the form a compacted serving base keeps so that later updates still
    order correctly against it."""
    ranked = _ranked(current, updates)
    # A null key (a current row) sorts below every update in max_by's order,
    # so it is replaced by ordering with a flag first.
    order = F.struct(F.col("_delivery").isNotNull().alias("u"), F.col("_delivery").alias("d"))
    merged = ranked.groupBy("name", "step").agg(
        F.max_by(F.struct("value", "event_time", "_delivery"), order).alias("w")
    )
    return merged.select("step", "name", "w.value", "w.event_time", "w._delivery")


def newest_updates(updates: DataFrame) -> DataFrame:
    """The update of each (name, step) that was delivered last."""
    newest = updates.groupBy("name", "step").agg(F.max_by(F.struct("value", "event_time"), F.struct(*DELIVERY)).alias("w"))
    return newest.select("step", "name", "w.value", "w.event_time")


def upsert_points(current: DataFrame, updates: DataFrame) -> DataFrame:
    """One point per (name, step) in either input: the update with the
    greatest (record_time, partition, offset, pos) where the feed holds the
    key, else the current row. Applying the same updates again changes nothing."""
    return upsert_state(current, updates).select("step", "name", "value", "event_time")


def retention_bound(as_of: Column | str, period: str = DEFAULT_RETENTION) -> Column:
    """The oldest step kept: ``as_of - period``."""
    as_of_col = utc_timestamp(as_of) if isinstance(as_of, str) else as_of
    return as_of_col - F.expr(f"INTERVAL {period}")


def apply_retention(points: DataFrame, as_of: Column | str, period: str = DEFAULT_RETENTION) -> DataFrame:
    """Keep the points with ``step >= as_of - period`` (inclusive; later
    points stay). On a table laid out by ``step_date`` the same bound on
    the date prunes whole folders; on flat files it reaches the Parquet
    row-group statistics as a pushed filter."""
    bound = retention_bound(as_of, period)
    kept = points.where(F.col("step") >= bound)
    if "step_date" in points.columns:
        kept = kept.where(F.col("step_date") >= utc_date_text(bound))
    return kept
