"""Operational reports over the message topic, the archive and the serving table.

Each report is one or two aggregations with partial (map-side) combining.
Counts that belong to a message are computed on the message's record
array, so reports over decode quality never explode payloads into rows.
Order-dependent figures use the bounded two-level walks of
:mod:`tagstream.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream import session
from tagstream.functions.numbers import is_double_literal, parse_double
from tagstream.functions.series import series_type
from tagstream.functions.time import ms_between, utc_date_text, utc_timestamp, window_end_of
from tagstream.operators import ingest
from tagstream.operators.ordered import with_previous, with_running_max_before

HOUR = "1 hour"


def _hour_bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))


def _day_bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))


def keyed_readings(messages: DataFrame) -> DataFrame:
    """Readings with their message's gateway (key as UTF-8)."""
    env = ingest.envelope(ingest.distinct_messages(messages))
    return ingest.readings_from_envelope(env).withColumn("gateway", ingest.gateway(F.col("key")))


def message_counts(messages: DataFrame) -> DataFrame:
    """One row per message with its decode counts (see :func:`ingest.decode_counts`)."""
    return ingest.decode_counts(ingest.envelope(ingest.distinct_messages(messages)))


# Message topic -------------------------------------------------------------


def decode_quality_report(messages: DataFrame) -> DataFrame:
    """Per partition and UTC day of message time: messages, empty payloads, readings, rejects by reason."""
    counts = message_counts(messages)
    return counts.groupBy("partition", utc_date_text(F.col("event_time")).alias("day")).agg(
        F.count("*").alias("messages"),
        F.count(F.when(F.col("payload") == "", 1)).alias("empty_payloads"),
        F.sum("readings").alias("readings"),
        F.sum("null_payload").alias("null_payload"),
        F.sum("bad_csv").alias("bad_csv"),
        F.sum("too_few_fields").alias("too_few_fields"),
        F.sum("bad_timestamp").alias("bad_timestamp"),
    )


def reject_rate_by_gateway(messages: DataFrame) -> DataFrame:
    """Per gateway: messages, records, record rejects, whole-message rejects and the reject rate."""
    counts = message_counts(messages).withColumn("gateway", ingest.gateway(F.col("key")))
    agg = counts.groupBy("gateway").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("readings") + F.col("too_few_fields") + F.col("bad_timestamp")).alias("records"),
        F.sum("too_few_fields").alias("too_few_fields"),
        F.sum("bad_timestamp").alias("bad_timestamp"),
        F.sum(F.col("null_payload") + F.col("bad_csv")).alias("bad_messages"),
    )
    rejected = F.col("too_few_fields") + F.col("bad_timestamp")
    return agg.withColumn(
        "reject_rate", F.when(F.col("records") > 0, rejected.cast("double") / F.col("records"))
    )


def late_messages(messages: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per message: its partition's high mark (greatest earlier timestamp by
    offset), whether it is late, by how much, and whether a zero-delay
    per-partition watermark would already have closed its window."""
    counts = message_counts(messages).select("partition", "offset", "event_time", "readings")
    return late_messages_from_counts(counts, size)


def late_messages_from_counts(counts: DataFrame, size: str = "1 minute") -> DataFrame:
    """:func:`late_messages` over per-message (partition, offset, event_time, readings)."""
    marked = with_running_max_before(counts, "partition", "offset", "event_time")
    high = F.col("max_before")
    return marked.select(
        "partition",
        "offset",
        "event_time",
        "readings",
        high.alias("high_mark"),
        F.coalesce(F.col("event_time") < high, F.lit(False)).alias("late"),
        F.when(F.col("event_time") < high, (F.unix_micros(high) - F.unix_micros("event_time")) / 1000)
        .cast("bigint")
        .alias("lateness_ms"),
        F.coalesce(high >= window_end_of(F.col("event_time"), size), F.lit(False)).alias("droppable"),
    )


def late_row_report(messages: DataFrame) -> DataFrame:
    """Per partition: messages, late messages, greatest lateness, readings and droppable readings."""
    counts = message_counts(messages).select("partition", "offset", "event_time", "readings")
    return late_row_report_from_counts(counts)


def late_row_report_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`late_row_report` over per-message counts."""
    late = late_messages_from_counts(counts)
    return late.groupBy("partition").agg(
        F.count("*").alias("messages"),
        F.count(F.when(F.col("late"), 1)).alias("late_messages"),
        F.coalesce(F.max("lateness_ms"), F.lit(0)).cast("bigint").alias("max_lateness_ms"),
        F.sum("readings").alias("readings"),
        F.sum(F.when(F.col("droppable"), F.col("readings")).otherwise(0)).alias("droppable_readings"),
    )


def clock_skew_by_gateway(messages: DataFrame) -> DataFrame:
    """Per gateway: readings and the spread of message time minus step, in milliseconds."""
    r = keyed_readings(messages).withColumn("skew", ms_between(F.col("event_time"), F.col("step")))
    return r.groupBy("gateway").agg(
        F.count("*").alias("readings"),
        F.min("skew").alias("min_skew_ms"),
        F.max("skew").alias("max_skew_ms"),
        F.avg("skew").alias("avg_skew_ms"),
        F.count(F.when(F.col("skew") < 0, 1)).alias("ahead"),
        F.count(F.when(F.col("skew") > 3_600_000, 1)).alias("old"),
    )


def message_redelivery(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with equal partition, key and payload.

    Payloads are compared by their SHA-256, so none is shuffled. Rows are
    counted per message first (re-reads), then messages per payload, so a
    payload that a gateway repeats all day is no hot key.
    """
    rows = (
        messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("partition", "key", F.sha2("value", 256).alias("digest"), "topic", "offset")
        .agg(F.count("*").alias("rows"), F.max("timestamp").alias("timestamp"))
    )
    groups = rows.groupBy("partition", "key", "digest").agg(
        F.count("*").alias("copies"),
        (F.sum("rows") - F.count("*")).alias("reread_rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / 1000)
        .cast("bigint")
        .alias("span_ms"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "partition", "first_offset", "last_offset", "copies", "reread_rows", "span_ms"
    )


def header_usage(messages: DataFrame) -> DataFrame:
    """Every header key and value seen, with message and occurrence counts.

    Per-message facts (first occurrence of a pair, repeated key) are
    computed on the message's own header list, so one aggregate suffices.
    """
    m = ingest.distinct_messages(messages).select("headers")
    entries = m.select(
        "headers", F.posexplode("headers").alias("i", "h")
    ).where(F.size("headers") > 0)
    key = F.col("h.key")
    val = F.col("h.value")
    same_key = F.size(F.filter("headers", lambda x: x["key"].eqNullSafe(key)))
    earlier = F.slice("headers", F.lit(1), F.col("i"))
    seen_before = F.when(
        F.col("i") > 0, F.exists(earlier, lambda x: x["key"].eqNullSafe(key) & ingest.utf8_text(x["value"]).eqNullSafe(ingest.utf8_text(val)))
    ).otherwise(F.lit(False))
    facts = entries.select(
        key.alias("header_key"),
        ingest.utf8_text(val).alias("header_value"),
        (~seen_before).alias("first"),
        (same_key > 1).alias("repeated_key"),
    )
    return facts.groupBy("header_key", "header_value").agg(
        F.count(F.when(F.col("first"), 1)).alias("messages"),
        F.count("*").alias("occurrences"),
        F.count(F.when(F.col("first") & F.col("repeated_key"), 1)).alias("repeated"),
    )


def type_mix_daily(readings: DataFrame) -> DataFrame:
    """Per UTC day of step and type (null included): readings and distinct names."""
    typed = readings.withColumn("type", series_type(F.col("name")))
    return typed.groupBy(utc_date_text(F.col("step")).alias("step_date"), "type").agg(
        F.count("*").alias("readings"), F.countDistinct("name").alias("series")
    )


def numeric_parse_failures(numeric_points: DataFrame) -> DataFrame:
    """Per numeric series and failing value text: how many readings carry it."""
    bad = numeric_points.where(~is_double_literal(F.col("value")))
    return bad.groupBy("name", "value").agg(F.count("*").alias("failures"))


def hot_series_report(readings: DataFrame, k: int = 10) -> DataFrame:
    """Top-k series by readings. Each task keeps only its k best names
    (``orderBy().limit()`` plans a top-k merge), so nothing large is gathered.
    The per-name counts feed both the total and the ranking, so they are
    materialized once."""
    counts = session.materialize(readings.groupBy("name").agg(F.count("*").alias("readings")))
    total = counts.agg(F.sum("readings")).scalar()
    top = counts.orderBy(F.col("readings").desc(), F.col("name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("name").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "name",
        "readings",
        (F.col("readings") / total).alias("share"),
        series_type(F.col("name")).alias("type"),
    )


def stale_series(
    readings: DataFrame, as_of: Column | str, threshold: str = "15 minutes"
) -> DataFrame:
    """Per series: type, readings, last event time and step, and whether it is silent past ``threshold``."""
    as_of_col = utc_timestamp(as_of) if isinstance(as_of, str) else as_of
    agg = readings.groupBy("name").agg(
        F.count("*").alias("readings"),
        F.max("event_time").alias("last_event_time"),
        F.max("step").alias("last_step"),
    )
    return agg.select(
        "name",
        series_type(F.col("name")).alias("type"),
        "readings",
        "last_event_time",
        "last_step",
        (F.col("last_event_time") < as_of_col - F.expr(f"INTERVAL {threshold}")).alias("stale"),
    )


def approx_series_cardinality(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per day and gateway."""
    return keyed.groupBy(utc_date_text(F.col("event_time")).alias("day"), "gateway").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("series")
    )


def approx_skew_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per partition: readings and approximate 50th, 95th and 99th percentile of delay."""
    d = readings.withColumn("delay", ms_between(F.col("event_time"), F.col("step")))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    agg = d.groupBy("partition").agg(F.count("*").alias("readings"), q.alias("q"))
    return agg.select(
        "partition",
        "readings",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def string_state_changes(string_points: DataFrame) -> DataFrame:
    """State changes of each string series between consecutive readings by step.

    Consecutive readings are found per (name, hour of step) and stitched
    across hours, so a busy series never sits in one task.
    """
    order = ["step", "event_time", "partition", "offset", "pos"]
    prev = with_previous(string_points, ["name"], _hour_bucket(F.col("step")), order, ["value"])
    changed = F.col("prev_value").isNotNull() & (F.col("value") != F.col("prev_value"))
    per_name = prev.groupBy("name").agg(
        F.count("*").alias("readings"),
        F.count(F.when(changed, 1)).alias("changes"),
        F.min_by("value", F.struct(*order)).alias("first_value"),
        F.max_by("value", F.struct(*order)).alias("last_value"),
    )
    distinct = (
        string_points.groupBy("name", "value")
        .agg(F.lit(1).alias("_one"))
        .groupBy("name")
        .agg(F.count("*").alias("distinct_values"))
    )
    return per_name.join(distinct, "name").select(
        "name", "readings", "changes", "distinct_values", "first_value", "last_value"
    )


def rollup_gaps(points: DataFrame, min_missing: int = 5, size_minutes: int = 1) -> DataFrame:
    """Runs of at least ``min_missing`` absent minute points between two
    present points of a series."""
    prev = with_previous(points.select("name", "step"), ["name"], _day_bucket(F.col("step")), ["step"], ["step"])
    minutes = (F.unix_micros("step") - F.unix_micros("prev_step")) / F.lit(60_000_000 * size_minutes)
    gaps = prev.where(F.col("prev_step").isNotNull()).withColumn("missing", (minutes - 1).cast("bigint"))
    step = F.expr(f"INTERVAL {size_minutes} MINUTES")
    return gaps.where(F.col("missing") >= min_missing).select(
        "name",
        (F.col("prev_step") + step).alias("gap_from"),
        (F.col("step") - step).alias("gap_to"),
        "missing",
    )


# Archive --------------------------------------------------------------------


def archive_partition_stats(archive: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Per date partition: rows, distinct rows, series, time bounds, late rows.

    Exact repeats are collapsed first (one shuffle by full row), which also
    gives the distinct-row count; the second aggregate runs on the
    collapsed rows.
    """
    cols = ["step", "name", "tag_value", "event_time", "step_year", "step_date"]
    late = F.col("event_time") - F.col("step") > F.expr(f"INTERVAL {late_after}")
    rows = archive.groupBy(*cols).agg(F.count("*").alias("n"))
    return rows.groupBy("step_year", "step_date").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.countDistinct("name").alias("series"),
        F.min("step").alias("min_step"),
        F.max("step").alias("max_step"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_rows"),
    )


def series_inventory(archive: DataFrame) -> DataFrame:
    """Per archived series: type, rows, step bounds, days and numeric share."""
    agg = archive.groupBy("name").agg(
        F.count("*").alias("rows"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.countDistinct("step_date").alias("days"),
        F.avg(is_double_literal(F.col("tag_value")).cast("double")).alias("numeric_share"),
    )
    return agg.select(
        "name", series_type(F.col("name")).alias("type"), "rows", "first_step", "last_step", "days", "numeric_share"
    )


_UNICODE_EDGE_SPACE = r"\A\p{IsWhite_Space}++|\p{IsWhite_Space}++\z"


def normal_name(name: Column) -> Column:
    """Name without surrounding Unicode white space, each character lower-cased on its own.

    So a final sigma stays like any other, and a dotted capital I is one letter."""
    trimmed = F.replace(F.regexp_replace(name, _UNICODE_EDGE_SPACE, ""), F.lit("\u0130"), F.lit("i"))
    return F.array_join(F.transform(F.split(trimmed, ""), F.lower), "")


def series_name_collisions(archive: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) shared by two or more exact names."""
    per_name = archive.groupBy("name").agg(F.count("*").alias("rows"))
    groups = per_name.groupBy(normal_name(F.col("name")).alias("normal")).agg(
        F.count("*").alias("variants"),
        F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("rows").alias("rows"),
    )
    return groups.where(F.col("variants") >= 2)


def approx_value_quantiles(archive_points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per numeric series and day: counted values and approximate quartiles (NaN left out)."""
    x = parse_double(F.col("value"))
    vals = archive_points.where(F.col("type") == "numeric").withColumn("x", x).where(
        F.col("x").isNotNull() & ~F.isnan("x")
    )
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy)
    agg = vals.groupBy("name", "step_date").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select(
        "name", "step_date", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


# Serving table --------------------------------------------------------------


def serving_cardinality_daily(served: DataFrame) -> DataFrame:
    """Per UTC day of step: points, distinct series and new series."""
    day = utc_date_text(F.col("step"))
    daily = served.groupBy(day.alias("day")).agg(
        F.count("*").alias("points"), F.countDistinct("name").alias("series")
    )
    first_days = (
        served.groupBy("name")
        .agg(F.min("step").alias("first"))
        .groupBy(utc_date_text(F.col("first")).alias("day"))
        .agg(F.count("*").alias("new_series"))
    )
    return daily.join(first_days, "day", "left").select(
        "day", "points", "series", F.coalesce("new_series", F.lit(0)).cast("bigint").alias("new_series")
    )


def serving_hourly_stats(served: DataFrame) -> DataFrame:
    """Per series and hour: counts, numeric min, max (NaN ignored), mean, first and last value."""
    x = parse_double(F.col("value"))
    hour = window_end_of(F.col("step"), HOUR) - F.expr("INTERVAL 1 HOUR")
    d = served.withColumn("x", x).withColumn("hour", hour)
    finite = F.when(~F.isnan("x"), F.col("x"))
    return d.groupBy("name", "hour").agg(
        F.count("*").alias("points"),
        F.count("x").alias("num_points"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        F.avg("x").alias("mean_value"),
        F.min_by("value", "step").alias("first_value"),
        F.max_by("value", "step").alias("last_value"),
    )


def serving_latest_value(served: DataFrame) -> DataFrame:
    """Per series: the point with the latest step and the number of points."""
    agg = served.groupBy("name").agg(
        F.max_by(F.struct("step", "value", "event_time"), "step").alias("p"),
        F.count("*").alias("points"),
    )
    return agg.select("name", "p.step", "p.value", "p.event_time", "points")


def cumulative_payload_lines(loaded: DataFrame) -> DataFrame:
    """Per distinct loaded point: copies, records holding it and its first and last record time."""
    return loaded.groupBy("name", "step", "value", "event_time").agg(
        F.count("*").alias("copies"),
        F.countDistinct("partition", "offset").alias("records"),
        F.min("record_time").alias("first_record_time"),
        F.max("record_time").alias("last_record_time"),
    )
