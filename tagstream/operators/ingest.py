"""Decoding of input messages: envelope, CSV records, readings and rejects.

Every function maps a DataFrame to a DataFrame with built-in expressions,
so the same code runs in batch and in Structured Streaming, inside
whole-stage codegen, with no Python evaluation. A message's records are
exploded in place on the executor that read it; no shuffle is involved.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions import csv
from tagstream.functions.time import utc_date_text, utc_year
from tagstream.session import written

MESSAGE_KEY = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: rows equal in (topic, partition, offset) are
    re-reads of one record and are taken once.

    Of a table read from files, only keys and hashes of row positions are
    shuffled: the least hash of each repeated key is written down, and its other
    rows are filtered out of the scan. Any other input is shuffled whole.
    """
    try:
        placed = messages.withColumn("_place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:  # rows that come from no file have no position
        return messages.dropDuplicates(MESSAGE_KEY)
    keys = placed.groupBy(*(F.col(c).alias(f"_{c}") for c in MESSAGE_KEY))
    repeated = keys.agg(F.min("_place").alias("_first"), F.count("*").alias("_rows")).where("_rows > 1").drop("_rows")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MESSAGE_KEY))
    rows = placed.join(written(repeated, "repeated-messages"), same, "left")
    kept = rows.where(F.col("_first").isNull() | (F.col("_place") == F.col("_first"))).select(*messages.columns)
    # Decoding is slow for the bytes it reads, and a split may hold no row group or a large one. So a table
    # of few splits is dealt evenly over several tasks per core.
    tasks = 4 * messages.sparkSession.sparkContext.defaultParallelism
    return kept.repartition(tasks, *MESSAGE_KEY) if messages.select("offset").rdd.getNumPartitions() < tasks else kept


def utf8_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def header_value(headers: Column, key: str) -> Column:
    """Text of the last header whose key is exactly ``key``; null if absent
    or null-valued. A header list, not a map: keys can repeat."""
    last = F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(key)), F.lit(-1))
    return utf8_text(last["value"])


def envelope(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Message columns plus payload text, the two known headers and event
    time; ``carry`` names extra message columns to keep."""
    return messages.select(
        *carry,
        "topic",
        "partition",
        "offset",
        F.col("key"),
        header_value(F.col("headers"), "Content-Type").alias("content_type"),
        header_value(F.col("headers"), "X-Control-Stream-Type").alias("control_stream_type"),
        utf8_text(F.col("value")).alias("payload"),
        F.col("timestamp").alias("event_time"),
    )


def extract_envelope(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset, headers, payload, event time."""
    return envelope(distinct_messages(messages)).select(
        "partition", "offset", "content_type", "control_stream_type", "payload", "event_time"
    )


def _message_item(reason: str, raw: Column) -> Column:
    return F.struct(
        F.lit(None).cast("int").alias("pos"),
        F.lit(reason).alias("reason"),
        F.lit(None).cast("timestamp").alias("step"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("value"),
        raw.cast("string").alias("raw"),
    )


def decode_items(payload: Column) -> Column:
    """One struct per CSV record of the payload: ``pos``, ``reason`` (null
    for a valid reading), ``step``, ``name``, ``value`` and ``raw`` text. A
    null or unparsable payload gives one message-level item (null ``pos``).

    The record work is a chain of array transforms, each reading only the
    fields of the previous one, so every regular expression runs once per
    record. Exploding this expression directly also keeps Catalyst from
    pushing a filter on the items below the explode, where it would
    evaluate the same expressions a second time.
    """
    records = F.transform(
        csv.split_records(payload),
        lambda r, i: F.struct(i.alias("pos"), r.alias("raw"), csv.split_fields(r).alias("fields")),
    )
    fields = F.transform(
        records,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            x["raw"].alias("raw"),
            (F.size(x["fields"]) >= 3).alias("three"),
            F.get(x["fields"], 0).alias("f0"),
            F.get(x["fields"], 1).alias("f1"),
            F.get(x["fields"], 2).alias("f2"),
        ),
    )
    unquoted = F.transform(
        fields,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            x["raw"].alias("raw"),
            x["three"].alias("three"),
            csv.parse_instant(csv.unquote(x["f0"])).alias("step"),
            csv.unquote(x["f1"]).alias("name"),
            csv.unquote(x["f2"]).alias("value"),
        ),
    )
    items = F.transform(
        unquoted,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            F.when(~x["three"], F.lit("too_few_fields"))
            .when(x["step"].isNull(), F.lit("bad_timestamp"))
            .alias("reason"),
            x["step"].alias("step"),
            x["name"].alias("name"),
            x["value"].alias("value"),
            x["raw"].alias("raw"),
        ),
    )
    return (
        F.when(payload.isNull(), F.array(_message_item("null_payload", F.lit(None))))
        .when(~csv.payload_is_csv(payload), F.array(_message_item("bad_csv", payload)))
        .otherwise(items)
    )


def decoded_items(env: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per CSV record, or per message rejected whole, of enveloped
    messages (see :func:`decode_items`). The payload is not carried across
    the explode."""
    keep = ["topic", "partition", "offset", "key", "content_type", "control_stream_type", "event_time", *carry]
    return env.select(*keep, F.explode(decode_items(F.col("payload"))).alias("item")).select(
        *keep, "item.pos", "item.reason", "item.step", "item.name", "item.value", "item.raw"
    )


def readings_from_envelope(env: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Readings, keeping the message's topic and key for reports."""
    return decoded_items(env, carry).where(F.col("reason").isNull() & F.col("pos").isNotNull())


READING_COLUMNS = [
    "partition",
    "offset",
    "pos",
    "content_type",
    "control_stream_type",
    "step",
    "name",
    "value",
    "event_time",
]


def decode_readings(
    messages: DataFrame, *, deduplicate: bool = True, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One reading per valid CSV record of each message.

    A record yields a reading when it has at least three fields and field 0
    is an ISO instant with a Z; name and value are fields 1 and 2,
    untrimmed. A quote error voids the whole payload. ``pos`` is the
    record's zero-based index in the payload. ``carry`` keeps extra
    message columns on every reading.
    """
    source = distinct_messages(messages) if deduplicate else messages
    return readings_from_envelope(envelope(source, carry), carry).select(*READING_COLUMNS, *carry)


def reject_items(payload: Column) -> Column:
    """The items of :func:`decode_items` that are no readings, as ``pos``, ``reason`` and ``raw``.

    Names and values aren't read, and readings are left out before the array is exploded."""
    records = F.transform(
        csv.split_records(payload), lambda r, i: F.struct(i.alias("pos"), r.alias("raw"), csv.split_fields(r).alias("fields"))
    )
    items = F.transform(
        records,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            F.when(F.size(x["fields"]) < 3, F.lit("too_few_fields"))
            .when(csv.parse_instant(csv.unquote(F.get(x["fields"], 0))).isNull(), F.lit("bad_timestamp"))
            .alias("reason"),
            x["raw"].alias("raw"),
        ),
    )

    def whole(reason: str, raw: Column) -> Column:
        return F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.lit(reason).alias("reason"), raw.cast("string").alias("raw")))

    return (
        F.when(payload.isNull(), whole("null_payload", F.lit(None)))
        .when(~csv.payload_is_csv(payload), whole("bad_csv", payload))
        .otherwise(F.filter(items, lambda x: x["reason"].isNotNull()))
    )


def rejected_readings(messages: DataFrame, *, deduplicate: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Quarantine rows for what decoding drops.

    ``null_payload`` and ``bad_csv`` apply to a whole message (null ``pos``);
    ``too_few_fields`` and ``bad_timestamp`` to one record. With the readings
    of the same message they cover every record position exactly once.
    ``carry`` keeps columns of :func:`envelope` on every row.
    """
    source = distinct_messages(messages) if deduplicate else messages
    items = envelope(source).select("partition", "offset", *carry, F.explode(reject_items(F.col("payload"))).alias("item"))
    return items.select("partition", "offset", "item.pos", "item.reason", "item.raw", *carry)


def record_reasons(payload: Column) -> Column:
    """The reject reason of each record of the payload (null for a valid
    reading), or one message-level reason; the same rules as
    :func:`decode_items` without building the readings."""
    fields = F.transform(csv.split_records(payload), lambda r: csv.split_fields(r))
    checked = F.transform(
        fields,
        lambda f: F.struct(
            (F.size(f) >= 3).alias("three"), csv.parse_instant(csv.unquote(F.get(f, 0))).isNotNull().alias("ok")
        ),
    )
    reasons = F.transform(
        checked,
        lambda x: F.when(~x["three"], F.lit("too_few_fields")).when(~x["ok"], F.lit("bad_timestamp")),
    )
    return (
        F.when(payload.isNull(), F.array(F.lit("null_payload")))
        .when(~csv.payload_is_csv(payload), F.array(F.lit("bad_csv")))
        .otherwise(reasons)
    )


def decode_counts(env: DataFrame) -> DataFrame:
    """Per message, counts of readings and of each reject reason, computed
    on the record array without exploding it (no extra rows, no shuffle)."""
    items = F.col("_items")

    def count(pred) -> Column:
        return F.size(F.filter(items, pred)).cast("bigint")

    reasons = env.withColumn("_items", record_reasons(F.col("payload")))
    return reasons.select(
        *env.columns,
        count(lambda r: r.isNull()).alias("readings"),
        count(lambda r: r == F.lit("too_few_fields")).alias("too_few_fields"),
        count(lambda r: r == F.lit("bad_timestamp")).alias("bad_timestamp"),
        count(lambda r: r == F.lit("null_payload")).alias("null_payload"),
        count(lambda r: r == F.lit("bad_csv")).alias("bad_csv"),
    )


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add the UTC year and ``yyyy-MM-dd`` date of ``step``: the archive's
    partition values, independent of the session time zone."""
    return readings.withColumn("step_year", utc_year(F.col("step"))).withColumn(
        "step_date", utc_date_text(F.col("step"))
    )


def gateway(key: Column) -> Column:
    """The gateway id of a message: its key as UTF-8, null when unkeyed."""
    return utf8_text(key)
