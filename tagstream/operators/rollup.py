"""Downsampling of series into event-time windows.

Numeric series roll up to the mean of the values that parse as Java
double literals; string series to their last value. Windows are tumbling
``[start, start + size)``, aligned to the epoch, on ``event_time`` (the
message timestamp); a rolled-up point carries the window end as both
``step`` and ``event_time``.

Aggregation is a plain ``groupBy`` on (window, name): Spark computes a
partial aggregate before the shuffle, so each executor sends at most one
row per series and window it saw. The shuffle key includes the window, so
a hot series spreads over as many tasks as it has windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream import session
from tagstream.functions.numbers import double_text, parse_double
from tagstream.functions.series import NUMERIC, STRING
from tagstream.functions.time import window_end_of

DEFAULT_SIZE = "1 minute"
#: Message time spanned by one stretch of the arrival rule's walk.
STRETCH_MICROS = 1_000_000

# Arrival order of readings: message time, then position in the topic.
ARRIVAL = ["event_time", "partition", "offset", "pos"]


def _latest_key(tiebreak: list[str] | None = None) -> Column:
    """Order of the default last value: greatest step, ties by arrival
    (or by the given columns, for inputs without topic positions)."""
    return F.struct("step", *(ARRIVAL if tiebreak is None else tiebreak))


def _group(df: DataFrame, size: str, *keys: str):
    """Group by window and ``keys``. A ``window_end`` column already present
    (a stream's watermarked window) is used as is; otherwise ``F.window`` on
    a stream, so the watermark can close and evict windows, and plain
    arithmetic in batch."""
    if "window_end" in df.columns:
        return df.groupBy("window_end", *keys)
    if df.isStreaming:
        return df.groupBy(F.window("event_time", size).alias("window"), *keys)
    return df.withColumn("window_end", window_end_of(F.col("event_time"), size)).groupBy("window_end", *keys)


def _window_end(agg: DataFrame) -> DataFrame:
    if "window" in agg.columns:
        return agg.withColumn("window_end", F.col("window.end")).drop("window")
    return agg


def _stamp(df: DataFrame) -> DataFrame:
    """Set step and event_time to the window end."""
    df = _window_end(df)
    return df.withColumn("step", F.col("window_end")).withColumn("event_time", F.col("window_end"))


def _number(value: Column, on_error: str) -> Column:
    """The value as a double. ``on_error="skip"`` leaves unparsable values
    out (null); ``"fail"`` stops the job on the first one, as the legacy
    publisher did."""
    x = parse_double(value)
    if on_error == "fail":
        return F.when(x.isNull(), F.raise_error(F.concat(F.lit("unparsable numeric value: "), value))).otherwise(x)
    if on_error != "skip":
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    return x


def window_average(points: DataFrame, size: str = DEFAULT_SIZE, on_error: str = "skip") -> DataFrame:
    """Mean of each numeric series per window, emitted as Java double text.

    Values that are not double literals are left out; a window where none
    parse has no row. ``n`` counts the values that did.
    """
    numeric = points.where(F.col("type") == NUMERIC).withColumn("x", _number(F.col("value"), on_error))
    agg = (
        _group(numeric, size, "name")
        .agg(F.count("x").alias("n"), F.avg("x").alias("mean"))
        .where(F.col("n") > 0)
    )
    return _stamp(agg).select(
        "step",
        "name",
        F.lit(NUMERIC).alias("type"),
        double_text(F.col("mean")).alias("value"),
        "mean",
        "n",
        "event_time",
    )


def window_last_latest(
    points: DataFrame, size: str = DEFAULT_SIZE, tiebreak: list[str] | None = None
) -> DataFrame:
    """Value of the reading with the greatest step per string series and
    window; ties go to the latest arrival. Independent of storage order."""
    strings = points.where(F.col("type") == STRING).withColumn("k", _latest_key(tiebreak))
    agg = _group(strings, size, "name").agg(F.max_by("value", "k").alias("value"))
    return _stamp(agg).select("step", "name", F.lit(STRING).alias("type"), "value", "event_time")


def _arrival_qualifies(points: DataFrame) -> DataFrame:
    """Mark readings that the arrival rule lets overwrite the last value:
    the first of its series and window, or one whose step is strictly
    greater than the smallest step that arrived before it.

    A window's readings are walked in stretches of :data:`STRETCH_MICROS`
    of message time. All that a stretch needs of those before it is their
    smallest step, so one busy series' window spreads over many tasks.
    """
    order = [F.col(c) for c in ARRIVAL]
    stretch = ["window_end", "name", "stretch"]
    micros = F.unix_micros("event_time")
    cut = points.withColumn("stretch", micros - F.pmod(micros, F.lit(STRETCH_MICROS)))
    smallest = cut.groupBy(*stretch).agg(F.min("step").alias("smallest"))
    before = Window.partitionBy("window_end", "name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    smallest = smallest.select(*stretch, F.min("smallest").over(before).alias("smallest"))
    earlier = Window.partitionBy(*stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    walked = cut.withColumn("in_stretch", F.min("step").over(earlier)).join(smallest, stretch, "left")
    smallest_before = F.least("in_stretch", "smallest")
    return walked.withColumn("qualifies", smallest_before.isNull() | (F.col("step") > smallest_before)).select(*points.columns, "qualifies")


def window_last_arrival(points: DataFrame, size: str = DEFAULT_SIZE) -> DataFrame:
    """The legacy publisher's arrival-dependent last value per string series.

    Walking a window's readings in arrival order, the value is that of the
    last reading that qualifies (see :func:`_arrival_qualifies`). Steps
    arriving 1, 3, 2 give the value at step 2; with rising steps this is
    the true latest value. Batch only; streams use :func:`arrival_fold`.
    """
    strings = session.materialize(points.where(F.col("type") == STRING).select(*ARRIVAL, "step", "name", "value"))
    return _last_by_arrival(strings, size).select("step", "name", "type", "value", "event_time")


def _last_by_arrival(strings: DataFrame, size: str) -> DataFrame:
    """:func:`window_last_arrival` of string readings that are read twice, with their number ``n``."""
    marked = _arrival_qualifies(strings.withColumn("window_end", window_end_of(F.col("event_time"), size)))
    last = F.max_by("value", F.when(F.col("qualifies"), F.struct(*ARRIVAL)))
    agg = marked.groupBy("window_end", "name").agg(last.alias("value"), F.count("*").alias("n"))
    return _stamp(agg).select("step", "name", F.lit(STRING).alias("type"), "value", "n", "event_time")


def arrival_fold(readings: Column) -> Column:
    """The arrival rule as a fold over a window's collected
    ``struct(event_time, partition, offset, pos, step, value)`` list, for
    streams where analytic windows are unavailable."""
    ordered = F.array_sort(readings)
    start = F.struct(F.lit(None).cast("timestamp").alias("m"), F.lit(None).cast("string").alias("v"))

    def step(acc: Column, x: Column) -> Column:
        first = acc["m"].isNull()
        take = first | (x["step"] > acc["m"])
        return F.struct(
            F.when(first, x["step"]).otherwise(F.least(acc["m"], x["step"])).alias("m"),
            F.when(take, x["value"]).otherwise(acc["v"]).alias("v"),
        )

    return F.aggregate(ordered, start, step)["v"]


def union_rollups(numeric: DataFrame, strings: DataFrame) -> DataFrame:
    """Bag union of numeric and string rollup points in point shape."""
    cols = ["step", "name", "type", "value", "event_time"]
    return numeric.select(*cols).unionByName(strings.select(*cols))


def downsample(
    points: DataFrame,
    size: str = DEFAULT_SIZE,
    policy: str = "latest",
    tiebreak: list[str] | None = None,
    on_error: str = "skip",
) -> DataFrame:
    """One point per typed series and window: the mean for numeric series,
    the last value for string series, with ``mean`` and ``n`` alongside.

    Computed as a single aggregate over one scan (two for the ``arrival`` policy in batch). On a stream, untyped
    readings stay in the aggregate input so they still advance the
    watermark (a filter on them could be pushed below it); their groups
    are removed after aggregation by a filter on an aggregate value.
    ``policy`` is ``latest`` (greatest step) or ``arrival`` (legacy rule).
    ``tiebreak`` orders string readings with equal steps; by default their
    arrival (event_time, partition, offset, pos). ``on_error`` is as in
    :func:`window_average`.
    """
    streaming = points.isStreaming
    src = points if streaming else points.where(F.col("type").isNotNull())
    if policy == "arrival" and not streaming:
        # Readings are decoded once, and only those of string series are walked in order.
        src = session.materialize(src.select(*ARRIVAL, "step", "name", "type", "value"))
        last = _last_by_arrival(src.where(F.col("type") == STRING), size).withColumn("mean", F.lit(None).cast("double"))
        numeric = window_average(src.where(F.col("type") == NUMERIC), size, on_error)
        return numeric.unionByName(last).select("step", "name", "type", "value", "mean", "n", "event_time")
    is_num = F.col("type") == NUMERIC
    is_str = F.col("type") == STRING
    src = src.withColumn("x", F.when(is_num, _number(F.col("value"), on_error)))
    aggs = [
        F.max("type").alias("type"),
        F.count("type").alias("typed"),
        F.count("x").alias("n_num"),
        F.count(F.when(is_str, F.lit(1))).alias("n_str"),
        F.avg("x").alias("mean"),
    ]
    if policy == "arrival":
        aggs.append(
            arrival_fold(
                F.collect_list(F.when(is_str, F.struct(*ARRIVAL, "step", "value")))
            ).alias("last")
        )
    else:
        aggs.append(F.max_by(F.when(is_str, F.col("value")), F.when(is_str, _latest_key(tiebreak))).alias("last"))
    agg = (
        _group(src, size, "name")
        .agg(*aggs)
        .where((F.col("typed") > 0) & ((F.col("type") == STRING) | (F.col("n_num") > 0)))
    )
    numeric_row = F.col("type") == NUMERIC
    return _stamp(agg).select(
        "step",
        "name",
        "type",
        F.when(numeric_row, double_text(F.col("mean"))).otherwise(F.col("last")).alias("value"),
        F.when(numeric_row, F.col("mean")).alias("mean"),
        F.when(numeric_row, F.col("n_num")).otherwise(F.col("n_str")).alias("n"),
        "event_time",
    )
