"""Figures over a series' whole history: how long values held, and which values are usual.

Steps and values are reduced to one row each before anything is ordered, and ordered work
runs in buckets of an hour, a day or a value range, so a busy series spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream import session
from tagstream.functions.numbers import parse_double
from tagstream.functions.time import MICROS_PER_DAY, utc_date_text
from tagstream.operators import series
from tagstream.operators.ordered import dealt, with_previous

MICROS_PER_HOUR = MICROS_PER_DAY // 24
MICROS_PER_MINUTE = MICROS_PER_HOUR // 60


def _start(micros: Column, width: int) -> Column:
    return micros - F.pmod(micros, F.lit(width))


def _one_per_step(points: DataFrame, value: str, rows: int) -> DataFrame:
    """(name, hour, at, value): the value with the greatest event time at each step, ties going to the greatest value.

    ``points`` are at most ``rows``. Those of a series and hour come together in one task, in order of their steps."""
    at = F.unix_micros("step")
    hours = points.select("name", _start(at, MICROS_PER_HOUR).alias("hour"), at.alias("at"), F.struct("event_time", value).alias("w"))
    one = dealt(hours, rows, "name", "hour").groupBy("name", "hour", "at").agg(F.max("w").alias("w"))
    return one.select("name", "hour", "at", F.col(f"w.{value}").alias("value"))


def state_durations(points: DataFrame) -> DataFrame:
    """Seconds that each string series spent in each state per UTC day.

    A value holds until its series' next step, the last one until the greatest step of all ``points``.
    """
    states = session.materialize(_one_per_step(series.string_series(points), "value", points.count()).drop("hour"))
    end = points.agg(F.max(F.unix_micros("step"))).scalar()
    closing = states.select("name").distinct().select("name", end.alias("at"), F.lit(None).cast("string").alias("value"), F.lit(True).alias("closes"))
    # The closing row comes after a reading of the same moment.
    rows = session.materialize(states.withColumn("closes", F.lit(False)).unionByName(closing))
    held = with_previous(rows, ["name"], _start(F.col("at"), MICROS_PER_DAY), ["at", "closes"], ["at", "value"])
    days = F.sequence(_start(F.col("prev_at"), MICROS_PER_DAY), _start(F.col("at") - 1, MICROS_PER_DAY), F.lit(MICROS_PER_DAY))
    held = held.where("prev_at < at").select("name", "prev_at", "at", F.col("prev_value").alias("state"), F.explode(days).alias("day"))
    within = F.least("at", F.col("day") + MICROS_PER_DAY) - F.greatest("prev_at", "day")
    return held.groupBy("name", "day", "state").agg((F.sum(within) / 1_000_000).alias("seconds")).select(
        "name", utc_date_text(F.timestamp_micros("day")).alias("day"), "state", "seconds"
    )


def time_weighted_hourly(points: DataFrame) -> DataFrame:
    """Mean of each numeric series in every UTC hour with a reading, values weighted by how long they held.

    A value holds until its series' next step. Values that are no finite numbers are left out.
    An hour counts from its start, or from the series' first step.
    """
    rows = session.materialize(finite_readings(points))
    rows = with_previous(rows, ["name"], F.col("hour"), ["at"], ["at", "value"])
    # Each row brings the value held before it; the hour's last value holds to its end.
    before = F.coalesce(F.col("at") - F.greatest("prev_at", "hour"), F.lit(0))
    before = F.when(F.col("prev_at").isNull(), 0).otherwise(before)
    share = F.coalesce(F.col("prev_value") * (before / MICROS_PER_HOUR), F.lit(0.0))
    hours = rows.groupBy("name", "hour").agg(
        F.count("*").alias("readings"),
        F.sum(before).alias("before"),
        F.sum(share).alias("share"),
        F.max("at").alias("last"),
        F.max_by("value", "at").alias("value"),
    )
    after = F.col("hour") + MICROS_PER_HOUR - F.col("last")
    covered = F.col("before") + after
    total = F.col("share") + F.col("value") * (after / MICROS_PER_HOUR)
    return hours.select(
        "name",
        F.timestamp_micros("hour").alias("hour"),
        "readings",
        (covered / 1_000_000).alias("covered_seconds"),
        (total / (covered / MICROS_PER_HOUR)).alias("mean"),
    )


def usual_bands(points: DataFrame, outside: int = 200) -> DataFrame:
    """(name, low, high) per numeric series: its k-th smallest and k-th greatest value, k being a
    ``outside``-th of its values, rounded up. NaN and texts that are no numbers are left out.

    Approximate quantiles cut a series' values into ranges. Counting the ranges tells which hold
    the two values, and only those are ordered, so the result is exact and no task orders a whole series.
    """
    numbers = series.numeric_series(points).select("name", parse_double(F.col("value")).alias("x")).where("x is not null and not isnan(x)")
    edge = 1 / outside
    near = [edge * 0.9, edge * 1.1, 1 - edge * 1.1, 1 - edge * 0.9]
    cuts = numbers.groupBy("name").agg(F.percentile_approx("x", near, 20 * outside).alias("cuts"))
    counted = numbers.groupBy("name", "x").agg(F.count("*").alias("n")).join(cuts, "name")
    in_range = F.size(F.filter("cuts", lambda cut: cut < F.col("x")))
    counted = session.written(counted.select("name", "x", "n", in_range.alias("range")), "values")

    of_name = Window.partitionBy("name")
    ranges = counted.groupBy("name", "range").agg(F.sum("n").alias("rows"))
    ranges = ranges.withColumn("upto", F.sum("rows").over(of_name.orderBy("range"))).withColumn("all", F.sum("rows").over(of_name))
    ranges = ranges.withColumn("k", F.ceil(F.col("all") / outside)).withColumn("from_top", F.col("all") - F.col("k") + 1)
    before = F.col("upto") - F.col("rows")
    holds = [(before < F.col(place)) & (F.col(place) <= F.col("upto")) for place in ("k", "from_top")]
    wanted = ranges.where(holds[0] | holds[1]).select("name", "range", before.alias("before"), "k", "from_top")
    place = F.col("before") + F.sum("n").over(Window.partitionBy("name", "range").orderBy("x"))
    placed = counted.join(wanted, ["name", "range"]).withColumn("place", place)
    return placed.groupBy("name").agg(
        F.min(F.when(F.col("place") >= F.col("k"), F.col("x"))).alias("low"),
        F.min(F.when(F.col("place") >= F.col("from_top"), F.col("x"))).alias("high"),
    )


def out_of_range(points: DataFrame, bands: DataFrame) -> DataFrame:
    """Readings of numeric series below ``low`` or above ``high`` of their series in ``bands``."""
    live = series.numeric_series(points).withColumn("number", parse_double(F.col("value"))).where(~F.isnan("number"))
    outside = live.join(bands, "name").where((F.col("number") < F.col("low")) | (F.col("number") > F.col("high")))
    return outside.select(*series.POINT_KEY, "name", "step", "event_time", "number", "low", "high")


def finite_readings(points: DataFrame) -> DataFrame:
    """(name, hour, at, value): one finite number per step of each numeric series, that with the greatest event time."""
    numbers = series.numeric_series(points).withColumn("x", parse_double(F.col("value")))
    return _one_per_step(numbers.where(~F.isnan("x") & (F.abs("x") < float("inf"))), "x", points.count())


def stuck_sensors(points: DataFrame, min_micros: int, min_readings: int) -> DataFrame:
    """Stretches in which a numeric series kept one number, for at least so long and over so many readings.

    Runs of equal numbers are found within each hour. Only the first and last run of an hour can go
    on in another hour, so only these are put in order per series and joined.
    """
    hour = Window.partitionBy("name", "hour")
    rows = finite_readings(points)
    starts = F.coalesce(F.lag("value").over(hour.orderBy("at")) != F.col("value"), F.lit(True))
    rows = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(hour.orderBy("at")))
    rows = rows.withColumn("runs", F.max("run").over(hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    figures = [F.min("from").alias("from"), F.max("to").alias("to"), F.sum("readings").alias("readings"), F.min("number").alias("number")]
    rows = rows.select("name", "hour", "run", "runs", F.col("at").alias("from"), F.col("at").alias("to"), F.lit(1).alias("readings"), F.col("value").alias("number"))
    runs = session.materialize(rows.groupBy("name", "hour", "run", "runs").agg(*figures))

    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("runs"))
    of_name = Window.partitionBy("name").orderBy("from")
    goes_on = (F.col("run") == 1) & F.coalesce(F.lag("number").over(of_name) == F.col("number"), F.lit(False))
    edges = runs.where(at_edge)
    joined = dealt(edges, edges.count(), "name").withColumn("new", (~goes_on).cast("int")).withColumn("stretch", F.sum("new").over(of_name))
    joined = joined.groupBy("name", "stretch").agg(*figures)
    joined = joined.withColumn("ongoing", F.col("to") == F.max("to").over(Window.partitionBy("name")))
    columns = ["name", "from", "to", "readings", "number"]
    stretches = joined.select(*columns, "ongoing").union(runs.where(~at_edge).select(*columns, F.lit(False)))
    return stretches.where((F.col("readings") >= min_readings) & (F.col("to") - F.col("from") >= min_micros)).select(
        "name", F.timestamp_micros("from").alias("stuck_from"), F.timestamp_micros("to").alias("stuck_to"), "readings", "number", "ongoing"
    )


def busiest_string_series(points: DataFrame) -> str | None:
    """The string series with the most distinct steps; of several, the one whose name comes first."""
    steps = series.string_series(points).select("name", "step").distinct().groupBy("name").count()
    first = steps.orderBy(F.desc("count"), "name").first()
    return first.name if first else None


def values_by_state(points: DataFrame, state_series: str | None) -> DataFrame:
    """Figures of each numeric series over the times at which ``state_series`` held each of its values.

    A state holds from its step until the next one. Readings and states meet minute by minute; a
    minute starts with the state that held before it, so no task needs more than one minute.
    """
    readings = session.materialize(finite_readings(points))
    states = _one_per_step(series.string_series(points).where(F.col("name") == F.lit(state_series)), "value", points.count()).drop("hour")
    end = readings.agg(F.coalesce(F.max("at") + 1, F.lit(0))).scalar()
    closing = points.sparkSession.range(1).select(F.lit(state_series).alias("name"), end.alias("at"), F.lit(None).cast("string").alias("value"))
    states = session.materialize(states.where(F.col("at") < end).union(closing))
    held = with_previous(states, ["name"], _start(F.col("at"), MICROS_PER_DAY), ["at"], ["at", "value"]).where("prev_at is not null")

    first, last = _start(F.col("prev_at"), MICROS_PER_MINUTE) + MICROS_PER_MINUTE, _start(F.col("at") - 1, MICROS_PER_MINUTE)
    carried = held.where(first <= last).select(F.col("prev_value").alias("carried"), F.explode(F.sequence(first, last, F.lit(MICROS_PER_MINUTE))).alias("minute"))
    rows = readings.select("name", "at", "value", F.lit(None).cast("string").alias("state"))
    rows = rows.union(states.where("value is not null").select(F.lit(None), "at", F.lit(None), F.col("value")))
    rows = rows.withColumn("minute", _start(F.col("at"), MICROS_PER_MINUTE))
    # A state counts for readings at its own step.
    order = Window.partitionBy("minute").orderBy("at", F.col("name").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("latest", F.last("state", ignorenulls=True).over(order)).where("name is not null")
    rows = rows.join(carried, "minute", "left").withColumn("state", F.coalesce("latest", "carried")).where("state is not null")
    return rows.groupBy("name", "state").agg(
        F.count("*").alias("readings"), F.avg("value").alias("mean"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )


def minute_grid(points: DataFrame, max_age_micros: int) -> DataFrame:
    """Each series' latest point at every whole minute, as long as it is at most so old.

    The grid ends at the greatest step of all ``points``. Each point fills its own minutes up to the series'
    next point, so nothing is joined or looked up.
    """
    points = session.materialize(points.select("name", "value", "step", (-F.unix_micros("step")).alias("back")))
    end = points.agg(-F.min("back")).scalar()
    # In reverse order, the previous row is the next point.
    rows = with_previous(points, ["name"], _start(F.col("back"), MICROS_PER_DAY), ["back"], ["back"])
    at = -F.col("back")
    first = at + F.pmod(-at, F.lit(MICROS_PER_MINUTE))
    last = _start(F.least(at + max_age_micros, end, -F.col("prev_back") - 1), MICROS_PER_MINUTE)
    rows = rows.withColumn("first", first).withColumn("last", last).where("first <= last")
    rows = rows.select("name", "value", "step", F.explode(F.sequence("first", "last", F.lit(MICROS_PER_MINUTE))).alias("minute"))
    filled = F.col("minute") - F.unix_micros("step") >= MICROS_PER_MINUTE
    return rows.select("name", F.timestamp_micros("minute").alias("minute"), "value", "step", filled.alias("filled"))
