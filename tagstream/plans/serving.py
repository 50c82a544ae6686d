"""Serving-table queries and jobs: loading the feed, upserts, retention,
backfills from the archive and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream import schemas, session, sinks
from tagstream.functions import lines as lp
from tagstream.functions.numbers import parse_double
from tagstream.functions.series import NUMERIC
from tagstream.functions.time import interval_micros, utc_timestamp
from tagstream.operators import export, history, ingest, reports, serving
from tagstream.plans import tables
from tagstream.plans.archive import backfill_rollup, in_date_range
from tagstream.sinks.day_table import DayTable


# Reference SQL (DuckDB, tables as views under their names) stating what
# some of these queries return; the tests compare each query with it.
RETENTION_SQL = """
SELECT step, name, value, event_time
FROM served_points
WHERE step >= TIMESTAMPTZ '2024-03-04 00:00:00+00' - INTERVAL 7 DAY
"""

LATEST_VALUE_SQL = """
SELECT name, max(step) AS step, arg_max(value, step) AS value,
       arg_max(event_time, step) AS event_time, count(*) AS points
FROM served_points
GROUP BY name
"""

CARDINALITY_DAILY_SQL = """
WITH firsts AS (
  SELECT strftime(min(step) AT TIME ZONE 'UTC', '%Y-%m-%d') AS day
  FROM served_points GROUP BY name),
new_by_day AS (SELECT day, count(*)::BIGINT AS k FROM firsts GROUP BY day)
SELECT d.day, d.points, d.series, coalesce(nd.k, 0)::BIGINT AS new_series
FROM (SELECT strftime(step AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, count(*) AS points,
             count(DISTINCT name) AS series
      FROM served_points GROUP BY 1) AS d
LEFT JOIN new_by_day AS nd ON nd.day = d.day
"""


def load_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Points parsed from the published payload records, one per valid line, written to ``<out>/points``.

    ``<out>/skipped_lines`` tells how many lines of each record were skipped."""
    out = out or session.new_run_folder(spark, "loaded-lines")
    points = serving.points_of(_split_and_counted(tables.line_batches(spark, tables_dir), out))
    points.write.parquet(f"{out}/points")
    return spark.read.schema(points.schema).parquet(f"{out}/points")


def _split_and_counted(records: DataFrame, out: str) -> DataFrame:
    """Records split into lines once, with the skipped lines of each counted in ``<out>/skipped_lines``."""
    split = session.materialize(serving.split_records(records))
    serving.skips_of(split).write.mode("append").parquet(f"{out}/skipped_lines")
    return split


def load_line_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published record: non-empty lines and how many were skipped as unparsable."""
    return serving.line_skips(tables.line_batches(spark, tables_dir))


def upsert_points(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The serving table merged with the loaded feed, newest delivery winning, written to a new location.

    :func:`serving_day_load_job` merges into a table by day in place."""
    updates = serving.load_lines(tables.line_batches(spark, tables_dir))
    merged = serving.upsert_points(tables.served(spark, tables_dir), updates)
    return _write_and_read(spark, merged, out, "served-upsert")


def apply_retention(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = "2024-03-04T00:00:00Z",
    period: str = "7 days",
    by_day: str | None = None,
) -> DataFrame:
    """The serving table without points older than ``period`` before ``as_of``.

    Reads the deployment's flat table, or ``by_day``, a table that :func:`serving_partition_layout`
    or a load has written; expired days are skipped unread there."""
    table = sinks.read_served_by_day(spark, by_day) if by_day else tables.served(spark, tables_dir)
    return serving.apply_retention(table, as_of, period).select(*schemas.SERVED_COLUMNS)


def serving_partition_layout(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The serving table rewritten to a new location with one ``step_date`` folder per UTC day of step."""
    out = out or session.new_run_folder(spark, "served-by-day")
    sinks.write_served(tables.served(spark, tables_dir), out)
    return sinks.read_served_by_day(spark, out)


def publish_redelivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published more than once: deliveries, first and last time, lines and window end."""
    return serving.redelivered_payloads(tables.line_batches(spark, tables_dir))


def _write_and_read(spark: SparkSession, df: DataFrame, out: str | None, label: str) -> DataFrame:
    out = out or session.new_run_folder(spark, label)
    sinks.write_served(df, out)
    return sinks.read_served_by_day(spark, out).select(*schemas.SERVED_COLUMNS)


def serving_load_job(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    as_of: str | Column | None = None,
    period: str = "7 days",
) -> DataFrame:
    """Consume the published topic, upsert into the serving table, keep
    ``period`` before ``as_of`` (default: the newest record time) and write
    the result to a new location. The feed is split into lines once; skipped
    lines are counted next to the table."""
    out = out or session.new_run_folder(spark, "serving-load")
    records = tables.line_batches(spark, tables_dir)
    split = _split_and_counted(records, out)
    if as_of is None:
        as_of = records.agg(F.max("timestamp")).scalar()
    merged = serving.upsert_points(tables.served(spark, tables_dir), serving.points_of(split))
    kept = serving.apply_retention(merged, as_of, period)
    return _write_and_read(spark, kept, f"{out}/served_points", "serving")


def serving_day_load_job(
    spark: SparkSession,
    tables_dir: str,
    table: str | None = None,
    as_of: str | None = None,
    period: str = "7 days",
) -> DataFrame:
    """Load the published feed into a serving table kept by day, and report what changed on each day.

    Only days with changed points are written, and readers switch to them in one step. Points older
    than ``period`` before ``as_of`` (default: the newest record time) go. ``table`` is the location of a
    :class:`~tagstream.sinks.day_table.DayTable`; by default a new one is made of the deployment's
    serving table. Skipped lines are counted next to it.
    """
    if table is None:
        table = session.new_run_folder(spark, "served-days")
        DayTable.create(tables.served(spark, tables_dir), table)
    records = tables.line_batches(spark, tables_dir)
    now = utc_timestamp(as_of) if as_of else F.lit(records.agg(F.max("timestamp")).first()[0]).cast("timestamp")
    updates = serving.newest_updates(serving.points_of(_split_and_counted(records, table)))
    return DayTable(spark, table).merge(updates, serving.retention_bound(now, period))


def serving_cardinality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: points, distinct series and series first seen that day."""
    return reports.serving_cardinality_daily(tables.served(spark, tables_dir))


def serving_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly figures per series: points, numeric min, max and mean, first and last value."""
    return reports.serving_hourly_stats(tables.served(spark, tables_dir))


def serving_latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' current point (latest step) and its number of points."""
    return reports.serving_latest_value(tables.served(spark, tables_dir))


def serving_minute_grid(spark: SparkSession, tables_dir: str, max_age: str = "15 minutes") -> DataFrame:
    """Every series' latest value at each whole minute, carried on for at most ``max_age``."""
    return history.minute_grid(tables.served(spark, tables_dir), interval_micros(max_age))


def cumulative_payload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each distinct point was delivered in the feed, and in how many records."""
    return reports.cumulative_payload_lines(serving.load_lines(tables.line_batches(spark, tables_dir)))


def line_roundtrip(spark: SparkSession, tables_dir: str, legacy_escape: bool = False) -> DataFrame:
    """Points whose exported line does not load back into the same point."""
    served = tables.served(spark, tables_dir)
    lines = export.with_point_lines(served, legacy_escape=legacy_escape)
    pattern = r"\A" + lp.line_pattern() + r"\z"
    ok = F.col("line").rlike(pattern)
    parsed = lines.select(
        "name",
        "step",
        "event_time",
        F.col("value").alias("original"),
        F.when(ok, lp.unescape_name(F.regexp_extract("line", pattern, 1))).alias("p_name"),
        F.when(ok, lp.unescape_value(F.regexp_extract("line", pattern, 3))).alias("parsed"),
        F.when(ok, lp.nanos_to_timestamp(F.regexp_extract("line", pattern, 2))).alias("p_event_time"),
        F.when(ok, lp.nanos_to_timestamp(F.regexp_extract("line", pattern, 4))).alias("p_step"),
    )

    def ms(c: str) -> Column:
        return F.timestamp_millis(F.unix_millis(F.col(c)))

    same = (
        F.col("p_name").eqNullSafe(F.col("name"))
        & F.col("parsed").eqNullSafe(F.col("original"))
        & F.col("p_step").eqNullSafe(ms("step"))
        & F.col("p_event_time").eqNullSafe(ms("event_time"))
    )
    return parsed.where(~same).select("name", "step", "original", "parsed")


def _numbers_differ(a: Column, b: Column, rel: float = 1e-9) -> Column:
    x, y = parse_double(a), parse_double(b)
    numeric = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    largest = F.greatest(F.abs(x), F.abs(y))
    close = (x == y) | ((largest < F.lit(float("inf"))) & (F.abs(x - y) <= F.lit(rel) * largest))
    return F.when(numeric, ~close).otherwise(a != b)


def archive_serving_reconcile(
    spark: SparkSession,
    tables_dir: str,
    from_ts: str = "2024-02-19T00:00:00Z",
    to_ts: str = "2024-03-04T00:00:00Z",
) -> DataFrame:
    """Minute points where the serving table and rollups recomputed from
    the archive disagree, over ``[from_ts, to_ts)``.

    Only archive rows whose event time can fall in a window ending inside
    the range are read.
    """
    lo, hi = utc_timestamp(from_ts), utc_timestamp(to_ts)
    archive = tables.archive(spark, tables_dir).where(
        (F.col("event_time") >= lo - F.expr("INTERVAL 1 MINUTE")) & (F.col("event_time") < hi)
    )
    rolled = backfill_rollup(archive).where((F.col("step") >= lo) & (F.col("step") < hi))
    served = tables.served(spark, tables_dir).where(
        (F.col("step") >= lo)
        & (F.col("step") < hi)
        & (F.unix_micros("step") % F.lit(60_000_000) == 0)
    )
    a = rolled.select("name", "step", F.col("value").alias("archive_value"))
    s = served.select("name", "step", F.col("value").alias("served_value"))
    joined = a.join(s, ["name", "step"], "full_outer")
    status = (
        F.when(F.col("served_value").isNull(), F.lit("missing_in_serving"))
        .when(F.col("archive_value").isNull(), F.lit("missing_in_archive"))
        .when(_numbers_differ(F.col("archive_value"), F.col("served_value")), F.lit("different"))
    )
    return joined.select("name", "step", status.alias("status"), "archive_value", "served_value").where(
        F.col("status").isNotNull()
    )


def rollup_backfill_merge(
    spark: SparkSession,
    tables_dir: str,
    from_date: str | None = None,
    to_date: str | None = None,
    out: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Replace or add serving points with rollups recomputed from an
    archive date range; other points stay. Written to a new location, or
    merged into ``table``, a serving table by day, where other days keep their files."""
    rows = in_date_range(tables.archive(spark, tables_dir), from_date, to_date)
    if table:
        DayTable(spark, table).merge(backfill_rollup(rows))
        return DayTable(spark, table).read().select(*schemas.SERVED_COLUMNS)
    rolled = backfill_rollup(rows).select("name", "step", "value", "event_time", F.lit(1).alias("_p"))
    served = tables.served(spark, tables_dir).select("name", "step", "value", "event_time", F.lit(0).alias("_p"))
    merged = (
        rolled.unionByName(served)
        .groupBy("name", "step")
        .agg(F.max_by(F.struct("value", "event_time"), "_p").alias("w"))
        .select("step", "name", "w.value", "w.event_time")
    )
    return _write_and_read(spark, merged, out, "served-backfill")


def rebuild_serving_job(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    as_of: str | None = None,
    period: str = "7 days",
) -> DataFrame:
    """Build a lost serving table anew from the archive and the input topic, and write it to ``out``.

    Holds the minute points of the ``period`` before ``as_of`` (default: the newest message's
    time). A reading that both tables hold, or one holds repeatedly, counts once. Returns the
    points with their type and mean. Only readings whose minute can end in the period are used.
    """
    out = out or session.new_run_folder(spark, "served-rebuilt")
    messages = tables.messages(spark, tables_dir)
    now = utc_timestamp(as_of) if as_of else F.lit(messages.agg(F.max("timestamp")).first()[0]).cast("timestamp")
    first = now - F.expr(f"INTERVAL {period}")
    since = first - F.expr("INTERVAL 1 MINUTE")
    columns = ["step", "name", "tag_value", "event_time"]
    live = ingest.decode_readings(messages.where(F.col("timestamp") >= since)).withColumnRenamed("value", "tag_value")
    stored = tables.archive(spark, tables_dir).where(F.col("event_time") >= since)
    readings = stored.select(*columns).unionByName(live.select(*columns)).distinct()
    points = session.materialize(backfill_rollup(readings).where(F.col("step") >= first))
    sinks.write_served(points, out)
    return points.select("name", "step", "type", F.when(F.col("type") != NUMERIC, F.col("value")).alias("value"), "mean")
