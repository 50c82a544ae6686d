"""Long-term archive: batch archive jobs, compaction, range reads and backfills.

Range parameters are turned into ``step_date`` predicates next to the
exact ``step`` bounds, so a date-partitioned archive reads only matching
folders and a flat one skips row groups by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream import session, sinks
from tagstream.functions.time import interval_micros, utc_date_text, utc_timestamp
from tagstream.operators import export, history, ingest, reports, rollup, series
from tagstream.plans import tables

# Archive rows have no topic position: equal steps are ordered by event
# time, then by value text.
ARCHIVE_TIEBREAK = ["event_time", "value"]
ROLLUP_COLUMNS = ["step", "name", "type", "value", "mean", "event_time"]


# Reference SQL (DuckDB) stating what some archive queries return.
DATE_RANGE_SQL = """
SELECT * FROM tag_archive
WHERE step >= TIMESTAMPTZ '2024-02-26 00:00:00+00' AND step < TIMESTAMPTZ '2024-03-01 00:00:00+00'
"""

PARTITION_STATS_SQL = """
WITH g AS (
  SELECT step, name, tag_value, event_time, step_year, step_date, count(*) AS n
  FROM tag_archive GROUP BY ALL)
SELECT step_year, step_date, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       count(DISTINCT name) AS series, min(step) AS min_step, max(step) AS max_step,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time,
       sum(CASE WHEN epoch_us(event_time) - epoch_us(step) > 3600000000 THEN n ELSE 0 END)::BIGINT AS late_rows
FROM g GROUP BY step_year, step_date
"""

RAW_LINES_SQL = (
    "SELECT step, name, 'tags,name=' || regexp_replace(name, '([,= ])', '\\\\\\1', 'g') || ' event_time=' || "
    "CAST(CAST(epoch_ms(event_time) AS HUGEINT) * 1000000 AS VARCHAR) || ',tag_value=\"' || "
    "replace(replace(tag_value, '\\', '\\\\'), '\"', '\\\"') || '\" ' || "
    "CAST(CAST(epoch_ms(step) AS HUGEINT) * 1000000 AS VARCHAR) AS line FROM tag_archive"
)

# Java double literals after Java's trim, in RE2 syntax.
_DOUBLE_RE2 = (
    "[+-]?(NaN|Infinity|((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?"
    "|0[xX]([0-9a-fA-F]+\\.?|[0-9a-fA-F]*\\.[0-9a-fA-F]+)[pP][+-]?\\d+)[fFdD]?)"
)
SERIES_INVENTORY_SQL = (
    "SELECT name, CASE regexp_extract(name, 'pu136mod-n([ids])-[0-9]+', 1) WHEN 'i' THEN 'numeric' "
    "WHEN 'd' THEN 'numeric' WHEN 's' THEN 'string' END AS type, count(*) AS rows, "
    "min(step) AS first_step, max(step) AS last_step, count(DISTINCT step_date) AS days, "
    "avg(CASE WHEN regexp_full_match(regexp_replace(tag_value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '"
    + _DOUBLE_RE2
    + "') THEN 1.0 ELSE 0.0 END)::DOUBLE AS numeric_share FROM tag_archive GROUP BY name"
)


def in_date_range(archive: DataFrame, from_date: str | None, to_date: str | None) -> DataFrame:
    """Rows whose ``step_date`` lies in the inclusive range (either end open)."""
    if from_date is not None:
        archive = archive.where(F.col("step_date") >= F.lit(from_date))
    if to_date is not None:
        archive = archive.where(F.col("step_date") <= F.lit(to_date))
    return archive


def in_step_range(archive: DataFrame, from_ts: str, to_ts: str) -> DataFrame:
    """Rows with ``from_ts <= step < to_ts``, with matching date predicates."""
    lo, hi = utc_timestamp(from_ts), utc_timestamp(to_ts)
    return archive.where(
        (F.col("step_date") >= utc_date_text(lo))
        & (F.col("step_date") <= utc_date_text(hi))
        & (F.col("step") >= lo)
        & (F.col("step") < hi)
    )


def archive_date_range(
    spark: SparkSession,
    tables_dir: str,
    from_ts: str = "2024-02-26T00:00:00Z",
    to_ts: str = "2024-03-01T00:00:00Z",
) -> DataFrame:
    """Archive rows with ``from_ts <= step < to_ts``, reading only matching date partitions."""
    return in_step_range(tables.archive(spark, tables_dir), from_ts, to_ts)


def archive_backfill_raw_lines(
    spark: SparkSession, tables_dir: str, from_date: str | None = None, to_date: str | None = None
) -> DataFrame:
    """Archive rows of a step_date range replayed as full-resolution lines."""
    rows = in_date_range(tables.archive(spark, tables_dir), from_date, to_date)
    lines = export.with_point_lines(rows.withColumnRenamed("tag_value", "value"))
    return lines.select("step", "name", "line")


def backfill_rollup(archive: DataFrame, size: str = "1 minute") -> DataFrame:
    """Rollups recomputed from archive rows in batch: nothing is late."""
    points = series.archive_as_readings(archive)
    return rollup.downsample(points, size, tiebreak=ARCHIVE_TIEBREAK)


def archive_backfill_rollup(
    spark: SparkSession, tables_dir: str, from_date: str | None = None, to_date: str | None = None
) -> DataFrame:
    """Minute rollups recomputed from an archive date range, where nothing is late."""
    rows = in_date_range(tables.archive(spark, tables_dir), from_date, to_date)
    return backfill_rollup(rows).select(*ROLLUP_COLUMNS)


def downsample_archive_hourly(spark: SparkSession, tables_dir: str, size: str = "1 hour") -> DataFrame:
    """Rollups of the whole archive in windows of ``size`` (default one hour), with counts."""
    return backfill_rollup(tables.archive(spark, tables_dir), size).select(
        "step", "name", "type", "value", "mean", "n", "event_time"
    )


def archive_partition_stats(spark: SparkSession, tables_dir: str, late_after: str = "1 hour") -> DataFrame:
    """Per date partition: rows, distinct rows, series, time bounds and rows later than ``late_after``."""
    return reports.archive_partition_stats(tables.archive(spark, tables_dir), late_after)


def series_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series in the archive: type, rows, first and last step, days and share of numeric-looking values."""
    return reports.series_inventory(tables.archive(spark, tables_dir))


def series_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series names that differ only in case or surrounding white space."""
    return reports.series_name_collisions(tables.archive(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily quartiles of each numeric series' values in the archive."""
    return reports.approx_value_quantiles(series.archive_as_readings(tables.archive(spark, tables_dir)))


def state_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds that each string series spent in each state per UTC day, over the whole archive."""
    return history.state_durations(series.archive_as_readings(tables.archive(spark, tables_dir)))


def time_weighted_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean of each numeric series in the archive, values weighted by how long they held."""
    return history.time_weighted_hourly(series.archive_as_readings(tables.archive(spark, tables_dir)))


def out_of_range_alerts(spark: SparkSession, tables_dir: str, outside: int = 200) -> DataFrame:
    """Live readings outside their series' usual band: one archived value in ``outside`` lies beyond each end."""
    bands = history.usual_bands(series.archive_as_readings(tables.archive(spark, tables_dir)), outside)
    live = series.typed_points(ingest.decode_readings(tables.messages(spark, tables_dir)))
    return history.out_of_range(live, bands)


def stuck_sensors(spark: SparkSession, tables_dir: str, min_time: str = "1 hour", min_readings: int = 10) -> DataFrame:
    """Stretches of the archive in which a numeric series kept sending the same number, as a frozen sensor does."""
    readings = series.archive_as_readings(tables.archive(spark, tables_dir))
    return history.stuck_sensors(readings, interval_micros(min_time), min_readings)


def values_by_state(spark: SparkSession, tables_dir: str, state_series: str | None = None) -> DataFrame:
    """Figures of every numeric series in the archive for each state of one string series.

    By default that is the string series with the most distinct steps."""
    readings = series.archive_as_readings(tables.archive(spark, tables_dir))
    return history.values_by_state(readings, state_series or history.busiest_string_series(readings))


def archive_replay_job(
    spark: SparkSession,
    tables_dir: str,
    from_date: str | None = None,
    to_date: str | None = None,
    max_readings: int = 1024,
    out: str | None = None,
) -> DataFrame:
    """Turn the archive's days from ``from_date`` to ``to_date``, both included, back into input records.

    They are written to ``out`` in the shape of the input topic. Times rise within each partition, so
    that no reading is late when the folder is streamed through the job again."""
    out = out or session.new_run_folder(spark, "archive-replay")
    rows = in_date_range(tables.archive(spark, tables_dir), from_date, to_date)
    records = session.materialize(export.replay_records(rows, max_readings))
    placed = records.repartitionByRange("timestamp", "batch_no").sortWithinPartitions("timestamp", "batch_no")
    messages = placed.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("time-series").alias("topic"), F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"), "timestamp", F.lit(0).alias("timestampType"), "headers",
    )
    messages.write.parquet(out)
    return records


def compact_archive(archive: DataFrame, out: str) -> None:
    """Write the distinct rows of ``archive`` to ``out`` in the same
    ``step_year/step_date`` layout.

    The de-duplicating shuffle hashes whole rows, so a hot series or a busy
    day spreads evenly over all tasks. A second one brings the rows of a day
    together, so a day gets few files.
    """
    sinks.write_archive(archive.distinct(), out)


def archive_dedupe_compaction(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The archive without exact repeats, rewritten to a new date-partitioned location and read back."""
    out = out or session.new_run_folder(spark, "archive-compacted")
    compact_archive(tables.archive(spark, tables_dir), out)
    return sinks.read_back_archive(spark, out)


def write_archive(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append the archive table to a partitioned location and read it back."""
    out = out or session.new_run_folder(spark, "archive")
    sinks.write_archive(tables.archive(spark, tables_dir), out)
    return sinks.read_back_archive(spark, out)
