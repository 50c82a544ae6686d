"""Writers: the partitioned archive, the hour-bucketed archive, the
quarantine table, published payload records and serving-table versions.

Batch writers append or write to fresh locations; nothing here deletes
existing data. Rows are sorted by their partition values within each task
before writing, so a task keeps one open file at a time and writes one
file per folder it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream import schemas
from tagstream.functions.time import utc_date_text

ARCHIVE_PARTITIONS = ["step_year", "step_date"]


def write_archive(archive_rows: DataFrame, path: str) -> None:
    """Append archive rows under ``step_year=Y/step_date=D`` folders,
    creating the table on first use. Timestamps are stored as microseconds.
    Rows are dealt out by day, and adaptive execution splits large days."""
    spark = archive_rows.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    (
        _one_folder_at_a_time(archive_rows.select(*schemas.ARCHIVE_COLUMNS), *ARCHIVE_PARTITIONS)
        .write.mode("append")
        .partitionBy(*ARCHIVE_PARTITIONS)
        .parquet(path)
    )


def write_archive_table(archive_rows: DataFrame, table: str, location: str) -> None:
    """Append archive rows to the catalog table ``table``, creating it over
    ``location`` (partitioned by step_year, step_date) when absent. The
    insert is positional, like an ``INSERT INTO`` of the six columns."""
    spark = archive_rows.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.ARCHIVE.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY (step_year, step_date) LOCATION '{location}'"
    )
    archive_rows.select(*schemas.ARCHIVE_COLUMNS).write.insertInto(table)


def read_back_archive(spark, path: str) -> DataFrame:
    return spark.read.schema(schemas.ARCHIVE).parquet(path)


def bucket_text(bucket_time: Column) -> Column:
    """``yyyy-MM-dd--HH`` of the UTC hour of ``bucket_time``, in any session time zone."""
    hour = F.floor(F.pmod(F.unix_micros(bucket_time), F.lit(86_400_000_000)) / F.lit(3_600_000_000))
    return F.concat(utc_date_text(bucket_time), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))


def with_bucket(header_rows: DataFrame, bucket_time: Column | None = None) -> DataFrame:
    """Add ``bucket``, the processing-time hour folder (default: write time)."""
    when = F.current_timestamp() if bucket_time is None else bucket_time
    return header_rows.withColumn("bucket", bucket_text(when))


SERVED_BY_DAY = T.StructType(schemas.SERVED.fields + [T.StructField("step_date", T.StringType(), True)])


def write_served(points: DataFrame, path: str) -> None:
    """Write serving points to a new location, one ``step_date=D`` folder per UTC day of step.

    Rows are dealt out by day, and adaptive execution splits large days, so a day has few files."""
    by_day = points.select(*schemas.SERVED_COLUMNS).withColumn("step_date", utc_date_text(F.col("step")))
    _one_folder_at_a_time(by_day, "step_date").write.mode("errorifexists").partitionBy("step_date").parquet(path)


def read_served_by_day(spark, path: str) -> DataFrame:
    return spark.read.schema(SERVED_BY_DAY).parquet(path)


def _one_folder_at_a_time(rows: DataFrame, *by: str) -> DataFrame:
    return rows.hint("rebalance", *(F.col(c) for c in by)).sortWithinPartitions(*by)


BUCKETED_SCHEMA = T.StructType(schemas.HEADER_ARCHIVE.fields + [T.StructField("bucket", T.StringType(), True)])


def write_quarantine(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("append").parquet(path)


def payload_records(payloads: DataFrame, topic: str = "telegraf") -> DataFrame:
    """Payloads as unkeyed, header-less topic records (value = UTF-8 bytes)."""
    return payloads.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "window_end",
        "batch_no",
    )


def publish_payloads(
    payloads: DataFrame,
    *,
    path: str | None = None,
    batch_id: int = 0,
    kafka_servers: str | None = None,
    topic: str = "telegraf",
    acks: str = "-1",
) -> None:
    """Publish payloads at least once.

    To Kafka: unkeyed records with the producer's ``acks``. To files: the
    records of one batch go to ``<path>/batch=<id>``, overwritten when the
    same batch is published again, so a retry never duplicates a batch.
    """
    records = payload_records(payloads, topic)
    if kafka_servers:
        (
            records.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("kafka.acks", acks)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("give a path or kafka_servers")
    records.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_published(spark, path: str) -> DataFrame:
    schema = (
        "key binary, value binary, topic string, window_end timestamp, batch_no int, batch int"
    )
    return spark.read.schema(schema).parquet(path)
