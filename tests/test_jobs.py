"""Whole jobs over small tables made up here, against rows written out by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tagstream import schemas
from tagstream.operators import ingest
from tagstream.plans import archive, rollups, serving, topic
from tests.test_streaming import FOUR_MESSAGE_LINES, FOUR_MESSAGES, four_messages, ts

# A made-up record an hour later, whose series has no type: it closes all windows and adds no point.
CLOSING = (9, "2024-01-01T01:00:00.000Z", "2024-01-01T01:00:00Z,other-4,0")


def add(rows, folder, table):
    rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def feed(spark, records):
    """Published records from (partition, offset, time, payload)."""
    data = [(None, p if p is None else p.encode(), "telegraf", part, o, ts(t), 0, []) for part, o, t, p in records]
    return spark.createDataFrame(data, schemas.MESSAGE)


def line(name, minute, value):
    nanos = int(ts(f"2024-01-01T00:{minute:02}:00Z").timestamp()) * 10**9
    return f'tags,name={name} event_time={nanos},tag_value="{value}" {nanos}'


@pytest.fixture()
def four(spark, scratch):
    """A deployment folder with four messages, one of them read twice."""
    add(four_messages(spark), scratch, "tag_messages")
    add(four_messages(spark, FOUR_MESSAGES[1:2]), scratch, "tag_messages")
    return scratch


def test_repeated_rows_of_files_are_taken_once(spark, four):
    files = spark.read.schema(schemas.MESSAGE).parquet(f"{four}/tag_messages.parquet")
    assert files.count() == 5
    once = ingest.distinct_messages(files)
    assert once.columns == files.columns
    assert sorted((r.offset, bytes(r.value).decode()) for r in once.collect()) == [(o, p) for o, _, p in FOUR_MESSAGES]


def test_repeated_rows_with_null_keys_are_taken_once(spark, scratch):
    rows = four_messages(spark).withColumn("offset", F.lit(None).cast("long")).withColumn("topic", F.lit(None).cast("string"))
    add(rows, scratch, "tag_messages")
    assert topic.extract_envelope(spark, scratch).count() == 1


def test_rejects_are_read_from_the_quarantine(spark, four, scratch):
    back = topic.rejected_readings(spark, four, f"{scratch}/quarantine").collect()
    assert [(r.partition, r.offset, r.pos, r.reason) for r in back] == [(0, 1, 2, "bad_timestamp")]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_rollup_publish_job(spark, four, scratch):
    out = rollups.rollup_publish_job(spark, four, f"{scratch}/out").orderBy("window_end").collect()
    assert [r.n_lines for r in out] == [3, 1]
    assert [x for r in out for x in r.payload.split("\n")] == FOUR_MESSAGE_LINES
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1


def test_legacy_rollups_start_every_line_with_a_break(spark, four, scratch):
    out = rollups.rollup_publish_legacy(spark, four, f"{scratch}/out").orderBy("window_end").collect()
    assert all(r.payload.startswith("\n") for r in out)
    assert sorted(x for r in out for x in r.payload[1:].split("\n")) == sorted(FOUR_MESSAGE_LINES)


def test_union_rollups_holds_both_kinds(spark, four):
    got = {(r.name, r.step.minute, r.value) for r in rollups.union_rollups(spark, four).collect()}
    assert ("pu136mod-ns-3", 1, "HALF, OPEN") in got and len(got) == 4


def test_header_archive_keeps_headers(spark, scratch):
    data = [(None, b"2024-01-01T00:00:01Z,a,1", "time-series", 0, 0, ts("2024-01-01T00:00:02Z"), 0, [("Content-Type", b"text/csv"), ("Content-Type", b"text/x"), ("X-Control-Stream-Type", b"replay")])]
    add(spark.createDataFrame(data, schemas.MESSAGE), scratch, "tag_messages")
    (row,) = topic.header_archive_rows(spark, scratch).collect()
    assert (row.contentType, row.controlStreamType, row.name, row.value) == ("text/x", "replay", "a", "1")


def test_hourly_rollup_of_the_archive(spark, scratch):
    rows = [(ts(f"2024-01-01T00:{m:02}:00Z"), "pu136mod-ni-1", str(m), ts(f"2024-01-01T00:{m:02}:01Z"), 2024, "2024-01-01") for m in (0, 10, 50)]
    add(spark.createDataFrame(rows, schemas.ARCHIVE), scratch, "tag_archive")
    (point,) = archive.downsample_archive_hourly(spark, scratch).collect()
    assert (point.mean, point.n) == (20.0, 3)


@pytest.fixture()
def served(spark, scratch):
    """A serving table of three points, one of them expired, and a feed that changes one and adds one."""
    old, now = ts("2023-12-01T00:00:00Z"), ts("2024-01-01T00:01:00Z")
    rows = [(old, "a", "old", old), (now, "a", " 1 ", now), (now, "b", "", now)]
    add(spark.createDataFrame(rows, schemas.SERVED), scratch, "served_points")
    payload = "\n".join([line("a", 1, "2"), "no line", line("c", 2, "3")])
    records = [(0, 5, "2024-01-01T00:05:00Z", payload), (1, 2, "2024-01-01T00:04:00Z", payload), (0, 6, "2024-01-01T00:06:00Z", " \n"), (0, 7, "2024-01-01T00:06:00Z", " \n"), (0, 8, "2024-01-01T00:06:00Z", None)]
    add(feed(spark, records), scratch, "line_batches")
    add(feed(spark, records[:1]), scratch, "line_batches")
    return scratch


def test_serving_load_job(spark, served, scratch):
    out = serving.serving_load_job(spark, served, f"{scratch}/load")
    assert sorted((r.name, r.step.minute, r.value) for r in out.collect()) == [("a", 1, "2"), ("b", 1, ""), ("c", 2, "3")]
    skips = spark.read.parquet(f"{scratch}/load/skipped_lines").where("partition = 0 and offset = 5").collect()
    assert [(r.lines, r.skipped) for r in skips] == [(3, 1)]
    assert os.path.isdir(f"{scratch}/load/served_points/step_date=2024-01-01")


def test_serving_layout_has_a_folder_per_day(spark, served, scratch):
    out = serving.serving_partition_layout(spark, served, f"{scratch}/days")
    assert sorted((r.name, r.value, r.step_date) for r in out.collect()) == [("a", " 1 ", "2024-01-01"), ("a", "old", "2023-12-01"), ("b", "", "2024-01-01")]
    kept = serving.apply_retention(spark, served, "2024-01-02T00:00:00Z", by_day=f"{scratch}/days")
    assert sorted(r.name for r in kept.collect()) == ["a", "b"]


def test_payloads_published_twice(spark, served):
    (row,) = serving.publish_redelivery_check(spark, served).collect()
    assert (row.topic, row.first_partition, row.first_offset, row.deliveries, row.lines) == ("telegraf", 1, 2, 2, 2)
    assert (row.first_time.minute, row.last_time.minute, row.window_end.minute) == (4, 5, 2)


def test_published_payloads_hold_the_serving_table(spark, served, scratch):
    out = rollups.publish_payloads(spark, served, f"{scratch}/published").orderBy("window_end").collect()
    assert [bytes(r.value).decode().count("tag_value") for r in out] == [1, 2]
