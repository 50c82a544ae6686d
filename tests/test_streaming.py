"""End-to-end runs in batch and as streams: fan-out, lateness, restarts."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tagstream import schemas, sources, streaming
from tagstream.operators import ingest, rollup, series

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


# Four made-up messages on partition 0 covering typed, untyped, bad and late readings.
FOUR_MESSAGES = [
    (0, "2024-01-01T00:00:10.000Z", "2024-01-01T00:00:01Z,pu136mod-ni-1,1\n2024-01-01T00:00:01Z,pu136mod-nd-2,0.5\n"
     "2024-01-01T00:00:01Z,pu136mod-ns-3,OPEN\n2024-01-01T00:00:01Z,other-4,9"),
    (1, "2024-01-01T00:00:59.999Z", '2024-01-01T00:00:50Z,pu136mod-ni-1,2\n2024-01-01T00:00:50Z,pu136mod-ns-3,"HALF, OPEN"\n'
     "not-a-time,pu136mod-ni-1,99"),
    (2, "2024-01-01T00:01:00.000Z", "2023-12-31T23:59:59Z,pu136mod-ni-1,10"),
    (3, "2024-01-01T00:05:00.000Z", "2024-01-01T00:05:00Z,other-4,0"),
]

FOUR_MESSAGE_LINES = [
    'tags,name=pu136mod-nd-2 event_time=1704067260000000000,tag_value="0.5" 1704067260000000000',
    'tags,name=pu136mod-ni-1 event_time=1704067260000000000,tag_value="1.5" 1704067260000000000',
    'tags,name=pu136mod-ns-3 event_time=1704067260000000000,tag_value="HALF, OPEN" 1704067260000000000',
    'tags,name=pu136mod-ni-1 event_time=1704067320000000000,tag_value="10.0" 1704067320000000000',
]


def four_messages(spark, rows=FOUR_MESSAGES):
    data = [(b"gw", p.encode(), "time-series", 0, o, ts(t), 0, []) for o, t, p in rows]
    return spark.createDataFrame(data, schemas.MESSAGE)


def write_files(spark, folder, groups):
    """One Parquet file per micro-batch, in order."""
    for i, rows in enumerate(groups):
        four_messages(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")


LATE_BATCHES = [
    [(10, "pu136mod-ni-1", "1"), (20, "pu136mod-ni-1", "2"), (30, "pu136mod-ns-1", "a")],
    [(60, "pu136mod-ni-1", "5")],
    [(40, "pu136mod-ni-1", "100"), (90, "pu136mod-ni-1", "6")],
    [(45, "pu136mod-ni-1", "1000"), (70, "pu136mod-ni-1", "7")],
    [(200, "other", "0")],
]


def test_watermark_closes_windows_and_drops_late_rows(spark, scratch):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    src = f"{scratch}/src"
    offset = 0
    for b, rows in enumerate(LATE_BATCHES):
        data = []
        for sec, name, value in rows:
            t = base + dt.timedelta(seconds=sec)
            data.append((b"gw", f"{t.isoformat().replace('+00:00', 'Z')},{name},{value}".encode(), "time-series", 0,
                         offset, t, 0, []))
            offset += 1
        spark.createDataFrame(data, schemas.MESSAGE).coalesce(1).write.parquet(f"{src}/part-{b:03d}")
    stream = sources.stream_messages(spark, f"{src}/*", max_files_per_trigger=1)
    q = streaming.start_downsample(stream, f"{scratch}/out", f"{scratch}/ck", delay="0 seconds", available_now=True)
    q.awaitTermination()
    got = {
        (int((r.step.replace(tzinfo=UTC) - base).total_seconds()), r.type): r.value
        for r in spark.read.parquet(f"{scratch}/out").collect()
    }
    # Each window is emitted once. The reading at 40 s still joins its
    # window in the micro-batch that closes it; the one at 45 s comes after
    # and is dropped; 70 s is kept as its window is open. The untyped
    # reading at 200 s closes the second window.
    assert got == {(60, "string"): "a", (60, "numeric"): "34.333333333333336", (120, "numeric"): "6.0"}


def test_stream_rollup_equals_batch_when_nothing_is_late(spark, scratch, odd):
    m = sources.read_messages(spark, os.path.join(odd, "tag_messages.parquet"))
    m = ingest.distinct_messages(m)
    src = f"{scratch}/src"
    # Messages in time order, five files, then one made-up far-future untyped
    # record that closes every window.
    bounds = m.agg(F.min("timestamp"), F.max("timestamp")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) / 5
    for i in range(5):
        a, b = lo + step * i, lo + step * (i + 1)
        part = m.where((F.col("timestamp") >= a) & ((F.col("timestamp") < b) if i < 4 else F.lit(True)))
        part.coalesce(1).write.parquet(f"{src}/part-{i:03d}")
    closer = [(b"gw", b"2030-01-01T00:00:00Z,closer,0", "time-series", 99, 0, dt.datetime(2030, 1, 1, tzinfo=UTC), 0, [])]
    spark.createDataFrame(closer, schemas.MESSAGE).write.parquet(f"{src}/part-999")
    q = streaming.start_downsample(
        sources.stream_messages(spark, f"{src}/*", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck",
        delay="0 seconds", available_now=True,
    )
    q.awaitTermination()
    got = {(r.name, r.step): r for r in spark.read.parquet(f"{scratch}/out").collect()}
    want = {(r.name, r.step): r for r in rollup.downsample(series.typed_points(ingest.decode_readings(m))).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g.type == w.type and g.n == w.n
        if w.type == "string":
            assert g.value == w.value
        else:
            assert (math.isnan(g.mean) and math.isnan(w.mean)) or math.isclose(g.mean, w.mean, rel_tol=1e-9)


def test_late_rows_monitor_counts_readings_of_closed_windows(spark, scratch):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    src = f"{scratch}/src"
    offset = 0
    for b, rows in enumerate(LATE_BATCHES):
        data = []
        for sec, name, value in rows:
            t = base + dt.timedelta(seconds=sec)
            data.append((b"gw", f"{t.isoformat().replace('+00:00', 'Z')},{name},{value}".encode(), "time-series", 0,
                         offset, t, 0, []))
            offset += 1
        spark.createDataFrame(data, schemas.MESSAGE).coalesce(1).write.parquet(f"{src}/part-{b:03d}")
    stream = sources.stream_messages(spark, f"{src}/*", max_files_per_trigger=1)
    streaming.start_taken_counts(stream, f"{scratch}/taken", f"{scratch}/ck", delay="0 seconds", available_now=True).awaitTermination()
    readings = ingest.decode_readings(sources.read_messages(spark, f"{src}/*"))
    late = streaming.late_rows(readings, spark.read.parquet(f"{scratch}/taken"))
    got = {(r.window_end.replace(tzinfo=UTC) - base).total_seconds(): (r.readings, r.dropped) for r in late.collect()}
    # The reading at 45 s comes after its window closed; that at 40 s comes in the micro-batch that closes it.
    assert got == {60.0: (5, 1)}


def test_stream_legacy_rule_equals_batch(spark, scratch, odd):
    m = ingest.distinct_messages(sources.read_messages(spark, os.path.join(odd, "tag_messages.parquet")))
    src = f"{scratch}/src"
    m.where("partition < 4").coalesce(1).write.parquet(f"{src}/part-000")
    # A made-up far-future untyped record closes every window.
    closer = [(b"gw", b"2030-01-01T00:00:00Z,closer,0", "time-series", 99, 0, dt.datetime(2030, 1, 1, tzinfo=UTC), 0, [])]
    spark.createDataFrame(closer, schemas.MESSAGE).write.parquet(f"{src}/part-001")
    q = streaming.start_downsample(
        sources.stream_messages(spark, f"{src}/*", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck",
        delay="0 seconds", policy="arrival", available_now=True,
    )
    q.awaitTermination()
    got = {(r.name, r.step): r.value for r in spark.read.parquet(f"{scratch}/out").where("type = 'string'").collect()}
    points = series.typed_points(ingest.decode_readings(m.where("partition < 4")))
    want = {(r.name, r.step): r.value for r in rollup.window_last_arrival(series.string_series(points)).collect()}
    assert got == want
