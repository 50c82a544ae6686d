"""Classification, averages, last values and the combined minute rollup."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagstream import sources
from tagstream.functions.numbers import double_text, parse_double
from tagstream.functions.series import series_type
from tagstream.operators import ingest, rollup, series

from . import plain

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
POINT = "partition int, offset bigint, pos int, step timestamp, name string, type string, value string, event_time timestamp"


def points(spark, rows):
    """rows: (name, value, step_seconds, event_seconds, offset)."""
    data = []
    for i, (name, value, step_s, event_s, offset) in enumerate(rows):
        data.append(
            (0, offset, i, T0 + dt.timedelta(seconds=step_s), name, None, value, T0 + dt.timedelta(seconds=event_s))
        )
    df = spark.createDataFrame(data, POINT)
    return df.withColumn("type", series_type(F.col("name")))


@pytest.mark.parametrize(
    "name,kind",
    [
        ("pu136mod-ni-1", "numeric"),
        ("pu136mod-nd-007", "numeric"),
        ("pu136mod-ns-3", "string"),
        ("site/pu136mod-ns-3x", "string"),
        ("pu136mod-ns-1/pu136mod-ni-2", "string"),
        ("pu136mod-nx-1", None),
        ("pu136mod-ni-", None),
        ("PU136MOD-NI-1", None),
        ("", None),
    ],
)
def test_classify(spark, name, kind):
    df = spark.createDataFrame([(name,)], "name string")
    assert df.select(series_type(F.col("name"))).first()[0] == kind


@pytest.mark.parametrize(
    "values,text",
    [(["1", "2"], "1.5"), (["2", "2", "5"], "3.0"), (["10000000"], "1.0E7"), (["1", "NaN"], "NaN"), (["1", "abc"], "1.0")],
)
def test_window_average(spark, values, text):
    rows = [("pu136mod-ni-1", v, 1, 10 + i, i) for i, v in enumerate(values)]
    (r,) = rollup.window_average(points(spark, rows)).collect()
    assert r.value == text
    assert r.step == r.event_time == dt.datetime(2024, 1, 1, 0, 1)


def test_window_average_no_parsable_value(spark):
    assert rollup.window_average(points(spark, [("pu136mod-ni-1", "abc", 1, 1, 0)])).count() == 0


@pytest.mark.parametrize(
    "text,value",
    [(" 42", 42.0), ("1e3", 1000.0), ("1d", 1.0), ("0x1p3", 8.0), ("-Infinity", -math.inf), ("1.5f", 1.5),
     ("ERR", None), ("n/a", None), ("1,5", None), ("0x1F", None), ("", None), ("inf", None), ("nan", None)],
)
def test_java_double_literals(spark, text, value):
    got = spark.createDataFrame([(text,)], "v string").select(parse_double(F.col("v"))).first()[0]
    assert got == value
    assert plain.java_double(text) == value


def test_double_text_forms(spark):
    df = spark.createDataFrame([(10.0,), (1e7,), (1e-4,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(double_text(F.col("x"))).collect()] == ["10.0", "1.0E7", "1.0E-4", "NaN"]


ARRIVALS = [
    ("1:a 2:b 3:c", "c", "c"),
    ("3:c 2:b 1:a", "c", "c"),
    ("1:a 3:c 2:b", "b", "c"),
    ("3:c 1:a 2:b", "b", "c"),
    ("1:a 1:b", "a", "b"),
    ("1:a 2:b 2:c", "c", "c"),
]


@pytest.mark.parametrize("arrivals,arrival,latest", ARRIVALS)
def test_last_value_policies(spark, arrivals, arrival, latest):
    rows = [("pu136mod-ns-1", v, int(s), 30, i) for i, (s, v) in enumerate(x.split(":") for x in arrivals.split())]
    p = points(spark, rows)
    assert rollup.window_last_arrival(p).first().value == arrival
    assert rollup.window_last_latest(p).first().value == latest
    assert rollup.downsample(p, policy="arrival").first().value == arrival
    assert rollup.downsample(p).first().value == latest


def test_arrival_fold_matches_window_form(spark):
    import random

    rnd = random.Random(7)
    rows = [("pu136mod-ns-%d" % (i % 3), "v%d" % i, rnd.randint(0, 5), rnd.randint(0, 150), i) for i in range(300)]
    p = points(spark, rows)
    a = {(r.name, r.step): r.value for r in rollup.window_last_arrival(p).collect()}
    strings = p.where(F.col("type") == "string").withColumn(
        "we", F.window("event_time", "1 minute").getField("end")
    )
    fold = strings.groupBy("we", "name").agg(
        rollup.arrival_fold(F.collect_list(F.struct(*rollup.ARRIVAL, "step", "value"))).alias("v")
    )
    b = {(r.name, r.we): r.v for r in fold.collect()}
    assert a == b


def _plain_rollup(path):
    """Minute rollup of a message table in plain Python: mean and count for
    numeric series, value at the greatest (step, arrival) for strings."""
    import pyarrow.parquet as pq

    seen = set()
    num = defaultdict(list)
    last = {}
    for row in pq.read_table(path).to_pylist():
        key = (row["topic"], row["partition"], row["offset"])
        if key in seen:
            continue
        seen.add(key)
        et = row["timestamp"]
        readings, _ = plain.decode_message(row["value"])
        for pos, step, name, value in readings:
            delta = et - plain.EPOCH
            us = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
            end = (us // 60_000_000 + 1) * 60_000_000
            kind = plain_type(name)
            if kind == "numeric":
                x = plain.java_double(value)
                if x is not None:
                    num[(name, end)].append(x)
            elif kind == "string":
                order = (step, et, row["partition"], row["offset"], pos)
                if (name, end) not in last or order > last[(name, end)][0]:
                    last[(name, end)] = (order, value)
    return num, {k: v for k, (_, v) in last.items()}


def plain_type(name):
    import re

    m = re.search(r"pu136mod-n([ids])-[0-9]+", name)
    if not m:
        return None
    return "string" if m.group(1) == "s" else "numeric"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_downsample_minute_matches_plain(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "tag_messages.parquet")
    num, last = _plain_rollup(path)
    p = series.typed_points(ingest.decode_readings(sources.read_messages(spark, path)))
    got = rollup.downsample(p).collect()
    got_num = {}
    got_str = {}
    for r in got:
        us = int((r.step.replace(tzinfo=dt.timezone.utc) - plain.EPOCH).total_seconds()) * 1_000_000
        assert r.step == r.event_time
        if r.type == "numeric":
            got_num[(r.name, us)] = (r.mean, r.n, r.value)
        else:
            got_str[(r.name, us)] = r.value
    assert set(got_num) == set(num)
    for k, xs in num.items():
        mean, n, text = got_num[k]
        want = sum(xs) / len(xs)
        assert n == len(xs)
        assert (math.isnan(mean) and math.isnan(want)) or math.isclose(mean, want, rel_tol=1e-9, abs_tol=1e-12)
        assert plain.java_double(text) == mean or (math.isnan(mean) and text == "NaN")
    assert got_str == last
    # The separate operators agree with the single aggregate.
    assert rollup.window_average(series.numeric_series(p)).count() == len(num)
    assert {(r.name, r.step): r.value for r in rollup.window_last_latest(series.string_series(p)).collect()} == {
        (r.name, r.step): r.value for r in got if r.type == "string"
    }


def test_every_reading_counts_however_late(spark):
    rows = [("pu136mod-ni-1", "1", 1, 5, 0), ("pu136mod-ni-1", "100", 1, 3600, 1), ("pu136mod-ni-1", "3", 1, 10, 2)]
    got = {r.step.minute + 60 * r.step.hour: r.value for r in rollup.downsample(points(spark, rows)).collect()}
    assert got == {1: "2.0", 61: "100.0"}


def test_on_error_fail_stops_on_unparsable_number(spark):
    p = points(spark, [("pu136mod-ni-1", "1", 1, 1, 0), ("pu136mod-ni-1", "ERR", 1, 2, 1)])
    assert rollup.window_average(p).first().value == "1.0"
    with pytest.raises(Exception) as err:
        rollup.window_average(p, on_error="fail").collect()
    assert "unparsable numeric value: ERR" in str(err.value)
    with pytest.raises(Exception):
        rollup.downsample(p, on_error="fail").collect()


@pytest.mark.parametrize("folder", ["odd"])
def test_rollup_independent_of_partitioning(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "tag_messages.parquet")
    p = series.typed_points(ingest.decode_readings(sources.read_messages(spark, path)))
    a = rollup.downsample(p).select("name", "step", "value", "n").collect()
    b = rollup.downsample(p.repartition(7, "value").sortWithinPartitions(F.rand(3))).select(
        "name", "step", "value", "n"
    ).collect()
    assert {(r.name, r.step, r.n) for r in a} == {(r.name, r.step, r.n) for r in b}
    want = {(r.name, r.step): r.value for r in rollup.window_last_latest(series.string_series(p)).collect()}
    got = {(r.name, r.step): r.value for r in b if (r.name, r.step) in want}
    assert got == want


def test_legacy_rollup_matches_separate_operators(spark, data_dir):
    path = os.path.join(data_dir, "odd", "tag_messages.parquet")
    p = series.typed_points(ingest.decode_readings(sources.read_messages(spark, path)))
    legacy = {(r.name, r.step, r.type): r.value for r in rollup.downsample(p, policy="arrival").collect()}
    latest = {(r.name, r.step, r.type): r.value for r in rollup.downsample(p).collect()}
    arrival = {(r.name, r.step, "string"): r.value for r in rollup.window_last_arrival(series.string_series(p)).collect()}
    num_legacy = {k: float(v) for k, v in legacy.items() if k[2] == "numeric"}
    num_latest = {k: float(v) for k, v in latest.items() if k[2] == "numeric"}
    assert set(num_legacy) == set(num_latest)
    for k, x in num_legacy.items():
        y = num_latest[k]
        assert (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9)
    assert {k: v for k, v in legacy.items() if k[2] == "string"} == arrival
