"""Values at the edge of what times, numbers, names and lines can hold. All inputs are made up for the test."""

import pytest
from pyspark.sql import functions as F
from tagstream.functions.time import utc_date_text, utc_year, window_end_of
from tagstream.operators import reports, serving
from tagstream.plans.serving import _numbers_differ
from tagstream.schemas import MESSAGE


def test_last_microsecond_of_a_day(spark):
    days = ["1969-12-30", "2024-02-29", "2300-12-31", "9999-12-31"]
    rows = spark.createDataFrame([(d,) for d in days], "day string")
    ts = F.concat("day", F.lit("T23:59:59.999999Z")).cast("timestamp")
    rows = rows.select("day", utc_date_text(ts).alias("date"), utc_year(ts).alias("year"), (F.unix_micros(window_end_of(ts, "1 minute")) - F.unix_micros(ts)).alias("left"))
    assert [(r.date, r.year, r.left) for r in rows.collect()] == [(d, int(d[:4]), 1) for d in days]


def records(spark, values):
    rows = [(None, v and v.encode(), "telegraf", 0, i, None, 0, []) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def test_overlong_times_skip_their_line(spark):
    line = lambda digits: f'tags,name=a event_time={digits},tag_value="v" {digits}'
    texts = [line("1709510400000000000"), line("0" * 30 + "5000"), line("0"), line("-5000"), *(line("9" * n) for n in (30, 36, 38, 40))]
    found = records(spark, ["\n".join(texts), None])
    loaded = serving.load_lines(found).collect()
    assert len(loaded) == 4 and all(r.step and r.event_time for r in loaded)
    assert [(r.lines, r.skipped) for r in serving.line_skips(found).orderBy("offset").collect()] == [(8, 4), (0, 0)]


def test_infinities_differ_from_numbers(spark):
    pairs = [("Infinity", "1.0"), ("Infinity", "-Infinity"), ("Infinity", "Infinity"), ("1.0", "1.00"), ("1.0", "1.1")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(_numbers_differ(F.col("a"), F.col("b")).alias("d"))
    assert [r.d for r in rows.collect()] == [True, True, False, False, True]


def test_names_are_lowered_one_character_at_a_time(spark):
    rows = spark.createDataFrame([(" ΟΔΟΣ ",), ("İX",), ("ÄB",)], "n string").select(reports.normal_name(F.col("n")).alias("n"))
    assert [r.n for r in rows.collect()] == ["οδοσ", "ix", "äb"]


def test_headers_count_by_decoded_value(spark):
    row = (None, b"", "t", 0, 1, None, 0, [("k", b"\xff"), ("k", b"\xfe")])
    out = reports.header_usage(spark.createDataFrame([row], MESSAGE)).collect()
    assert [(r.messages, r.occurrences) for r in out] == [(1, 2)]


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    from tagstream import session

    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError):
        session.state_root(Session)
