"""Decoding of message payloads: the CSV rules, headers, rejects, and a
row-by-row comparison with a plain-Python decoder over whole tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagstream import schemas, sources
from tagstream.operators import ingest

from . import plain

AT = "2024-01-01T00:00:00Z"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def messages(spark, payloads, headers=None):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p.encode("utf-8") if isinstance(p, str) else p)
        rows.append((b"gw-1", value, "time-series", 0, i, T0, 0, headers[i] if headers else []))
    return spark.createDataFrame(rows, schemas.MESSAGE)


CASES = [
    (f"{AT},a,1\r\n{AT},b,2\n", ["1", "2"], []),
    (f'{AT},a,"x\ny"', ["x\ny"], []),
    (f'{AT},a,"p,""q"""', ['p,"q"'], []),
    (f'{AT},a,x"y', ['x"y'], []),
    (f"{AT},a,", [""], []),
    (f"{AT},a, 1 ,extra", [" 1 "], []),
    (f"{AT},a\n{AT},b,2", ["2"], ["too_few_fields"]),
    (f"{AT},a,1\n\n{AT},b,2", ["1", "2"], ["too_few_fields"]),
    (f"step,name,value\n{AT},a,1", ["1"], ["bad_timestamp"]),
    ("2024-01-01,a,1", [], ["bad_timestamp"]),
    ("2024-02-30T00:00:00Z,a,1", [], ["bad_timestamp"]),
    ("2024-01-01T00:00:00+01:00,a,1", [], ["bad_timestamp"]),
    ("2024-01-01T24:00:00Z,a,1", [], ["bad_timestamp"]),
    ("2024-01-01t00:00:00.123456789z,a,1", ["1"], []),
    (f'{AT},a,1\n{AT},b,"x', [], ["bad_csv"]),
    (f'{AT},a,"x"y', [], ["bad_csv"]),
    (f'{AT},a,"x"  \n', ["x"], []),
    ("", [], []),
    (None, [], ["null_payload"]),
]


@pytest.mark.parametrize("payload,values,reasons", CASES)
def test_payload_cases(spark, payload, values, reasons):
    m = messages(spark, [payload])
    got = [r.value for r in ingest.decode_readings(m).orderBy("pos").collect()]
    rej = [r.reason for r in ingest.rejected_readings(m).orderBy("pos").collect()]
    assert got == values
    assert rej == reasons


def test_fraction_truncated_and_case(spark):
    m = messages(spark, ["2024-01-01t00:00:00.123456789z,a,1"])
    (r,) = ingest.decode_readings(m).collect()
    assert r.step == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)


def test_invalid_utf8_replaced(spark):
    # Made-up payload with a stray byte, as a broken gateway would send.
    m = messages(spark, [AT.encode() + b",a,ab\xffc"])
    (r,) = ingest.decode_readings(m).collect()
    assert r.value == "ab�c"


def test_headers_last_duplicate_case_sensitive(spark):
    h = [
        [("Content-Type", b"a"), ("Content-Type", b"b"), ("X-Control-Stream-Type", None)],
        [("content-type", b"x")],
        [],
    ]
    m = messages(spark, [f"{AT},a,1"] * 3, h)
    env = ingest.extract_envelope(m).orderBy("offset").collect()
    assert [e.content_type for e in env] == ["b", None, None]
    assert [e.control_stream_type for e in env] == [None, None, None]


def test_reread_rows_count_once(spark):
    m = messages(spark, [f"{AT},a,1"])
    assert ingest.decode_readings(m.unionByName(m)).count() == 1


def test_large_payload(spark):
    payload = "\n".join(f"{AT},n{i},{i}" for i in range(100_001))
    m = messages(spark, [payload])
    assert ingest.decode_readings(m).count() == 100_001


field = st.text(alphabet=st.characters(codec="utf-8", exclude_characters="\x00"), max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(field, field), min_size=1, max_size=8))
def test_roundtrip_python_csv_writer(spark, rows):
    import csv
    import io

    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n")
    for name, value in rows:
        w.writerow([AT, name, value])
    m = messages(spark, [buf.getvalue()])
    got = [(r.name, r.value) for r in ingest.decode_readings(m).orderBy("pos").collect()]
    assert got == [(n, v) for n, v in rows]


def _plain_decode(path):
    import pyarrow.parquet as pq

    seen = set()
    readings, rejects = [], []
    for row in pq.read_table(path).to_pylist():
        key = (row["topic"], row["partition"], row["offset"])
        if key in seen:
            continue
        seen.add(key)
        r, j = plain.decode_message(row["value"])
        readings += [(row["partition"], row["offset"], pos, step, name, value) for pos, step, name, value in r]
        rejects += [(row["partition"], row["offset"], pos, reason) for pos, reason in j]
    return readings, rejects


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table_matches_plain_decoder(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "tag_messages.parquet")
    m = sources.read_messages(spark, path)
    want_r, want_j = _plain_decode(path)
    got_r = [
        (r.partition, r.offset, r.pos, r.step.replace(tzinfo=dt.timezone.utc), r.name, r.value)
        for r in ingest.decode_readings(m).collect()
    ]
    got_j = [(r.partition, r.offset, r.pos, r.reason) for r in ingest.rejected_readings(m).collect()]
    def key(t):
        return tuple("" if x is None else str(x) for x in t)

    assert sorted(got_r, key=key) == sorted(want_r, key=key)
    assert sorted(got_j, key=key) == sorted(want_j, key=key)


def test_decode_counts_match_rows(spark, odd):
    m = sources.read_messages(spark, os.path.join(odd, "tag_messages.parquet"))
    counts = ingest.decode_counts(ingest.envelope(ingest.distinct_messages(m)))
    totals = counts.agg(*[F.sum(c).alias(c) for c in ["readings", "too_few_fields", "bad_timestamp", "bad_csv", "null_payload"]]).first()
    rej = {r.reason: r["count"] for r in ingest.rejected_readings(m).groupBy("reason").count().collect()}
    assert totals.readings == ingest.decode_readings(m).count()
    for reason in ["too_few_fields", "bad_timestamp", "bad_csv", "null_payload"]:
        assert totals[reason] == rej.get(reason, 0)


def test_calendar_is_utc_in_any_session_zone(spark):
    m = messages(spark, ["1969-12-31T23:30:00Z,a,1\n2024-03-04T23:59:59.999Z,b,2"])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = ingest.with_calendar(ingest.decode_readings(m)).orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.step_year, r.step_date) for r in rows] == [(1969, "1969-12-31"), (2024, "2024-03-04")]
