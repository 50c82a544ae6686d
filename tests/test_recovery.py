"""Recovery of rejected readings, on records made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagstream import schemas
from tagstream.operators import ingest
from tagstream.operators.recovery import readable_instant, recovered_readings
from tagstream.plans import topic
from tests.test_jobs import add
from tests.test_streaming import four_messages

INSTANTS = {
    "2024-03-04 01:02:03Z": "2024-03-04 01:02:03",
    "2024/03/04t01:02:03.1234567z": "2024-03-04 01:02:03.123456",
    "2024-03-04T01:02:03+01:30": "2024-03-03 23:32:03",
    "2024-02-28T24:00:00-18:00": "2024-02-29 18:00:00",
    "2024-12-31T24:00:00.000Z": "2025-01-01 00:00:00",
}
UNREADABLE = [
    "2024-03-04", "2024-03-04T01:02:03", "2024-03/04T01:02:03Z", "2024-02-30T01:02:03Z", "2024-03-04T24:00:01Z", "2024-03-04T25:00:00Z",
    "2024-03-04T01:02Z", "2024-03-04T01:02:60Z", "2024-03-04T01:02:03+18:01", "2024-03-04  01:02:03Z", " 2024-03-04T01:02:03Z", "step", "", None,
]


def test_readable_instants(spark):
    frame = spark.createDataFrame([(x,) for x in [*INSTANTS, *UNREADABLE]], "x string")
    got = [r[0] for r in frame.select(readable_instant(F.col("x")).cast("string")).collect()]
    assert got == [*INSTANTS.values(), *[None] * len(UNREADABLE)]


@pytest.fixture()
def folder(spark, scratch):
    time = "2024-01-01T00:00:10.000Z"
    rows = [
        (0, time, "2024-01-01 00:00:01Z,a,1\n2024-01-01T00:00:02Z,b,2\n2024-01-01,c,3\n2024/01/01 00:00:03Z,d"),
        (1, time, '2024-01-01T00:00:01Z,e,"x, ""y"""\n2024-01-01 00:00:01Z,f,\nstep,name,value\n2024-01-01T00:00:01Z,"g" h,2\n2024-01-01T00:00:01Z,i,3'),
        (2, time, '"2024-01-01T00:00:01Z,j,1'),
    ]
    add(four_messages(spark, rows), scratch, "tag_messages")
    return scratch


def test_recovery_parses_only_what_was_rejected(spark, folder):
    messages = spark.read.schema(schemas.MESSAGE).parquet(f"{folder}/tag_messages.parquet")
    rejects = ingest.rejected_readings(messages, carry=("event_time",))
    assert sorted((r.offset, -1 if r.pos is None else r.pos) for r in rejects.collect()) == [(0, 0), (0, 2), (0, 3), (1, -1), (2, -1)]
    rows = recovered_readings(rejects).collect()
    assert sorted((r.offset, r.pos, r.name, r.event_time.second) for r in rows) == [(0, 0, "a", 10), (1, 0, "e", 10), (1, 1, "f", 10)]
