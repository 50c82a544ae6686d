"""The serving table by day: what a load changes, which files it writes, and what readers see."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tagstream import schemas
from tagstream.plans import serving, tables
from tagstream.sinks.day_table import DayTable

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def points(spark, rows):
    """Points ``(day, name, value)`` at noon of the so-many-th day."""
    at = lambda day: START + timedelta(days=day, hours=12)
    return spark.createDataFrame([(at(d), n, v, at(d)) for d, n, v in rows], schemas.SERVED)


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def held(table):
    return sorted(((r.step - datetime(2024, 3, 1)).days, r.name, r.value) for r in table.read().collect())


def test_a_merge_writes_only_the_days_it_changes(spark, scratch):
    table = DayTable.create(points(spark, [(0, "a", "1"), (1, "a", "1"), (1, "b", "2"), (2, "a", "1"), (3, "a", "1")]), f"{scratch}/t")
    before = files(f"{scratch}/t/points")
    updates = points(spark, [(1, "a", "9"), (1, "c", "3"), (2, "a", "1"), (5, "n", "")])
    report = table.merge(updates, F.lit(START + timedelta(days=1, hours=1)))
    assert [tuple(r) for r in report.collect()] == [
        ("2024-03-01", 1, 1, 0, 0, 0, "removed"),
        ("2024-03-02", 2, 0, 1, 1, 3, "rewritten"),
        ("2024-03-03", 1, 0, 0, 0, 1, "kept"),
        ("2024-03-04", 1, 0, 0, 0, 1, "kept"),
        ("2024-03-06", 0, 0, 1, 0, 1, "rewritten"),
    ]
    assert held(table) == [(1, "a", "9"), (1, "b", "2"), (1, "c", "3"), (2, "a", "1"), (3, "a", "1"), (5, "n", "")]
    new = {f.split("step_date=")[1][:10] for f in files(f"{scratch}/t/points") - before}
    assert new == {"2024-03-02", "2024-03-06"}

    written = files(f"{scratch}/t")
    assert {r.action for r in table.merge(updates).collect()} == {"kept"}
    assert files(f"{scratch}/t") == written


def test_readers_see_the_old_table_until_the_version_is_written(spark, scratch, monkeypatch):
    table = DayTable.create(points(spark, [(0, "a", "1")]), f"{scratch}/t")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(DayTable, "_publish", stop)
        try:
            table.merge(points(spark, [(0, "a", "2")]))
        except KeyboardInterrupt:
            pass
    assert held(table) == [(0, "a", "1")]
    table.merge(points(spark, [(0, "a", "2")]))
    assert held(table) == [(0, "a", "2")]


def test_tables_can_be_empty(spark, scratch):
    table = DayTable.create(points(spark, []), f"{scratch}/t")
    assert held(table) == [] and table.merge().collect() == []
    table.merge(points(spark, [(0, "a", "1")]))
    assert table.merge(oldest=F.lit(START + timedelta(days=1))).first().action == "removed"
    assert held(table) == []


def test_day_load_gives_the_table_of_a_whole_load(spark, sf001, scratch):
    table = f"{scratch}/t"
    DayTable.create(tables.served(spark, sf001), table)
    report = serving.serving_day_load_job(spark, sf001, table).collect()
    whole = serving.serving_load_job(spark, sf001)
    loaded = DayTable(spark, table).read()
    assert Counter(map(tuple, loaded.select(*whole.columns).collect())) == Counter(map(tuple, whole.collect()))
    assert {r.step_date: r.points_after for r in report if r.points_after} == {r.step_date: r["count"] for r in loaded.groupBy("step_date").count().collect()}
    assert {r.action for r in serving.serving_day_load_job(spark, sf001, table).collect()} == {"kept"}
