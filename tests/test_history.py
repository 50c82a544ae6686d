"""Figures over series' histories and the jobs that repair points, against plain-Python versions on small random tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from tagstream import schemas
from tagstream.operators import ingest, series
from tagstream.plans import archive, rollups, serving, tables
from tests.plain import java_double
from tests.test_jobs import add
from tests.test_streaming import four_messages, ts

START = ts("2023-12-30T22:00:00Z")
NUMBERS = ["1", " 2.5 ", "-3", "7d", "1e3", "NaN", "Infinity", "off", "", "0", "-0.0"]
STATES = ["ON", "on", "", "OFF "]
SERIES = {"pu136mod-ni-1": NUMBERS, "pu136mod-nd-22": NUMBERS, "pu136mod-ns-3": STATES, "pu136mod-ns-4": STATES, "other": STATES}


def micros(time: dt.datetime) -> int:
    return (time - START) // dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def stored():
    """Made-up archive rows (step, name, value, event_time) with equal steps, repeats and long silences."""
    draw = random.Random(4)
    rows = []
    for name, values in SERIES.items():
        for _ in range(600):
            step = START + dt.timedelta(seconds=draw.choice([draw.randrange(9000) / 2, draw.randrange(300) * 1800]))
            rows.append((step, name, draw.choice(values), step + dt.timedelta(seconds=draw.randrange(3))))
    return rows + rows[::7]


@pytest.fixture()
def folder(spark, stored, scratch):
    data = [(step, name, value, event, step.year, step.strftime("%Y-%m-%d")) for step, name, value, event in stored]
    add(spark.createDataFrame(data, schemas.ARCHIVE), scratch, "tag_archive")
    return scratch


def by_step(rows, read):
    """Per series, its steps in order with the value that counts at each."""
    best: dict = defaultdict(dict)
    for step, name, value, event in rows:
        if (x := read(value)) is not None:
            best[name][step] = max(best[name].get(step, (event, x)), (event, x))
    return {name: [(step, x) for step, (_, x) in sorted(found.items())] for name, found in best.items()}


def test_state_durations(spark, stored, folder):
    end, want = max(r[0] for r in stored), Counter()
    for name, held in by_step([r for r in stored if "-ns-" in r[1]], str).items():
        for (at, value), (until, _) in zip(held, [*held[1:], (end, None)], strict=True):
            while at < until:
                midnight = at.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)
                want[name, at.strftime("%Y-%m-%d"), value] += (min(until, midnight) - at).total_seconds()
                at = min(until, midnight)
    got = {(r.name, r.day, r.state): r.seconds for r in archive.state_durations(spark, folder).collect()}
    assert got == pytest.approx(dict(want)) and len(got) > 20


def finite(value):
    x = java_double(value)
    return x if x is not None and math.isfinite(x) else None


def test_time_weighted_hourly(spark, stored, folder):
    want = {}
    for name, held in by_step([r for r in stored if "-ni-" in r[1] or "-nd-" in r[1]], finite).items():
        for hour in {step.replace(minute=0, second=0, microsecond=0) for step, _ in held}:
            end = hour + dt.timedelta(hours=1)
            parts = [(max(0, micros(min(until, end)) - micros(max(at, hour))), x) for (at, x), (until, _) in zip(held, [*held[1:], (end, 0)], strict=True) if at < end]
            covered = sum(t for t, _ in parts)
            want[name, hour] = (sum(hour <= at < end for at, _ in held), covered / 1e6, sum(t * x for t, x in parts) / covered)
    got = {(r.name, r.hour.astimezone(dt.timezone.utc)): (r.readings, r.covered_seconds, r["mean"]) for r in archive.time_weighted_hourly(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


@pytest.mark.parametrize("outside", [200, 7, 3])
def test_out_of_range_alerts(spark, stored, folder, outside):
    live = [("pu136mod-ni-1", "-4"), ("pu136mod-ni-1", "-3"), ("pu136mod-nd-22", "Infinity"), ("pu136mod-nd-22", "2"), ("pu136mod-nd-22", "NaN"), ("pu136mod-nd-22", "1001"), ("pu136mod-nd-9", "5"), ("pu136mod-ns-3", "ON")]
    payload = "\n".join(f"2024-01-01T00:00:01Z,{name},{value}" for name, value in live)
    add(four_messages(spark, [(0, "2024-01-01T00:00:10Z", payload)] * 2), folder, "tag_messages")
    want = set()
    for pos, (name, value) in enumerate(live):
        known = sorted(x for _, n, v, _ in stored if n == name and "-ns-" not in n and (x := java_double(v)) is not None and x == x)
        k, x = math.ceil(len(known) / outside), java_double(value)
        if known and x == x and not known[k - 1] <= x <= known[-k]:
            want.add((pos, name, x, known[k - 1], known[-k]))
    got = archive.out_of_range_alerts(spark, folder, outside).collect()
    assert {(r.pos, r.name, r.number, r.low, r.high) for r in got} == want and len(got) == len(want) > 0


def test_late_readings_correct_points(spark, scratch):
    late = "2024-01-01T00:00:30Z,pu136mod-ni-1,4\n2024-01-01T00:00:01Z,pu136mod-ns-3,OLD\n2024-01-01T00:00:01Z,pu136mod-nd-2,x\n2024-01-01T00:00:01Z,pu136mod-nd-5,8\n2024-01-01T00:00:01Z,other,8"
    rows = [
        (0, "2024-01-01T00:00:10Z", "2024-01-01T00:00:05Z,pu136mod-ni-1,1\n2024-01-01T00:00:05Z,pu136mod-ns-3,NEW\n2024-01-01T00:00:05Z,pu136mod-ni-7,1"),
        (1, "2024-01-01T00:01:00Z", "2024-01-01T00:01:00Z,pu136mod-ni-1,9"),
        (2, "2024-01-01T00:00:40Z", late),
    ]
    add(four_messages(spark, [*rows, rows[2]]), scratch, "tag_messages")
    got = rollups.late_correction_job(spark, scratch, f"{scratch}/out").collect()
    assert sorted((r.name, r.late_readings, r.value, r.live_value, r["mean"], r.live_mean) for r in got) == [
        ("pu136mod-nd-5", 1, None, None, 8.0, None),
        ("pu136mod-ni-1", 1, None, None, 2.5, 1.0),
        ("pu136mod-ns-3", 1, "NEW", "NEW", None, None),
    ]
    assert all(r.step.minute == 1 for r in got)
    assert sum(r.n_lines for r in spark.read.parquet(f"{scratch}/out/published").collect()) == 3


def test_rebuilt_serving_table_counts_shared_readings_once(spark, scratch):
    def row(step, name, value, event):
        return (ts(step), name, value, ts(event), 2024, step[:10])

    kept = row("2024-01-08T00:00:01Z", "pu136mod-ni-1", "1", "2024-01-08T00:00:10Z")
    rows = [kept, kept, row("2024-01-01T00:00:00Z", "pu136mod-ni-1", "5", "2024-01-01T00:00:09Z"), row("2024-01-01T00:00:00Z", "pu136mod-ns-3", "ON", "2024-01-01T00:01:09Z")]
    add(spark.createDataFrame(rows, schemas.ARCHIVE), scratch, "tag_archive")
    live = "2024-01-08T00:00:01Z,pu136mod-ni-1,1\n2024-01-08T00:00:02Z,pu136mod-ni-1,4\n2024-01-08T00:00:02Z,other,4"
    add(four_messages(spark, [(0, "2024-01-08T00:00:10Z", live), (1, "2024-01-08T00:01:30Z", "")]), scratch, "tag_messages")
    got = serving.rebuild_serving_job(spark, scratch, f"{scratch}/served").collect()
    # Seven days before the newest message ends the first minute's point, but not the second's.
    assert sorted((r.name, r.type, r.value, r["mean"]) for r in got) == [("pu136mod-ni-1", "numeric", None, 2.5), ("pu136mod-ns-3", "string", "ON", None)]
    back = spark.read.parquet(f"{scratch}/served")
    assert sorted((r.name, r.value) for r in back.collect()) == [("pu136mod-ni-1", "2.5"), ("pu136mod-ns-3", "ON")]
    assert os.path.isdir(f"{scratch}/served/step_date=2024-01-08")


def finite(text):
    x = java_double(text)
    return x if x is not None and math.isfinite(x) else None


@pytest.mark.parametrize("hours", [0, 1])
def test_stuck_sensors(spark, stored, folder, hours):
    want = set()
    for name, held in by_step([r for r in stored if "-ni-" in r[1] or "-nd-" in r[1]], finite).items():
        runs: list = []
        for at, x in held:
            if runs and runs[-1][0][1] == x:
                runs[-1].append((at, x))
            else:
                runs.append([(at, x)])
        for run in runs:
            if len(run) >= 3 and run[-1][0] - run[0][0] >= dt.timedelta(hours=hours):
                want.add((name, micros(run[0][0]), micros(run[-1][0]), len(run), run[0][1], run is runs[-1]))
    out = archive.stuck_sensors(spark, folder, f"{hours} hours", 3).collect()
    utc = lambda t: micros(t.replace(tzinfo=dt.timezone.utc))
    assert {(r.name, utc(r.stuck_from), utc(r.stuck_to), r.readings, r.number, r.ongoing) for r in out} == want
    assert len(out) == len(want) > 0


def test_a_sensor_stuck_for_days_is_one_row(spark, scratch):
    steps = [START + dt.timedelta(hours=h) for h in (0, 1, 1.5, 40, 41, 90, 91, 91.5)]
    values = ["7", "42", "42.0", "42", " 42", "42", "8", "42"]
    rows = [(t, "pu136mod-ni-1", v, t, 2023, t.strftime("%Y-%m-%d")) for t, v in zip(steps, values, strict=True)]
    add(spark.createDataFrame(rows, schemas.ARCHIVE), scratch, "tag_archive")
    (row,) = archive.stuck_sensors(spark, scratch, "1 hour", 5).collect()
    assert (row.readings, row.number, row.ongoing, row.stuck_to - row.stuck_from) == (5, 42.0, False, dt.timedelta(hours=89))


def test_values_by_state(spark, stored, folder):
    held = by_step([r for r in stored if "-ns-" in r[1]], str)
    name = min(held, key=lambda n: (-len(held[n]), n))
    groups: dict = defaultdict(list)
    for series_name, readings in by_step([r for r in stored if "-ni-" in r[1] or "-nd-" in r[1]], finite).items():
        for at, x in readings:
            if states := [s for step, s in held[name] if step <= at]:
                groups[series_name, states[-1]].append(x)
    out = {(r.name, r.state): (r.readings, r.mean, r.min_value, r.max_value) for r in archive.values_by_state(spark, folder).collect()}
    assert out.keys() == groups.keys()
    for key, x in groups.items():
        assert out[key] == (len(x), pytest.approx(sum(x) / len(x)), min(x), max(x))


def test_serving_minute_grid(spark, scratch):
    seconds = {"a": [0, 59, 61, 300, 3000.5], "b": [30, 30.25, 4000], "c": [3599]}
    points = [(START + dt.timedelta(seconds=s), name, f"{name}{s}") for name, found in seconds.items() for s in found]
    add(spark.createDataFrame([(*p, p[0]) for p in points], schemas.SERVED), scratch, "served_points")
    want = set()
    for minute in range(0, 4001, 60):
        for name, found in seconds.items():
            current = max((s for s in found if s <= minute), default=None)
            if current is not None and minute - current <= 600:
                want.add((name, minute * 10**6, f"{name}{current}", minute - current >= 60))
    out = serving.serving_minute_grid(spark, scratch, "10 minutes").collect()
    assert {(r.name, micros(r.minute.replace(tzinfo=dt.timezone.utc)), r.value, r.filled) for r in out} == want and len(out) == len(want)


def test_replayed_archive_decodes_into_the_same_readings(spark, scratch):
    names = ["a", 'b"c', "d,e", "é f ", "two\nlines", "x\r"]
    rows = [(START + dt.timedelta(microseconds=i * 37), names[i % 6], names[-i % 6] * (i % 3), START + dt.timedelta(microseconds=i * 90)) for i in range(100)]
    rows = [(*r, r[0].year, r[0].strftime("%Y-%m-%d")) for r in rows + rows[:5]]
    add(spark.createDataFrame(rows, schemas.ARCHIVE), scratch, "tag_archive")
    records = archive.archive_replay_job(spark, scratch, max_readings=4, out=f"{scratch}/replay").collect()
    assert max(r.readings for r in records) == 4 and sum(r.readings for r in records) == len(rows)
    back = ingest.decode_readings(spark.read.schema(schemas.MESSAGE).parquet(f"{scratch}/replay")).collect()
    utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
    assert Counter((utc(r.step), r.name, r.value, utc(r.event_time)) for r in back) == Counter((r[0], r[1], r[2], r[3].replace(microsecond=r[3].microsecond // 1000 * 1000)) for r in rows)
