"""Reports over the message topic, the archive and the serving table,
each compared with a plain pandas computation over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tagstream import sources
from tagstream.plans import archive, rollups, serving, topic

from . import plain

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def messages(folder):
    rows, seen = [], set()
    for r in pq.read_table(os.path.join(folder, "tag_messages.parquet")).to_pylist():
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            rows.append(r)
    return rows


@pytest.fixture(scope="module")
def readings(messages):
    out = []
    for m in messages:
        rs, _ = plain.decode_message(m["value"])
        gw = None if m["key"] is None else m["key"].decode("utf-8", errors="replace")
        for pos, step, name, value in rs:
            out.append(dict(partition=m["partition"], offset=m["offset"], pos=pos, step=step, name=name,
                            value=value, event_time=m["timestamp"], gateway=gw))
    return pd.DataFrame(out)


def kind(name):
    m = re.search(r"pu136mod-n([ids])-[0-9]+", name)
    return None if not m else ("string" if m.group(1) == "s" else "numeric")


def rows(df, cols=None):
    pdf = df.toPandas()
    cols = cols or list(pdf.columns)
    return {tuple(r) for r in pdf[cols].itertuples(index=False)}


def test_decode_quality_report(spark, folder, messages):
    want = {}
    for m in messages:
        day = m["timestamp"].astimezone(UTC).strftime("%Y-%m-%d")
        rs, js = plain.decode_message(m["value"])
        c = want.setdefault((m["partition"], day), [0, 0, 0, 0, 0, 0, 0])
        c[0] += 1
        c[1] += m["value"] == b""
        c[2] += len(rs)
        for i, reason in enumerate(["null_payload", "bad_csv", "too_few_fields", "bad_timestamp"]):
            c[3 + i] += sum(1 for _, r in js if r == reason)
    got = topic.decode_quality_report(spark, folder).collect()
    assert {(r.partition, r.day): [r.messages, r.empty_payloads, r.readings, r.null_payload, r.bad_csv,
                                   r.too_few_fields, r.bad_timestamp] for r in got} == want


def test_reject_rate_by_gateway(spark, folder, messages):
    want = {}
    for m in messages:
        gw = None if m["key"] is None else m["key"].decode("utf-8", errors="replace")
        rs, js = plain.decode_message(m["value"])
        c = want.setdefault(gw, [0, 0, 0, 0, 0])
        tf = sum(1 for _, r in js if r == "too_few_fields")
        bt = sum(1 for _, r in js if r == "bad_timestamp")
        c[0] += 1
        c[1] += len(rs) + tf + bt
        c[2] += tf
        c[3] += bt
        c[4] += sum(1 for _, r in js if r in ("null_payload", "bad_csv"))
    got = topic.reject_rate_by_gateway(spark, folder).collect()
    assert {r.gateway: [r.messages, r.records, r.too_few_fields, r.bad_timestamp, r.bad_messages] for r in got} == want
    for r in got:
        w = want[r.gateway]
        assert r.reject_rate == (None if w[1] == 0 else pytest.approx((w[2] + w[3]) / w[1]))


def test_late_row_report(spark, folder, messages):
    by_part = {}
    for m in messages:
        by_part.setdefault(m["partition"], []).append(m)
    want = {}
    for p, ms in by_part.items():
        ms.sort(key=lambda m: m["offset"])
        high = None
        late = droppable = readings = 0
        max_late = 0
        for m in ms:
            t = m["timestamp"]
            n = len(plain.decode_message(m["value"])[0])
            readings += n
            if high is not None and t < high:
                late += 1
                max_late = max(max_late, int((high - t) / dt.timedelta(milliseconds=1)))
            us = plain.nanos(t) // 1000
            end = dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=(us // 60_000_000 + 1) * 60_000_000)
            if high is not None and high >= end:
                droppable += n
            high = t if high is None else max(high, t)
        want[p] = (len(ms), late, max_late, readings, droppable)
    got = topic.late_row_report(spark, folder).collect()
    assert {r.partition: (r.messages, r.late_messages, r.max_lateness_ms, r.readings, r.droppable_readings)
            for r in got} == want


def test_clock_skew_by_gateway(spark, folder, readings):
    r = readings.assign(skew_ms=(readings.event_time - readings.step) / pd.Timedelta(milliseconds=1))
    got = {x.gateway: x for x in topic.clock_skew_by_gateway(spark, folder).collect()}
    for gw, g in r.groupby(r.gateway.fillna("<unkeyed>"), dropna=False):
        x = got[None if gw == "<unkeyed>" else gw]
        assert x.readings == len(g)
        assert x.min_skew_ms == pytest.approx(g.skew_ms.min()) and x.max_skew_ms == pytest.approx(g.skew_ms.max())
        assert x.avg_skew_ms == pytest.approx(g.skew_ms.mean())
        assert x.ahead == (g.skew_ms < 0).sum() and x.old == (g.skew_ms > 3_600_000).sum()


def test_message_redelivery(spark, folder):
    raw = pq.read_table(os.path.join(folder, "tag_messages.parquet")).to_pylist()
    per_msg = {}
    for m in raw:
        if not m["value"]:
            continue
        k = (m["topic"], m["partition"], m["offset"])
        e = per_msg.setdefault(k, [m, 0])
        e[1] += 1
    groups = {}
    for (_, p, o), (m, n) in per_msg.items():
        groups.setdefault((p, m["key"], m["value"]), []).append((o, n, m["timestamp"]))
    want = set()
    for (p, _, _), ms in groups.items():
        if len(ms) >= 2:
            offs = [o for o, _, _ in ms]
            ts = [t for _, _, t in ms]
            want.add((p, min(offs), max(offs), len(ms), sum(n for _, n, _ in ms) - len(ms),
                      int((max(ts) - min(ts)) / dt.timedelta(milliseconds=1))))
    assert rows(topic.message_redelivery(spark, folder)) == want


def test_header_usage(spark, folder, messages):
    want = {}
    for m in messages:
        hs = m["headers"] or []
        keys = [h["key"] for h in hs]
        seen = set()
        for h in hs:
            v = None if h["value"] is None else h["value"].decode("utf-8", errors="replace")
            c = want.setdefault((h["key"], v), [0, 0, 0])
            c[1] += 1
            if (h["key"], v) not in seen:
                seen.add((h["key"], v))
                c[0] += 1
                c[2] += keys.count(h["key"]) > 1
    got = topic.header_usage(spark, folder).collect()
    assert {(r.header_key, r.header_value): [r.messages, r.occurrences, r.repeated] for r in got} == want


def test_type_mix_and_failures_and_hot_series(spark, folder, readings):
    r = readings.assign(type=readings.name.map(kind), step_date=readings.step.dt.strftime("%Y-%m-%d"))
    want = {(d, t): (len(g), g.name.nunique()) for (d, t), g in r.groupby(["step_date", r.type.fillna("~")])}
    got = {(x.step_date, x.type or "~"): (x.readings, x.series) for x in topic.type_mix_daily(spark, folder).collect()}
    assert got == want
    num = r[r.type == "numeric"]
    bad = num[num.value.map(lambda v: plain.java_double(v) is None)]
    want_f = {(n, v): len(g) for (n, v), g in bad.groupby(["name", "value"])}
    assert {(x.name, x.value): x.failures for x in topic.numeric_parse_failures(spark, folder).collect()} == want_f
    counts = sorted(r.groupby("name").size().items(), key=lambda kv: (-kv[1], kv[0].encode("utf-16-be")))
    got_hot = topic.hot_series_report(spark, folder).orderBy("rank").collect()
    assert [(x.name, x.readings) for x in got_hot] == counts[:10]
    assert got_hot[0].share == pytest.approx(counts[0][1] / len(r))


def test_stale_series(spark, folder, readings, messages):
    as_of = max(m["timestamp"] for m in messages)
    got = {x.name: x for x in topic.stale_series(spark, folder).collect()}
    for name, g in readings.groupby("name"):
        x = got[name]
        assert x.readings == len(g)
        assert x.stale == (g.event_time.max() < as_of - dt.timedelta(minutes=15))
    assert len(got) == readings.name.nunique()


def test_string_state_changes(spark, folder, readings):
    s = readings[readings.name.map(kind) == "string"].sort_values(["step", "event_time", "partition", "offset", "pos"])
    want = {}
    for name, g in s.groupby("name"):
        vals = list(g.value)
        changes = sum(1 for a, b in zip(vals, vals[1:]) if a != b)
        want[name] = (len(vals), changes, len(set(vals)), vals[0], vals[-1])
    got = topic.string_state_changes(spark, folder).collect()
    assert {x.name: (x.readings, x.changes, x.distinct_values, x.first_value, x.last_value) for x in got} == want


def test_rollup_gaps(spark, folder):
    pts = rollups.downsample_minute(spark, folder).select("name", "step").toPandas()
    want = set()
    for name, g in pts.groupby("name"):
        st = sorted(g.step)
        for a, b in zip(st, st[1:]):
            missing = int((b - a) / pd.Timedelta(minutes=1)) - 1
            if missing >= 5:
                want.add((name, a + pd.Timedelta(minutes=1), b - pd.Timedelta(minutes=1), missing))
    assert rows(rollups.rollup_gaps(spark, folder)) == want


def test_approx_quantiles_within_rank_error(spark, folder, readings):
    r = readings.assign(delay=(readings.event_time - readings.step) / pd.Timedelta(milliseconds=1))
    got = {x.partition: x for x in topic.approx_skew_quantiles(spark, folder).collect()}
    for p, g in r.groupby("partition"):
        d = sorted(g.delay)
        n = len(d)
        x = got[p]
        assert x.readings == n
        for q, v in [(50, x.p50), (95, x.p95), (99, x.p99)]:
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, y in enumerate(d) if y == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_series_cardinality(spark, folder, readings):
    r = readings.assign(day=readings.event_time.dt.strftime("%Y-%m-%d"), gw=readings.gateway.fillna("<unkeyed>"))
    want = {(d, None if g == "<unkeyed>" else g): grp.name.nunique() for (d, g), grp in r.groupby(["day", "gw"])}
    got = {(x.day, x.gateway): x.series for x in topic.approx_series_cardinality(spark, folder).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_archive_backfill_rollup(spark, folder):
    a = pq.read_table(os.path.join(folder, "tag_archive.parquet")).to_pandas()
    a["end"] = (a.event_time.dt.floor("min") + pd.Timedelta(minutes=1))
    got = {(x.name, x.step): x for x in archive.archive_backfill_rollup(spark, folder).collect()}
    want_keys = set()
    for (name, end), g in a.groupby(["name", "end"]):
        t = kind(name)
        if t == "numeric":
            xs = [plain.java_double(v) for v in g.tag_value]
            xs = [x for x in xs if x is not None]
            if not xs:
                continue
            key = (name, end.tz_convert(None).to_pydatetime())
            want_keys.add(key)
            m = sum(xs) / len(xs)
            assert (math.isnan(m) and math.isnan(got[key].mean)) or got[key].mean == pytest.approx(m, rel=1e-9)
        elif t == "string":
            key = (name, end.tz_convert(None).to_pydatetime())
            want_keys.add(key)
            best = max(g.itertuples(), key=lambda x: (x.step, x.event_time, x.tag_value.encode("utf-32-be")))
            assert got[key].value == best.tag_value
    assert set(got) == want_keys


def test_series_name_collisions(spark, folder):
    a = pq.read_table(os.path.join(folder, "tag_archive.parquet")).to_pandas()
    counts = a.groupby("name").size()
    groups = {}
    for name, n in counts.items():
        groups.setdefault(name.strip().lower(), []).append((name, n))
    want = {k: (len(v), sorted(x for x, _ in v), sum(n for _, n in v)) for k, v in groups.items() if len(v) >= 2}
    got = archive.series_name_collisions(spark, folder).collect()
    assert {x.normal: (x.variants, list(x.names), x.rows) for x in got} == want


def test_upsert_and_cumulative_lines(spark, folder):
    lb = pq.read_table(os.path.join(folder, "line_batches.parquet")).to_pylist()
    seen, updates = set(), []
    for r in lb:
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        lines, _ = plain.parse_line_payload((r["value"] or b"").decode("utf-8", errors="replace"))
        for pos, name, value, e_ns, s_ns in lines:
            updates.append((name, s_ns // 1000, value, e_ns // 1000, (r["timestamp"], r["partition"], r["offset"], pos)))
    sp = pq.read_table(os.path.join(folder, "served_points.parquet")).to_pylist()
    table = {}
    for p in sp:
        table[(p["name"], plain.nanos(p["step"]) // 1000 + p["step"].microsecond % 1000)] = p["value"]
    best = {}
    for name, s_us, value, e_us, order in updates:
        if (name, s_us) not in best or order > best[(name, s_us)][0]:
            best[(name, s_us)] = (order, value)
    for k, (_, v) in best.items():
        table[k] = v
    got = serving.upsert_points(spark, folder).selectExpr("name", "unix_micros(step) AS s", "value").collect()
    assert {(x.name, x.s): x.value for x in got} == table
    copies = {}
    for name, s_us, value, e_us, order in updates:
        copies[(name, s_us, value, e_us)] = copies.get((name, s_us, value, e_us), 0) + 1
    got_c = serving.cumulative_payload_lines(spark, folder).selectExpr(
        "name", "unix_micros(step) AS s", "value", "unix_micros(event_time) AS e", "copies"
    ).collect()
    assert {(x.name, x.s, x.value, x.e): x.copies for x in got_c} == copies


def test_extract_envelope(spark, folder, messages):
    def last(hs, key):
        vals = [h["value"] for h in (hs or []) if h["key"] == key]
        return None if not vals or vals[-1] is None else vals[-1].decode("utf-8", errors="replace")

    want = {
        (m["partition"], m["offset"]): (
            last(m["headers"], "Content-Type"),
            last(m["headers"], "X-Control-Stream-Type"),
            None if m["value"] is None else m["value"].decode("utf-8", errors="replace"),
        )
        for m in messages
    }
    got = topic.extract_envelope(spark, folder).collect()
    assert {(r.partition, r.offset): (r.content_type, r.control_stream_type, r.payload) for r in got} == want


def test_export_raw_lines(spark, folder, messages):
    want = {}
    for m in messages:
        for pos, step, name, value in plain.decode_message(m["value"])[0]:
            want[(m["partition"], m["offset"], pos)] = plain.point_line(name, value, step, m["timestamp"])
    got = rollups.export_raw_lines(spark, folder).collect()
    assert {(r.partition, r.offset, r.pos): r.line for r in got} == want


def test_serving_hourly_stats(spark, folder):
    sp = pq.read_table(os.path.join(folder, "served_points.parquet")).to_pandas()
    sp["hour"] = sp.step.dt.floor("h").dt.tz_convert(None)
    got = {(r.name, r.hour): r for r in serving.serving_hourly_stats(spark, folder).collect()}
    assert len(got) == sp.groupby(["name", "hour"]).ngroups
    for (name, hour), g in sp.groupby(["name", "hour"]):
        r = got[(name, hour.to_pydatetime())]
        xs = [x for x in (plain.java_double(v) for v in g.value) if x is not None]
        finite = [x for x in xs if not math.isnan(x)]
        g = g.sort_values("step")
        assert (r.points, r.num_points) == (len(g), len(xs))
        assert r.first_value == g.value.iloc[0] and r.last_value == g.value.iloc[-1]
        assert r.min_value == (min(finite) if finite else None)
        assert r.max_value == (max(finite) if finite else None)
        if xs:
            m = sum(xs) / len(xs)
            assert (math.isnan(m) and math.isnan(r.mean_value)) or r.mean_value == pytest.approx(m, rel=1e-9)
        else:
            assert r.mean_value is None


def test_approx_value_quantiles(spark, folder):
    a = pq.read_table(os.path.join(folder, "tag_archive.parquet")).to_pandas()
    got = {(r.name, r.step_date): r for r in archive.approx_value_quantiles(spark, folder).collect()}
    seen = set()
    for (name, day), g in a[a.name.map(kind) == "numeric"].groupby(["name", "step_date"]):
        xs = sorted(x for x in (plain.java_double(v) for v in g.tag_value) if x is not None and not math.isnan(x))
        if not xs:
            continue
        seen.add((name, day))
        r = got[(name, day)]
        assert r.n == len(xs)
        for q, v in [(25, r.q25), (50, r.q50), (75, r.q75)]:
            ranks = [i + 1 for i, y in enumerate(xs) if y == v]
            assert ranks and min(abs(k - math.ceil(q / 100 * len(xs))) for k in ranks) <= 0.01 * len(xs) + 1
    assert seen == set(got)


def test_rollup_backfill_merge(spark, folder, scratch):
    rolled = {(r.name, r.step): r.value for r in archive.archive_backfill_rollup(spark, folder).collect()}
    served = {(r.name, r.step): r.value for r in sources_served(spark, folder).collect()}
    got = {(r.name, r.step): r.value for r in serving.rollup_backfill_merge(spark, folder, out=f"{scratch}/m").collect()}
    want = dict(served)
    want.update(rolled)
    assert set(got) == set(want)
    for k, v in want.items():
        a, b = plain.java_double(v), plain.java_double(got[k])
        assert got[k] == v or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def sources_served(spark, folder):
    return sources.read_served(spark, os.path.join(folder, "served_points.parquet"))


def test_lateness_drop_keeps_readings_of_open_windows(spark, folder, messages):
    by_part = {}
    for m in messages:
        by_part.setdefault(m["partition"], []).append(m)
    want = 0
    for ms in by_part.values():
        ms.sort(key=lambda m: m["offset"])
        high = None
        for m in ms:
            us = plain.nanos(m["timestamp"]) // 1000
            end = dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=(us // 60_000_000 + 1) * 60_000_000)
            if high is None or high < end:
                want += len(plain.decode_message(m["value"])[0])
            high = m["timestamp"] if high is None else max(high, m["timestamp"])
    assert topic.lateness_drop(spark, folder).count() == want


def test_archive_serving_reconcile(spark, folder):
    lo, hi = dt.datetime(2024, 2, 19), dt.datetime(2024, 3, 4)
    rolled = {(r.name, r.step): r.value for r in archive.archive_backfill_rollup(spark, folder).collect()
              if lo <= r.step < hi}
    served = {(r.name, r.step.replace(tzinfo=None)): r.value for r in sources_served(spark, folder).collect()
              if lo <= r.step.replace(tzinfo=None) < hi and r.step.second == 0 and r.step.microsecond == 0}
    want = {}
    for k in set(rolled) | set(served):
        a, s = rolled.get(k), served.get(k)
        if s is None:
            want[k] = ("missing_in_serving", a, None)
        elif a is None:
            want[k] = ("missing_in_archive", None, s)
        else:
            x, y = plain.java_double(a), plain.java_double(s)
            if x is not None and y is not None and not math.isnan(x) and not math.isnan(y):
                differ = not (x == y or abs(x - y) <= 1e-9 * max(abs(x), abs(y)))
            else:
                differ = a != s
            if differ:
                want[k] = ("different", a, s)
    got = {(r.name, r.step): (r.status, r.archive_value, r.served_value)
           for r in serving.archive_serving_reconcile(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (status, a, s) in want.items():
        assert got[k][0] == status and got[k][2] == s
