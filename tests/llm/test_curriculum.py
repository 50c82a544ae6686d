"""The mix against targets computed one step at a time."""

import random
from collections import Counter

import pytest

from tagstream.llm import curriculum
from tagstream.llm.curriculum import in_training_order, mix, mixed_documents

SCHEMA = "doc_id long, text string, source string, target int"


def shares(sizes, weights):
    """Targets by handing out the excess again and again."""
    target = dict.fromkeys(sizes, 0.0)
    left, free = float(sum(sizes.values())), set(sizes)
    while left > 1e-6 and free:
        total = sum(weights[s] for s in free)
        for s in free:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in sizes)
        target = {s: min(t, 3 * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < 3 * sizes[s]}
    return target


def test_taken_words_meet_the_targets(spark, monkeypatch):
    monkeypatch.setattr(curriculum, "BUCKET", 50)
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["big"] * 12 + ["a", "Ä", None, "b"]), 0) for i in range(1500)]
    rows.append((5000, None, "tiny", 0))
    out = mix(spark.createDataFrame(rows, SCHEMA)).collect()
    source = {i: s for i, _, s, _ in rows}
    sizes = Counter()
    for i, text, s, _ in rows:
        sizes[s] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = shares(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    taken = Counter()
    for r in out:
        taken[source[r.doc_id]] += r.taken
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken == len(r.positions) * r["size"] and r.taken <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions)
    assert len(out) == len(rows) and all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_smaller_documents_fill_a_small_source(spark):
    """Few documents of very different lengths: no target is missed by more than half the smallest one left over."""
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([900, 400, 70, 30, 8, 3]), f"s{i % 12:02}", 0) for i in range(240)]
    rows += [(1000, "w " * 1000, "two", 0), (1001, "w " * 10, "two", 0)]
    taken, target, sizes = Counter(), {}, {}
    source = {i: s for i, _, s, _ in rows}
    for r in mix(spark.createDataFrame(rows, SCHEMA)).collect():
        s = source[r.doc_id]
        taken[s] += r.taken
        target[s] = r.target
        sizes.setdefault(s, []).append((len(r.positions), r["size"]))
    for s, want in target.items():
        left = [n for times, n in sizes[s] if times < max(sizes[s])[0]]
        assert abs(taken[s] - want) <= max(1, min(left or [max(n for _, n in sizes[s])]) / 2), s


def test_the_query_sorts_by_first_position(spark, sf001):
    rows = mixed_documents(spark, sf001).collect()
    first = [r.positions[0] if r.positions else 2 for r in rows]
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count() and first == sorted(first)


def test_positions_follow_the_schedule(spark):
    rows = [(i, "one two", "early" if i % 2 else "late", 0) for i in range(4000)]
    out = mix(spark.createDataFrame(rows, SCHEMA), lambda sources: [[3, 1], [1, 3]]).collect()
    first_half = [sum(p < 0.5 for r in out if r.doc_id % 2 == odd for p in r.positions) for odd in (1, 0)]
    assert first_half == pytest.approx([1500, 500], abs=2)


def test_training_order_keeps_rows_whole(spark):
    rows = [(i, f"text {i}", "s", 7) for i in range(300)] + [(3, "text 3", "s", 7)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix(docs)
    assert mixed.count() == 300
    out = in_training_order(docs, mixed)
    assert out.columns == docs.columns and sorted(map(tuple, out.collect())) == sorted(set(rows))
    assert mix(docs.limit(0)).collect() == []
    nulls = spark.createDataFrame([(None, None, None, None), (1, None, None, 2)], SCHEMA)
    assert [(r["size"], r.target, r.taken) for r in mix(nulls).collect()] == [(0, 0, 0)] * 2
