"""Exact vector search and hard negatives against comparisons of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.llm import hard_negatives, pivot_search

SCHEMA = "vec_id long, embedding array<float>, label long, id string, score int, block string"


def made_up_vectors(seed, n=300, dims=6):
    """Made-up vectors: clusters, many equal ones, some long ones, and rows that can't take part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims)) / 2
    rows = [(i, (centres[rng.integers(5)] + rng.normal(size=dims) / 8).round(2).tolist(), int(rng.integers(3))) for i in range(n)]
    rows[50:90] = [(i, rows[50][1], 1) for i in range(50, 90)]
    rows[100] = (100, (np.array(rows[100][1]) * 9).tolist(), 0)
    odd = [None, [None] * dims, [float("nan")] * dims, [float("inf")] * dims]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1), (n + 10, rows[0][1], None)]
    return [(*r, "x", 1, None) for r in rows + rows[:3]]


def scores(rows, labelled=False):
    """(ids, labels, all inner products) of the rows that take part."""
    kept = {r[0]: r for r in rows if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and not (labelled and r[2] is None)}
    x = np.floor(np.array([r[1] for r in kept.values()], np.float32).astype(float) * 256).astype(int)
    return list(kept), [r[2] for r in kept.values()], x @ x.T


@pytest.mark.parametrize("slice_rows", [7, 1024])
def test_top_products_equal_those_of_all_pairs(spark, slice_rows, monkeypatch):
    monkeypatch.setattr(pivot_search, "ANNULUS_ROWS", slice_rows)
    rows = made_up_vectors(slice_rows)
    out = pivot_search.top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 4, pivots=5).collect()
    ids, _, product = scores(rows)
    expected = {
        (i, rank, -j, s)
        for n, i in enumerate(ids) if i % 10 == 0
        for rank, (s, j) in enumerate(sorted(((int(product[n, m]), -j) for m, j in enumerate(ids) if m != n), reverse=True)[:4], 1)
    }
    assert {tuple(r) for r in out} == expected and len(out) == len(expected)


def test_top_products_of_few_short_or_no_vectors(spark):
    def top(rows):
        found = pivot_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 2)
        return sorted(map(tuple, found.collect()))

    assert top([]) == top([(5, [1.0])]) == top([(1, [1.0])]) == []
    assert top([(1, [1.0]), (7, [1.0, 5.0]), (3, []), (4, [-0.001])]) == [(1, 1, 7, 65536), (1, 2, 3, 0), (1, 3, 4, -256)]


def test_large_components_stay_exact(spark):
    rows = [(1, [2.0**22 + 1, 1.0]), (2, [2.0**22 + 1, 1.0]), (3, [2.0**22 + 1, 2.0])]
    found = pivot_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, scale=1)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 3, (2**22 + 1) ** 2 + 2), (1, 2, 2, (2**22 + 1) ** 2 + 1)]


@pytest.mark.parametrize("zone_rows", [7, 1024])
def test_negatives_equal_those_of_all_pairs(spark, zone_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ZONE_ROWS", zone_rows)
    rows = made_up_vectors(zone_rows)
    out = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, positives=4, negatives=2).collect()
    ids, labels, product = scores(rows, labelled=True)
    expected = set()
    for n, anchor in enumerate(ids):
        if anchor % 10 == 0:
            ranked = sorted(range(len(ids)), key=lambda m: (-product[n, m], ids[m]))
            for p in [m for m in ranked if labels[m] == labels[n] and m != n][:4]:
                s = int(product[n, p])
                fit = [m for m in ranked if labels[m] != labels[n] and 50 * s <= 100 * product[n, m] <= 95 * s][:2]
                expected |= {(anchor, ids[p], rank, ids[m], s, int(product[n, m])) for rank, m in enumerate(fit, 1)}
    assert {tuple(r) for r in out} == expected and len(out) == len(expected) > 0


def test_negatives_of_an_empty_table_or_one_label(spark):
    for rows in ([], [(0, [1.0], 1), (10, [1.0], 1)], [(0, [1.0], 1), (10, [1.0], 2)]):
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
        assert hard_negatives.mine(frame, F.col("vec_id") == 0).collect() == []


def test_hilbert_neighbours_are_next_to_each_other():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    keys = [k.tobytes() for k in hilbert_keys(cells)]
    assert len(set(keys)) == len(cells)
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def hilbert_keys(cells):
    return hard_negatives.hilbert_keys(cells, 3)
