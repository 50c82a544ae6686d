"""Ranked search against scores of every document."""

import math
import random
import re
from collections import Counter

import pytest

from tagstream.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, queries, k):
    """(query, rank, document, score) from every document."""
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    total, words = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for query, text in queries:
        weights = {t: n * math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) for t, n in terms(text).items()}
        scores = []
        for doc, counts in held:
            m = 25 + 75 * counts.total() * total // words
            scores.append((-sum(w * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t, w in weights.items()), doc))
        out += [(query, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("query_bytes", [40, 1 << 24])
def test_results_equal_those_of_all_documents(spark, query_bytes, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 50)
    rng = random.Random(query_bytes)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(2000)] + ["Éa", "éa", "日本", "x_y", "A-b", "I'm"]
    text = lambda most: " ".join(rng.choices(words, k=rng.randint(1, most)))
    docs = [(i, text(200)) for i in range(300)] + [(300, None), (301, ""), (302, " -!"), (None, "w1 w2"), (303, "w1"), (304, "W1"), (5, "w1"), (305, "w1 " * 9000)]
    queries = [(i, text(8)) for i in range(9)] + [(20, None), (21, "?"), (22, "unheard of"), (23, "w1"), (24, "w1 w1 日本")]
    found = ranked_search.best_documents(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, id string"),
        spark.createDataFrame([(*q, None) for q in queries + queries[:2]], "item_id long, text string, number int"),
        7,
    )
    assert sorted(map(tuple, found.collect())) == ranked(docs, queries, 7)


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert ranked_search.best_documents(docs.limit(0), queries).collect() == []
    assert ranked_search.best_documents(docs, queries.limit(0)).collect() == []
    assert len(ranked_search.best_documents(docs, queries).collect()) == 1
