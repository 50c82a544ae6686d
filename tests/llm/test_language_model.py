"""The language model against one computed with dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagstream.llm.language_model import discounts, document_scores, score, train


def plain_model(texts):
    """log10 probability of a text, by the textbook formulas."""
    sentences = [[w.lower() for w in (t or "").split()] + ["</s>"] for t in texts]
    words, pairs = Counter(w for s in sentences for w in s), Counter()
    for s in sentences:
        pairs.update(zip(["</s>", *s], s, strict=False))
    contexts, followers = Counter(w for _, w in pairs), defaultdict(list)
    for (v, _), c in pairs.items():
        followers[v].append(c)
    times = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    d2, d1 = discounts(np.array(times(pairs))), discounts(np.array(times(contexts)))
    rest = sum(d1[min(c, 3)] for c in contexts.values()) / len(pairs)

    def lower(w):
        c = contexts[w]
        return (c - d1[min(c, 3)]) / len(pairs) + rest / (len(words) + 1)

    def p(v, w):
        if not words[v]:
            return lower(w)
        c = pairs[v, w]
        return (c - d2[min(c, 3)]) / words[v] + sum(d2[min(x, 3)] for x in followers[v]) / words[v] * lower(w)

    def rate(text):
        s = [w.lower() for w in (text or "").split()] + ["</s>"]
        base = sum(math.log10((words[w] + 1) / (sum(words.values()) + len(words) + 1)) for w in s)
        return len(s), sum(w in words for w in s), base, sum(math.log10(p(v, w)) for v, w in zip(["</s>", *s], s, strict=False))

    assert sum(p("w1", w) for w in [*words, "never seen"]) == pytest.approx(1)
    return rate


def test_scores_equal_the_formulas(spark):
    rng = random.Random(4)
    draw = lambda: " ".join(f"{rng.choice('wW')}{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randint(0, 60)))
    texts = [draw() for _ in range(400)] + [None, "", " \n", "x " * 5000]
    model = train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5))
    fresh = [*texts[::40], *(draw() for _ in range(60)), None, "", "Unseen words ONLY", "w1 unseen w1"]
    rate = plain_model(texts)
    rows = score(spark.createDataFrame(list(enumerate(fresh)), "doc_id long, text string"), model).collect()
    assert len(rows) == len(fresh)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.base_score, r.score) == pytest.approx(rate(fresh[r.doc_id]), rel=1e-5)


def test_nothing_to_learn_from(spark, scratch):
    assert train(spark.createDataFrame([], "text string")) is None
    docs = spark.createDataFrame([(1, "two words"), (None, None)], "doc_id long, text string")
    assert sorted((r.n_tokens, r.n_known, r.base_score, r.score) for r in score(docs, None).collect()) == [(1, 0, 0, 0), (3, 0, 0, 0)]
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert document_scores(spark, scratch).collect() == []
