"""Contained items against a comparison of every document with every item."""

import random

from tagstream.llm.decontamination import contained_items, without_items

DOCS, ITEMS = "doc_id long, text string, item int, words string", "item_id long, text string, id int"


def grams(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_pairs_equal_those_of_a_full_comparison(spark):
    rng = random.Random(6)
    words = [f"W{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 50)))) for i in range(60)] + [(90, None), (91, " "), (92, "same words twice same words twice same words twice")]
    docs = []
    for i in range(200):
        text = rng.choices(words, k=rng.choice([0, 3, 50, 900]))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(items[:60])[1].split()
            for _ in range(rng.randint(0, 2)):
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = passage
        docs.append((i, rng.choice(["", " ", "\n"]) + " ".join(text).lower() + rng.choice(["", " "])))
    docs += [(500, None), (501, ""), (502, items[0][1]), (502, items[0][1]), (None, items[1][1]), (503, items[-1][1])]
    want = set()
    for d, text in docs:
        for i, item in items:
            size = min(5, len((item or "").split()))
            if size and 100 * len(grams(item, size) & grams(text, size)) >= 80 * len(grams(item, size)):
                want.add((d, i))
    docs = spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS)
    items = spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    out = [(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()]
    assert len(want) > 100 and len(out) == len(set(out)) and set(out) == want
    found = {d for d, _ in want}
    clean = without_items(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == sorted(r.doc_id for r in docs.collect() if r.doc_id not in found)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f", 1, "x")], DOCS), spark.createDataFrame([(1, "a b c d e f", 1)], ITEMS)
    assert contained_items(docs, items).count() == 1
    assert contained_items(docs.limit(0), items).count() == 0
    assert contained_items(docs, items.limit(0)).count() == 0
    assert without_items(docs, items.limit(0)).count() == 1
