"""Fingerprints against a plain version of the method's properties."""

import random

from pyspark.sql import functions as F

from tagstream.llm.fingerprints import as_text, likeness, sketch


def alike(spark, pairs):
    rows = spark.createDataFrame(list(enumerate(pairs)), "i int, p struct<a:string,b:string>")
    rows = rows.select("i", sketch(F.col("p.a")).alias("a"), sketch(F.col("p.b")).alias("b"))
    rows = rows.select("i", likeness(F.col("a"), F.col("b")).alias("near"), (as_text(F.col("a")) == as_text(F.col("b"))).alias("equal"))
    return [(r.near, r.equal) for r in rows.orderBy("i").collect()]


def test_fewer_edits_are_nearer_and_order_counts(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=3000)

    def edited(n):
        return " ".join(rng.choice(words) if i in set_of else w for set_of in [set(rng.sample(range(3000), n))] for i, w in enumerate(base))

    text, half = " ".join(base), 1500
    swapped = " ".join(base[half:] + base[:half])
    near = [x for x, _ in alike(spark, [(text, text), (text, edited(30)), (text, edited(600)), (text, swapped), (text, " ".join(rng.choices(words, k=3000)))])]
    assert near[0] == 1 and near[0] > near[1] > near[2] > near[4] and near[4] < 0.05
    assert 0.2 < near[3] < 0.8  # the same words, but half of all tuples change their order


def test_occurrences_are_numbered(spark):
    assert alike(spark, [("a b " * 50, "a b " * 50), ("a b " * 50, "a b " * 200)])[1][0] < 0.6


def test_odd_texts(spark):
    found = alike(spark, [(None, ""), ("", " \n"), ("one", "one"), ("one", "two"), (" a  b", "a\tb\n"), ("", "a"), ("x" * 100_000, "x" * 100_000)])
    assert found == [(1.0, True), (1.0, True), (1.0, True), (0.0, False), (1.0, True), (0.0, False), (1.0, True)]


def test_small_edits_of_short_texts_and_of_texts_without_spaces(spark):
    """Random characters, made up for the test, stand for Chinese, Thai and one long code."""
    rng = random.Random(4)
    letters = [[chr(i) for i in range(*span)] for span in ((0x4E00, 0x5200), (0xE01, 0xE2F), (97, 123))]
    texts = ["three short words", "guten Morgen", "今天天气很好我们去公园", *("".join(rng.choices(x, k=n)) for x in letters for n in (30, 250, 256, 2000))]
    changed = lambda t: t[: len(t) // 2] + "#" + t[len(t) // 2 + 1 :]
    longer = lambda t: t[: len(t) // 2] + "#" + t[len(t) // 2 :]
    near = [x for x, _ in alike(spark, [(t, edit(t)) for edit in (changed, longer) for t in texts])]
    assert min(near) > 0.35 and all(x > 0.8 for t, x in zip(texts * 2, near, strict=True) if len(t) >= 250)
    other = [(a, "".join(rng.choices(x, k=2000))) for x, a in zip(letters, texts[6::4], strict=True)]
    assert max(x for x, _ in alike(spark, other)) < 0.1
    assert all(x > 0 for x, _ in alike(spark, [("three short words", "three shoabcdefgh"), ("guten Morgen", "guten xyzxyz")]))
