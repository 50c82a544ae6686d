"""The byte network: its gradients, its accuracy on documents that it didn't learn from, and odd rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagstream.llm import language_id
from tagstream.llm.language_id import Network, document_languages, identify, recognized, train


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    network = Network(["a", "b", "c"])
    x, y = draw.integers(0, 4, (7, 5)), np.array([0, 1, 2, 1, 0])
    _, found = network.gradients(x, y)
    for name, gradient in found.items():
        weights = network.weights[name]
        for _ in range(6):
            at = tuple(draw.integers(0, min(n, 4) if name[0] == "w" else n) for n in weights.shape)
            kept, losses = weights[at], []
            for change in (1e-2, -1e-2):
                weights[at] = kept + change
                losses.append(network.gradients(x, y)[0])
            weights[at] = kept
            assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-2, abs=2e-4)


def test_windows_read_like_one_text(monkeypatch):
    """Random letters, made up for the test; probabilities equal those of each text read from end to end."""
    draw = np.random.default_rng(3)
    network = Network(["a", "b", "c"])
    texts = ["".join(map(chr, draw.integers(97, 123, n))) for n in (0, 1, 255, 256, 257, 5000, 300, 12_000)]
    monkeypatch.setattr(language_id, "BATCH", 7)
    found, _ = network.predict(pa.array(texts))
    for text, p in zip(texts, found, strict=True):
        x = np.frombuffer(text.encode() + b" " * (-len(text) % language_id.WINDOW), np.uint8)[:, None]
        whole = network.probabilities(np.concatenate([network.states(x, d) for d in (0, 1)], axis=2))[: len(text), 0]
        assert p == pytest.approx(whole.mean(0) if text else np.zeros(3), abs=1e-3)


def test_held_out_accuracy(spark, data_dir):
    out = document_languages(spark, f"{data_dir}/sf0.1")
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang")
    rows = out.join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 2000 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, lang_pred int"
    rows = [(1, "the house", "en", 1), (1, "the house", "en", 1), (2, None, "de", 1), (None, "", None, 1), (4, "12 ...", "de", 1), (5, "das Haus " * 40_000, "de", 1)]
    docs = spark.createDataFrame(rows, schema)
    out = sorted(((r.doc_id, r.lang_pred) for r in identify(docs, train(docs)).collect()), key=str)
    assert out == [(1, "en"), (1, "en"), (2, "und"), (4, "und"), (5, "de"), (None, "und")]
    assert train(docs.limit(0)) is None
    assert [r.lang_pred for r in identify(docs.limit(2), None).collect()] == ["und"] * 2


def test_texts_in_known_languages_stay(spark, sf001):
    """The unlabelled text in all languages is put together for the test."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    network = train(docs)
    several = " ".join(r.text for r in docs.groupBy("lang").agg(F.min_by(F.left("text", F.lit(200)), "doc_id").alias("text")).collect())
    rows = [(1, several, None), (2, "A.", "en"), (3, "Mentmentan.", "fr"), (4, "12 ...", "en"), (5, None, "de")]
    made = spark.createDataFrame(rows, docs.schema)
    assert identify(made.where("doc_id = 1"), network).first().score < 0.5
    assert sorted(r.doc_id for r in recognized(made, network).collect()) == [1, 2, 3]
