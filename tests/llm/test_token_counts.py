"""Token counts against those of the sentencepiece library."""

import os
import random
import time

import pyarrow as pa
import pytest
import sentencepiece

from tagstream.llm.token_counts import count_tokens, token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_made_up_texts_count_as_in_the_library(path):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "▁", " ", "　", "</s>", "<s>", "<0x0A>", "<unk>", "a", "ab", "membres", "abab", "ing", "é", "ß", "漢字", "🙂", "\x00", "\x1f", "é", "==", "....", "0123", "The", " the", "xyxyxyxyxy"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(4000)] + ["", None, " ", "a" * 5000, " " * 3000, "ab" * 2000]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert count_tokens(pa.array(texts), path).tolist() == [len(x) for x in library.encode([t or "" for t in texts], num_threads=1)]


def test_long_runs_without_spaces(path):
    """Random letters, made up for the test, stand for embedded images; the time grows with the length, not its square."""
    rng = random.Random(6)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = [draw(x, n) for x in (base64, "ab", "aenrst", "é漢a=", "thein ") for n in (255, 256, 257, 3000)] + ["abc" * 9000, "=" * 30_001]
    assert count_tokens(pa.array(texts), path).tolist() == [len(x) for x in library.encode(texts)]
    text = draw(base64, 400_000)
    begun = time.process_time()
    assert count_tokens(pa.array([text]), path).tolist() == [len(library.encode(text))]
    assert time.process_time() - begun < 30


def test_documents_count_as_in_the_library(spark, path, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = sorted((r.doc_id, len((r.text or "").encode()), n := len(library.encode(r.text or "")), n > 4096) for r in docs.collect())
    assert sorted(map(tuple, token_counts(docs, path).collect())) == want


def test_empty_table(spark, path):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string, n_tokens int"), path).collect() == []
