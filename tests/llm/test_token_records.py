"""Token records read back against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tagstream.llm.token_records import encode, frame, read_records, unframe, write_records


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_made_up_texts_encode_as_in_the_library(path):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\r\n", " ", "　", " ", " ", "\u0085", "\x1c", "\x00", "<|endoftext|>", "'s", "'", "word", "é", "ß", "漢字", "🙂", "12", "...", "The", "ll"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(6000)] + ["", None, " ", " " * 3000]
    library = Tokenizer.from_file(path)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in encode(pa.array(texts), path)] == want


def test_round_trip(spark, path, scratch, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumnRenamed("source", "start")
    index = write_records(docs, f"{scratch}/records", path)
    rows = read_records(index, f"{scratch}/records").collect()
    library, start, want = Tokenizer.from_file(path), 0, []
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        want.append((row.doc_id, start, ids))
        start += len(ids)
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in sorted(rows, key=lambda r: r.start)] == want
    one = read_records(index.where("doc_id = 7"), f"{scratch}/records").collect()
    assert [(r.doc_id, r.start) for r in one] == [w[:2] for w in want if w[0] == 7]


def test_null_and_repeated_ids_and_empty_tables(spark, path, scratch):
    schema = "doc_id long, text string, file int"
    docs = spark.createDataFrame([(None, "a b", 1), (2, None, 1), (2, "", 1), (2, None, 1)], schema)
    rows = read_records(write_records(docs, f"{scratch}/odd", path), f"{scratch}/odd").collect()
    assert sorted(((r.doc_id, r.start, len(r.ids) // 4) for r in rows), key=lambda r: r[1]) == [(None, 0, 3), (2, 3, 1), (2, 4, 1), (2, 5, 1)]
    empty = write_records(spark.createDataFrame([], schema), f"{scratch}/none", path)
    assert read_records(empty, f"{scratch}/none").collect() == []


def test_damage_is_found():
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    assert zlib.crc32(b"payload") not in np.frombuffer(record[-4:], "<u4")
    for i in range(len(record)):
        # Deliberately corrupted for the test.
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])
    with pytest.raises(ValueError):
        unframe(record[:-1])
