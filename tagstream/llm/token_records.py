"""Token ids of a corpus in files of length-delimited binary records, with an offset index.

A record is: the payload's length (8 bytes), the length's masked checksum (4), the payload,
and the payload's masked checksum (4); numbers are little-endian. The payload is the
document id (8 bytes signed, the least number for a null id) and the token ids, 2 bytes
each if the vocabulary allows it, else 4. A checksum is CRC-32, rotated right by 15 bits
plus a constant, so that a checksum over data that holds checksums stays useful.

A folder holds ``records/NNNNN.bin``, in ascending order of documents over files and within
them, and the Parquet table ``index`` with one row per record.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.counts import partitions
from tagstream.llm.pieces import Remembered
from tagstream.llm.shared import _located, array_folder, map_batches
from tagstream.llm.words import slices

NO_ID = -(1 << 63)
INDEX = "doc_id long, file string, width int, position long, length long, start long, n_tokens long"
#: First bytes of characters that are no white space, as far as one byte can tell.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xF5] = True
_SOLID[0xE1:0xE4] = False


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ValueError if a length or checksum is wrong."""
    length, check = struct.unpack_from("<QI", record) if len(record) >= 16 else (-1, 0)
    payload = record[12:-4]
    if length != len(payload) or check != masked_checksum(record[:8]) or masked_checksum(payload) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record: a length or checksum does not match")
    return payload


@functools.cache
def _tokenizer(path: str) -> tuple[Remembered, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def tokenize(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found])

    return Remembered(tokenize), tokenizer.get_vocab_size()


def encode(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The token ids of each whole text under a byte-level BPE ``tokenizers`` file.

    Such a vocabulary splits text before a space that a word or a sign follows, so the text
    is cut there and each distinct piece is tokenized once.
    """
    known, _ = _tokenizer(path)
    for _, data, offsets in slices(texts):
        begins = np.zeros(len(data), bool)
        begins[:-1] = (data[:-1] == 32) & _SOLID[data[1:]]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        tokens, ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        if len(starts):
            at = known.find(data, starts)
            lengths = known.lengths[at]
            ends = np.r_[0, np.cumsum(lengths)]
            tokens = known.ids[np.repeat(known.begins[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(starts, offsets)]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield tokens[a:b]


def write_records(docs: DataFrame, folder: str, path: str, *, end_id: int = 0, by: str | Column = "doc_id", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every whole text, append ``end_id``, and write records in ascending order of ``by``.

    ``folder`` must be new and shared by all executors; ``path`` is a byte-level BPE file of the
    tokenizers library. Returns the index as written: document, file, bytes per id, byte position
    and length of its record, the ids of all documents before it, and its own number of ids.

    A null text has the end id alone. A null id comes first and is read back as null; repeated
    rows are written each time; an empty table gives an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        files, root = _located(folder)
        width = 2 if _tokenizer(path)[1] <= 1 << 16 else 4
        name = f"{TaskContext.get().partitionId():05d}.bin"
        attempt = f"{root}/records/.{name}-{TaskContext.get().taskAttemptId()}"
        files.create_dir(f"{root}/records", recursive=True)
        position = start = 0
        with files.open_output_stream(attempt, buffer_size=1 << 20) as out:
            for batch in (b for source in ((first,), batches) for b in source):
                rows = []
                for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1), path), strict=True):
                    ids = np.append(ids, end_id).astype(f"<u{width}")
                    record = frame(struct.pack("<q", NO_ID if doc_id is None else doc_id) + ids.tobytes())
                    out.write(record)
                    rows.append((doc_id, name, width, position, len(record), start, len(ids)))
                    position += len(record)
                    start += len(ids)
                columns = zip(*rows, strict=True) if rows else [[]] * 7
                types = (pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[c.split()[0] for c in INDEX.split(", ")])
        files.move(attempt, f"{root}/records/{name}")  # a task that runs again replaces the file by its equal

    rows = docs.select((F.col(by) if isinstance(by, str) else by).alias("by"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.repartitionByRange(partitions(docs), "by", "id").sortWithinPartitions("by", "id", "text").select("id", "text")
    map_batches(rows, write, INDEX).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(INDEX).parquet(f"{folder}/parts")
    # One row per file: how many ids the files before it hold.
    totals = parts.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.select("file", before.alias("before"))
    index = parts.join(totals, "file").withColumn("start", F.col("start") + F.col("before")).select(parts.columns)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows: ``(doc_id, start, ids)``, ids as little-endian unsigned 32-bit numbers.

    Any rows of the index will do, so a sample or a shuffled order reads just its own records.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _located(folder)
        name = source = None
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                doc_ids, all_ids = [], []
                for file, width, position, length in zip(*(rows.column(i).to_pylist() for i in range(4)), strict=True):
                    if file != name:
                        name, source = file, files.open_input_file(f"{root}/records/{file}")
                    payload = unframe(source.read_at(length, position))
                    doc_id = struct.unpack_from("<q", payload)[0]
                    doc_ids.append(None if doc_id == NO_ID else doc_id)
                    all_ids.append(np.frombuffer(payload, f"<u{width}", offset=8).astype("<u4").tobytes())
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), rows.column(4), pa.array(all_ids, pa.binary())], names=["doc_id", "start", "ids"])

    places = index.select("file", "width", "position", "length", "start")
    places = places.repartition(partitions(index), "file").sortWithinPartitions("file", "position")
    return map_batches(places, read, "doc_id long, start long, ids binary")


def document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records under ``byte_bpe_50k.json`` of ``$TOKENIZER_DIR``, and sum up what the files hold."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = array_folder(spark, "token-records")
    index = write_records(spark.read.parquet(f"{folder}/documents.parquet"), out, path)
    return read_records(index, out).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
