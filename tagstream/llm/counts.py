"""Counts of 64-bit hashes over a whole corpus, kept as sorted arrays that tasks map into memory.

Each task counts its own hashes first and sends, per shard, one packed array of distinct
keys with their counts, so a very frequent hash costs one entry per task and no row of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.shared import array_folder, map_batches, mapped_array, store_array

PACKED = "shard int, keys binary, counts binary"
_PACKED = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])

#: A task packs its hashes whenever it holds so many.
HELD = 2 << 20


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def packed(arrays: Iterable[np.ndarray], shards: int, shard_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The hashes of a task, counted and split by shard."""

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        shard = shard_of(keys)
        order = np.argsort(shard, kind="stable")
        keys, counts, shard = keys[order], counts[order].astype(np.uint32), shard[order]
        full, first = np.unique(shard, return_index=True)
        ends = np.r_[first[1:], len(keys)]
        cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary())
        return pa.record_batch([pa.array(full, pa.int32()), cut(keys), cut(counts)], schema=_PACKED)

    held, size = [], 0
    for array in arrays:
        held.append(array)
        size += len(array)
        if size >= HELD:
            yield pack(held)
            held, size = [], 0
    if size:
        yield pack(held)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which the operator of a cluster sizes to the input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_shard(batches: Iterable[pa.RecordBatch], dtype: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each shard of a partition sorted by shard, with its distinct keys and summed counts."""
    shard, keys, counts = None, [], []
    for batch in batches:
        for s, k, c in zip(*(batch.column(i) for i in range(3)), strict=True):
            if s.as_py() != shard and keys:
                yield shard, *summed(np.concatenate(keys), np.concatenate(counts))
                keys, counts = [], []
            shard = s.as_py()
            keys.append(np.frombuffer(k.as_buffer(), dtype))
            counts.append(np.frombuffer(c.as_buffer(), np.uint32).astype(np.uint64))
    if keys:
        yield shard, *summed(np.concatenate(keys), np.concatenate(counts))


class SharedCounts:
    """How often hashes occur in a corpus, for those that occur at least twice.

    Keys are the lower 32 bits of a hash within a shard chosen by its upper bits: two hashes
    may rarely share a count, which is then too high, never too low.
    """

    def __init__(self, folder: str, shards: int) -> None:
        self.folder, self.shards = folder, shards

    @staticmethod
    def shard_of(shards: int) -> Callable[[np.ndarray], np.ndarray]:
        return lambda keys: ((keys >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)

    @classmethod
    def of(cls, df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> SharedCounts:
        """Count what ``hashes`` finds in each batch of ``df``."""
        # Several shards to a partition even out what hashing deals to each.
        shards = 4 * partitions(df)
        made = cls(array_folder(df.sparkSession, "counts"), shards)
        shard_of, folder = cls.shard_of(shards), made.folder

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in packed((h for b in batches for h in hashes(b)), shards, shard_of):
                low = pa.array([np.frombuffer(k.as_buffer(), np.uint64).astype(np.uint32).tobytes() for k in batch.column(1)], pa.binary())
                yield pa.record_batch([batch.column(0), low, batch.column(2)], schema=_PACKED)

        def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, keys, counts in by_shard(batches, "uint32"):
                often = counts > 1
                store_array(folder, f"{shard}.keys", keys[often])
                store_array(folder, f"{shard}.counts", np.minimum(counts[often], 0xFFFFFFFF).astype(np.uint32))
                yield pa.record_batch([pa.array([shard], pa.int32())], names=["shard"])

        packs = map_batches(df, pack, PACKED).repartition(partitions(df), "shard").sortWithinPartitions("shard")
        map_batches(packs, store, "shard int").count()
        return made

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each hash; 1 for those that occur once at most."""
        out = np.ones(len(hashes), np.uint32)
        shard = self.shard_of(self.shards)(hashes)
        low = hashes.astype(np.uint32)
        order = np.argsort(shard.astype(np.uint64) << np.uint64(32) | low)
        bounds = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(bounds)):
            keys = mapped_array(self.folder, f"{s}.keys", "uint32")
            if len(keys):
                mine = order[bounds[s] : bounds[s + 1]]
                at = np.minimum(np.searchsorted(keys, low[mine]), len(keys) - 1)
                found = keys[at] == low[mine]
                out[mine[found]] = mapped_array(self.folder, f"{s}.counts", "uint32")[at[found]]
        return out


class SharedMap:
    """64-bit keys with one 64-bit value each, in sorted arrays that tasks map into memory."""

    def __init__(self, folder: str, shards: int) -> None:
        self.folder, self.shards = folder, shards

    @classmethod
    def of(cls, df: DataFrame) -> SharedMap:
        """From a DataFrame of two long columns, key and value; a repeated key keeps its least value."""
        shards = partitions(df)
        folder = array_folder(df.sparkSession, "map")

        def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [(b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2).to_numpy()) for b in batches]
            shard, keys, values = (np.concatenate(x) for x in zip(*rows, strict=True)) if rows else [np.zeros(0, int)] * 3
            for s in np.unique(shard):
                mine = np.flatnonzero(shard == s)
                mine = mine[np.lexsort((values[mine], keys[mine]))]
                mine = mine[np.r_[True, np.diff(keys[mine]) != 0]]
                store_array(folder, f"{s}.keys", keys[mine])
                store_array(folder, f"{s}.values", values[mine])
                yield pa.record_batch([pa.array([s], pa.int32())], names=["shard"])

        key, value = df.columns
        rows = df.select(F.pmod(F.col(key), F.lit(shards)).cast("int").alias("shard"), F.col(key).alias("key"), F.col(value).alias("value"))
        map_batches(rows.repartition(shards, "shard"), store, "shard int").count()
        return cls(folder, shards)

    def get(self, keys: np.ndarray, default: np.ndarray) -> np.ndarray:
        """The value of each key, or its default."""
        out = default.copy()
        shard = keys % self.shards
        for s in np.unique(shard):
            known = mapped_array(self.folder, f"{s}.keys", "int64")
            if len(known):
                mine = np.flatnonzero(shard == s)
                at = np.minimum(np.searchsorted(known, keys[mine]), len(known) - 1)
                found = known[at] == keys[mine]
                out[mine[found]] = mapped_array(self.folder, f"{s}.values", "int64")[at[found]]
        return out
