"""Token counts of texts under a byte-pair vocabulary with scores, by merging arrays of symbols.

All pieces that a task hasn't met are held as one ragged array. Every pass applies the
lowest-rank pair of each piece at the same time; what no merge shortens any more is counted.
A long run without spaces, such as an embedded image, would need thousands of passes; its
pairs wait in a queue by rank instead, so its time grows little faster than its length.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.pieces import Remembered
from tagstream.llm.shared import map_batches
from tagstream.llm.words import slices

LIMIT = 4096
#: Pieces of more symbols than this go through the queue; counts don't depend on it.
LONG = 256
_MARK = "▁"  # what the vocabulary has for a space


class Merges:
    """The merges of a sentencepiece BPE model with byte fallback and no normalization."""

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        pieces = {p.piece: -p.score for p in model.pieces if p.type == p.NORMAL}
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
            or spec.name != "identity" or not spec.add_dummy_prefix or spec.remove_extra_whitespaces
            or any(_MARK in p.lstrip(_MARK) for p in pieces) or any(p.type == p.USER_DEFINED for p in model.pieces)
        ):
            raise ValueError(f"{path}: only BPE models with byte fallback, no normalization and space marks before words are supported")
        number = {p: i for i, p in enumerate(pieces)}
        self.unknown = len(pieces)
        self.symbols = np.full(0x110000, self.unknown, np.int64)
        for p, i in number.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        self.symbols[32] = self.symbols[ord(_MARK)]
        merges = sorted((number[p[:i]] * (self.unknown + 1) + number[p[i:]], rank, number[p]) for p, rank in pieces.items() for i in range(1, len(p)) if p[:i] in number and p[i:] in number)
        pairs, ranks, self.merged = (np.array(x) for x in zip(*merges, strict=True))
        self.pairs = np.append(pairs, np.iinfo(np.int64).max)
        self.ranks = np.append(np.unique(ranks, return_inverse=True)[1], self.none)
        # A merge can be applied everywhere at once if what it makes takes part in later merges only.
        next_rank = np.full(self.unknown + 1, self.none)
        for side in (pairs // (self.unknown + 1), pairs % (self.unknown + 1)):
            np.minimum.at(next_rank, side, self.ranks[:-1])
        self.everywhere = np.ones(self.ranks[:-1].max() + 1, bool)
        np.logical_and.at(self.everywhere, self.ranks[:-1], next_rank[self.merged] > self.ranks[:-1])

    none = 1 << 40

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * (self.unknown + 1) + right
        at = np.searchsorted(self.pairs, key)
        at[self.pairs[at] != key] = len(self.pairs) - 1
        return self.ranks[at], at

    @functools.cached_property
    def _merge(self) -> dict[int, tuple[int, int]]:
        """Rank and result of each pair, for one lookup at a time."""
        return dict(zip(self.pairs[:-1].tolist(), zip(self.ranks[:-1].tolist(), self.merged.tolist(), strict=True), strict=True))

    def _left_of(self, symbols: np.ndarray) -> int:
        """How many symbols of one long piece are left when the lowest-rank pair, the first of equals, is merged again and again."""
        n, base, merge, held = len(symbols), self.unknown + 1, self._merge, symbols.tolist()
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        rank, _ = self._rank(symbols[:-1], symbols[1:])
        queue = [(r, i, held[i] * base + held[i + 1]) for i, r in enumerate(rank.tolist()) if r != self.none]
        heapq.heapify(queue)
        left = n
        while queue:
            _, i, key = heapq.heappop(queue)
            j = after[i]
            if held[i] < 0 or j == n or held[i] * base + held[j] != key:
                continue  # another merge took one of the two
            held[i], held[j], after[i] = merge[key][1], -1, after[j]
            left -= 1
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (found := merge.get(held[a] * base + held[b])):
                    heapq.heappush(queue, (found[0], a, held[a] * base + held[b]))
        return left

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each piece."""
        points = np.frombuffer(b"".join(pieces).decode().encode("utf-32-le"), np.uint32)
        symbols = self.symbols[points]
        byte_ends = np.cumsum([len(p) for p in pieces])
        ends = np.cumsum(np.where(points < 0x80, 1, np.where(points < 0x800, 2, np.where(points < 0x10000, 3, 4))))
        owner = np.searchsorted(byte_ends, ends)
        cost = np.diff(ends, prepend=0)
        # Unknown characters count their bytes; they never merge, so they are settled now.
        total = np.bincount(owner, np.where(symbols == self.unknown, cost - 1, 0), len(pieces)).astype(np.int64)
        sizes = np.bincount(owner, minlength=len(pieces))
        if sizes.max(initial=0) > LONG:
            begins = np.cumsum(sizes) - sizes
            for i in np.flatnonzero(sizes > LONG):
                total[i] += self._left_of(symbols[begins[i] : begins[i] + sizes[i]])
            short = sizes[owner] <= LONG
            symbols, owner = symbols[short], owner[short]
        rank = np.full(len(symbols), self.none)
        stale = np.arange(len(symbols) - 1)
        at = np.zeros(len(symbols), np.int64)
        while len(symbols):
            stale = stale[owner[stale] == owner[stale + 1]]
            rank[stale], at[stale] = self._rank(symbols[stale], symbols[stale + 1])
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[begins, len(owner)])
            lowest = np.minimum.reduceat(rank, begins)
            done = lowest == self.none
            total[owner[begins[done]]] += sizes[done]
            hit = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank != self.none))
            if not len(hit):
                break
            # Of overlapping pairs in a row take every other one, from the left.
            run = np.flatnonzero(np.r_[True, (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]])])
            odd = (np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 1
            leftmost = np.r_[True, owner[hit[1:]] != owner[hit[:-1]]]
            hit = hit[np.where(self.everywhere[rank[hit]], ~odd, leftmost)]
            symbols[hit] = self.merged[at[hit]]
            keep = ~np.repeat(done, sizes)
            keep[hit + 1] = False
            place = np.cumsum(keep) - 1
            symbols, owner, rank, at = symbols[keep], owner[keep], rank[keep], at[keep]
            changed = place[hit]
            stale = np.unique(np.concatenate([changed, changed[changed > 0] - 1]))
            rank[stale] = self.none
            stale = stale[stale < len(symbols) - 1]
        return total


@functools.cache
def _remembered(path: str) -> Remembered:
    merges = Merges(path)

    def count(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(0, np.int32), merges.count(pieces)

    return Remembered(count)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: each text, and each space after something else than a space or its mark."""
    begins = np.zeros(len(data), bool)
    begins[1:] = (data[1:] == 32) & (data[:-1] != 32)
    begins[3:] &= ~((data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81))
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def count_tokens(texts: pa.Array | pa.ChunkedArray, path: str) -> np.ndarray:
    """Tokens of each whole text; 0 for a null or an empty one."""
    known, out = _remembered(path), []
    marked = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))
    marked = pc.if_else(pc.equal(texts, pa.scalar("", texts.type)), texts, marked)
    for _, data, offsets in slices(marked):
        counts = np.zeros(len(offsets) - 1, np.int64)
        if len(data):
            starts = _cuts(data, offsets)
            at = known.find(data, starts)
            found = np.r_[0, np.cumsum(known.lengths[at])]
            bounds = np.searchsorted(starts, offsets)
            counts = found[bounds[1:]] - found[bounds[:-1]]
        out.append(counts)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def token_counts(docs: DataFrame, path: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = LIMIT) -> DataFrame:
    """Per row: ``(id_col, n_bytes, n_tokens, over_limit)`` of its whole text.

    ``path`` is a sentencepiece model file that every executor can open. Counts equal the
    library's own, without begin and end tokens. A null text counts as an empty one; rows
    with null or repeated ids are counted like any other; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            tokens = pa.array(count_tokens(texts, path), pa.int64())
            n_bytes = pc.fill_null(pc.cast(pc.binary_length(texts), pa.int64()), 0)
            yield pa.record_batch([batch.column(0), n_bytes, tokens, pc.greater(tokens, limit)], names=["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, count, "id long, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the vocabulary ``piece_bpe_32k.model`` of ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), path)
