"""An interpolated, modified Kneser-Ney bigram model of words, counted over a whole corpus.

Counts lie in sorted arrays in the shared folder, split by hash. Workers map them into
memory and look up the word pairs of their own texts, so the model may outgrow any worker.
A text's last word is followed by an end token, which also stands before its first word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.counts import PACKED, by_shard, packed, partitions
from tagstream.llm.shared import array_folder, map_batches, mapped_array, store_array
from tagstream.llm.words import mix, slices, word_hashes
from tagstream.session import written

END = np.uint64(1)


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and from 3 on, given how many n-grams occur 1, 2, 3 and 4 times.

    Where a small corpus lacks one of these, the plain absolute discount is used.
    """
    n1, n2, n3, n4 = map(float, n)
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    steps = [1 - 2 * y * n2 / n1 if n1 and n2 else y, 2 - 3 * y * n3 / n2 if n2 and n3 else y, 3 - 4 * y * n4 / n3 if n3 and n4 else y]
    return np.array([0.0, *(min(max(d, 0.0), k) for k, d in enumerate(steps, 1))])


def _grouped(shard: np.ndarray, keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each shard present, the positions of its keys in ascending order of key."""
    order = np.argsort(keys)
    order = order[np.argsort(shard[order], kind="stable")]
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(bounds)):
        yield int(s), order[bounds[s] : bounds[s + 1]]


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of some texts, each text with its end token, and the place of every end token."""
    for _, data, offsets in slices(texts):
        found, bounds = word_hashes(data, offsets)
        yield np.insert(found, bounds[1:], END), bounds[1:] + np.arange(len(bounds) - 1)


class BigramModel:
    """Where a trained model lies, and its few global numbers."""

    def __init__(self, folder: str, shards: int) -> None:
        self.folder, self.shards = folder, shards

    # Words are numbered by their place in the sorted arrays of all shards.

    def words(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for one that training didn't see."""
        out = np.full(len(hashes), -1, np.int64)
        for s, mine in _grouped((mix(hashes) % np.uint64(self.shards)).astype(np.uint16), hashes, self.shards):
            known = mapped_array(self.folder, f"{s}.words", "uint64")
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes[mine]), len(known) - 1)
                found = known[at] == hashes[mine]
                out[mine[found]] = at[found] + self.first[s]
        return out

    def of_words(self, name: str, dtype: str, numbers: np.ndarray) -> np.ndarray:
        """A stored value of each numbered word."""
        out = np.zeros(len(numbers), dtype)
        order = np.argsort(numbers)
        bounds = np.searchsorted(numbers[order], self.first)
        for s in np.flatnonzero(np.diff(bounds)):
            mine = order[bounds[s] : bounds[s + 1]]
            out[mine] = mapped_array(self.folder, f"{s}.{name}", dtype)[numbers[mine] - self.first[s]]
        return out

    def pair_shard(self, pairs: np.ndarray) -> np.ndarray:
        """Pairs lie with their first word, but those of a very frequent word are spread over all shards."""
        first = (pairs >> np.uint64(32)).astype(np.int64)
        often = self.of_words("counts", "uint64", first) > np.uint64(self.train_tokens // (4 * self.shards) + 1)
        return (mix(np.where(often, pairs, first.astype(np.uint64))) % np.uint64(self.shards)).astype(np.uint16)

    def pairs(self, numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word before each word, and both as one key."""
        before = np.empty_like(numbers)
        before[1:] = numbers[:-1]
        before[np.r_[0, ends[:-1] + 1]] = numbers[ends[0]]
        return before, before.astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64)

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, those that training saw, and log10 probabilities under word counts and under the model."""
        out: dict[str, list[np.ndarray]] = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
        for hashes, ends in tokens(texts):
            numbers = self.words(hashes)
            known = numbers >= 0
            seen = self.of_words("counts", "uint64", numbers[known]).astype(float)
            count, lower = np.zeros(len(numbers)), np.zeros(len(numbers))
            count[known] = seen
            after = self.of_words("contexts", "uint32", numbers[known]).astype(float)
            lower[known] = (after - self.lower_discounts[np.minimum(after, 3).astype(int)]) / self.n_pairs
            lower += self.lower_rest / (self.n_words + 1)

            before, pairs = self.pairs(numbers, ends)
            follows = before >= 0
            p = lower.copy()
            p[follows] *= self.of_words("rest", "float32", before[follows])
            both = np.flatnonzero(follows & known)
            times = np.zeros(len(both))
            for s, mine in _grouped(self.pair_shard(pairs[both]), pairs[both], self.shards):
                stored = mapped_array(self.folder, f"{s}.pairs", "uint64")
                if len(stored):
                    at = np.minimum(np.searchsorted(stored, pairs[both[mine]]), len(stored) - 1)
                    found = stored[at] == pairs[both[mine]]
                    times[mine[found]] = mapped_array(self.folder, f"{s}.times", "uint32")[at[found]]
            total = np.ones(len(numbers))
            total[1:] = count[:-1]
            total[np.r_[0, ends[:-1] + 1]] = count[ends[0]]
            p[both] += (times - self.discounts[np.minimum(times, 3).astype(int)]) / total[both]

            begins = np.r_[0, ends[:-1] + 1]
            out["n_tokens"].append(np.diff(np.r_[-1, ends]))
            out["n_known"].append(np.add.reduceat(known, begins, dtype=np.int64))
            out["base_score"].append(np.add.reduceat(np.log10((count + 1) / (self.train_tokens + self.n_words + 1)), begins))
            out["score"].append(np.add.reduceat(np.log10(p), begins))
        return {name: np.concatenate(parts) if parts else np.zeros(0) for name, parts in out.items()}


def train(docs: DataFrame, *, text_col: str = "text") -> BigramModel | None:
    """Count all whole texts of ``docs``; a null text counts as an empty one.

    Without a row to learn from there is no model. Raises ValueError beyond 2^32 distinct words.
    """
    spark, n = docs.sparkSession, partitions(docs)
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    model = BigramModel(array_folder(spark, "language-model"), min(n, 60_000))
    folder, shards = model.folder, np.uint64(model.shards)

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed((h for b in batches for h, _ in tokens(b.column(0))), model.shards, lambda keys: (mix(keys) % shards).astype(np.int32))

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, counts in by_shard(batches, "uint64"):
            store_array(folder, f"{shard}.words", keys)
            store_array(folder, f"{shard}.counts", counts)
            yield pa.record_batch([pa.array([x], pa.int64()) for x in (shard, len(keys), int(counts.sum()))], names=["shard", "words", "tokens"])

    def to_shards(packs: DataFrame) -> DataFrame:
        return packs.repartitionById(model.shards, F.col("shard")).sortWithinPartitions("shard")

    found = map_batches(to_shards(map_batches(texts, pack_words, PACKED)), store_words, "shard long, words long, tokens long").collect()
    sizes = np.zeros(model.shards, np.int64)
    for row in found:
        sizes[row.shard] = row.words
    model.first = np.r_[0, np.cumsum(sizes)]
    model.n_words, model.train_tokens = int(sizes.sum()), sum(r.tokens for r in found)
    if not model.n_words:
        return None
    if model.n_words >= 1 << 32:
        raise ValueError(f"cannot number {model.n_words} distinct words")

    def pack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (model.pairs(model.words(h), ends)[1] for b in batches for h, ends in tokens(b.column(0)))
        return packed(keys, model.shards, lambda k: model.pair_shard(k).astype(np.int32))

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stores pairs; returns, to be added up by word, how many words a word follows and how many follow it once, twice or more."""
        for shard, pairs, times in by_shard(batches, "uint64"):
            store_array(folder, f"{shard}.pairs", pairs)
            store_array(folder, f"{shard}.times", np.minimum(times, 0xFFFFFFFF).astype(np.uint32))
            second = (pairs & np.uint64(0xFFFFFFFF)) << np.uint64(2)
            first = pairs >> np.uint64(32) << np.uint64(2) | np.minimum(times, np.uint64(3))
            owner = lambda keys: (np.searchsorted(model.first, (keys >> np.uint64(2)).astype(np.int64), "right") - 1).astype(np.int32)
            yield from packed([np.concatenate([first, second])], model.shards, owner)
            histogram = np.bincount(np.minimum(times, 5).astype(int), minlength=6)[1:5].astype(np.uint64)
            yield pa.record_batch([pa.array([-1], pa.int32()), pa.array([histogram.tobytes()]), pa.array([b""])], names=["shard", "keys", "counts"])

    partial = written(map_batches(to_shards(map_batches(texts, pack_pairs, PACKED)), store_pairs, PACKED), "word-sums")
    rows = partial.where("shard = -1").select("keys").collect()
    model.discounts = discounts(sum(np.frombuffer(r["keys"], np.uint64).astype(np.int64) for r in rows))

    def store_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, sums in by_shard(batches, "uint64"):
            place, kind = (keys >> np.uint64(2)).astype(np.int64) - model.first[shard], (keys & np.uint64(3)).astype(int)
            contexts, rest = np.zeros(sizes[shard], np.uint32), np.zeros(sizes[shard])
            contexts[place[kind == 0]] = sums[kind == 0]
            np.add.at(rest, place[kind > 0], sums[kind > 0] * model.discounts[kind[kind > 0]])
            store_array(folder, f"{shard}.contexts", contexts)
            store_array(folder, f"{shard}.rest", (rest / mapped_array(folder, f"{shard}.counts", "uint64")).astype(np.float32))
            histogram = np.bincount(np.minimum(contexts, 5), minlength=6).tolist()
            yield pa.record_batch([pa.array([histogram]), pa.array([int(contexts.sum())])], names=["histogram", "pairs"])

    rows = map_batches(to_shards(partial.where("shard >= 0")), store_sums, "histogram array<long>, pairs long").collect()
    histogram = np.array([r.histogram for r in rows]).sum(0)
    model.n_pairs = sum(r.pairs for r in rows)
    model.lower_discounts = discounts(histogram[1:5])
    often = np.array([histogram[1], histogram[2], histogram[3:].sum()])
    model.lower_rest = float(often @ model.lower_discounts[1:]) / model.n_pairs
    return model


def unlearned(texts: pa.Array) -> dict[str, np.ndarray]:
    """What ``BigramModel.score`` returns when any word is the one unknown word, which is certain."""
    n = np.concatenate([np.zeros(0, np.int64), *(np.diff(np.r_[-1, ends]) for _, ends in tokens(texts))])
    return {"n_tokens": n, "n_known": np.zeros_like(n), "base_score": np.zeros(len(n)), "score": np.zeros(len(n))}


def score(docs: DataFrame, model: BigramModel | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``(id_col, n_tokens, n_known, base_score, score, perplexity)`` of its whole text.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of add-one word
    counts. A null text is scored as an empty one; rows with null or repeated ids are scored
    like any other; other columns are ignored. Without a model all scores are 0.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(batch.column(1)) if model else unlearned(batch.column(1))
            yield pa.record_batch([batch.column(0), *(pa.array(x) for x in found.values())], names=["id", *found])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rated = map_batches(rows, rate, "id long, n_tokens long, n_known long, base_score double, score double")
    return rated.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of those outside a fixed seventh, which is held out by id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.train_tokens if model else 0).cast("long")})
