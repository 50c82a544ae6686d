"""Ranked search: the documents that match a query's terms best, by whole-number BM25 scores.

A document is a vector with the impact of each term, and a score is its inner product with the
query's term weights. Every task takes its documents in buckets, longest vectors first. Once a
query has enough results, the Cauchy-Schwarz inequality rules out whole buckets, the greatest
impact of each term in a bucket rules out documents inside, and only the rest is scored exactly.
Documents stay where they are; only each task's best results are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.shared import map_batches
from tagstream.llm.vector_blocks import Best, ranked
from tagstream.session import written

#: Queries are searched for in groups with about so many bytes of text; each group reads the documents once.
QUERY_BYTES = 16 << 20

#: Texts are split into words in pieces of about so many bytes.
PIECE_BYTES = 1 << 20

#: ASCII letters in lower case and digits stay, other ASCII characters separate words; bytes of other characters stay.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text. Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lower-cased."""
    text, counts, begin = text.translate(_TERM_BYTES), Counter(), 0
    while begin < len(text):
        end = text.find(b" ", begin + PIECE_BYTES)
        end = len(text) if end < 0 else end
        counts.update(text[begin:end].split())
        begin = end
    return counts


def impact(tf, n, docs: int, words: int):
    """The impact of a term that occurs ``tf`` times in a document of ``n`` words, for arrays or columns of whole numbers."""
    div = (lambda a, b: F.call_function("div", a, b)) if isinstance(tf, Column) else np.floor_divide
    return div(tf * 1_000_000_000, tf * 1_000 + (div(n * (75 * docs), F.lit(words) if isinstance(tf, Column) else words) + 25) * 8)


class Queries:
    """Queries as sparse vectors of term weights."""

    def __init__(self, counts: list[Counter[bytes]], numbers: dict[bytes, int], weights: np.ndarray) -> None:
        self.terms = [np.array([numbers[t] for t in c], np.int64) for c in counts]
        self.weights = [weights[t] * np.array(list(c.values()), np.int64) for t, c in zip(self.terms, counts, strict=True)]
        self.lengths = np.array([math.sqrt(float((w.astype(float) ** 2).sum())) for w in self.weights])
        self.dense = np.zeros(len(weights), np.int64)

    def search(self, found: Best, ids: np.ndarray, lengths: np.ndarray, begins: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Take a bucket's documents into ``found``: ``lengths`` of their vectors in descending order, and their terms one after another."""
        docs = np.repeat(np.arange(len(ids)), np.diff(begins))
        by_term = np.argsort(terms, kind="stable")
        edges = np.searchsorted(terms[by_term], np.arange(len(self.dense) + 1))
        docs, listed = docs[by_term], impacts[by_term]
        most = np.zeros(len(self.dense), np.int64)
        held = np.flatnonzero(np.diff(edges))
        most[held] = np.maximum.reduceat(listed, edges[held]) if len(held) else 0
        for number in np.flatnonzero(self.lengths * lengths[0] * (1 + 1e-9) >= np.maximum(found.least, 1)):
            least = max(int(found.least[number]), 1)
            inside = np.searchsorted(-lengths * self.lengths[number] * (1 + 1e-9), -least, "right")
            # Terms whose greatest impacts together stay below the least useful score can't bring up a document alone.
            bound = self.weights[number] * most[self.terms[number]]
            order = np.argsort(bound, kind="stable")
            idle = int(np.searchsorted(np.cumsum(bound[order]), least))
            rest, score = int(bound[order[:idle]].sum()), np.zeros(len(ids), np.int64)
            for i in order[idle:]:
                a, b = edges[self.terms[number][i]], edges[self.terms[number][i] + 1]
                score[docs[a:b]] += self.weights[number][i] * listed[a:b]
            score = score[:inside]
            if len(score) > found.most:
                least = max(least, int(np.partition(score, -found.most)[-found.most]))
            kept = np.flatnonzero((score > 0) & (score + rest >= least))
            if len(kept):
                self.dense[self.terms[number]] = self.weights[number]
                sizes = begins[kept + 1] - begins[kept]
                stops = np.cumsum(sizes)
                at = np.repeat(begins[kept + 1] - stops, sizes) + np.arange(stops[-1])
                exact = np.add.reduceat(self.dense[terms[at]] * impacts[at], stops - sizes)
                self.dense[self.terms[number]] = 0
                kept, exact = kept[exact >= least], exact[exact >= least]
                found.take(np.full(len(kept), number), exact, ids[kept])


def _search(docs: DataFrame, queries: list[str], k: int, id_col: str, text_col: str) -> DataFrame:
    """(number, id, score) of the best documents of each task for each query, by its place in the list."""
    counts = [term_counts(text.encode()) for text in queries]
    numbers = {t: i for i, t in enumerate(sorted({t for c in counts for t in c}))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if held := term_counts(text.as_py()):
                    known = [(numbers[t], n) for t, n in held.items() if t in numbers]
                    rows.append((doc, held.total(), [t for t, _ in known], [n for _, n in known]))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["id", "n", "terms", "counts"])

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    counted = written(map_batches(texts, count, "id long, n long, terms array<int>, counts array<long>"), "term-counts")
    total, words = counted.agg(F.count("*"), F.sum("n")).first()
    weights = np.full(len(numbers), math.floor(1000 * math.log(2 * total + 2)), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))

    squares = F.aggregate("counts", F.lit(0.0), lambda s, tf: s + F.pow(impact(tf, F.col("n"), total, words or 1).cast("double"), F.lit(2)))
    longest_first = counted.where(F.size("terms") > 0).withColumn("length", F.sqrt(squares)).sortWithinPartitions(F.desc("length"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = Queries(counts, numbers, weights)
        found = Best(len(counts), k, np.zeros(len(counts), np.int64))
        for batch in batches:
            if len(batch):
                terms, n = batch["terms"], np.asarray(batch["n"])
                begins = np.r_[0, np.cumsum(np.asarray(pc.list_value_length(terms)))]
                of_term = impact(np.asarray(batch["counts"].flatten()), np.repeat(n, np.diff(begins)), total, words)
                wanted.search(found, np.asarray(batch["id"]), np.asarray(batch["length"]), begins, np.asarray(terms.flatten()), of_term)
        yield pa.record_batch([pa.array(found.query, pa.int64()), pa.array(found.ids, pa.int64()), pa.array(found.score, pa.int64())], names=["number", "id", "score"])

    return map_batches(longest_first, search, "number long, id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, *, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``(query_id, rank, id_col, score)``.

    A document's score sums, over the query's terms with their repeats, a term's weight times its impact.
    The weight falls with the number of documents that hold the term; the impact rises with its count
    in the document, less so in long ones. Equal scores rank by id.

    Documents without id or text take no part. Of queries that share an id, the one with the greatest
    text counts; those without text or known terms have no result. Repeated documents rank one after
    another. Other columns are ignored.
    """
    one = queries.groupBy(F.col(query_id).alias("query_id")).agg(F.max(query_text).alias("text")).where("text is not null")
    one = written(one, "queries")
    groups = -(-(one.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // QUERY_BYTES)
    found = None
    for group in range(groups):
        asked = one.where(F.pmod(F.xxhash64("query_id"), F.lit(groups)) == group).collect()
        ids = docs.sparkSession.createDataFrame([(n, r.query_id) for n, r in enumerate(asked)], f"number long, query_id {one.schema['query_id'].dataType.simpleString()}")
        best = ranked(_search(docs, [r.text for r in asked], k, id_col, text_col), k, "number").join(ids, "number")
        found = best if found is None else found.union(best)
    return found.select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every item of a folder's ``benchmark`` table."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
