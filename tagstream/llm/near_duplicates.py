"""Similarity join of documents on the Jaccard similarity of their word n-grams.

N-grams are ordered rarest first. Two sets that are similar enough share an n-gram within
their prefixes, the first few n-grams of that order, so documents meet only on these.
Prefixes hold mostly n-grams that no other document has, and those are never sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.components import components
from tagstream.llm.counts import SharedCounts, SharedMap, partitions
from tagstream.llm.shared import map_batches
from tagstream.llm.words import shingle_sets
from tagstream.session import written

#: Documents that may be similar are compared in blocks of about so many n-grams.
BLOCK_GRAMS = 1_000_000

#: N-grams that so many documents have in their prefixes are followed up pair by pair, others through one of the documents.
FEW = 32

#: Ranges of the n-gram order whose sizes bound how much two sets can share.
RANGES = 32


def prefix_length(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """So many of the first n-grams of a set of n hold one of any set that is similar enough."""
    return n - (percent * n + 99) // 100 + 1


def _prefixes(sets: list[np.ndarray], counts: SharedCounts, percent: int) -> list[np.ndarray | None]:
    """Of each set's prefix, the n-grams that other documents have too; None where there are none."""
    sizes = np.array([len(s) for s in sets], np.int64)
    out: list[np.ndarray | None] = [None] * len(sets)
    if not sizes.sum():
        return out
    often = counts.get(np.concatenate(sets))
    ends = np.cumsum(sizes)
    alone = np.r_[0, np.cumsum(often == 1)]
    for i in np.flatnonzero((sizes > 0) & (alone[ends] - alone[ends - sizes] < prefix_length(sizes, percent))):
        grams, df = sets[i], often[ends[i] - sizes[i] : ends[i]]
        first = np.lexsort((grams, df))[: prefix_length(len(grams), percent)]
        out[i] = grams[first[df[first] > 1]]
    return out


def sketch(grams: np.ndarray) -> bytes:
    """How many of a sorted set's n-grams fall into each of equal ranges of hashes, four to eight to a range on average."""
    bits = max(0, (len(grams) // 4).bit_length() - 1)
    ranges = (grams >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
    return np.minimum(np.bincount(ranges, minlength=1 << bits), 255).astype(np.uint8).tobytes()


def may_be_similar(a: bytes, b: bytes, percent: int) -> bool:
    """False only if two sets with these sketches and at least one n-gram can't be similar enough."""
    a, b = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (a, b))
    if max(a.max(), b.max()) == 255:
        return True
    size = min(len(a), len(b))
    a, b = a.reshape(size, -1).sum(1), b.reshape(size, -1).sum(1)
    return 100 * np.minimum(a, b).sum() >= percent * np.maximum(a, b).sum()


def similar_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted, non-empty sets: the links it has, and an earlier set it is linked with or itself.

    With two sides only sets of different sides are compared. Each pair is verified once at most,
    after the prefix, length, positional and suffix filters. The second result keeps every
    connection: sets are connected by links exactly if they are by these.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(sizes, kind="stable")
    sets, side, sizes = [sets[i] for i in order], side[order], sizes[order]
    ends = np.cumsum(sizes)
    begins = ends - sizes
    grams, local = np.unique(np.concatenate(sets), return_inverse=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(np.bincount(local), kind="stable")] = np.arange(len(grams))
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.sort(owner * len(grams) + rank[local]) - owner * len(grams)  # each set, rarest first
    spread = np.bincount(owner * RANGES + flat * RANGES // len(grams), minlength=len(sets) * RANGES).reshape(-1, RANGES)

    place = np.arange(len(flat)) - begins[owner]
    in_prefix = np.flatnonzero(place < prefix_length(sizes, percent)[owner])
    by_gram = in_prefix[np.argsort(flat[in_prefix], kind="stable")]  # within an n-gram by size
    gram_begins = np.searchsorted(flat[by_gram], np.arange(len(grams) + 1))

    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    two_sides = side[0] != side[-1] or (side != side[0]).any()
    marked = np.zeros(len(grams), bool)
    for x in range(1, len(sets)):
        mine = flat[begins[x] : ends[x]]
        prefix = mine[: prefix_length(len(mine), percent)]
        lo, hi = gram_begins[prefix], gram_begins[prefix + 1]
        length = hi - lo
        if length.sum() == len(prefix):
            continue
        hits = by_gram[np.repeat(hi - np.cumsum(length), length) + np.arange(length.sum())]
        at = np.repeat(np.arange(len(prefix)), length)
        others = owner[hits]
        keep = (others < x) & (100 * sizes[others] >= percent * len(mine))
        if two_sides:
            keep &= side[others] != side[x]
        y, first = np.unique(others[keep], return_index=True)  # the first n-gram in common
        if not len(y):
            continue
        at, there = at[keep][first], place[hits[keep][first]]
        least = -(-percent * (sizes[y] + len(mine)) // (100 + percent))
        keep = 1 + np.minimum(len(mine) - at - 1, sizes[y] - there - 1) >= least
        keep &= np.minimum(spread[y], spread[x]).sum(1) >= least
        y, least = y[keep], least[keep]
        if not len(y):
            continue
        marked[mine] = True
        length = sizes[y]
        stops = np.cumsum(length)
        tokens = flat[np.repeat(begins[y] - stops + length, length) + np.arange(stops[-1])]
        shared = np.add.reduceat(marked[tokens], stops - length, dtype=np.int64)
        marked[mine] = False
        y = y[shared >= least]
        links[y] += 1
        links[x] += len(y)
        for i in y.tolist():
            if (a := top(i)) != (b := top(x)):
                root[max(a, b)] = min(a, b)
    roots = np.array([top(i) for i in range(len(sets))])
    out_links, out_root = np.empty_like(links), np.empty_like(root)
    out_links[order], out_root[order] = links, order[roots]
    return out_links, out_root


def _runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows of a sorted partition, grouped by their first columns."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and held[0][:keys] != row[:keys]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _grouped(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Per row: (id, hash, n, links, text_group). ``hash`` stands for the text, and ``text_group`` is the hash
    by which its group of texts is known; null for a text without words."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), text_hash(text_col).alias("hash"))
    keyed = written(texts.select("id", "hash"), "text-hashes")
    if not keyed.where("id is not null").groupBy("id", "hash").count().where("count > 1").isEmpty():
        texts = texts.dropDuplicates(["id", "hash"])
    classes = keyed.where("hash is not null").groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # One document stands for all with its text; the others take no part in the join.
    copies = SharedMap.of(classes.where("n > 1 and first is not null").select("hash", "first"))

    def standing(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        return batch.filter(pa.array(copies.get(batch.column(2).to_numpy(), ids) == ids))

    full = texts.where("id is not null and text is not null")
    counts = SharedCounts.of(full, lambda batch: shingle_sets(standing(batch).column(1), size))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = standing(whole)
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                sets = list(shingle_sets(batch.column(1), size))
                found = _prefixes(sets, counts, percent)
                yield pa.record_batch(
                    [
                        batch.column(2),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([None if p is None else p.view(np.int64) for p in found], pa.list_(pa.int64())),
                        pa.array([None if p is None else sketch(s) for s, p in zip(sets, found, strict=True)], pa.binary()),
                        pa.array([None if p is None else s.tobytes() for s, p in zip(sets, found, strict=True)], pa.binary()),
                    ],
                    names=["node", "n", "prefix", "sketch", "grams"],
                )

    nodes = written(map_batches(full, prefixes, "node long, n long, prefix array<long>, sketch binary, grams binary"), "prefixes")
    links = _links(nodes, percent)
    groups = components(links.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    of_node = (
        nodes.select(F.col("node").alias("hash"), "n")
        .join(links.groupBy(F.col("node").alias("hash")).agg(F.sum("links").alias("links")), "hash", "left")
        .join(groups.withColumnRenamed("node", "hash"), "hash", "left")
    )
    text_group = F.when(F.col("n") > 0, F.coalesce("component", "hash")).alias("text_group")
    return keyed.join(of_node, "hash", "left").select("id", "hash", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("links", F.lit(0)).alias("links"), text_group)


def text_hash(text_col: str) -> Column:
    """A hash that stands for a whole text; null for a null text."""
    return F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col, F.length(text_col)))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its n-gram set's size, its links, and the group it belongs to through links.

    Two documents link when their sets of ``size``-word n-grams have a Jaccard similarity of
    at least ``percent`` / 100. Returns ``(id_col, n_shingles, n_links, component_id)``:
    ``n_links`` counts different texts that the document's text links with, and
    ``component_id`` is the least id reachable by links, itself included.

    A text of fewer words is one n-gram of all its words. Null texts and texts without words
    have no n-gram and link with nothing. Repeated rows come back repeated, and rows that share an
    id but not their text count as documents of their own. A row without id comes back with its
    counts, if another row has its text, and no component. Other columns are ignored.
    """
    grouped = written(_grouped(docs, id_col, text_col, size, percent), "text-groups")
    first = grouped.where("text_group is not null").groupBy("text_group").agg(F.min("id").alias("first"))
    return grouped.join(first, "text_group", "left").select(
        F.col("id").alias(id_col),
        F.col("n").cast("long").alias("n_shingles"),
        F.col("links").cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("first", "id")).alias("component_id"),
    )


def _meeting(nodes: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect any two nodes that may be similar, through others if need be.

    Nodes that share an n-gram within their prefixes may be similar. Where few share it, each pair is
    an edge only if its sketches agree well enough, so a passage that some documents have in common doesn't
    connect them. Where many share it, each is connected with the first of them instead.
    """
    # A size class spans one length filter: sets that may link are of the same or of adjacent classes.
    size_class = F.floor(F.log("n") / float(np.log(100 / percent)) + 1e-9)
    met = nodes.where("prefix is not null").select("node", size_class.alias("class"), F.explode("prefix").alias("gram"))
    met = met.select("node", "gram", F.explode(F.array("class", F.col("class") + 1)).alias("class"))
    shared = written(met.groupBy("gram", "class").agg(F.count("*").alias("met"), F.min("node").alias("first")).where("met > 1"), "shared-grams")
    many = met.join(shared.where(F.col("met") > FEW), ["gram", "class"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    few = met.join(shared.where(F.col("met") <= FEW), ["gram", "class"]).groupBy("gram", "class").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    few = few.select("nodes").distinct().select("nodes", F.explode("nodes").alias("a")).select("a", F.explode("nodes").alias("b")).where("a < b").distinct()

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [may_be_similar(a, b, percent) for a, b in zip(*(batch[c].to_pylist() for c in ("of_a", "of_b")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sketches = nodes.where("prefix is not null").select("node", "sketch")
    pairs = few.join(sketches.toDF("a", "of_a"), "a").join(sketches.toDF("b", "of_b"), "b")
    return map_batches(pairs, agree, "a long, b long").union(many.distinct())


def _links(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, links, linked): a node's links within one comparison of blocks, and a node it connects to."""
    near = components(_meeting(nodes, percent))
    sized = near.join(nodes.select("node", "n"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = near.join(blocks, "component").select("component", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("component", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "own", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, 3):
            _, lo, hi, side, ids, grams = zip(*rows, strict=True)
            if len(ids) > 1 and (lo[0] == hi[0] or len(set(side)) > 1):
                links, root = similar_sets([np.frombuffer(g, np.uint64) for g in grams], np.array(side), percent)
                ids = np.array(ids)
                linked = np.flatnonzero(links)
                yield pa.record_batch([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])], names=["node", "links", "linked"])

    keys = ["component", "lo", "hi"]
    pairs = placed.join(nodes.select("node", "grams"), "node").select(*keys, "own", "node", "grams")
    pairs = pairs.repartition(partitions(nodes), *keys).sortWithinPartitions(*keys)
    return written(map_batches(pairs, compare, "node long, links long, linked long"), "links")


def one_of_each_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, that with the least id.

    Rows without id, and those with null texts or texts without words, stay. Rows that share an id but
    not their text are documents of their own; those that share both come once. See :func:`near_duplicates` for the options.
    """
    grouped = written(_grouped(docs, id_col, text_col, size, percent).where("id is not null"), "text-groups")
    first = grouped.where("text_group is not null").groupBy("text_group").agg(F.min(F.struct("id", "hash")).alias("first"))
    others = grouped.join(first, "text_group").where(F.struct("id", "hash") != F.col("first"))
    others = written(others.select(F.col("id").alias("_id"), F.col("hash").alias("_hash")).distinct(), "duplicates")
    kept = docs.join(others, (F.col(id_col) == F.col("_id")) & (text_hash(text_col) == F.col("_hash")), "left_anti")
    if grouped.groupBy("id", "hash").count().where("count > 1").isEmpty():
        return kept
    once = kept.where(F.col(id_col).isNotNull()).withColumn("_hash", text_hash(text_col)).dropDuplicates([id_col, "_hash"])
    return once.drop("_hash").union(kept.where(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of a folder's ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
