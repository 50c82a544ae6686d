"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Rows are kept along a Hilbert curve in Parquet blocks, so that neighbours share a block, with the
least and greatest value of every dimension for each stretch of a block, its zone. Interval
arithmetic on these values bounds the scores that an anchor can have in a zone, and only
blocks with a zone that can hold a wanted score are read for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.shared import map_batches
from tagstream.llm.vector_blocks import LOWEST, Best, compared, in_blocks, matrix, ranked, shelf_of, whole_vectors
from tagstream.session import written

#: A zone spans so many rows of a block.
ZONE_ROWS = 1_024

#: Zones of so many blocks are looked through in one task.
BLOCKS_A_LOOK = 64

#: Above every score.
HIGHEST = 1 << 62


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points with whole coordinates under 2 ** ``bits``, as rows of bytes.

    From the coarsest bit on, each level of the curve turns or mirrors the axes of the levels below
    (Skilling's transform), and the bits of all axes are then read level by level.
    """
    x = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        below = np.uint32((1 << level) - 1)
        for axis in x:
            mirrored = (axis >> np.uint32(level)) & np.uint32(1) == 1
            swap = np.where(mirrored, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(mirrored, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint32(level)) & np.uint32(1) == 1, np.uint32((1 << level) - 1), np.uint32(0))
    x ^= turn
    by_level = (x >> np.arange(bits - 1, -1, -1, dtype=np.uint32)[:, None, None]) & np.uint32(1)
    return np.packbits(by_level.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each query can have with a vector within each zone."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _zones(x: np.ndarray, zone: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the rows of each zone."""
    order = np.argsort(zone, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(zone[order])) + 1)


def _ordered(rows: DataFrame, dims: int, spread: float, bits: int) -> DataFrame:
    """``rows`` with their position on a Hilbert curve through cells that cut each dimension within twice its spread."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch["vector"].flatten()).reshape(len(batch), dims)
            cells = np.clip((x / (4 * spread) + 0.5) * (1 << bits), 0, (1 << bits) - 1)
            keys = pa.array([k.tobytes() for k in hilbert_keys(cells, bits)], pa.binary())
            yield pa.record_batch([*batch.columns, keys], names=[*batch.schema.names, "position"])

    return map_batches(rows, key, "id long, label long, anchor boolean, vector array<long>, position binary")


def _chosen(zones: DataFrame, shelves: DataFrame, looks: int, largest: float) -> DataFrame:
    """(block, shelf) wherever some zone of the block can hold a score between ``low`` and ``high`` of some query."""
    every = shelves.select("shelf").distinct().select("shelf", F.explode(F.sequence(F.lit(0), F.lit(looks - 1))).alias("block"))

    def look(zones: pa.Table, queries: pa.Table) -> pa.Table:
        q = matrix(queries, "vector", largest)
        least, most = bounds(q, matrix(zones, "low", largest), matrix(zones, "high", largest))
        low, high = (np.asarray(queries[c])[:, None] for c in ("low", "high"))
        reads = ((most >= low) & (least <= high)).any(0)
        blocks = np.unique(np.asarray(zones["held"])[reads])
        return pa.table({"block": pa.array(blocks, pa.int32()), "shelf": pa.array(np.full(len(blocks), queries["shelf"][0].as_py()), pa.int32())})

    return compared(zones, shelves.select("shelf", "vector", "low", "high"), every, look, "block int, shelf int")


def _positives(rows: pa.Table, anchors: pa.Table, most: int, largest: float, at_home: bool) -> pa.Table:
    """Each anchor's best rows of its own label within one block."""
    x, q = matrix(rows, "vector", largest), matrix(anchors, "vector", largest)
    ids, labels = np.asarray(rows["id"]), np.asarray(rows["label"])
    anchor_ids, anchor_labels = np.asarray(anchors["id"]), np.asarray(anchors["label"])
    least = np.full(len(q), LOWEST) if at_home else np.asarray(anchors["low"])
    searched = np.zeros(len(q), bool) if at_home else np.asarray(anchors["home"]) == rows["block"][0].as_py()
    found = Best(len(q), most, least)
    for zone in _zones(x, np.asarray(rows["zone"])):
        _, highest = bounds(q, x[zone].min(0)[None], x[zone].max(0)[None])
        active = np.flatnonzero(~searched & (highest[:, 0] >= found.least))
        if len(active):
            scores = q[active] @ x[zone].T
            scores[(anchor_labels[active, None] != labels[zone]) | (anchor_ids[active, None] == ids[zone])] = LOWEST
            found.add(active, scores, ids[zone])
    return pa.table({"anchor_id": anchor_ids[found.query], "id": found.ids, "score": found.score})


def _negatives(rows: pa.Table, anchors: pa.Table, most: int, largest: float) -> pa.Table:
    """For each anchor and window of scores, the best rows of other labels within one block."""
    x, q = matrix(rows, "vector", largest), matrix(anchors, "vector", largest)
    ids, labels = np.asarray(rows["id"]), np.asarray(rows["label"])
    anchor_labels = np.asarray(anchors["label"])
    windows = [w for of_anchor in anchors["windows"].to_pylist() for w in of_anchor]
    counts = np.array([len(w) for w in anchors["windows"].to_pylist()])
    owner = np.repeat(np.arange(len(q)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    low, high = (np.array([w[c] for w in windows], np.int64) for c in ("low", "high"))
    found = Best(len(windows), most, low)
    for zone in _zones(x, np.asarray(rows["zone"])):
        least, highest = (b[:, 0] for b in bounds(q, x[zone].min(0)[None], x[zone].max(0)[None]))
        wanted = (highest[owner] >= found.least) & (least[owner] <= high)
        active = np.unique(owner[wanted])
        if not len(active):
            continue
        scores = q[active] @ x[zone].T
        scores[anchor_labels[active, None] == labels[zone]] = LOWEST
        for n in range(counts.max()):
            mine = np.flatnonzero(wanted & (number == n))
            if len(mine):
                of_window = scores[np.searchsorted(active, owner[mine])]
                of_window[of_window > high[mine, None]] = LOWEST
                found.add(mine, of_window, ids[zone])
    kept = [windows[w] for w in found.query.tolist()]
    return pa.table(
        {
            "anchor_id": np.asarray(anchors["id"])[owner[found.query]],
            "positive_id": pa.array([w["positive_id"] for w in kept], pa.int64()),
            "positive_score": pa.array([w["positive_score"] for w in kept], pa.int64()),
            "id": found.ids,
            "score": found.score,
        }
    )


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    bits: int = 4,
) -> DataFrame:
    """Hard negatives for each anchor, a row for which ``is_anchor`` holds, and each of its positives.

    An anchor's positives are its ``positives`` best other rows of the same label. The negatives of a
    positive with score s are the ``negatives`` best rows of other labels with scores from
    ``window[0]`` to ``window[1]`` percent of s, so none if s is negative. Scores are inner products of
    components floor(``scale`` * x); equal ones rank by id.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``. Rows without
    label or id take no part; see :func:`~tagstream.llm.vector_blocks.whole_vectors` for other nulls,
    repeated ids and vectors of different lengths. Other columns are ignored.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    labelled = vectors.where(F.col(label_col).isNotNull())
    keep = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")]
    rows = whole_vectors(labelled, vector_col, scale, *keep)
    count, anchors, largest, mean, dims = rows.agg(F.count("*"), F.count_if("anchor"), F.max("norm2"), F.avg("norm2"), F.max(F.size("vector"))).first()
    if not anchors:
        return vectors.sparkSession.createDataFrame([], schema)
    spread = max(1.0, (mean / max(1, dims)) ** 0.5)
    blocks = in_blocks(_ordered(rows.select("id", "label", "anchor", "vector"), dims, spread, bits), count, "position", "id")
    blocks = blocks.select("block", "id", "label", "anchor", "vector", F.floor(F.col("_metadata.row_index") / ZONE_ROWS).cast("int").alias("zone"))
    number = int(blocks.agg(F.max("block")).first()[0]) + 1

    def zone_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, block = np.asarray(batch["vector"].flatten()).reshape(len(batch), dims), np.asarray(batch["block"])
            parts = list(_zones(x, block.astype(np.int64) << 32 | np.asarray(batch["zone"]))) if len(x) else []
            low, high = ([edge(x[p], axis=0).tolist() for p in parts] for edge in (np.min, np.max))
            held = np.array([block[p[0]] for p in parts], np.int32)
            yield pa.record_batch([pa.array(held // BLOCKS_A_LOOK, pa.int32()), pa.array(held), pa.array(low, pa.list_(pa.int64())), pa.array(high, pa.list_(pa.int64()))], names=["block", "held", "low", "high"])

    zones = written(map_batches(blocks.select("block", "zone", "vector"), zone_maps, "block int, held int, low array<long>, high array<long>"), "zone-maps")
    looks = (number - 1) // BLOCKS_A_LOOK + 1

    found = "anchor_id long, id long, score long"
    with_anchors = blocks.join(blocks.where("anchor").select("block").distinct(), "block", "left_semi")
    first = written(with_anchors.groupBy("block").applyInArrow(lambda rows: _positives(rows, rows.filter(rows["anchor"]), positives, largest, True), found), "first-positives")
    least = first.groupBy("anchor_id").agg(F.when(F.count("*") == positives, F.min("score")).otherwise(LOWEST).alias("low"))
    asked = blocks.where("anchor").select("id", "label", "vector", F.col("block").alias("home"))
    asked = written(asked.withColumn("shelf", shelf_of(number, anchors)), "anchors")
    shelves = asked.join(least, asked["id"] == least["anchor_id"], "left").select(*asked.columns, F.coalesce("low", F.lit(LOWEST)).alias("low"), F.lit(HIGHEST).alias("high"))
    rest = compared(blocks, shelves, _chosen(zones, shelves, looks, largest), lambda rows, queries: _positives(rows, queries, positives, largest, False), found)
    best = written(ranked(first.unionByName(rest), positives, "anchor_id"), "positives")

    low, high = (F.call_function("div", F.col("score") * percent + rounded, F.lit(100)) for percent, rounded in zip(window, (99, 0), strict=True))
    windows = best.where("score >= 0").select("anchor_id", F.struct(F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), low.alias("low"), high.alias("high")).alias("w")).where("w.low <= w.high")
    windows = windows.groupBy("anchor_id").agg(F.collect_list("w").alias("windows"), F.min("w.low").alias("low"), F.max("w.high").alias("high"))
    shelves = written(asked.join(windows, asked["id"] == windows["anchor_id"]).select(*asked.columns, "low", "high", "windows"), "windows")
    mined = compared(blocks, shelves, _chosen(zones, shelves, looks, largest), lambda rows, queries: _negatives(rows, queries, negatives, largest), "anchor_id long, positive_id long, positive_score long, id long, score long")
    out = ranked(mined, negatives, "anchor_id", "positive_id", "positive_score")
    return out.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
