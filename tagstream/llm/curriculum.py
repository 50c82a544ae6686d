"""Mixes sources to target weights along a training run whose mixture changes over time.

Each source has a schedule, the weight it has in each stretch of training. Its integral gives
the words that the run takes of the source, and inverting the running integral turns a word's
place within its source into a position in training between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.counts import partitions
from tagstream.llm.shared import map_batches
from tagstream.llm.words import slices, word_starts
from tagstream.session import written

#: A source's documents are numbered in buckets of about so many.
BUCKET = 5_000

#: Weights in equal stretches of training.
Schedule = Sequence[float]


def ramps(sources: list[str | None]) -> list[Schedule]:
    """Weights 1, 2, 3, 1, ... in the order given; every other source fades in, the others fade out."""
    return [[(1 + i % 3) * x for x in ((0.5, 0.8, 1.2, 1.5) if i % 2 else (1.5, 1.2, 0.8, 0.5))] for i in range(len(sources))]


def targets(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Shares of all words by weight, none above ``most`` times its source; what is cut goes to the others by weight."""
    out, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), float(sizes.sum())
    while free.any() and left > 0 and weights[free].sum() > 0:
        share = left * weights / weights[free].sum()
        full = free & (share >= most * sizes)
        if not full.any():
            out[free] = share[free]
            break
        out[full] = most * sizes[full]
        free &= ~full
        left = float(sizes.sum()) - out.sum()
    return out


def fillers(placed: DataFrame, most: float) -> DataFrame:
    """Documents that fill what is left of each source's ``rest`` after those that fit: ``(key, fills)``.

    From the largest size down, as many documents are taken as there is room for; one more, the
    smallest left over, if that comes nearer. A document that fits already may be repeated, after
    others of its size, unless it would be taken more than ``most`` times. Only the number of
    documents of each size is brought together, for sizes below twice the room, which is less
    than one document.
    """
    room = placed.groupBy("of").agg((F.max("rest") - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0))).alias("room"))
    spare = placed.where((~F.col("fits") | (F.col("passes") + 2 <= most)) & (F.col("size") > 0)).select("key", "of", "size", "fits")
    sizes = spare.groupBy("of", "size").agg(F.count("*").alias("n")).alias("s").join(room.alias("r"), F.col("s.of").eqNullSafe(F.col("r.of")) & (F.col("size") < 2 * F.col("room")))
    sizes = sizes.groupBy("s.of", "room").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))

    def take(state, x):
        times = F.least(x["n"], F.floor(state["room"] / x["size"]))
        picks = F.when(times > 0, F.concat(state["picks"], F.array(F.struct(x["size"].alias("size"), times.alias("times"))))).otherwise(state["picks"])
        return F.struct((state["room"] - times * x["size"]).alias("room"), F.when(times < x["n"], x["size"]).otherwise(state["least"]).alias("least"), picks.alias("picks"))

    def finish(state):
        one = F.array(F.struct(state["least"].alias("size"), F.lit(1).cast("long").alias("times")))
        return F.when(state["least"] < 2 * state["room"], F.concat(state["picks"], one)).otherwise(state["picks"])

    start = F.struct(F.col("room"), F.lit(None).cast("long").alias("least"), F.array().cast("array<struct<size:bigint,times:bigint>>").alias("picks"))
    picks = sizes.select("of", F.inline(F.aggregate("sizes", start, take, finish))).groupBy("of", "size").agg(F.sum("times").alias("times"))
    picks = written(picks, "picks").alias("p")
    bound = picks.agg(F.max("times")).first()[0] or 0
    chosen = spare.alias("d").join(picks, F.col("d.of").eqNullSafe(F.col("p.of")) & (F.col("d.size") == F.col("p.size")))
    # The fixed bound lets each task drop most documents of a frequent size before the shuffle.
    chosen = chosen.withColumn("place", F.row_number().over(Window.partitionBy("d.of", "d.size").orderBy("fits", "key"))).where(F.col("place") <= int(bound))
    return chosen.where(F.col("place") <= F.col("times")).select("key", F.lit(True).alias("fills"))


def mix(docs: DataFrame, schedules: Callable[[list[str | None]], list[Schedule]] = ramps, *, most: float = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often and when a training run takes each document.

    ``schedules`` gets the sources, by code point with null last, and returns their weights over
    time. Returns one row per document: ``(id_col, key, size, source_size, target, taken,
    positions)``. Sizes are in words; ``target`` is what the run wants of the document's source,
    ``taken`` the words it takes of this document, ``positions`` when it does. A source is taken
    whole as often as its target holds it. The rest comes from documents in the order of their
    hashes, up to the first that doesn't fit, and smaller ones fill what is then left. Taken
    words miss a target by half the smallest document left over at most.

    A null text has no words and is taken as often as a short one. Rows that repeat an id with
    its text are one document; an id may be null. Other columns are ignored. One row per
    source, not more, is brought to the driver.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(word_starts(data, offsets)[1]) for _, data, offsets in slices(batch.column(3))]
            yield pa.record_batch([*batch.columns[:3], pa.array(np.concatenate(counts or [np.zeros(0, int)]), pa.int64())], names=["key", "id", "source", "size"])

    rows = docs.select(_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sized = map_batches(rows, sizes, f"key long, id {id_type}, source string, size long")
    sized = written(sized.groupBy("key").agg(*(F.min(c).alias(c) for c in ("id", "source", "size"))), "sizes")

    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source))
    weights = [list(map(float, s)) for s in schedules([r.source for r in found])]
    want = targets(np.array([r["size"] for r in found], float), np.array([np.mean(w) for w in weights]), most)
    plan = [(r.source, r["size"], float(t), max(1, r.n // BUCKET), [0.0, *(np.cumsum(w) / max(sum(w), 1e-300)).tolist()]) for r, t, w in zip(found, want, weights, strict=True)]
    plan = written(docs.sparkSession.createDataFrame(plan, "of string, source_size long, target double, buckets long, share array<double>"), "plan")

    # Words before each document in its source: those of earlier buckets, and of its own before it.
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
    place = F.col("key") / F.lit(float(1 << 64)) + 0.5
    placed = placed.withColumn("bucket", F.least(F.floor(place * F.col("buckets")), F.col("buckets") - 1))
    totals = placed.groupBy("of", "bucket").agg(F.sum("size").alias("words"))
    earlier = F.sum("words").over(Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(F.col("of").alias("of2"), F.col("bucket").alias("bucket2"), F.coalesce(earlier, F.lit(0)).alias("earlier"))
    placed = placed.join(totals, F.col("of").eqNullSafe(F.col("of2")) & (F.col("bucket") == F.col("bucket2")))
    own = F.sum("size").over(Window.partitionBy("of", "bucket").orderBy("key").rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("before", F.col("earlier") + F.coalesce(own, F.lit(0)))

    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")
    placed = placed.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    fits = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") <= F.col("rest"))
    placed = written(placed.withColumn("fits", fits).drop("source", "bucket", "buckets", "earlier", "of2", "bucket2"), "places")
    placed = placed.join(written(fillers(placed, most), "fillers"), "key", "left")
    placed = placed.withColumn("times", F.col("passes") + F.col("fits").cast("int") + F.col("fills").isNotNull().cast("int"))
    demand = F.transform(F.sequence(F.lit(0), F.col("times") - 1), lambda i: F.least((i * F.col("source_size") + F.col("before")) / F.col("target"), F.lit(1.0)))

    def moment(share):  # the inverse of the running share, which is linear within a stretch
        steps = F.size("share") - 1
        k = F.least(F.size(F.filter("share", lambda x: x <= share)), steps)
        low, high = F.get("share", k - 1), F.get("share", k)
        return (k - 1 + (share - low) / F.greatest(high - low, F.lit(1e-300))) / steps

    return placed.select(
        F.col("id").alias(id_col), "key", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"),
        F.when(F.col("times") > 0, F.transform(demand, moment)).otherwise(F.array().cast("array<double>")).alias("positions"),
    )


def _key(id_col: str, text_col: str):
    return F.xxhash64(F.col(id_col), F.col(text_col))


def in_training_order(docs: DataFrame, mixed: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as the run takes them: repeated or left out as ``mixed`` says, sorted by position over all partitions."""
    rows = docs.withColumn("_key", _key(id_col, text_col)).dropDuplicates(["_key"])
    when = mixed.where("taken > 0 or size(positions) > 0").select(F.col("key").alias("_key"), F.explode("positions").alias("_position"))
    rows = rows.join(when, "_key").repartitionByRange(partitions(docs), "_position", "_key")
    return rows.sortWithinPartitions("_position", "_key").select(*(F.col(f"`{c}`") for c in docs.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a run over all documents takes of each, with sources weighing 1, 2, 3 and so on.

    Rows are sorted by when the run first takes them, over all partitions; those it never takes come last.
    """
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "key").drop("key")
