"""Finds short test items inside long documents by size-partitioned MinHash containment search.

Items are partitioned by the number of their word n-grams. Each partition has its own
signature length: so many least hashes that a document which contains enough of an item
holds one of them for certain, whatever the document's own length. Items found so are
verified by counting their n-grams in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.session import written

SPACE = r"[\x20\x09-\x0D]+"
#: Upper ends of the size partitions grow by this factor.
GROWTH = 1.25


def _words(text: Column) -> Column:
    """Lower-case words; a text without words has one empty word, which no n-gram starts with."""
    return F.split(F.regexp_replace(F.lower(text), rf"^{SPACE}", ""), SPACE)


def _grams(rows: DataFrame, size: int, *keep: str) -> DataFrame:
    """``keep`` and the hash of every run of ``size`` words."""
    places = rows.where(F.size("words") >= size).select(*keep, "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
    return places.select(*keep, F.xxhash64(*(F.get("words", F.col("at") + i) for i in range(size))).alias("gram"))


def contained_items(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Every pair of a document and an item of which it holds at least ``percent`` % of the ``size``-word n-grams.

    Returns ``(id_col, item_col, key, n_shingles, n_shared)``, once per pair, ``key`` being a
    hash of the document's id and text. Case doesn't count. An item of fewer words is one
    n-gram of all its words; items and documents that are null or have no words match nothing.
    Rows that repeat an id with its text give one row; ids may be null. Other columns are ignored.

    The items' hashes are written first, so Spark knows their size and broadcasts them only
    below its threshold; beyond it, n-grams are shuffled.
    """
    items = items.select(F.col(item_col).alias("item"), _trimmed(_words(F.col(text_col))).alias("words")).where("size(words) > 0")
    items = items.withColumn("width", F.least(F.size("words"), F.lit(size)))
    widths = [r.width for r in items.select("width").distinct().collect()]  # at most `size` rows
    sets = None
    for width in widths:
        grams = _grams(items.where(F.col("width") == width), width, "item", "width").distinct()
        sets = grams if sets is None else sets.union(grams)
    if sets is None:
        sets = items.select("item", "width", F.lit(0).cast("long").alias("gram"))
    sizes = sets.groupBy("item").agg(F.sort_array(F.collect_list(F.struct(F.xxhash64("gram").alias("order"), "gram", "width"))).alias("grams"))
    n = F.size("grams")
    partition = F.ceil(F.log(n) / F.log(F.lit(GROWTH)) - 1e-9)
    upper = F.floor(F.pow(F.lit(GROWTH), partition) + 1e-9)
    signature = upper - F.ceil(upper * percent / 100) + 1
    sizes = sizes.select("item", n.alias("n_shingles"), F.posexplode("grams").alias("place", "g"), signature.alias("signature"))
    sets = written(sizes.select("item", "n_shingles", "g.gram", "g.width", (F.col("place") < F.col("signature")).alias("signed")), "item-grams")

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text")).where("text is not null")

    def meet(rows: DataFrame, wanted: DataFrame, *on: str) -> DataFrame:
        """The n-grams of documents that are among the wanted ones, for each width that items have."""
        rows = rows.withColumn("words", _trimmed(_words(F.col("text")))).drop("text")
        keep = [c for c in rows.columns if c != "words"]
        found = None
        for width in widths or [size]:
            part = _grams(rows, width, *keep).join(wanted.where(F.col("width") == width).drop("width"), ["gram", *on])
            found = part if found is None else found.union(part)
        return found

    candidates = written(meet(texts, sets.where("signed").select("gram", "width", "item")).select("key", "item").distinct(), "candidates")
    likely = texts.join(candidates.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    shared = meet(likely, sets.select("gram", "width", "item", "n_shingles")).select("id", "key", "item", "n_shingles", "gram").distinct()
    shared = shared.groupBy("id", "key", "item", "n_shingles").agg(F.count("*").alias("n_shared"))
    shared = shared.join(candidates, ["key", "item"], "left_semi").where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
    return shared.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "key", F.col("n_shingles").cast("long"), "n_shared")


def _trimmed(words: Column) -> Column:
    """Without the empty word that white space at the end, or an empty text, leaves."""
    return F.when(F.element_at(words, -1) == "", F.slice(words, F.lit(1), F.size(words) - 1)).otherwise(words)


def without_items(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that contain no item; options as for :func:`contained_items`."""
    found = contained_items(docs, items, id_col=id_col, text_col=text_col, **options)
    found = written(found.select(F.col("key").alias("_key")).distinct(), "contaminated")
    rows = docs.withColumn("_key", F.xxhash64(id_col, text_col))
    return rows.join(found, "_key", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which items of the ``benchmark`` table each document contains."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")).drop("key")
