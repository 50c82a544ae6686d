"""Prepares a corpus for training: from raw documents to token records in training order.

``run(spark, folder)`` reads the ``documents`` and ``benchmark`` tables of a folder. Each stage
works on all rows that the one before it kept, which are written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm import curriculum, decontamination, language_id, near_duplicates, token_records
from tagstream.llm.shared import array_folder
from tagstream.session import written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, and unlabelled ones that read like no language of the labelled documents."""
    return language_id.recognized(docs, language_id.train(docs))


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that of the least id, of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark table."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their target weights, in the order of training."""
    return curriculum.in_training_order(docs, curriculum.mix(docs))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token records in the order of the stored rows and returns their index with the folder they lie in."""
    folder = array_folder(spark, "corpus")
    stored = F.struct("_metadata.file_name", "_metadata.row_index")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_records.write_records(docs, folder, path, by=stored).withColumn("folder", F.lit(folder))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", first_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("token records", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The index of the token records made of a folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
