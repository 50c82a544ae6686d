"""The four tables of a deployment folder, read with their declared schemas.

A deployment folder holds ``tag_messages`` (input topic dump),
``tag_archive`` (long-term store), ``line_batches`` (published topic dump)
and ``served_points`` (the serving table), each as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagstream import sources

MESSAGES = "tag_messages"
ARCHIVE = "tag_archive"
LINE_BATCHES = "line_batches"
SERVED = "served_points"


def path(tables_dir: str, table: str) -> str:
    return os.path.join(tables_dir, f"{table}.parquet")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.read_messages(spark, path(tables_dir, MESSAGES))


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.read_archive(spark, path(tables_dir, ARCHIVE))


def line_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.read_messages(spark, path(tables_dir, LINE_BATCHES))


def served(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.read_served(spark, path(tables_dir, SERVED))
