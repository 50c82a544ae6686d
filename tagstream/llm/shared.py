"""Intermediate tables and memory-mapped arrays in the folder that all executors share."""

from __future__ import annotations

import functools
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tagstream.session import new_run_folder, state_root


#: Rows travel to Python in batches of about so many bytes; Spark's default is 64 MB.
BATCH_BYTES = 4 << 20


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow`` with batches of :data:`BATCH_BYTES`, a setting that stays with the session.

    Workers outlive their tasks; each gives back what Arrow holds in reserve when a task ends.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(mapped, schema)


def array_folder(spark: SparkSession, label: str) -> str:
    """A new folder for :func:`store_array`; its name holds no Spark object, so tasks can carry it."""
    state_root(spark)
    return new_run_folder(spark, label)


def _located(folder: str) -> tuple[fs.FileSystem, str]:
    plain = re.sub(r"^file:/+", "/", folder)
    if "://" in plain:
        return fs.FileSystem.from_uri(plain)
    return fs.LocalFileSystem(), os.path.abspath(plain)


def store_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array as a raw file. A task that runs twice writes the same file, which appears whole."""
    files, path = _located(folder)
    files.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if array.size else b"")
    files.move(part, f"{path}/{name}")


@functools.lru_cache(maxsize=4096)
def mapped_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """A stored array, mapped into memory; one that was never stored is empty.

    A store without local files (HDFS, an object store) is copied to a temporary
    file that is unlinked once it is mapped, so nothing stays behind.
    """
    files, path = _located(folder)
    path = f"{path}/{name}"
    info = files.get_file_info(path)
    if info.type == fs.FileType.NotFound or not info.size:
        return np.zeros(0, dtype)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.NamedTemporaryFile() as copy:
        with files.open_input_stream(path) as source:
            while block := source.read(8 << 20):
                copy.write(block)
        copy.flush()
        return np.memmap(copy.name, dtype, "r")
