"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.session import run_folder

# White space as the operators define it: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = r"\x20\x09-\x0D"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: later steps read finished files, so a lost executor costs
    the tasks it ran and not everything before them. The folder belongs to this run.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of the text (null: empty), whatever else ``docs`` holds."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body")
    )


class WordHashes(dict):
    """64-bit hashes of words as 8 little-endian bytes, remembered per worker up to a bound."""

    limit = 400_000

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word).to_bytes(8, "little")
        return found


_HASHES = WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.frombuffer(b"".join(map(_HASHES.__getitem__, words)), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers (an invertible multiply-and-shift step)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(total)


def batch(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch with the columns in the order and types of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in schema], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of all batches, row by row."""
    for part in batches:
        yield from zip(*(part.column(name).to_pylist() for name in names), strict=True)
