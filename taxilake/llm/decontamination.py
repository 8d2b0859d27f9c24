"""Find benchmark passages in training documents, also where single words were changed.

Both sides are hashed with spaced seeds: fixed masks that look at some words of a short
span and ignore the others, so a changed word at an ignored place does no harm. Equal
hashes give a hit, and each hit is verified by laying the benchmark item over the document
at that place: a leak is a stretch of ``LEAST`` words (or the whole item, if shorter) in
which at least ``PERCENT`` in a hundred are equal.

Benchmarks are small next to the documents. They are sent to the executors in blocks of
bounded size, each held against all documents, so a larger benchmark takes more passes
and not more memory.

Texts without words (or null) and items with fewer than ``SHORTEST`` words match nothing.
Repeated rows give repeated leaks. Empty tables give no leaks. Extra columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.common import mix, rows_of, table, texts, word_hashes

# 1: the word counts, 0: any word may stand there.
MASKS = ("11111", "1101011", "1011011", "11001101")
# In items of five to seven words, one changed word can leave all of the masks above without a place.
SHORT_MASKS = ("1111", "10111", "11011", "11101")
SHORT = 8
LEAST = 13
PERCENT = 80
SHORTEST = 5
# A block's seeds take some 20 bytes a character, on the driver and in every worker.
BLOCK_CHARACTERS = 5_000_000
FILTER_BITS = 22
# Letters and digits make words; all other ASCII characters separate them.
SEPARATORS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words(body: bytes) -> list[bytes]:
    """Words in lower case, without punctuation."""
    return body.lower().translate(SEPARATORS).split()


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words that ``mask`` looks at, for every place where it fits."""
    n = len(hashes) - len(mask) + 1
    total = np.full(max(n, 0), int(mask, 2), np.uint64)
    for i, looks in enumerate(mask):
        if looks == "1" and n > 0:
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(total)


class Benchmark:
    """The seeds of a block of benchmark items, sorted, behind a bit table that most words miss."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.names = [item for item, _ in items]
        self.hashes = [word_hashes(words(body)).copy() for _, body in items]
        short = any(SHORTEST <= len(hashes) < SHORT for hashes in self.hashes)
        self.masks = MASKS + SHORT_MASKS if short else MASKS
        found = [np.zeros((3, 0), np.uint64)]
        for k, hashes in enumerate(self.hashes):
            if len(hashes) >= SHORTEST:
                for mask in MASKS + SHORT_MASKS if len(hashes) < SHORT else MASKS:
                    own = seeds(hashes, mask)
                    found.append(np.stack([own, np.full(len(own), k, np.uint64), np.arange(len(own), dtype=np.uint64)]))
        own, items, places = np.concatenate(found, 1)
        order = np.lexsort((places, items, own))
        self.seeds, self.items, self.places = own[order], items[order].astype(np.int64), places[order].astype(np.int64)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray) -> dict[int, set[int]]:
        """For each item with a common seed, where in the text the item would begin."""
        begins: dict[int, set[int]] = defaultdict(set)
        for mask in self.masks:
            own = seeds(hashes, mask)
            at = np.flatnonzero(self.filter[own >> np.uint64(64 - FILTER_BITS)])
            low, high = np.searchsorted(self.seeds, own[at], "left"), np.searchsorted(self.seeds, own[at], "right")
            for place, first, last in zip(at[high > low].tolist(), low[high > low], high[high > low], strict=True):
                for k in range(first, last):
                    begins[int(self.items[k])].add(place - int(self.places[k]))
        return begins

    def overlap(self, hashes: np.ndarray, item: int, begin: int, least: int, percent: int) -> tuple[int, int, int] | None:
        """First word, length and equal words of the leak with the item laid at ``begin``, if it is one."""
        own = self.hashes[item]
        low, high = max(0, -begin), min(len(own), len(hashes) - begin)
        span = min(least, len(own))
        if high - low < span:
            return None
        equal = np.r_[0, np.cumsum(own[low:high] == hashes[begin + low : begin + high])]
        good = np.flatnonzero(100 * (equal[span:] - equal[:-span]) >= percent * span)
        if not len(good):
            return None
        first, last = int(good[0]), int(good[-1]) + span
        return begin + low + first, last - first, int(equal[last] - equal[first])


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark (item_id, text) in blocks of bounded size, each sent to the workers when it is asked for."""
    spark = benchmark.sparkSession
    items = texts(benchmark, "item_id").select(F.col("doc_id").alias("item_id"), "body")
    characters = items.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "body"), F.lit(blocks)) == number).distinct().collect()
        yield spark.sparkContext.broadcast(Benchmark([(r.item_id, bytes(r.body)) for r in own]))


def leaks(docs: DataFrame, benchmark: DataFrame, least: int = LEAST, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``length`` (words) and ``equal`` for each leaked item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Of several places of one item
    in one document, the one with the most equal words is given.
    """
    bodies = texts(docs)
    kind = "doc_id long, item_id long, start int, length int, equal int"

    def against(shared):
        def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for part in parts:
                found = []
                for doc_id, body in rows_of([part], "doc_id", "body"):
                    hashes = word_hashes(words(body))
                    for item, begins in block.hits(hashes).items():
                        overlaps = [o for b in sorted(begins) if (o := block.overlap(hashes, item, b, least, percent))]
                        if overlaps:
                            found.append((doc_id, block.names[item], *max(overlaps, key=lambda o: o[2])))
                columns = list(zip(*found, strict=True)) or [()] * 5
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[f.split()[0] for f in kind.split(", ")]
                )

        return scan

    return reduce(DataFrame.unionByName, (bodies.mapInArrow(against(block), kind) for block in benchmark_blocks(benchmark)))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, least: int = LEAST, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage. One pass, no shuffle."""

    def clean(shared: Broadcast):
        def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for part in parts:
                keep = []
                for text in part.column("text"):
                    hashes = word_hashes(words((text.as_py() or "").encode()))
                    found = (block.overlap(hashes, item, b, least, percent) for item, begins in block.hits(hashes).items() for b in begins)
                    keep.append(not any(found))
                yield part.filter(pa.array(keep, pa.bool_()))

        return scan

    for block in benchmark_blocks(benchmark):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
