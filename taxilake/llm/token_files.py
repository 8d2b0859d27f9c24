"""Token files: documents as ids, grammar-compressed, with random access.

Documents are dealt out by ranges of their id, so the files hold them in ascending order.
Each task encodes its range and cuts it into blocks. A block is compressed by Re-Pair:
frequent pairs of neighbouring ids are replaced by new symbols, again and again, until
another pass would save little. It stores the rules, how many ids each symbol expands to,
and the shortened sequence. With the expansion lengths a reader finds the symbols that
cover a document and expands only those.

The files are Parquet, one row per block, so Spark commits them whole and retries tasks
safely, on any file system. A null text is written as an empty one (the end id only).
Documents without an id come first; equal ids are ordered by their text. An empty table
gives files without blocks. Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.common import batch, rows_of, table, tokenizer_file
from taxilake.llm.tokens import encoder
from taxilake.session import run_folder

BLOCK_TOKENS = 1_000_000
BLOCK = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.int32()),
        ("first_id", pa.int64()),
        ("last_id", pa.int64()),
        ("shard_start", pa.int64()),  # ids of the shard before this block
        ("n_tokens", pa.int64()),
        ("n_plain", pa.int32()),  # symbols below this are token ids
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int32())),
        ("rules", pa.binary()),
        ("rule_lengths", pa.binary()),
        ("symbols", pa.binary()),
    ]
)
BLOCK_SQL = (
    "shard int, block int, first_id long, last_id long, shard_start long, n_tokens long, n_plain int, "
    "doc_ids array<long>, doc_lengths array<int>, rules binary, rule_lengths binary, symbols binary"
)
COUNTERS = 1 << 21


def frequent_pairs(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs that occur about ``least`` times or more, and their packed values.

    Hashed counters find the pairs worth looking at; a sort of those alone counts them.
    """
    packed = ids[:-1].astype(np.uint64) << np.uint64(32) | ids[1:]
    slots = (packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)).astype(np.int32)
    places = np.flatnonzero(np.bincount(slots, minlength=COUNTERS)[slots] >= least)
    return places, packed[places]


def compress(ids: np.ndarray, n_plain: int, gain: float = 0.03, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair, many pairs a round: the rules (two symbols each) and the shortened sequence.

    Symbol ``n_plain + k`` stands for rule k. A round replaces every pair that is frequent
    enough to pay for its rule; where pairs overlap, the more frequent one is replaced. The
    sequence decodes exactly whenever the rounds end, after ``rounds`` or once one saves less
    than ``gain``.
    """
    rules: list[np.ndarray] = []
    symbol = n_plain
    for _ in range(rounds):
        if len(ids) < 2:
            break
        places, pairs = frequent_pairs(ids, max(8, len(ids) >> 14))
        if not len(places):
            break
        values, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        # Of two overlapping places the one with the higher rank is taken; equal neighbours alternate.
        rank = np.zeros(len(ids) + 1, np.int64)
        order = np.empty(len(values), np.int64)
        order[np.argsort(counts, kind="stable")] = np.arange(1, len(values) + 1)
        rank[places] = order[which] * 2 + (places & 1)
        here = rank[places]
        taken = (here > rank[places - 1]) & (here > rank[places + 1])
        places, which = places[taken], which[taken]
        used, which = np.unique(which, return_inverse=True)
        rules.append(np.stack([values[used] >> np.uint64(32), values[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        before = len(ids)
        ids = ids.copy()
        ids[places] = symbol + which
        ids = np.delete(ids, places + 1)
        symbol += len(used)
        if before - len(ids) < gain * before:
            break
    return np.concatenate(rules) if rules else np.empty((0, 2), np.uint32), ids


def expand(symbols: np.ndarray, rules: np.ndarray, n_plain: int) -> np.ndarray:
    """The ids that ``symbols`` stand for, a level of rules at a time."""
    while len(symbols) and symbols.max() >= n_plain:
        composed = symbols >= n_plain
        out = np.repeat(symbols, 1 + composed)
        at = np.flatnonzero(composed) + np.arange(composed.sum())
        pair = rules[symbols[composed] - n_plain]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expansion_lengths(rules: np.ndarray, n_plain: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.concatenate([np.ones(n_plain, np.int64), np.zeros(len(rules), np.int64)])
    while not lengths.all():
        parts = lengths[rules]
        lengths[n_plain:] = np.where(parts.all(1), parts.sum(1), 0)
    return lengths[n_plain:]


def decode(symbols: np.ndarray, rules: np.ndarray, rule_lengths: np.ndarray, n_plain: int) -> np.ndarray:
    """The ids of a long run of symbols: each rule is expanded once, then copied to its places."""
    words = np.concatenate([np.arange(n_plain, dtype=np.uint32), expand(np.arange(n_plain, n_plain + len(rules)), rules, n_plain)])
    lengths = np.concatenate([np.ones(n_plain, np.int64), rule_lengths])
    begins = np.cumsum(lengths) - lengths
    own = lengths[symbols]
    stops = np.cumsum(own)
    return words[np.repeat(begins[symbols] - (stops - own), own) + np.arange(own.sum())].astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending order of id."""

    def blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        code = encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        n_plain = max(code.tokenizer.get_vocab_size(), end_id + 1)
        shard, block, start, size = TaskContext.get().partitionId(), 0, 0, 0
        ids: list[bytes] = []
        names: list[int | None] = []
        lengths: list[int] = []

        def row() -> pa.RecordBatch:
            plain = np.frombuffer(b"".join(ids), "<u4")
            rules, symbols = compress(plain, n_plain)
            known = [x for x in names if x is not None]
            return batch(
                {
                    "shard": [shard], "block": [block], "first_id": [min(known, default=None)],
                    "last_id": [max(known, default=None)], "shard_start": [start], "n_tokens": [len(plain)],
                    "n_plain": [n_plain], "doc_ids": [names], "doc_lengths": [lengths], "rules": [rules.tobytes()],
                    "rule_lengths": [expansion_lengths(rules, n_plain).astype("<u4").tobytes()],
                    "symbols": [symbols.astype("<u4").tobytes()],
                },
                BLOCK,
            )

        for doc_id, text in rows_of(parts, "doc_id", "text"):
            ids.append(code.encode(text) + end)
            names.append(doc_id)
            lengths.append(len(ids[-1]) // 4)
            size += lengths[-1]
            if size >= block_tokens:
                yield row()
                block, start, size = block + 1, start + size, 0
                ids, names, lengths = [], [], []
        if names:
            yield row()

    text = F.coalesce("text", F.lit("")).alias("text")
    ordered = docs.select("doc_id", text).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SQL).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, the
    checksum of its ids and, if asked, the 32-bit ``ids`` themselves."""
    stored = spark.read.schema(BLOCK_SQL).parquet(path)
    # One number per shard; the shards are as many as the tasks that wrote them.
    totals = sorted(stored.groupBy("shard").agg(F.sum("n_tokens")).collect())
    starts, total = [], 0
    for shard, n in totals:
        starts.append((shard, total))
        total += n
    offsets = spark.createDataFrame(starts, "shard int, before long")

    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, lengths, n_plain, rules, rule_lengths, symbols, start in rows_of(
            parts, "doc_ids", "doc_lengths", "n_plain", "rules", "rule_lengths", "symbols", "start"
        ):
            pairs = np.frombuffer(rules, "<u4").reshape(-1, 2)
            ids = decode(np.frombuffer(symbols, "<u4"), pairs, np.frombuffer(rule_lengths, "<u4"), n_plain)
            ends = np.cumsum(lengths)
            data = memoryview(ids.tobytes())
            own = [data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths, strict=True)]
            for at in range(0, len(names), 1000):
                some = slice(at, at + 1000)
                found = {
                    "doc_id": pa.array(names[some], pa.int64()),
                    "start": pa.array(start + ends[some] - lengths[some], pa.int64()),
                    "n_tokens": pa.array(lengths[some], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in own[some]], pa.int64()),
                }
                if with_ids:
                    found["ids"] = pa.array([bytes(x) for x in own[some]], pa.binary())
                yield pa.RecordBatch.from_pydict(found)

    blocks = stored.join(offsets, "shard").select(
        "doc_ids", "doc_lengths", "n_plain", "rules", "rule_lengths", "symbols", (F.col("before") + F.col("shard_start")).alias("start")
    )
    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of the documents named ``doc_id``, expanding only the symbols that cover them."""
    found = []
    for row in spark.read.schema(BLOCK_SQL).parquet(path).where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))).toLocalIterator():
        rules, symbols = np.frombuffer(row.rules, "<u4").reshape(-1, 2), np.frombuffer(row.symbols, "<u4")
        sizes = np.concatenate([np.ones(row.n_plain, np.int64), np.frombuffer(row.rule_lengths, "<u4")])[symbols]
        stops = np.cumsum(sizes)
        ends = np.cumsum(row.doc_lengths)
        for own, end, n in zip(row.doc_ids, ends, row.doc_lengths, strict=True):
            if own == doc_id:
                first, last = np.searchsorted(stops, end - n, "right"), np.searchsorted(stops, end - 1, "right")
                some = expand(symbols[first : last + 1], rules, row.n_plain)
                skip = end - n - (stops[first] - sizes[first])
                found.append(some[skip : skip + n])
    return found


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read the files back and describe every document."""
    path = run_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path, with_ids=False)
