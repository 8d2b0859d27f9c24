"""Best-fit packing of tokenized documents into training sequences of one length.

Documents are tokenized, closed with an end id and cut into pieces only where they exceed
the sequence length. Packing is hierarchical: groups of pieces are packed best-fit on
their own, nearly full bins are final, and underfull bins move up a tree, where they are
items of further best-fit rounds. Best fit leaves at most one bin per group that is half
full or less, and two fuller bins never fit together, so a group passes up that one and
the emptiest others that could take one in: a handful, whatever the group's size.

A null or empty text has the end id only. Repeated rows and repeated ids are packed once
per row. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.common import rows_of, saved, table, tokenizer_file
from taxilake.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, node long, bin long, offset long, fill long"
BINS = "node long, bin long, fill long, root long, offset long, root_fill long"


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = True
) -> DataFrame:
    """One row per piece of each document's ids: place, length, checksum and (if asked) the ids.

    Longer documents are cut from the back into full pieces; what remains is the first piece.
    """
    schema = PIECES if keep_ids else PIECES.removesuffix(", ids binary")

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for part in parts:
            rows = []
            for doc_id, text in rows_of([part], "doc_id", "text"):
                ids = memoryview(encode(text) + end)
                total = len(ids) // 4
                ends = range(total % capacity or capacity, total + 1, capacity) if total > capacity else [total]
                start = 0
                for piece, stop in enumerate(ends):
                    own = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), *([bytes(own)] if keep_ids else [])))
                    start = stop
            names = [field.split()[0] for field in schema.split(", ")]
            types = {"piece": pa.int32(), "ids": pa.binary()}
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, columns, strict=True)], names=names
            )

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, longest first, each into the fullest bin with room: bin, offset and the bin's fill.

    Bins wait in one stack per free length; a bit per non-empty stack finds the tightest.
    """
    n = len(lengths)
    bins, offsets, fills = np.empty(n, np.int64), np.empty(n, np.int64), []
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        roomy = free >> size
        if roomy:
            room = size + (roomy & -roomy).bit_length() - 1
            own = stacks[room].pop()
            if not stacks[room]:
                free ^= 1 << room
        else:
            own, room = len(fills), capacity
            fills.append(0)
        bins[item], offsets[item] = own, fills[own]
        fills[own] += size
        if room > size:
            stacks[room - size].append(own)
            free |= 1 << (room - size)
    return bins, offsets, np.array(fills, np.int64)[bins] if n else bins


def pack(pieces: DataFrame, capacity: int = 2048, group_size: int = 200_000, fan_in: int = 8) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless sequences of at most ``capacity``.

    ``pieces`` should be a stored table, since it is counted before it is packed.
    """
    groups = max(1, -(-pieces.count() // group_size))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        bins, offset, fill = best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(bin=rows["node"] * 2**32 + bins, offset=offset, fill=fill)

    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("node")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    placed = pieces.select(*columns, spread).groupBy("node").applyInPandas(place, PLACES)
    if groups == 1:
        return placed.select(*columns, F.col("bin").alias("sequence_id"), "offset")
    placed = saved(placed, "packed-groups")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bin", ignore_index=True)
        host, offset, fill = best_fit(rows["fill"].to_numpy(), capacity)
        first = rows.loc[offset == 0, "bin"].set_axis(host[offset == 0])
        return rows.assign(root=first.loc[host].to_numpy(), offset=offset, root_fill=fill)

    # A bin has exactly one piece at offset 0, which stands for it.
    open_bins = placed.where((F.col("offset") == 0) & (F.col("fill") < capacity)).select("node", "bin", "fill")
    moves = None
    while groups > 1:
        groups = -(-groups // fan_in)
        # groupBy with a bounded aggregate keeps the emptiest bins of a node without sorting all of them.
        emptiest = F.slice(F.sort_array(F.collect_list(F.struct("fill", "bin"))), 1, fan_in + 1)
        few = (
            open_bins.groupBy("node", F.pmod(F.xxhash64("bin"), F.lit(64)))
            .agg(emptiest.alias("bins"))
            .groupBy("node")
            .agg(F.slice(F.sort_array(F.flatten(F.collect_list("bins"))), 1, fan_in + 1).alias("bins"))
            .select(F.floor(F.col("node") / fan_in).alias("node"), F.inline("bins"))
        )
        merged = saved(few.groupBy("node").applyInPandas(merge, BINS), "packed-bins")
        step = merged.where("root != bin").select("bin", "root", F.col("offset").alias("shift"))
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("bin").alias("root"), F.col("root").alias("next"), F.col("shift").alias("more"))
            moves = saved(
                moves.join(later, "root", "left")
                .select("bin", F.coalesce("next", "root").alias("root"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
                .unionByName(step),
                "packed-moves",
            )
        open_bins = merged.where("root = bin").select("node", "bin", F.col("root_fill").alias("fill"))
    return placed.join(moves, "bin", "left").select(
        *columns,
        F.coalesce("root", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and give every piece its place in a sequence."""
    pieces = tokenized_pieces(docs, tokenizer, capacity, end_id, keep_ids=False)
    return pack(saved(pieces, "token-pieces"), capacity)


def sequences(docs: DataFrame, places: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The ids of every packed sequence, ready for training: ``sequence_id`` and ``ids``.

    A sequence holds at most ``capacity`` ids, so the groups are small.
    """
    pieces = tokenized_pieces(docs, tokenizer, capacity, end_id).select("doc_id", "piece", "ids_crc32", "ids")
    joined = places.join(pieces.distinct(), ["doc_id", "piece", "ids_crc32"])
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return joined.groupBy("sequence_id").agg(F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), "")).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
