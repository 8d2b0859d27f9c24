"""Drop lines that recur in many documents, such as menus, notices and page footers.

Every line becomes a hash of its key (the line stripped of white space, A-Z in lower
case). The hashes are sorted across the cluster by range, with document and position as
secondary keys, and each task streams through its range: it sees all occurrences of a key
in a row, keeps only a few of them in memory, and reports the lines to drop. A key that a
third of all documents share spans several ranges; each reports how many documents it
saw, and those few counts are added up before the lines left open are decided.

What comes back per document is a compressed bitmap of the lines to keep, not text.

A document is told by its id and its text: repeated rows count once and all lose the same
lines, equal ids with different texts count as several documents. A null text is one
empty line, which has no key and is never dropped. Extra columns are kept as they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.common import saved, table

LINES = "line long, doc long, position int"
# doc is null in a row that only counts documents of a key at the edge of a range.
FOUND = "line long, doc long, position int, seen long, final boolean"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal. Bytes methods treat ASCII letters and white space only."""
    return line.strip().lower()


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """One number for a document's id and text."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def line_hashes(docs: DataFrame, least_length: int) -> DataFrame:
    """A row per line whose key has at least ``least_length`` characters; ``docs`` has doc and text."""

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lines, docs_, places = [], [], []
            for doc, body in zip(part.column("doc").to_pylist(), part.column("text").to_pylist(), strict=True):
                for place, line in enumerate(body.split(b"\n")):
                    key = line_key(line)
                    if key and (len(key) >= 4 * least_length or len(key.decode()) >= least_length):
                        lines.append(xxhash.xxh3_64_intdigest(key))
                        docs_.append(doc)
                        places.append(place)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(lines, np.uint64).view(np.int64)),
                    pa.array(docs_, pa.int64()),
                    pa.array(places, pa.int32()),
                ],
                names=["line", "doc", "position"],
            )

    body = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select("doc", body).mapInArrow(hashed, LINES)


def found_rows(lines: np.ndarray, final: bool, seen: int | None = None) -> pa.RecordBatch:
    """Rows of FOUND for (line, doc, position) rows, or one that counts a key's documents."""
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(lines[:, 0]),
            pa.array(lines[:, 1]) if seen is None else pa.nulls(n, pa.int64()),
            pa.array(lines[:, 2].astype(np.int32)),
            pa.array([seen] * n, pa.int64()),
            pa.array([final] * n, pa.bool_()),
        ],
        names=["line", "doc", "position", "seen", "final"],
    )


def changes(column: np.ndarray) -> np.ndarray:
    """True where a sorted column has a new value."""
    return np.r_[True, column[1:] != column[:-1]]


@dataclass
class OpenKey:
    """The key that a task is reading: its documents so far, and its rows while they are few."""

    key: int
    least: int
    edge: bool
    documents: int = 0
    doc: int | None = None
    rows: list[np.ndarray] = field(default_factory=list)

    def read(self, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Take in more rows of the key; once it has enough documents, all are to drop."""
        self.documents += int(changes(rows[:, 1]).sum()) - (self.doc == rows[0, 1])
        self.doc = int(rows[-1, 1])
        self.rows.append(rows)
        if self.documents >= self.least:
            yield found_rows(np.concatenate(self.rows), True)
            self.rows = []

    def close(self, edge: bool) -> Iterator[pa.RecordBatch]:
        """At the edge of a range the key may go on elsewhere: report its count and undecided rows."""
        if edge or self.edge:
            yield found_rows(np.array([[self.key, 0, 0]]), False, self.documents)
            if self.rows:
                yield found_rows(np.concatenate(self.rows), False)


def repeats(parts: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Stream one sorted range of lines and report those whose key is in ``least`` documents."""
    last: OpenKey | None = None
    for part in parts:
        if not part.num_rows:
            continue
        rows = np.stack([part.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], 1)
        begins = np.flatnonzero(changes(rows[:, 0]))
        ends = np.r_[begins[1:], len(rows)]
        # The first and the last key of a batch may go on in another one; those between are whole.
        if last is None or last.key != rows[0, 0]:
            if last is not None:
                yield from last.close(False)
            last = OpenKey(int(rows[0, 0]), least, edge=last is None)
        yield from last.read(rows[: ends[0]])
        if len(begins) > 1:
            yield from last.close(False)
            fresh = changes(rows[:, 0]) | changes(rows[:, 1])
            often = np.repeat(np.add.reduceat(fresh, begins, dtype=np.int64) >= least, ends - begins)
            between = slice(ends[0], begins[-1])
            yield found_rows(rows[between][often[between]], True)
            last = OpenKey(int(rows[-1, 0]), least, edge=False)
            yield from last.read(rows[begins[-1] :])
    if last is not None:
        yield from last.close(True)


def repeated_lines(docs: DataFrame, least_documents: int = 10, least_length: int = 1) -> DataFrame:
    """``doc`` and ``position`` of every line whose key is in ``least_documents`` or more."""
    ranged = line_hashes(docs, least_length).repartitionByRange("line", "doc")
    found = saved(
        ranged.sortWithinPartitions("line", "doc", "position").mapInArrow(lambda parts: repeats(parts, least_documents), FOUND),
        "repeated-lines",
    )
    # At most two counts per range.
    often = found.where("seen is not null").groupBy("line").agg(F.sum("seen").alias("n")).where(F.col("n") >= least_documents)
    open_rows = found.where("not final and seen is null").join(often, "line", "left_semi")
    return found.where("final").unionByName(open_rows).select("doc", "position")


def keep_bitmaps(docs: DataFrame, least_documents: int = 10, least_length: int = 1) -> DataFrame:
    """``doc`` and ``keep``, a compressed bitmap, for every document that loses lines.

    Bit i stands for line i and is 1 where the line stays; lines after the last bit stay.
    """

    def bitmaps(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            packed = []
            for places in part.column("positions"):
                dropped = places.values.to_numpy()
                keep = np.ones(8 * (int(dropped.max()) // 8 + 1), bool)
                keep[dropped] = False
                packed.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(packed, pa.binary())], names=["doc", "keep"])

    drops = repeated_lines(docs, least_documents, least_length)
    return drops.groupBy("doc").agg(F.collect_list("position").alias("positions")).mapInArrow(bitmaps, "doc long, keep binary")


def kept_text(lines: list[bytes], keep: bytes | None) -> tuple[bytes, int]:
    """The lines that a bitmap keeps, joined, and how many it drops."""
    if keep is None:
        return b"\n".join(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    dropped = {int(i) for i in np.flatnonzero(bits[: len(lines)] == 0)}
    return b"\n".join(line for i, line in enumerate(lines) if i not in dropped), len(dropped)


def drop_repeated_lines(docs: DataFrame, least_documents: int = 10, least_length: int = 1) -> DataFrame:
    """``docs`` (doc_id, text and others) without the lines that many documents share.

    Adds ``n_lines`` (before) and ``n_dropped``, except where ``docs`` has a column of that name, which stays as
    it is. A text whose lines all go becomes empty.
    """
    bitmaps = keep_bitmaps(docs.select(document_key().alias("doc"), "text"), least_documents, least_length)

    def apply(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, counts, drops = [], [], []
            for body, keep in zip(part.column("body").to_pylist(), part.column("keep").to_pylist(), strict=True):
                lines = body.split(b"\n")
                text, dropped = kept_text(lines, keep)
                texts.append(text.decode())
                counts.append(len(lines))
                drops.append(dropped)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(drops, pa.int64())],
                names=["row", "text", "n_lines", "n_dropped"],
            )

    others = [c for c in docs.columns if c != "text"]
    added = [c for c in ("n_lines", "n_dropped") if c not in docs.columns]
    rest = docs.select(F.struct(*others).alias("row"), document_key().alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    joined = rest.join(bitmaps, "doc", "left").select("row", "body", "keep")
    kind = joined.schema["row"].dataType.simpleString()
    result = joined.mapInArrow(apply, f"row {kind}, text string, n_lines long, n_dropped long")
    return result.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns), *added)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines found in ten documents or more."""
    kept = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
