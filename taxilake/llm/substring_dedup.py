"""Remove passages that an earlier document already holds, wherever they stand in a text.

A passage is any window of 13 words. Windows are dealt to shards by an anchor, the
five-word group with the smallest hash inside the window: equal windows have equal anchors
and meet in one shard, whatever surrounds them. Neighbouring windows with one anchor
travel together as a segment.

The anchors are sorted across the cluster. Segments found nowhere else end there, and
segments that repeat word for word are settled on the first document that has them. What
is left are segments with the same anchor but different words around it, at the edges of
copied passages. Each shard indexes those in a compressed FM-index, a wavelet tree over the
Burrows-Wheeler transform, and streams its segments through it: backward search gives the
places of every window, and windows that also start in an earlier document are reported.

A phrase that very many documents hold between differing words would fill one shard with the
segments around it. Such segments are cut into single windows, dealt by all their words and
settled the same way, so that no shard grows with the number of documents that share a phrase.

Documents are ordered by id; those without an id come last. Repeated rows are one document.
A null text has no words. Rows with equal ids but different texts share the passages found
for their id. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.common import mix, rows_of, saved, table, texts, window_hashes, word_hashes
from taxilake.llm.fm_index import FMIndex

WINDOW = 13
ANCHOR = 5
LAST_ID = 2**63 - 1
SEGMENT = ("anchor", "content", "doc", "start", "windows")


def segments(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content hash, first word and number of windows of each segment of a text."""
    n = len(hashes) - window + 1
    if n <= 0:
        empty = np.empty(0, np.int64)
        return empty, empty, empty, empty
    groups = window_hashes(hashes, ANCHOR)
    inside = np.lib.stride_tricks.sliding_window_view(groups, window - ANCHOR + 1)
    place = inside.argmin(1) + np.arange(n)
    start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    count = np.diff(np.r_[start, n])
    whole = window_hashes(hashes, window)
    content = np.add.reduceat(whole * (2 * (np.arange(n) - np.repeat(start, count)) + 1).astype(np.uint64), start)
    return groups[place[start]].view(np.int64), content.view(np.int64), start, count


def part_of(bounds: list[tuple[int, int, int]], anchor: np.ndarray, content: np.ndarray, doc: int) -> np.ndarray:
    """The range that each segment of a document falls into, by anchor, content and document."""
    anchors = np.array([bound[0] for bound in bounds], np.int64)
    part, above = np.searchsorted(anchors, anchor, "left"), np.searchsorted(anchors, anchor, "right")
    for k in np.flatnonzero(above > part).tolist():
        part[k] = bisect_right(bounds, (int(anchor[k]), int(content[k]), doc), int(part[k]), int(above[k]))
    return part


def range_bounds(docs: DataFrame, window: int, parts: int, sampled: int = 2000) -> list[tuple[int, int, int]]:
    """Bounds of ``parts`` ranges with about as many segments each, from some ``sampled`` documents.

    They only decide which task gets a segment, so the sample changes no result.
    """
    apart = max(1, docs.count() // sampled)
    some = docs.where(F.pmod(F.xxhash64("doc"), F.lit(apart)) == 0)
    found = segment_rows(some, window).select("anchor", "content", "doc")
    thin = max(1, found.count() // (200 * parts)) if parts > 1 else 1
    rows = sorted(map(tuple, found.where(F.pmod(F.xxhash64("content", "doc"), F.lit(thin)) == 0).collect()))
    return [rows[k * len(rows) // parts] for k in range(1, parts)] if rows else []


def segment_rows(docs: DataFrame, window: int, bounds: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """A row per segment of every text, with the ``part`` that it falls into between ``bounds``."""

    bounds = bounds or []

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found: list[tuple] = []
            for doc, body in rows_of([part], "doc", "body"):
                anchor, content, start, count = segments(word_hashes(body.split()), window)
                found.append((anchor, content, np.full(len(start), doc, np.int64), start, count, part_of(bounds, anchor, content, doc)))
            if found:
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int8(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*SEGMENT, "part"])

    return docs.mapInArrow(cut, "anchor long, content long, doc long, start int, windows byte, part int")


def settle(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream segments in order of anchor, content and document.

    ``known`` rows repeat a segment of an earlier document. The others come from anchors with
    several contents and need the index; so do those at the edges of a range, whose anchor may
    go on in another one.
    """

    def out(rows: np.ndarray, known: bool) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int8())
        columns = [pa.array(rows[:, k], t) for k, t in enumerate(types)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([known] * len(rows), pa.bool_())], names=[*SEGMENT, "known"])

    head = None  # the first row with the content that is being read
    held = np.empty((0, 5), np.int64)  # first holders of the last anchor while it has one content
    several = True  # whether the last anchor needs the index; at the edge of a range it does
    for part in parts:
        if not part.num_rows:
            continue
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in part.columns], 1)
        carried = int(head is not None)
        if carried:
            rows = np.concatenate([head[None], rows])
        new_anchor = np.r_[True, rows[1:, 0] != rows[:-1, 0]]
        new_content = new_anchor | np.r_[True, rows[1:, 1] != rows[:-1, 1]]
        first = np.maximum.accumulate(np.where(new_content, np.arange(len(rows)), 0))
        repeated = rows[:, 2] > rows[first, 2]
        begins = np.flatnonzero(new_anchor)
        mixed = np.add.reduceat(new_content, begins, dtype=np.int64) > 1
        mixed[0] |= several
        if mixed[0] and len(held):
            yield out(held, False)
        if mixed[0] or len(begins) > 1:
            held = held[:0]
        own = np.ones(len(rows), bool)
        own[:carried] = False
        yield out(rows[own & repeated], True)
        unsure = np.repeat(mixed, np.diff(np.r_[begins, len(rows)]))
        yield out(rows[own & ~repeated & unsure], False)
        last = np.arange(len(rows)) >= begins[-1]
        held = np.concatenate([held, rows[own & ~repeated & ~unsure & last]])
        head, several = rows[first[-1]], bool(mixed[-1])
    if len(held):
        yield out(held, False)


def index_shard(window: int):
    """Build a shard's index over its segments and find the windows that an earlier document has."""

    def search(shard: pa.Table) -> pa.Table:
        words = [np.frombuffer(x.as_py(), "<u8") for x in shard.column("words")]
        doc, start = shard.column("doc").to_numpy(), shard.column("start").to_numpy()
        lengths = np.array([len(x) for x in words])
        names, symbols = np.unique(np.concatenate(words), return_inverse=True)
        symbols = symbols + 1
        index = FMIndex(symbols, lengths, len(names) + 1)
        # Every window of every segment is a pattern.
        begins = np.cumsum(lengths) - lengths
        counts = lengths - window + 1
        owner = np.repeat(np.arange(len(words)), counts)
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = begins[owner] + inner
        low, high = index.search(symbols[at[:, None] + np.arange(window)])
        # Ranges of patterns of one length are equal or apart, so each is reduced once.
        lows, which = np.unique(low, return_inverse=True)
        highs = np.empty_like(lows)
        highs[which] = high
        holder = doc[np.repeat(np.arange(len(words)), lengths + 1)][index.places]
        edges = np.stack([lows, highs], 1).ravel()
        earliest = np.minimum.reduceat(np.r_[holder, LAST_ID], edges)[::2]
        found = earliest[which] < doc[owner]
        return pa.table(
            {
                "doc": pa.array(doc[owner[found]], pa.int64()),
                "start": pa.array((start[owner] + inner)[found], pa.int32()),
                "windows": pa.array(np.ones(found.sum()), pa.int8()),
            }
        )

    return search


def settled_segments(ranges: DataFrame, name: str) -> DataFrame:
    """The segments that ``settle`` passes on, saved under ``name``. Each partition of ``ranges`` is a range of segments."""
    ordered = ranges.select(*SEGMENT).sortWithinPartitions("anchor", "content", "doc")
    return saved(ordered.mapInArrow(settle, "anchor long, content long, doc long, start int, windows byte, known boolean"), name)


def with_segments(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` that have segments in ``rows``, with the list of these as ``wanted``."""
    wanted = rows.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted"))
    return docs.join(wanted, "doc").select("doc", "body", "wanted")


def single_windows(docs: DataFrame, rows: DataFrame, window: int) -> DataFrame:
    """Every window of the segments in ``rows`` as a segment of its own, anchored by all its words."""

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for doc, body, wanted in rows_of([part], "doc", "body", "wanted"):
                hashes = word_hashes(body.split())
                whole, content = window_hashes(hashes, window), window_hashes(mix(hashes), window)
                start = np.concatenate([np.arange(w["start"], w["start"] + w["windows"]) for w in wanted])
                start = start[start < len(whole)]
                columns = (whole[start].view(np.int64), content[start].view(np.int64), np.full(len(start), doc, np.int64), start, np.ones(len(start)))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int8())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=SEGMENT)

    return with_segments(docs, rows).mapInArrow(cut, "anchor long, content long, doc long, start int, windows byte")


def repeated_windows(docs: DataFrame, window: int = WINDOW, shard_size: int = 100_000) -> DataFrame:
    """``doc``, ``start`` and ``windows``: runs of windows that also start in an earlier document."""
    # Sorting by range would cut all texts twice, once just to see how the segments spread.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = segment_rows(docs, window, range_bounds(docs, window, parts))
    settled = settled_segments(rows.repartitionById(parts, "part"), "segments")
    unsure = settled.where("not known")
    crowded = [r.anchor for r in unsure.groupBy("anchor").count().where(F.col("count") > shard_size).collect()]
    if crowded:
        apart = F.col("anchor").isin(crowded)
        windows = single_windows(docs, unsure.where(apart), window).repartitionByRange("anchor", "content", "doc")
        windows = settled_segments(windows, "windows")
        settled = settled.where(F.col("known") | ~apart).unionByName(windows)
        unsure = settled.where("not known")
    shards = max(1, -(-unsure.count() // shard_size))

    def with_words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for doc, body, wanted in rows_of([part], "doc", "body", "wanted"):
                hashes = word_hashes(body.split())
                wanted = [w for w in wanted if w["start"] + w["windows"] + window - 1 <= len(hashes)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": pa.array([w["anchor"] for w in wanted], pa.int64()),
                        "doc": pa.array([doc] * len(wanted), pa.int64()),
                        "start": pa.array([w["start"] for w in wanted], pa.int32()),
                        "words": pa.array(
                            [hashes[w["start"] : w["start"] + w["windows"] + window - 1].tobytes() for w in wanted], pa.binary()
                        ),
                    }
                )

    spelled = with_segments(docs, unsure).mapInArrow(with_words, "anchor long, doc long, start int, words binary")
    edges = (
        spelled.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(index_shard(window), "doc long, start int, windows byte")
    )
    return settled.where("known").select("doc", "start", "windows").unionByName(edges)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``text`` (the words kept, joined by blanks), ``n_words`` and ``n_removed``."""
    bodies = texts(docs).withColumn("doc", F.coalesce("doc_id", F.lit(LAST_ID)))
    runs = repeated_windows(bodies.select("doc", "body"), window)
    runs = runs.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts"))

    def apply(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            kept, totals, removed = [], [], []
            for body, starts, counts in zip(part.column("body"), part.column("starts"), part.column("counts"), strict=True):
                words = body.as_py().split()
                if starts.is_valid:
                    first = np.minimum(starts.values.to_numpy(), len(words))
                    stop = np.minimum(first + counts.values.to_numpy().astype(np.int64) + window - 1, len(words))
                    depth = np.bincount(first, minlength=len(words) + 1) - np.bincount(stop, minlength=len(words) + 1)
                    stay = np.cumsum(depth)[:-1] == 0
                    left = [w for w, s in zip(words, stay.tolist(), strict=True) if s]
                else:
                    left = words
                kept.append(b" ".join(left).decode())
                totals.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    joined = bodies.join(runs, "doc", "left").select("doc_id", "body", "starts", "counts")
    return joined.mapInArrow(apply, "doc_id long, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    kept = drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
