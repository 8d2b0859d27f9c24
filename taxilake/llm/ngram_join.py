"""Near duplicates: an exact Jaccard self-join of documents on their word shingles.

Sets with the same shingles are one node. Shingles are put in one global order, rare ones
first; two sets that are similar enough must then share a shingle among the first fifth
of each (the prefix), which is all that the inverted lists hold. Two relations between
sets save most of the work that is left:

* Lists hold sets in order of size with the place of the shingle in each set. Size and
  place bound the overlap that is still possible, so whole blocks of a list are skipped.
* Copies of a text form large groups around it. Each set is first compared with one other,
  the leading set of most of its lists. If they link, it takes over that set's component,
  and only pairs across components are compared afterwards. What is asked for is the
  component of each document, and no link between components is missed.

The global order comes from counters of fixed size over all documents. They only order
the shingles, so any counts give exact results.

A text without words (or null) has no shingles and is alone. Repeated rows and equal ids
are the same document. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.common import rows_of, saved, table, texts, window_hashes, word_hashes
from taxilake.llm.components import components

SHINGLE = 5
PERCENT = 80
COUNTER_BITS = 20
COUNTER_BLOCKS = 64
ID_BITS = 26


def all_shingles(body: bytes, size: int = SHINGLE) -> np.ndarray:
    """The hash of every shingle in order, repeats included; a text with fewer words is one shingle."""
    words = body.lower().split()
    return window_hashes(word_hashes(words), min(size, len(words))) if words else np.empty(0, np.uint64)


def shingles(body: bytes, size: int = SHINGLE) -> np.ndarray:
    """The sorted set of hashed shingles."""
    return np.unique(all_shingles(body, size))


def slots(hashes: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, size: int = SHINGLE) -> np.ndarray:
    """How often the shingles of each counter occur: a fixed-size array over all documents."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for part in parts:
            for body in part.column("body"):
                if len(own := slots(all_shingles(body.as_py(), size))):
                    np.add.at(total, own, 1)
        yield counter_rows(total, TaskContext.get().partitionId())

    def counter_rows(total: np.ndarray, node: int) -> pa.RecordBatch:
        blocks = total.reshape(COUNTER_BLOCKS, -1)
        return pa.RecordBatch.from_pydict(
            {
                "block": pa.array(range(COUNTER_BLOCKS), pa.int32()),
                "node": pa.array([node] * COUNTER_BLOCKS, pa.int32()),
                "counts": pa.array([b.astype("<i8").tobytes() for b in blocks], pa.binary()),
            }
        )

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), "<i8") for x in rows.column("counts"))
        return pa.table({"block": rows.column("block")[:1], "node": rows.column("node")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "block int, node int, counts binary"
    found = docs.select("body").mapInArrow(count, kind)
    tasks = found.rdd.getNumPartitions()
    while tasks > 1:  # a tree of sums: no task adds up more than 64 parts of a block
        tasks = -(-tasks // 64)
        found = found.withColumn("node", F.floor(F.col("node") / 64).cast("int")).groupBy("block", "node").applyInArrow(add, kind)
    total = np.zeros((COUNTER_BLOCKS, (1 << COUNTER_BITS) // COUNTER_BLOCKS), np.int64)
    for row in found.collect():
        total[row.block] = np.frombuffer(row.counts, "<i8")
    return total.ravel()


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``node`` (names the set), ``n`` (its size) and ``prefix`` (its rarest shingles).

    A task gives the prefix of a set once; other rows with the set have null there.
    """
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(np.minimum(shingle_counts(docs, size), 2**32 - 1).astype(np.uint32))

    def own(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, seen = counts.value, set()
        for part in parts:
            nodes, sizes, firsts = [], [], []
            for body in part.column("body"):
                found = shingles(body.as_py(), size)
                n = len(found)
                node = xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63
                nodes.append(node)
                sizes.append(n)
                if not n or node in seen:
                    firsts.append(None)
                    continue
                if len(seen) >= 1_000_000:
                    seen.clear()
                seen.add(node)
                rare = np.argsort(order[slots(found)], kind="stable")[: n - -(-percent * n // 100) + 1]
                firsts.append(found[rare].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(firsts, pa.list_(pa.int64()))],
                names=["doc_id", "node", "n", "prefix"],
            )

    return docs.mapInArrow(own, "doc_id long, node long, n int, prefix array<long>")


def possible(n: np.ndarray, i: np.ndarray, m: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes n and m whose first common shingle has places i and j may be similar."""
    n, i, m, j = (x.astype(np.int64) for x in (n, i, m, j))
    overlap = np.minimum(n - i, m - j)
    return (100 * np.minimum(n, m) >= percent * np.maximum(n, m)) & ((100 + percent) * overlap >= percent * (n + m))


def shared_entries(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted lists and drop those with one entry, which link nothing.

    The first and the last entry of a batch stay, since their list may go on outside it.
    """
    for part in parts:
        if part.num_rows:
            shingle = part.column("shingle").to_numpy()
            same = shingle[1:] == shingle[:-1]
            yield part.filter(pa.array(np.r_[True, same] | np.r_[same, True]))


def pairs_of_list(n: np.ndarray, place: np.ndarray, root: np.ndarray, percent: int, block: int) -> Iterator[np.ndarray]:
    """Pairs (row numbers) of one long list that may be similar and lie in different components.

    Each block of the list is held against the blocks after it until the sizes are too far
    apart, and a block whose best place leaves too little overlap is skipped.
    """
    starts = np.arange(0, len(n), block)
    left = np.maximum.reduceat(n - place, starts)  # the most that any set of a block still shares
    for x, at in enumerate(starts):
        a = np.arange(at, min(at + block, len(n)))
        for y in range(x, len(starts)):
            b = np.arange(starts[y], min(starts[y] + block, len(n)))
            if 100 * n[a[-1]] < percent * n[b[0]]:
                break
            if (100 + percent) * min(left[x], left[y]) < percent * (n[a[0]] + n[b[0]]):
                continue
            fits = possible(n[a, None], place[a, None], n[None, b], place[None, b], percent)
            i, j = np.nonzero(fits & (root[a, None] != root[None, b]))
            yield np.stack([a[i], b[j]], 1)


def crossing_pairs(percent: int, block: int = 128):
    """Stream sorted lists (shingle, n, place, node, root) into pairs across components that may be similar."""

    def of_lists(rows: np.ndarray) -> pa.RecordBatch:
        shingle, n, place, node, root = rows.T
        begins = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        sizes = np.diff(np.r_[begins, len(rows)])
        found = [np.empty((0, 2), np.int64)]
        for at, size in zip(begins[sizes > block], sizes[sizes > block], strict=True):
            own = slice(at, at + size)
            found += [at + pair for pair in pairs_of_list(n[own], place[own], root[own], percent, block)]
        # Short lists are compared all at once: each row with the next one, the one after it, and so on.
        after = np.repeat(begins + sizes, sizes) - np.arange(len(rows)) - 1
        i = np.flatnonzero((after > 0) & np.repeat(sizes <= block, sizes))
        step = 1
        while len(i):
            j = i + step
            fits = possible(n[i], place[i], n[j], place[j], percent) & (root[i] != root[j])
            found.append(np.stack([i[fits], j[fits]], 1))
            step += 1
            i = i[after[i] >= step]
        pairs = np.unique(np.sort(node[np.concatenate(found)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def stream(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the list that may go on in the next batch
        for part in parts:
            if not part.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in part.columns], 1)
            last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            if held and (last or held[0][0, 0] != rows[0, 0]):
                yield of_lists(np.concatenate([*held, rows[:last]]))
                held = []
            elif last:
                yield of_lists(rows[:last])
            held.append(rows[last:])
        if held:
            yield of_lists(np.concatenate(held))

    return stream


def named_texts(bodies: DataFrame, known: DataFrame, pairs: DataFrame) -> DataFrame:
    """``node`` and the compressed ``body`` of one text for each set that ``pairs`` (a, b) name.

    A bit table of fixed size over the ids of these texts goes to all tasks, so that hardly any other text is shuffled.
    """
    spark = pairs.sparkSession
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = saved(known.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "chosen-texts")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS))
    # Spark's bitmaps number their bits from 1 and hold 2^15 of them in 4096 bytes.
    blocks = chosen.select((slot + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    table = np.zeros((1 << (ID_BITS - 15), 4096), np.uint8)
    for row in blocks.collect():
        table[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(table.ravel())

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, bits = zstandard.ZstdCompressor().compress, shared.value
        for part in parts:
            slots = part.column("slot").to_numpy()
            part = part.filter(pa.array((bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1))
            packed = pa.array([press(body.as_py()) for body in part.column("body")], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], names=["doc_id", "body"])

    packed = bodies.withColumn("slot", slot).mapInArrow(pack, "doc_id long, body binary")
    return saved(packed.join(chosen, "doc_id").dropDuplicates(["doc_id", "node"]), "named-texts")


def linked(pairs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough, by the whole sets.

    ``pairs`` is read twice, so it should be a saved table.
    """

    def check(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for part in parts:
            keep = []
            last, mine = None, None
            for a, x, y in rows_of([part], "a", "x", "y"):
                if a != last:
                    last, mine = a, shingles(unpack(x), size)
                other = shingles(unpack(y), size)
                common = len(np.intersect1d(mine, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(mine) + len(other) - common))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name, text: sets.select(F.col("node").alias(name), F.col("body").alias(text))
    # Texts that no pair names are left out before the second join deals them out.
    first = side("a", "x").join(pairs.select("a").distinct(), "a", "left_semi")
    both = pairs.join(side("b", "y"), "b").join(first, "a")
    return both.select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links).

    ``docs`` has doc_id and text. Two documents link when their shingle sets have a Jaccard
    similarity of ``percent`` in a hundred or more.
    """
    bodies = texts(docs)
    known = saved(prefixes(bodies, size, percent), "shingle-prefixes")
    entries = known.where("prefix is not null").select("n", "node", F.posexplode("prefix").alias("place", "shingle"))
    lists = (
        entries.select("shingle", "n", "node", "place")
        .repartitionByRange("shingle", "n", "node")
        .sortWithinPartitions("shingle", "n", "node")
        .mapInArrow(shared_entries, "shingle long, n int, node long, place int")
    )
    lists = saved(lists, "shingle-lists")

    # The text that copies stem from shares more lists than they do: it leads each list it is in.
    rank = lists.groupBy("node").agg(F.count("*").alias("shared"))
    leaders = (
        lists.join(rank, "node")
        .groupBy("shingle")
        .agg(F.max(F.struct("shared", "node", "n", "place")).alias("lead"))
        .select("shingle", F.col("lead.node").alias("b"), F.col("lead.n").alias("m"), F.col("lead.place").alias("j"))
    )
    # The bounds of ``possible`` spare most pairs the comparison of their texts.
    sizes_fit = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    enough_left = (100 + percent) * F.least(F.col("n") - F.col("place"), F.col("m") - F.col("j")) >= percent * (F.col("n") + F.col("m"))
    best = (
        lists.withColumnRenamed("node", "a")
        .join(leaders, "shingle")
        .where((F.col("a") != F.col("b")) & sizes_fit & enough_left)
        .groupBy("a", "b")
        .count()
        .groupBy("a")
        .agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    )
    best = saved(best, "first-pairs")
    edges = saved(linked(best, named_texts(bodies, known, best), size, percent), "first-links")
    groups = components(edges, "first-groups")

    labelled = lists.select("shingle", "n", "node", "place").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    labelled = saved(labelled, "labelled-lists")
    mixed = labelled.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    crossing = (
        labelled.join(mixed.select("shingle"), "shingle", "left_semi")
        .select("shingle", "n", "place", "node", "root")
        .repartition("shingle")
        .sortWithinPartitions("shingle", "n", "place")
        .mapInArrow(crossing_pairs(percent), "a long, b long")
        .distinct()
    )
    crossing = saved(crossing, "crossing-pairs")
    more = linked(crossing, named_texts(bodies, known, crossing), size, percent)
    groups = components(edges.unionByName(more), "groups")

    labels = known.select("doc_id", "node", "n").join(groups, "node", "left")
    labels = labels.withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    least = labels.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labels.join(least, "root", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id."""
    kept = near_duplicates(docs, size, percent).where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(table(spark, folder, "documents"))
