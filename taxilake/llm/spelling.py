"""Group spelling variants: words that one changed, missing or extra letter turns into a far commoner one.

Words are runs of Latin letters of at least six, A-Z in lower case, that occur at least five times.
Which of them differ by one letter is found by finite-state composition: the minimised acceptor
of the words, a transducer that makes one edit, and the acceptor again. The words are divided by
how the initial state is left. At first all words of a length, and those one letter longer, are
together. Where these are too many, they part into words that begin alike up to the middle and
words that end alike from there on, since one edit leaves one half as it was; and so on, until every
part fits a task. In the end one letter is open and the alphabet bounds a part.

A word's form is its commonest near word, if that occurs at least five times as often. Forms have
forms of their own; the last one is the root of the group.

A null text has no words. Repeated rows count as often as they occur. An empty table gives no
rows. Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.acceptor import Acceptor
from taxilake.llm.common import saved

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 6
PAIRS = "word string, n long, near string, near_n long"


def small_letters(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts of ``docs`` (text)."""
    # A run is matched as a whole or, if it is shorter, not at all.
    find = re.compile(f"[{LETTERS}]{{{least_length},}}").findall

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts: Counter[str] = Counter()
            for text in part.column("text").to_pylist():
                if text:
                    counts.update(find(small_letters(text)))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def dealt_words(words: DataFrame, part_size: int) -> DataFrame:
    """``words`` once for every part that they belong to.

    The shorter words of a part have ``length`` letters, the longer ones one more. All share their first
    ``front`` and last ``back`` letters; ``part`` is a hash of these.
    """
    zero = F.lit(0)
    own = F.length("word")
    part = F.xxhash64("length", "front", "back", F.left("word", F.col("front")), F.right("word", F.col("back")))
    dealt = words.select("word", "n", F.explode(F.array(own, own - 1)).alias("length"), zero.alias("front"), zero.alias("back"))
    dealt = saved(dealt.withColumn("part", part), "dealt-words")
    while True:
        middle = F.col("length") - F.col("front") - F.col("back")
        crowded = dealt.where(middle > 1).groupBy("part").count().where(F.col("count") > part_size).select("part", F.lit(True).alias("crowded"))
        crowded = saved(crowded, "crowded-parts")
        if crowded.isEmpty():
            return dealt
        half = F.floor(middle / 2).cast("int")
        as_it_is = F.struct("front", "back")
        halves = F.array(
            F.struct((F.col("front") + half).alias("front"), "back"), F.struct("front", (F.col("back") + middle - half).alias("back"))
        )
        dealt = dealt.join(crowded, "part", "left").select("word", "n", "length", F.inline(F.when(F.col("crowded"), halves).otherwise(F.array(as_it_is))))
        dealt = saved(dealt.withColumn("part", part), "dealt-words")


def compose(key: tuple, rows: pa.Table) -> pa.Table:
    """The near words within each part of a shard, whose parts all have as many open letters."""
    words, parts = np.array(rows.column("word").to_pylist(), object), rows.column("part").to_numpy()
    front, back, n = (rows.column(name).to_numpy() for name in ("front", "back", "n"))
    open_letters = [word[f : len(word) - b] for word, f, b in zip(words, front.tolist(), back.tolist(), strict=True)]
    lengths = np.array([len(letters) + 1 for letters in open_letters])
    symbols = np.empty(lengths.sum(), np.int64)
    begin = np.cumsum(lengths) - lengths
    inner = np.ones(len(symbols), bool)
    inner[begin] = False
    symbols[begin] = np.unique(parts, return_inverse=True)[1]
    symbols[inner] = np.frombuffer("".join(open_letters).encode("utf-32-le"), "<u4")
    acceptor = Acceptor(symbols, lengths)
    order = np.argsort(acceptor.rank)
    pairs = [np.zeros((2, 0), np.int64), *(np.stack(pair) for pair in acceptor.near_pairs(int(key[0].as_py())))]
    one, other = order[np.concatenate(pairs, 1)]
    one, other = np.r_[one, other], np.r_[other, one]
    return pa.table(
        {
            "word": pa.array(words[one], pa.string()),
            "n": pa.array(n[one], pa.int64()),
            "near": pa.array(words[other], pa.string()),
            "near_n": pa.array(n[other], pa.int64()),
        }
    )


def near_words(words: DataFrame, part_size: int = 10_000) -> DataFrame:
    """Every two ``words`` (word, n) that differ by one letter, in both orders: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` should be a stored table of distinct words.
    """
    dealt = dealt_words(words, part_size)
    shards = max(1, -(-dealt.count() // (4 * part_size)))
    open_letters = (F.col("length") - F.col("front") - F.col("back")).alias("open")
    shard = F.pmod("part", F.lit(shards)).alias("shard")
    pairs = dealt.select("word", "n", "part", "front", "back", open_letters, shard).groupBy("open", "shard").applyInArrow(compose, PAIRS)
    return pairs.distinct()


def last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain in ``links`` (word, root). Chains have no loops.

    Every round doubles how far a link reaches.
    """
    links = saved(links, "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = saved(longer, "forms")
        links = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return links


def variant_groups(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of ``docs`` (text) with their count ``n``, ``form``, ``root``, number of near words and the form's count."""
    words = saved(word_counts(docs, least_length, least_count), "words")
    commonest = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), commonest.alias("best"))
    found = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), found["near"].alias("form"), (-found["less"]).alias("form_n")
    )
    forms = saved(forms, "word-forms")
    roots = last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
