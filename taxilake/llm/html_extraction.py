"""Main text of web pages, found by a recurrent labeller of text blocks.

A page is cut into blocks, the leaves of its element tree. A bidirectional LSTM in numpy
reads their tag paths and hashed words as a sequence and decides for each block, in the
light of the whole page, whether it belongs to the article. It is trained here, on at most
``SAMPLE`` pages of the table (see ``page_layouts``); every page is then labelled.

A null or empty page has an empty text. Repeated rows give the same text again. An empty
table gives no rows (the labeller is then trained on built-in sentences). Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.block_labeller import BlockLabeller
from taxilake.llm.common import table
from taxilake.llm.html_blocks import WIDTH, blocks, features
from taxilake.llm.page_layouts import training_pages

SAMPLE = 200
PAGES_AT_ONCE = 500


def train_labeller(pages: DataFrame, sample: int = SAMPLE) -> BlockLabeller:
    """A labeller fitted to ``sample`` pages, chosen by a hash of their address.

    Addresses are chosen first, so only the chosen pages leave the tasks. Repeated pages count once.
    """
    written = pages.where("html is not null").select("page_id", "url", "html")
    place = F.xxhash64("url", "page_id").alias("place")
    chosen = written.select("page_id", "url", place).distinct().orderBy("place", "page_id").limit(sample)
    chosen = chosen.select(F.col("page_id").alias("id"), F.col("url").alias("address"), "place")
    same = F.col("page_id").eqNullSafe(F.col("id")) & F.col("url").eqNullSafe(F.col("address"))
    found = written.join(F.broadcast(chosen), same).groupBy("place", "id", "address").agg(F.min("html").alias("html"))
    laid = training_pages([r.html for r in found.orderBy("place", "id").collect()])
    return BlockLabeller(WIDTH).fit([features(b) for b, _ in laid], [np.array(y, np.float32) for _, y in laid])


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The article of each page: its blocks in order, one per line."""
    cut = [blocks(page or "") for page in pages]
    chances = labeller.predict([features(own) for own in cut])
    return ["\n".join(b.text for b, p in zip(own, chance, strict=True) if p > 0.5) for own, chance in zip(cut, chances, strict=True)]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages`` (page_id, url, html)."""

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for at in range(0, whole.num_rows, PAGES_AT_ONCE):
                part = whole.slice(at, PAGES_AT_ONCE)
                found = main_texts(part.column("html").to_pylist(), labeller)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, folder, "pages")
    found = extract_main_text(pages, train_labeller(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))
