"""From raw documents to packed training sequences, in five stages.

Each stage gets what its predecessor kept. All but the last return documents with the same
columns as they got, so stages can be left out or run again on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.common import saved, table, tokenizer_file
from taxilake.llm.decontamination import drop_leaking_documents
from taxilake.llm.line_dedup import drop_repeated_lines
from taxilake.llm.ngram_join import keep_one_of_each
from taxilake.llm.packing import pack_documents
from taxilake.llm.quality import keep_good_documents


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    kept = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_leaking_documents(docs, table(spark, folder, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Send the documents of ``folder`` through all stages; each result is written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
