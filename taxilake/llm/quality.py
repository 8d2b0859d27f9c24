"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure of a text (length, symbols, stop words, lines, repetition) is a column
expression, and every rule is a row of ``RULES``: a measure with its smallest and largest
accepted value. No user function runs, so the scan, the measures and the verdict stay in
the JVM and no data is shuffled.

A null text counts as a text without words and is rejected by the word count; so is an
empty one. Repeated rows get the same verdict. Extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.common import BLANKS, table

# Frequent function words of English, German, French and Spanish; running text has some of them.
STOP_WORDS = (
    "the be to of and that have with for is in it on as are this "
    "der die das und ist nicht mit von zu den ein eine sich auf für "
    "le la les de des et est un une que qui dans pour pas en du au par sur "
    "el los las y que por con para una se del no es su"
).split()


@dataclass(frozen=True)
class Rule:
    """Texts whose ``measure`` lies outside ``least`` to ``most`` are rejected."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=50),
    Rule("repeated_word_ratio", most=0.5),
    Rule("mean_word_length", least=2.5, most=12),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_words", least=2),
    Rule("letter_word_ratio", least=0.7),
    # By characters: a short heading that comes twice must not cost a text of few lines.
    Rule("duplicate_line_char_ratio", most=0.3),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
    Rule("upper_word_ratio", most=0.5),
)
# The two rules that every caller gets, whatever else its table holds.
BASE_MEASURES = ("n_words", "repeated_word_ratio")


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus one column ``q`` (a struct) with all measures of the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    ratio = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    words, lines, grams, caseless = F.col("_words"), F.col("_lines"), F.col("_grams"), F.col("_caseless")
    step = docs.withColumn("_words", F.array_remove(F.split(text, f"[{BLANKS}]+"), ""))
    step = step.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]")))
    # Words without a small letter, found in one pass: few words of most texts need a closer look.
    whole = rf"(?<![^{BLANKS}])[^\p{{Ll}}{BLANKS}]++(?![^{BLANKS}])"
    step = step.withColumn("_caseless", F.regexp_extract_all(text, F.lit(whole), F.lit(0)))
    # A hash for each window of three words; texts with fewer words have none.
    step = step.withColumn(
        "_grams",
        F.when(
            F.size(words) >= 3,
            F.transform(
                F.sequence(F.lit(0), F.size(words) - 3),
                lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Equal windows are neighbours once sorted; only texts with equal windows are sorted.
    step = step.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct(grams)) < F.size(grams),
            F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
    )
    ordered = F.col("_sorted")
    twice = F.filter(
        ordered,
        lambda g, k: (F.get(ordered, k - 1)["h"] == g["h"]) | F.coalesce(F.get(ordered, k + 1)["h"] == g["h"], F.lit(False)),
    )
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda g: F.array(g["i"], g["i"] + 1, g["i"] + 2))))
    counts = {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.size(covered).cast("long"),
        "line_chars": F.length(F.array_join(lines, "")).cast("long"),
        "distinct_line_chars": F.length(F.array_join(F.array_distinct(lines), "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
        "letter_words": F.size(words) - F.size(F.filter(caseless, lambda w: ~w.rlike(r"\p{L}"))),
        "upper_words": F.size(F.filter(caseless, lambda w: w.rlike(r"\p{Lu}[^\p{Ll}]*\p{Lu}"))),
        "bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(f"^[{BLANKS}]*[-*•●]"))),
        "ellipsis_lines": F.size(F.filter(lines, lambda line: line.rlike(f"(\\.\\.\\.|…)[{BLANKS}]*$"))),
    }
    step = step.withColumn("_counts", F.struct(*(c.alias(name) for name, c in counts.items())))
    count = lambda name: F.col("_counts")[name]
    measures = [count(name).alias(name) for name in counts] + [
        ratio(count("n_repeat_words"), count("n_words")).alias("repeated_word_ratio"),
        ratio(count("word_chars"), count("n_words")).alias("mean_word_length"),
        ratio(count("n_symbols"), count("word_chars")).alias("symbol_ratio"),
        ratio(count("letter_words"), count("n_words")).alias("letter_word_ratio"),
        ratio(count("upper_words"), count("n_words")).alias("upper_word_ratio"),
        ratio(count("line_chars") - count("distinct_line_chars"), count("line_chars")).alias("duplicate_line_char_ratio"),
        ratio(count("bullet_lines"), count("n_lines")).alias("bullet_line_ratio"),
        ratio(count("ellipsis_lines"), count("n_lines")).alias("ellipsis_line_ratio"),
    ]
    return step.withColumn("q", F.struct(*measures)).drop("_words", "_lines", "_caseless", "_grams", "_sorted", "_counts")


def broken(rules: tuple[Rule, ...], measures: Column) -> Column:
    """True where any of ``rules`` rejects the text."""
    failed = F.lit(False)
    for rule in rules:
        value = measures[rule.measure]
        if rule.least is not None:
            failed = failed | (value < rule.least)
        if rule.most is not None:
            failed = failed | (value > rule.most)
    return failed


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures ``q``, ``base_failed`` and the verdict ``kept``."""
    base = F.struct(
        F.col("q.n_words").alias("n_words"), F.col("q.n_repeat_words").alias("n_repeat_words")
    )
    failed = (base["n_words"] < 50) | (100 * base["n_repeat_words"] > 50 * base["n_words"])
    rest = tuple(rule for rule in rules if rule.measure not in BASE_MEASURES)
    return (
        with_measures(docs, text_col)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~broken(rest, F.col("q")))
    )


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns as they were.

    Rejected rows unpack to nothing and are not filtered out: Spark would move a filter below the
    measures and compute them all over again inside it.
    """
    inner = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))
    return judge(inner, rules).select(F.inline(F.when(F.col("kept"), F.array("row"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict for every document."""
    judged = judge(table(spark, folder, "documents").select("doc_id", "text"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"q.{name}").alias(name) for name in measures), "base_failed", "kept")
