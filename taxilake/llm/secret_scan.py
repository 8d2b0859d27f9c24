"""Secret scan: credential patterns and high-entropy strings, in column expressions only.

Three fixed patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Beyond them, every long string of letters and digits is a
candidate: a window slides over it, the Shannon entropy of the window is kept up to date
from incremental character counts, and the string is reported if its densest window
exceeds the limit of its character class. Allow-listed shapes (UUIDs, placeholders, words,
counting sequences, repeated characters) are never reported that way.

Spans are code points, end exclusive. A null text is scanned as an empty one and has no
spans. Repeated rows give the same spans again. Extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.common import table

SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


@dataclass(frozen=True)
class Pattern:
    """Matches of ``regex`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    regex: str
    group: int
    least: int


PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        6,
    ),
    Pattern("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    # Only whole runs can be 24 long, so shorter ones need not be matched first.
    Pattern("hex", r"([0-9a-f]{24,})", 1, 24),
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings over ``alphabet`` are secrets from ``bits`` of entropy a character in a window."""

    name: str
    alphabet: str
    bits: float


HEX = CharacterClass("hex digits", "0123456789abcdefABCDEF", 3.0)
WORD = CharacterClass(
    "base 64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-", 3.7
)
WINDOW = 20
CANDIDATE = Pattern("entropy", r"((?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,})", 1, WINDOW)
# The rest of a string that names a placeholder is judged without the part that does.
PLACEHOLDER = r"(?<![A-Za-z0-9])[A-Za-z0-9]*(?i:example|sample|dummy|placeholder|changeme|redacted|your(?=[_-]))[A-Za-z0-9]*"
AROUND_PLACEHOLDER = r"(?<![+/=_-])[+/=_-]*\x20[+/=_-]*"
# Letter case as words do not have it: a lone small letter between capitals (but for words as in
# findByName), or three short humps in a row.
MIXED_CASE = r"(?!An|As|At|By|Do|Go|Id|If|In|Is|It|My|No|Of|On|Or|To|Up)[A-Z][a-z][A-Z]|(?:[A-Z]{1,9}[a-z]{1,2}){3}[A-Z]"
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"  # UUIDs name things
    r"|0123456789|123456789|abcdefgh|(.)\1{5}"
    rf"|^[^A-Za-z]*$|^(?!.*(?:{MIXED_CASE}))(?:[^0-9]*|([A-Za-z]+[-_/])+[0-9]+|[/_-]?([A-Za-z]+[/_-])+[A-Za-z]*[0-9]{{0,4}})$"
)


def spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """Leftmost, non-overlapping matches of ``pattern`` with their places, short ones dropped.

    The text between the matches gives the places: a match starts after all text and all
    matches before it.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.group))
    parts = F.arrays_zip(
        F.split(text, pattern.regex).alias("gap"), whole.alias("whole"), value.alias("value")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(
            begin.alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(pattern.kind).alias("kind"),
            end.alias("end"),
            part["value"].alias("value"),
        )
        long = F.length(part["value"]) >= pattern.least
        return F.struct(
            end.alias("at"),
            F.when(long, F.concat(seen["found"], F.array(span))).otherwise(seen["found"]).alias("found"),
        )

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern.regex), F.aggregate(parts, start, add, lambda seen: seen["found"])).otherwise(none)


def densest_window(value: Column, letters: CharacterClass, width: int = WINDOW) -> Column:
    """The highest Shannon entropy (bits a character) of any ``width`` characters in a row.

    With c the count of each character, the entropy is log2(width) - sum(c log2 c) / width.
    A step changes two counts, so the sum changes by four terms.
    """
    term = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))
    place = lambda i: F.instr(F.lit(letters.alphabet), F.substring(value, i, F.lit(1)))
    start = F.struct(
        F.array_repeat(F.lit(0), len(letters.alphabet)).alias("counts"),
        F.lit(0.0).cast("double").alias("total"),
        F.lit(float("inf")).alias("least"),
    )

    def step(seen: Column, i: Column) -> Column:
        come, gone = place(i), F.when(i > width, place(i - width)).otherwise(F.lit(0))
        before_come = F.coalesce(F.get(seen["counts"], come - 1), F.lit(0))
        before_gone = F.coalesce(F.get(seen["counts"], gone - 1), F.lit(0))
        change = (
            term(before_come + 1) - term(before_come) + F.when(gone > 0, term(before_gone - 1) - term(before_gone)).otherwise(F.lit(0.0))
        )
        same = come == gone
        total = F.when(same, seen["total"]).otherwise(seen["total"] + change)
        counts = F.transform(
            seen["counts"],
            lambda c, k: c + F.when(k + 1 == come, F.lit(1)).otherwise(F.lit(0)) - F.when(k + 1 == gone, F.lit(1)).otherwise(F.lit(0)),
        )
        least = F.when(i >= width, F.least(seen["least"], total)).otherwise(seen["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    steps = F.sequence(F.lit(1), F.length(value))
    return F.aggregate(steps, start, step, lambda seen: F.log2(F.lit(float(width))) - seen["least"] / width)


def is_random(value: Column) -> Column:
    """Whether a candidate is too varied for its character class, and of no allowed shape."""

    def varied(part: Column) -> Column:
        hexadecimal = part.rlike("^[0-9a-fA-F]+$")
        return ~part.rlike(ALLOWED) & F.when(
            hexadecimal, densest_window(part, HEX) >= HEX.bits
        ).otherwise(densest_window(part, WORD) >= WORD.bits)

    return F.exists(F.split(F.regexp_replace(value, PLACEHOLDER, " "), AROUND_PLACEHOLDER), varied)


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``base_spans`` (fixed patterns) and ``all_spans`` (with the random strings).

    Both are arrays of (start, rank, kind, end, value) in order of start and kind. Random
    strings that touch a span of a fixed pattern are not reported twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.sort_array(F.concat(*(spans(text, p, rank) for rank, p in enumerate(PATTERNS))))
    found = docs.withColumns({"base_spans": base, "_candidates": spans(text, CANDIDATE, len(PATTERNS))})
    fresh = F.filter(
        F.col("_candidates"),
        lambda c: ~F.exists(F.col("base_spans"), lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
        & is_random(c["value"]),
    )
    return found.withColumn("all_spans", F.sort_array(F.concat("base_spans", fresh))).drop("_candidates")


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, and how many of each fixed kind."""
    found = scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(p.kind).alias(f"n_{p.kind}") for p in PATTERNS),
        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.col("all_spans")).alias("spans"),
    )
