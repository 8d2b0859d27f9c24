"""License scan: license templates compiled into automata over words.

Templates (``licenses.txt``) mark what may be left out and what may be replaced, such as
names; all other wording must match word for word. Each template becomes an automaton, and
all start together wherever a text has one of their first words. Plain mentions of a few
well-known licenses are counted besides.

A null text counts as an empty one: no words, no labels, score 0. Repeated rows give the
same row again. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from taxilake.llm.common import rows_of, table, texts

# Mentions that count as a label of their own.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
SEPARATORS = bytes(c if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in range(256))
FOUND = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def words(body: bytes) -> list[bytes]:
    """Letters and digits in a row, with A-Z in lower case; every non-ASCII character is a letter."""
    return body.lower().translate(SEPARATORS).split()


class Automaton:
    """State s reads one of the words ``steps[s]`` (None: any word); ``skips`` are free."""

    def __init__(self, label: str, wording: str):
        self.label = label
        self.steps: list[frozenset[bytes] | None] = []
        self.skips: dict[int, list[int]] = defaultdict(list)
        opened: list[int] = []
        for part in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", wording):
            at = len(self.steps)
            if part == "[":
                opened.append(at)
            elif part == "]":
                self.skips[opened.pop()].append(at)
            elif part[0] == "{":
                count = int(part[1:-1])
                self.steps += [None] * count
                for k in range(count):
                    self.skips[at + k].append(at + count)
            else:
                self.steps.append(frozenset(part.lower().encode().split(b"|")))
        self.firsts = {w for s in self.free({0}) if s < len(self.steps) for w in self.steps[s] or ()}

    def free(self, states: set[int]) -> set[int]:
        """``states`` and what can be reached from them without reading a word."""
        todo, seen = list(states), set(states)
        while todo:
            for other in self.skips.get(todo.pop(), ()):
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return seen

    def accepts(self, text: list[bytes], start: int) -> int | None:
        """The end of the shortest match that begins at word ``start``."""
        states = self.free({0})
        for at in range(start, len(text)):
            word = text[at]
            states = self.free({s + 1 for s in states if s < len(self.steps) and (self.steps[s] is None or word in self.steps[s])})
            if len(self.steps) in states:
                return at + 1
            if not states:
                return None
        return None


@lru_cache(maxsize=4)
def automata(templates: str | None = None) -> dict[bytes, list[Automaton]]:
    """The automata of a template text (by default the library's), by the words they begin with."""
    text = templates or resources.files(__package__).joinpath("licenses.txt").read_text()
    by_word: dict[bytes, list[Automaton]] = defaultdict(list)
    for label, wording in re.findall(r"^= (\S+)\n((?:[^=#\n].*\n?)+)", text, re.M):
        one = Automaton(label, wording)
        for word in one.firsts:
            by_word[word].append(one)
    return by_word


def mentions(text: list[bytes]) -> list[tuple[int, str]]:
    """Places and labels of the phrases."""
    found = []
    for phrase, label in PHRASES.items():
        wanted = phrase.encode().split()
        at = -1
        try:
            while True:
                at = text.index(wanted[0], at + 1)
                if text[at : at + len(wanted)] == wanted:
                    found.append((at, label))
        except ValueError:
            pass
    return sorted(found)


def full_matches(text: list[bytes], by_word: dict[bytes, list[Automaton]]) -> set[str]:
    """Labels of the templates that the text holds."""
    known = by_word.keys() & set(text)
    if not known:
        return set()
    starts = [(at, one) for at, word in enumerate(text) if word in known for one in by_word[word]]
    found: set[str] = set()
    for at, one in starts:
        if one.label not in found and one.accepts(text, at) is not None:
            found.add(one.label)
    return found


def scan_licenses(docs: DataFrame, templates: str | None = None) -> DataFrame:
    """Mentions and matched templates for each row of ``docs`` (doc_id, text).

    The score is 1 if a template matches in full, 0.5 if licenses are only mentioned, else 0.
    """

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word = automata(templates)
        for part in parts:
            rows = []
            for doc_id, body in rows_of([part], "doc_id", "body"):
                text = words(body)
                base, full = mentions(text), full_matches(text, by_word)
                labels = {label for _, label in base}
                rows.append(
                    (
                        doc_id,
                        len(text),
                        len(base),
                        base[0][0] if base else None,
                        base[-1][0] if base else None,
                        ",".join(sorted(labels)),
                        ",".join(sorted(labels | full)),
                        1.0 if full else 0.5 if base else 0.0,
                    )
                )
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[f.split()[0] for f in FOUND.split(", ")]
            )

    return texts(docs).mapInArrow(scan, FOUND)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses every document mentions or holds."""
    return scan_licenses(table(spark, folder, "documents"))
