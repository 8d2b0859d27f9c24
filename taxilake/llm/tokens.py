"""Token ids of texts, encoded word by word.

A tokenizer of the kinds used here never joins characters across the start of a run of
white space, so a text's ids are the ids of its words (each with the white space before
it) in a row. Corpora repeat their words, so each worker remembers the ids of words and
encodes only new ones. The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BARE_WORDS = re.compile(f"[^{SPACE}]+")
# Latin letters that normalize to one letter each, whatever stands beside them.
LATIN_END = "\u024f"
DOTTED_I = "\u0130"
LETTERS = "".join(c for c in map(chr, range(ord(LATIN_END) + 1)) if c.isalpha() and c != DOTTED_I)
BEFORE_SIGNS = re.compile(f"([ \n]?[{LETTERS}]+)([^{LETTERS}{DOTTED_I}\u0250-\U0010ffff]+)")
# Runs of letters and of other characters. An apostrophe before a letter may start a
# contraction, so it keeps the rest of its word.
PIECES = re.compile(f"[{LETTERS}]+|[^{LETTERS}{SPACE}]+(?:(?<=')[{LETTERS}][^{SPACE}]*)?")


def printable_bytes() -> dict[int, int]:
    """Byte-level vocabularies show bytes as characters: printable Latin-1 ones as themselves,
    the others, in order, as the characters from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Maps a word to its ids as little-endian 32-bit numbers.

    A word comes with the white space before it, unless the tokenizer drops white space.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.model, normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.bytes = printable_bytes()
        self.blank = chr(self.bytes[0x20])
        self.normal = {ord(c): normalizer.normalize_str(c) for c in LETTERS} if normalizer else {}
        self.keeps_space = self._whole(" a") != self._whole("a") or self._whole(" ") != b""
        self.words = (WORDS if self.keeps_space else BARE_WORDS).findall
        self.lowers = not self.keeps_space and all(x == chr(c).lower() for c, x in self.normal.items()) and bool(normalizer)

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        # Where case and white space don't count, Latin texts have far fewer different pieces than words.
        words = PIECES.findall(text.lower()) if self.lowers and is_latin_1(text) else self.words(text)
        return b"".join(map(self.__getitem__, words))

    def _whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        letters = word.removeprefix(" ") if self.keeps_space else word
        if letters.isalpha() and max(letters) <= LATIN_END and DOTTED_I not in letters:
            normal = word.translate(self.normal)
            if normal != word:
                ids = self[normal]
            else:
                # One unit of the model, which needs no further splitting.
                shown = word.replace(" ", self.blank) if word.isascii() else word.encode().decode("latin-1").translate(self.bytes)
                ids = pack_ids([token.id for token in self.model.tokenize(shown)])
        elif signs := BEFORE_SIGNS.fullmatch(word):
            ids = self[signs[1]] + self[signs[2]]
        elif word[0] == "\n" and word[1:].isalpha():
            ids = self["\n"] + self[word[1:]]
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids


def is_latin_1(text: str) -> bool:
    """Whether all characters lie below U+0100."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker and tokenizer file."""
    return WordEncoder(path)
