"""Cut HTML pages into text blocks and describe each block by its place and its words."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np

# Elements whose content is never shown as text. Tags mean nothing inside the raw ones, so without
# a closing tag these run to the end of the page; a title also ends with the head.
RAW = "script|style|noscript|iframe|textarea"
# Without a closing tag, only the tag itself of these is left out.
HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("template", "svg", "object", "select")}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# The tags of a head may be left out and all that it hides is hidden by itself, so they count as void.
VOID = set("area base basefont bgsound br col embed head hr img input link meta param source track".split())
# A closing tag may be left out where one of these follows inside the same parent.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BLOCKS_END_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<title\b[^>]*>.*?(?:</title\s*>|(?=</head\s*>|<body\b)|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

PATH_SLOTS, WORD_SLOTS, MEASURES = 96, 48, 6
WIDTH = PATH_SLOTS + WORD_SLOTS + MEASURES


@dataclass
class Block:
    """A run of text between two block-level tags, with the elements around it."""

    text: str
    path: tuple[str, ...]
    linked: int  # characters inside links


def path_names(tag: str, attributes: str) -> str:
    """The tag and the words of its class, id and role."""
    if "=" not in attributes:
        return tag
    found = " ".join("".join(groups) for groups in NAMES.findall(attributes))
    return " ".join([tag, *(f".{part.lower()}" for part in NAME_PARTS.findall(found))])


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded, white space as one blank."""
    found: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    unclosed: set[str] = set()
    linked = in_link = at = 0

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found.append(Block(text, tuple(names for _, names in stack), linked))
        parts.clear()
        linked = 0

    while match := TAG.search(page, at):
        if match.start() > at:
            parts.append(page[at : match.start()])
            linked += in_link and match.start() - at
        at = match.end()
        tag = match[3]
        if tag is None:
            continue
        tag, ends = tag.lower(), bool(match[2])
        if tag in HIDDEN and not ends:
            closing = None if tag in unclosed or tag == "svg" and match[4].endswith("/") else HIDDEN[tag].search(page, at)
            if closing:
                at = closing.end()
            elif not match[4].endswith("/"):
                unclosed.add(tag)
            continue
        if tag in INLINE:
            in_link = int(not ends) if tag == "a" else in_link
            continue
        close()
        in_link = 0
        if tag in VOID:
            continue
        if ends:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        while stack and (tag in SIBLINGS.get(stack[-1][0], ()) or stack[-1][0] == "p" and tag in BLOCKS_END_P):
            stack.pop()
        stack.append((tag, path_names(tag, match[4])))
    if at < len(page):
        parts.append(page[at:])
    close()
    return found


class Slots(dict):
    """A hashed slot per word, as one byte, remembered up to a bound."""

    def __missing__(self, word: str) -> bytes:
        if len(self) > 300_000:
            self.clear()
        slot = self[word] = bytes([zlib.crc32(word.lower().encode()) % WORD_SLOTS])
        return slot


_SLOTS = Slots()
_PATHS: dict[tuple[str, ...], np.ndarray] = {}


def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed names of the elements around a block."""
    known = _PATHS.get(path)
    if known is None:
        if len(_PATHS) > 20_000:
            _PATHS.clear()
        known = np.zeros(PATH_SLOTS, np.float32)
        for name in " ".join(path).split():
            known[zlib.crc32(name.encode()) % PATH_SLOTS] = 1
        _PATHS[path] = known
    return known


def features(page: list[Block]) -> np.ndarray:
    """One row per block: path, words (each block's add up to 1) and a few measures."""
    n = len(page)
    out = np.zeros((n, WIDTH), np.float32)
    if not n:
        return out
    words = [b.text.split(" ") for b in page]
    counts = np.array([len(w) for w in words])
    slots = np.frombuffer(b"".join(map(_SLOTS.__getitem__, chain.from_iterable(words))), np.uint8)
    bags = np.bincount(np.repeat(np.arange(n), counts) * WORD_SLOTS + slots, minlength=n * WORD_SLOTS).reshape(n, WORD_SLOTS)
    out[:, :PATH_SLOTS] = [path_vector(b.path) for b in page]
    out[:, PATH_SLOTS:-MEASURES] = bags / counts[:, None]
    sizes = np.array([len(b.text) for b in page])
    out[:, -6] = np.log1p(sizes) / 8
    out[:, -5] = np.minimum([b.linked for b in page] / sizes, 1)
    out[:, -4] = [b.text[-1] in ".!?…:;\"'”»" for b in page]
    out[:, -3] = np.arange(n) / n
    out[:, -2] = np.log1p(counts) / 6
    out[:, -1] = 1
    return out
