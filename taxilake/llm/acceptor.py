"""Minimised acceptors of word lists, and the pairs of words that one edit turns into each other.

A word is a sequence of numbers. Its first number names a group and is never edited, so the
arcs that leave the initial state divide the words into groups that don't mix.

States are built level by level from the sorted words and merged when they accept the same
endings. Composing the acceptor with a one-edit transducer and with itself again gives pairs of
states; they are followed breadth-first, and every path on which both sides end in a word is a
pair. Arcs carry the number of words that come before theirs, so a path tells the words it
stands for even where states are shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from taxilake.llm.common import mix

PRIME = np.uint64(0x9E3779B97F4A7C15)


def runs(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i the numbers starts[i] to starts[i] + counts[i] - 1, and the i they belong to."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]


class Acceptor:
    """The smallest automaton that accepts the given distinct words; ``rank`` is each word's place in their order."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        """``symbols`` holds all words one after the other; no word is empty."""
        begin = np.cumsum(lengths) - lengths
        state, levels, states = np.zeros(len(lengths), np.int64), [], 1
        ends = [np.zeros(0, np.int64)]
        for depth in range(int(lengths.max(initial=0))):
            alive = np.flatnonzero(lengths > depth)
            pairs = np.stack([state[alive], symbols[begin[alive] + depth]], 1)
            order = np.lexsort((pairs[:, 1], pairs[:, 0]))
            new = np.r_[True, (pairs[order[1:]] != pairs[order[:-1]]).any(1)]
            arc = np.empty(len(alive), np.int64)
            arc[order] = np.cumsum(new) - 1
            parents, labels = pairs[order[new]].T
            levels.append((parents, labels, alive, arc, states))
            state[alive] = states + arc
            states += len(parents)
            ends.append(state[alive[lengths[alive] == depth + 1]])
        final = np.zeros(states, bool)
        final[np.concatenate(ends)] = True

        # From the last level up: what a state accepts, as a hash, and how many words and which lengths.
        accepted, words, left = mix(final.astype(np.uint64) + PRIME), final.astype(np.int64), final.astype(np.uint64)
        before = np.zeros(states, np.int64)
        for parents, labels, _, _, first in reversed(levels):
            children = slice(first, first + len(parents))
            heads = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
            owners = parents[heads]
            accepted[owners] += np.add.reduceat(mix(accepted[children] * PRIME + labels.astype(np.uint64)), heads)
            running = np.cumsum(words[children]) - words[children]
            before[children] = running - np.repeat(running[heads], np.diff(np.r_[heads, len(parents)])) + final[parents]
            words[owners] += np.add.reduceat(words[children], heads)
            # Bit k: some word ends k symbols further on. Bit 63 stands for that and all beyond.
            longer = (left[children] << np.uint64(1)) | (left[children] & np.uint64(1 << 63))
            left[owners] |= np.bitwise_or.reduceat(longer, heads)

        self.rank = np.zeros(len(lengths), np.int64)
        for _, _, alive, arc, first in levels:
            self.rank[alive] += before[first + arc]
        _, kept, merged = np.unique(accepted, return_index=True, return_inverse=True)
        self.initial, self.final, self.left = merged[0], final[kept], left[kept]
        parents = np.concatenate([np.zeros(0, np.int64), *(level[0] for level in levels)])
        labels = np.concatenate([np.zeros(0, np.int64), *(level[1] for level in levels)])
        children = np.arange(1, states)
        own = kept[merged[parents]] == parents
        parents, labels, children = merged[parents[own]], labels[own], children[own]
        order = np.lexsort((labels, parents))
        self.parent, self.label, self.child, self.before = parents[order], labels[order], merged[children[order]], before[children[order]]
        self.first = np.searchsorted(self.parent, np.arange(len(kept) + 1))
        self.width = int(labels.max(initial=0)) + 1
        self.key = self.parent * self.width + self.label

    def arcs(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs that leave the given states, and which state each leaves."""
        return runs(self.first[state], self.first[state + 1] - self.first[state])

    def both(self, p: np.ndarray, i: np.ndarray, q: np.ndarray, j: np.ndarray, rest: int) -> tuple[np.ndarray, ...]:
        """Follow the arcs that two states have in common; ``rest`` symbols are left after them."""
        owner, arc = self.arcs(p)
        wanted = q[owner] * self.width + self.label[arc]
        other = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
        same = self.key[other] == wanted
        owner, arc, other = owner[same], arc[same], other[same]
        return self.alike(self.child[arc], i[owner] + self.before[arc], self.child[other], j[owner] + self.before[other], rest)

    def alike(self, p: np.ndarray, i: np.ndarray, q: np.ndarray, j: np.ndarray, rest: int) -> tuple[np.ndarray, ...]:
        """Pairs of states of which both accept endings of ``rest`` symbols."""
        some = (self.left[p] & self.left[q] & np.uint64(1 << min(rest, 63))) != 0
        return p[some], i[some], q[some], j[some]

    def edited(self, state: np.ndarray, i: np.ndarray, rest: int) -> Iterator[tuple]:
        """The pairs of states that one edit leads to, and what is left after it, from both sides being in one state."""
        owner, arc = self.arcs(state)
        # One symbol more on the right.
        yield self.alike(state[owner], i[owner], self.child[arc], i[owner] + self.before[arc], rest), rest
        # Another symbol on the right: each arc with every later one of its state.
        if rest:
            which, later = runs(arc + 1, self.first[state[owner] + 1] - arc - 1)
            arc, i = arc[which], i[owner[which]]
            yield self.alike(self.child[arc], i + self.before[arc], self.child[later], i + self.before[later], rest - 1), rest - 1

    def near_pairs(self, length: int, at_once: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ranks of all pairs of words of one group that differ by one edit, some of them twice.

        The shorter word of a pair has ``length`` symbols after its group, the other as many or one more.
        """
        _, arc = self.arcs(np.array([self.initial]))
        waiting = [(self.child[arc], self.before[arc], length)]
        while waiting:
            state, i, rest = waiting.pop()
            if len(state) > at_once:
                waiting.append((state[at_once:], i[at_once:], rest))
                state, i = state[:at_once], i[:at_once]
            for pairs, left in self.edited(state, i, rest):
                while left and len(pairs[0]):
                    left -= 1
                    pairs = self.both(*pairs, left)
                if len(pairs[0]):
                    yield pairs[1], pairs[3]
            owner, arc = self.arcs(state)
            if rest and len(arc):
                waiting.append((self.child[arc], i[owner] + self.before[arc], rest - 1))
