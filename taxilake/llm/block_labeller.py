"""A bidirectional LSTM in numpy that labels every block of a sequence."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def lay(pages: list[np.ndarray], backward: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths as one array (step, page, feature) and a mask of real steps."""
    steps = max(len(p) for p in pages)
    out = np.zeros((steps, len(pages), *pages[0].shape[1:]), np.float32)
    mask = np.zeros((steps, len(pages), 1), np.float32)
    for k, page in enumerate(pages):
        out[: len(page), k] = page[::-1] if backward else page
        mask[: len(page), k] = 1
    return out, mask


class Lstm:
    """One direction. Gates stand side by side: input, forget, output, candidate."""

    def __init__(self, width: int, hidden: int, random: np.random.Generator):
        self.hidden = hidden
        self.weights = [
            (random.standard_normal((width, 4 * hidden)) / np.sqrt(width)).astype(np.float32),
            (random.standard_normal((hidden, 4 * hidden)) / np.sqrt(hidden)).astype(np.float32),
        ]
        self.weights[0][-1, hidden : 2 * hidden] += 1  # the last feature is always 1: remember at first

    def forward(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        into, across = self.weights
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        given, out, trace = x @ into, np.empty((*x.shape[:2], self.hidden), np.float32), []
        for t in range(len(x)):
            gates = given[t] + h @ across
            i, f, o = np.split(sigmoid(gates[:, : 3 * self.hidden]), 3, axis=1)
            g = np.tanh(gates[:, 3 * self.hidden :])
            before, c_before = h, c
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            if keep:
                trace.append((before, c_before, c, i, f, o, g))
        return out, trace

    def backward(self, x: np.ndarray, trace: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weight matrices, given those of the outputs."""
        into, across = self.weights
        d_across = np.zeros_like(across)
        d_gates = np.empty((*x.shape[:2], 4 * self.hidden), np.float32)
        dh = dc = np.zeros((x.shape[1], self.hidden), np.float32)
        for t in range(len(x) - 1, -1, -1):
            before, c_before, c, i, f, o, g = trace[t]
            dh = dh + d_out[t]
            tanh = np.tanh(c)
            dc = dc + dh * o * (1 - tanh**2)
            parts = (dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2))
            d_gates[t] = np.concatenate(parts, 1)
            d_across += before.T @ d_gates[t]
            dh, dc = d_gates[t] @ across.T, dc * f
        return [np.tensordot(x, d_gates, ((0, 1), (0, 1))), d_across]


class BlockLabeller:
    """Reads a page in both directions and gives each block the probability of being wanted."""

    def __init__(self, width: int, hidden: int = 16, seed: int = 1):
        random = np.random.default_rng(seed)
        self.sides = [Lstm(width, hidden, random), Lstm(width, hidden, random)]
        self.top = (random.standard_normal((2 * hidden, 1)) / np.sqrt(2 * hidden)).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 2) -> BlockLabeller:
        """Adam on the cross entropy of all blocks."""
        random, step = np.random.default_rng(seed), 0
        weights = [*self.sides[0].weights, *self.sides[1].weights, self.top, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for _ in range(epochs):
            order = random.permutation(len(pages))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                step += 1
                for w, (m, v), d in zip(weights, moments, self._gradients([pages[k] for k in own], [labels[k] for k in own]), strict=True):
                    d = np.clip(d, -1, 1)
                    m += 0.1 * (d - m)
                    v += 0.001 * (d * d - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        hidden, runs, joined = self.sides[0].hidden, [], []
        for side, back in zip(self.sides, (False, True), strict=True):
            x, _ = lay(pages, back)
            out, trace = side.forward(x, keep=True)
            runs.append((x, trace, out.shape))
            joined.append([o[::-1] if back else o for o in (out[: len(p), k] for k, p in enumerate(pages))])
        states = [np.concatenate(both, 1) for both in zip(*joined, strict=True)]
        total = sum(len(p) for p in pages)
        errors = [(sigmoid(s @ self.top + self.bias) - y[:, None]) / total for s, y in zip(states, labels, strict=True)]
        found = []
        for side, back, (x, trace, shape) in zip(self.sides, (False, True), runs, strict=True):
            d_out = np.zeros(shape, np.float32)
            top = self.top[hidden:] if back else self.top[:hidden]
            for k, error in enumerate(errors):
                d_out[: len(error), k] = (error[::-1] if back else error) @ top.T
            found += side.backward(x, trace, d_out)
        d_top = sum(s.T @ e for s, e in zip(states, errors, strict=True))
        return [*found, d_top, sum(e.sum(0) for e in errors)]

    def predict(self, pages: list[np.ndarray], chunk: int = 256) -> list[np.ndarray]:
        """The probability of every block; pages of like length are read together."""
        out: list[np.ndarray] = [np.empty(0, np.float32)] * len(pages)
        order = [k for k in np.argsort([len(p) for p in pages], kind="stable") if len(pages[k])]
        for at in range(0, len(order), chunk):
            own = order[at : at + chunk]
            some = [pages[k] for k in own]
            ahead = self.sides[0].forward(lay(some)[0])[0]
            back = self.sides[1].forward(lay(some, True)[0])[0]
            for j, k in enumerate(own):
                n = len(pages[k])
                out[k] = sigmoid(np.concatenate([ahead[:n, j], back[:n, j][::-1]], 1) @ self.top + self.bias)[:, 0]
        return out
