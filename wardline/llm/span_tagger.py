"""A character tagger: a bidirectional LSTM under a linear-chain CRF, trained and run in numpy.

Each character is tagged as outside (0), or as the first or a later character of a span of some kind. The
LSTMs read a window of text in both directions and score the tags of each character; the CRF scores neighbouring tags.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Characters per window. Windows start every half window, so a span of up to half a window lies whole in one of them.
WINDOW = 96
_LETTERS = {chr(c): c - 31 for c in range(32, 127)}
_SYMBOLS = 97
Span = tuple[int, int, int]


def encode(text: str) -> np.ndarray:
    """A window of text as symbol numbers. Digits look alike, so do capital and small letters; short windows are filled with spaces."""
    codes = [_LETTERS["0"] if "0" <= c <= "9" else _LETTERS.get(c.lower(), 96 if c.isalpha() else 0 if c > "~" else 1) for c in text]
    return np.array(codes + [_LETTERS[" "]] * (WINDOW - len(codes)), np.int64)


class SpanTagger:
    """Finds spans of ``kinds`` kinds, numbered from 0, in windows of text."""

    def __init__(self, kinds: int, hidden: int = 24, embedding: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.tags = 2 * kinds + 1

        def weights(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {"symbols": weights(_SYMBOLS, embedding) * 3, "score": weights(2 * hidden, self.tags)}
        self.weights["score0"] = np.zeros(self.tags, np.float32)
        self.weights["follow"] = np.zeros((self.tags, self.tags), np.float32)
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": weights(embedding, 4 * hidden), f"{way}_state": weights(hidden, 4 * hidden)}
            self.weights[f"{way}0"] = np.repeat(np.float32([0, 1, 0, 0]), hidden)
        # A later character of a span follows one of the same span only.
        self.allowed = np.ones((self.tags, self.tags), np.float32)
        for later in range(2, self.tags, 2):
            self.allowed[:, later] = 0
            self.allowed[[later - 1, later], later] = 1

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 700, batch: int = 64, rate: float = 0.01, seed: int = 7) -> None:
        """Learn from encoded ``windows`` and the tags of their characters, with Adam."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(len(windows), size=batch)
            slopes = self._slopes(windows[chosen].T, tags[chosen].T)
            norm = np.sqrt(sum(float((s * s).sum()) for s in slopes.values()))
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, slope in slopes.items():
                slope = slope * min(1, 5 / (norm + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope * slope
                update = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] = (self.weights[k] - pace * update).astype(np.float32)

    def decode(self, windows: np.ndarray) -> list[list[tuple[int, int, int, float]]]:
        """The best tagging of each window as (start, end, kind, certainty) spans."""
        scores = self._scores(windows.T)[0]
        certainty = self._chances(scores)[0]
        follow = np.where(self.allowed > 0, self.weights["follow"], -1e9).astype(np.float32)
        best, came_from = scores[0], []
        for score in scores[1:]:
            ways = best[:, :, None] + follow
            came_from.append(ways.argmax(1))
            best = ways.max(1) + score
        path = [best.argmax(1)]
        rows = np.arange(len(windows))
        for source in reversed(came_from):
            path.append(source[rows, path[-1]])
        tags = np.array(path[::-1])
        sure = np.take_along_axis(certainty, tags[:, :, None], 2)[:, :, 0]
        return [_spans(tags[:, i], sure[:, i]) if tags[:, i].any() else [] for i in rows]

    def _lstm(self, inputs: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each step; ``inputs`` has (step, window, feature)."""
        hidden = len(self.weights[f"{way}_state"])
        gates_in = inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}0"]
        half = np.repeat(np.float32([0.5, 0.5, 0.5, 1]), hidden)
        state = cell = np.zeros((inputs.shape[1], hidden), np.float32)
        states, kept = [], []
        for gate_in in gates_in:
            gates = np.tanh((gate_in + state @ self.weights[f"{way}_state"]) * half)
            gates[:, : 3 * hidden] = gates[:, : 3 * hidden] * 0.5 + 0.5  # now logistic
            take, hold, show, new = np.split(gates, 4, axis=1)
            before, cell = cell, hold * cell + take * new
            shown = np.tanh(cell)
            kept.append((take, hold, show, new, before, shown, state))
            state = show * shown
            states.append(state)
        return np.array(states), kept

    def _lstm_slopes(self, inputs: np.ndarray, kept: list, slope: np.ndarray, way: str) -> tuple[np.ndarray, dict]:
        onward = np.zeros_like(slope[0])
        cell_onward = np.zeros_like(slope[0])
        gate_slopes = [None] * len(kept)
        for t in reversed(range(len(kept))):
            take, hold, show, new, before, shown, _ = kept[t]
            state = slope[t] + onward
            cell = state * show * (1 - shown * shown) + cell_onward
            parts = cell * new * take * (1 - take), cell * before * hold * (1 - hold), state * shown * show * (1 - show), cell * take * (1 - new * new)
            gate_slopes[t] = np.concatenate(parts, 1)
            cell_onward = cell * hold
            onward = gate_slopes[t] @ self.weights[f"{way}_state"].T
        gates = np.array(gate_slopes)
        states = np.array([step[6] for step in kept])
        found = {f"{way}_in": np.tensordot(inputs, gates, ((0, 1), (0, 1))), f"{way}_state": np.tensordot(states, gates, ((0, 1), (0, 1)))}
        found[f"{way}0"] = gates.sum((0, 1))
        return gates @ self.weights[f"{way}_in"].T, found

    def _scores(self, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
        inputs = self.weights["symbols"][symbols]
        ahead, kept_ahead = self._lstm(inputs, "ahead")
        back, kept_back = self._lstm(inputs[::-1], "back")
        states = np.concatenate([ahead, back[::-1]], 2)
        return states @ self.weights["score"] + self.weights["score0"], (inputs, states, kept_ahead, kept_back)

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each tag at each character, and the expected number of each pair of neighbours."""
        follow = np.exp(self.weights["follow"]) * self.allowed
        here = np.exp(scores - scores.max(2, keepdims=True))
        left, right = np.empty_like(here), np.ones_like(here)
        left[0] = here[0]
        for t in range(1, len(here)):
            left[t] = (left[t - 1] / left[t - 1].sum(1, keepdims=True)) @ follow * here[t]
        for t in range(len(here) - 2, -1, -1):
            onward = (here[t + 1] * right[t + 1]) @ follow.T
            right[t] = onward / onward.sum(1, keepdims=True)
        chances = left * right
        chances /= chances.sum(2, keepdims=True)
        start, end = left[:-1], here[1:] * right[1:]
        total = np.einsum("tni,ij,tnj->tn", start, follow, end, optimize=True)[:, :, None]
        return chances, np.einsum("tni,tnj->ij", start / total, end, optimize=True) * follow

    def _slopes(self, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """How the loss per window, the negative log-likelihood of ``tags``, changes with each weight."""
        scores, (inputs, states, kept_ahead, kept_back) = self._scores(symbols)
        chances, pairs = self._chances(scores)
        wrong = (chances - np.eye(self.tags, dtype=np.float32)[tags]) / tags.shape[1]
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        found = {"follow": pairs / tags.shape[1], "score": np.tensordot(states, wrong, ((0, 1), (0, 1))), "score0": wrong.sum((0, 1))}
        ahead, back = np.split(wrong @ self.weights["score"].T, 2, axis=2)
        from_ahead, slopes = self._lstm_slopes(inputs, kept_ahead, ahead, "ahead")
        from_back, more = self._lstm_slopes(inputs[::-1], kept_back, back[::-1], "back")
        found |= slopes | more
        found["symbols"] = np.zeros_like(self.weights["symbols"])
        np.add.at(found["symbols"], symbols, from_ahead + from_back[::-1])
        return found


def tag_characters(spans: Sequence[Span], length: int = WINDOW) -> np.ndarray:
    """Tags of a window's characters from its (start, end, kind) spans, which may stick out."""
    tags = np.zeros(length, np.int64)
    for start, end, kind in spans:
        tags[max(0, start) : max(0, end)] = 2 * kind + 2
        if 0 <= start < length:
            tags[start] = 2 * kind + 1
    return tags


def _spans(tags: np.ndarray, certainty: np.ndarray) -> list[tuple[int, int, int, float]]:
    """(start, end, kind, mean certainty) of each span in a window's tags."""
    kinds = (tags + 1) // 2
    new = np.flatnonzero((tags % 2 == 1) | (np.diff(kinds, prepend=0) != 0))
    ends = [*new[1:], len(tags)]
    return [
        (int(start), int(end), int(kinds[start]) - 1, float(certainty[start:end].mean())) for start, end in zip(new, ends) if kinds[start]
    ]
