"""A character tagger: bidirectional LSTM with CRF transitions, in NumPy.

All steps work on a batch of windows at once, so the Python loop runs over the
characters of a window only.
"""

from __future__ import annotations

import numpy as np


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharacterTagger:
    """Scores a tag for every character and decodes the best sequence of tags."""

    def __init__(self, symbols: int, tags: int, embedding: int = 12, hidden: int = 16, seed: int = 3) -> None:
        draw = np.random.default_rng(seed).normal
        self.hidden = hidden
        self.weights = {"embedding": draw(0, 0.3, (symbols, embedding)), "out": draw(0, 0.2, (2 * hidden, tags))}
        self.weights |= {"out_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for side in ("ahead", "back"):
            self.weights[side] = draw(0, (embedding + hidden) ** -0.5, (embedding + hidden, 4 * hidden))
            self.weights[side + "_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # remember at first
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _run(self, side: str, inputs: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (steps, batch, hidden) of one direction; ``keep`` collects what training needs."""
        w, bias, h = self.weights[side], self.weights[side + "_bias"], self.hidden
        state = cell = np.zeros((inputs.shape[1], h), dtype=np.float32)
        out = np.zeros((*inputs.shape[:2], h), dtype=np.float32)
        steps = range(len(inputs)) if side == "ahead" else range(len(inputs) - 1, -1, -1)
        for t in steps:
            joined = np.concatenate([inputs[t], state], axis=1)
            gates = joined @ w + bias
            gates[:, : 3 * h] = _logistic(gates[:, : 3 * h])
            gates[:, 3 * h :] = np.tanh(gates[:, 3 * h :])
            before, cell = cell, gates[:, h : 2 * h] * cell + gates[:, :h] * gates[:, 3 * h :]
            shown = np.tanh(cell)
            state = out[t] = gates[:, 2 * h : 3 * h] * shown
            if keep is not None:
                keep.append((t, joined, gates, before, shown))
        return out

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Tag scores (batch, length, tags) of windows given as symbol numbers (batch, length)."""
        inputs = self.weights["embedding"][symbols.T]
        both = np.concatenate([self._run("ahead", inputs), self._run("back", inputs)], axis=2)
        return (both @ self.weights["out"] + self.weights["out_bias"]).transpose(1, 0, 2)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence for tag scores (length, tags)."""
        moves = self.weights["moves"]
        best, origin = scores[0], np.zeros(scores.shape, dtype=np.int64)
        for t in range(1, len(scores)):
            options = best[:, None] + moves
            origin[t] = options.argmax(axis=0)
            best = options.max(axis=0) + scores[t]
        tags = np.zeros(len(scores), dtype=np.int64)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = origin[t, tags[t]]
        return tags

    def _crf_slopes(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the negative log-likelihood by scores (steps, batch, tags) and by transitions."""
        moves, steps = self.weights["moves"], len(scores)
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        by_score = np.exp(ahead + back - total[:, None])
        pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]
        by_move = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(by_move, (tags[:-1], tags[1:]), 1)
        at = np.indices(tags.shape)
        by_score[at[0], at[1], tags] -= 1
        return by_score, by_move

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of a batch (batch, length) of windows and tags."""
        w, h = self.weights, self.hidden
        inputs = w["embedding"][symbols.T]
        kept: dict[str, list] = {"ahead": [], "back": []}
        states = {side: self._run(side, inputs, kept[side]) for side in kept}
        both = np.concatenate([states["ahead"], states["back"]], axis=2)
        by_score, by_move = self._crf_slopes(both @ w["out"] + w["out_bias"], tags.T)
        found = {"moves": by_move, "out": np.einsum("tbh,tbk->hk", both, by_score), "out_bias": by_score.sum(axis=(0, 1))}
        by_state = by_score @ w["out"].T
        by_input = np.zeros_like(inputs)
        for n, side in enumerate(kept):
            by_weight, by_bias = np.zeros_like(w[side]), np.zeros_like(w[side + "_bias"])
            later = by_cell = np.zeros((inputs.shape[1], h), dtype=np.float32)
            for t, joined, gates, before, shown in reversed(kept[side]):
                enter, forget, show, new = (gates[:, k * h : (k + 1) * h] for k in range(4))
                by_out = by_state[t][:, n * h : (n + 1) * h] + later
                by_cell = by_cell + by_out * show * (1 - shown**2)
                slopes = np.concatenate(
                    [
                        by_cell * new * enter * (1 - enter),
                        by_cell * before * forget * (1 - forget),
                        by_out * shown * show * (1 - show),
                        by_cell * enter * (1 - new**2),
                    ],
                    axis=1,
                )
                by_weight += joined.T @ slopes
                by_bias += slopes.sum(axis=0)
                by_joined = slopes @ w[side].T
                by_input[t] += by_joined[:, :-h]
                later, by_cell = by_joined[:, -h:], by_cell * forget
            found |= {side: by_weight, side + "_bias": by_bias}
        found["embedding"] = np.zeros_like(w["embedding"])
        np.add.at(found["embedding"], symbols.T, by_input)
        return {name: g / len(symbols) for name, g in found.items()}

    def train(self, symbols: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.01) -> None:
        """Fit all weights by Adam on random batches of labelled windows."""
        pick = np.random.default_rng(5)
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = pick.integers(0, len(symbols), batch)
            for name, g in self.gradients(symbols[rows], tags[rows]).items():
                g = np.clip(g, -5, 5)
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g**2 - second[name])
                change = (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= np.float32(rate * (1 - step / (steps + 1))) * change.astype(np.float32)
