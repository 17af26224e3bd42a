"""A character tagger: a bidirectional LSTM whose outputs a CRF decodes, in numpy.

All windows of a batch advance together, one character at a time. The model is small
enough to be trained on the driver from some thousand windows and sent to all tasks.
"""

from __future__ import annotations

import numpy as np

#: Characters with an own number: printable ASCII; others are told apart as letters, space or neither.
SYMBOLS = 99


def symbols(text: str) -> np.ndarray:
    """A number from 1 for each character; 0 is for places beyond the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ascii_ = (codes >= 32) & (codes < 127)
    return np.where(ascii_, codes - 28, np.where(codes < 32, 1, np.where(codes < 0x2000, 2, 3))).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Tags from 0 to ``tags`` - 1 for each character of equally long windows."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 3):
        random = np.random.default_rng(seed)
        make = lambda *shape, scale=0.2: random.normal(0, scale, shape).astype(np.float32)
        self.hidden, self.tags = hidden, tags
        self.p = {"out": make(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32), "start": np.zeros(tags, np.float32)}
        for side in "fb":
            self.p[f"in_{side}"] = make(SYMBOLS, 4 * hidden)
            self.p[f"in_{side}"][:, hidden : 2 * hidden] += 1  # remember, at first
            self.p[f"on_{side}"] = make(hidden, 4 * hidden)

    def _run(self, windows: np.ndarray, side: str, kept: list | None) -> np.ndarray:
        """Hidden states over time (time, window, hidden); ``kept`` gets what training needs."""
        n, h = self.hidden, np.zeros((len(windows), self.hidden), np.float32)
        c, on = h, self.p[f"on_{side}"]
        given = self.p[f"in_{side}"][windows.T]
        out = np.empty((windows.shape[1], len(windows), n), np.float32)
        for t in range(windows.shape[1]) if side == "f" else reversed(range(windows.shape[1])):
            gates = given[t] + h @ on
            ifo = _sigmoid(gates[:, : 3 * n])
            g, before, h_before = np.tanh(gates[:, 3 * n :]), c, h
            c = ifo[:, n : 2 * n] * c + ifo[:, :n] * g
            squashed = np.tanh(c)
            h = out[t] = ifo[:, 2 * n :] * squashed
            if kept is not None:
                kept.append((t, ifo, g, before, squashed, h_before))
        return out

    def _scores(self, windows: np.ndarray, kept: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self._run(windows, side, None if kept is None else kept.setdefault(side, [])) for side in "fb"], axis=2)
        return states @ self.p["out"] + self.p["bias"], states

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most likely sequence of tags of each window."""
        scores, _ = self._scores(windows)
        best, back = self.p["start"] + scores[0], []
        for s in scores[1:]:
            ways = best[:, :, None] + self.p["moves"]
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + s
        tags = np.empty(windows.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        each = np.arange(len(windows))
        for t in reversed(range(len(back))):
            tags[:, t] = back[t][each, tags[:, t + 1]]
        return tags

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of ``tags``."""
        kept: dict = {}
        scores, states = self._scores(windows, kept)
        length, n, _ = scores.shape
        moves = self.p["moves"]
        ahead = np.empty_like(scores)
        ahead[0] = self.p["start"] + scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        total = _log_sum(ahead[-1], 1)[:, None]
        behind = np.zeros_like(scores)
        d_moves = np.zeros_like(moves)
        for t in reversed(range(length - 1)):
            after = behind[t + 1] + scores[t + 1]
            behind[t] = _log_sum(moves + after[:, None, :], 2)
            d_moves += np.exp(ahead[t][:, :, None] + moves + (after - total)[:, None, :]).sum(axis=0)
        d_scores = np.exp(ahead + behind - total)
        each = np.arange(n)
        for t in range(length):
            d_scores[t, each, tags[:, t]] -= 1
        np.subtract.at(d_moves, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        grads = {"moves": d_moves, "start": d_scores[0].sum(axis=0), "bias": d_scores.sum(axis=(0, 1)), "out": np.tensordot(states, d_scores, ((0, 1), (0, 1)))}
        d_states = d_scores @ self.p["out"].T
        h = self.hidden
        for k, side in enumerate("fb"):
            on = self.p[f"on_{side}"]
            d_in, d_on = np.zeros_like(self.p[f"in_{side}"]), np.zeros_like(on)
            d_h = d_c = np.zeros((n, h), np.float32)
            for t, ifo, g, before, squashed, h_before in reversed(kept[side]):
                i, f, o = ifo[:, :h], ifo[:, h : 2 * h], ifo[:, 2 * h :]
                d_h = d_h + d_states[t][:, k * h : (k + 1) * h]
                d_c = d_c + d_h * o * (1 - squashed**2)
                d_gates = np.hstack([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)])
                np.add.at(d_in, windows[:, t], d_gates)
                d_on += h_before.T @ d_gates
                d_h, d_c = d_gates @ on.T, d_c * f
            grads |= {f"in_{side}": d_in, f"on_{side}": d_on}
        return {name: g / n for name, g in grads.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02, seed: int = 5) -> Tagger:
        """Adam with a falling rate over random batches; equal input gives equal models."""
        random = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            pick = random.integers(0, len(windows), batch)
            grads = self._gradients(windows[pick], tags[pick])
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            now = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for k, g in grads.items():
                g = g * min(1.0, 5.0 / (norm + 1e-9))
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= (now * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
        return self
