"""A small character tagger in numpy: a bidirectional LSTM with a conditional random field on top.

It reads ASCII characters one by one; all others count as one symbol. Many
windows of text are handled side by side, so a character costs a fraction of a
microsecond. Longer texts are cut into overlapping windows, each is decoded, and every
character takes the tag from the window that shows most of its surroundings;
spans are then built from the tags of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SYMBOLS = 130  # 0 pads, 1 to 128 are ASCII, 129 is any other character
#: Characters per window, and how many of them two neighbouring windows share.
WINDOW, SHARED = 384, 48
#: Windows decoded side by side.
SIDE_BY_SIDE = 2048


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.minimum(codes + 1, SYMBOLS - 1).astype(np.int16)


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols by position and window, text of each window, its first character)."""
    coded = [symbols(x) for x in texts]
    step = WINDOW - SHARED
    counts = [max(1, -(-(len(x) - SHARED) // step)) for x in coded]
    owner = np.repeat(np.arange(len(texts)), counts)
    start = np.concatenate([np.arange(n) * step for n in counts]) if texts else np.zeros(0, np.int64)
    out = np.zeros((len(owner), WINDOW), dtype=np.int16)
    for row, (k, a) in enumerate(zip(owner.tolist(), start.tolist())):
        piece = coded[k][a : a + WINDOW]
        out[row, : len(piece)] = piece
    return np.ascontiguousarray(out.T), owner, start


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class CharTagger:
    """Weights by name. Tag 0 is outside; the first three gates hold half their input, so one tanh serves all four."""

    tags: list[str]
    w: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: list[str], hidden: int = 8, seed: int = 0) -> CharTagger:
        rng = np.random.default_rng(seed)

        def draw(*shape: int, size: float = 0.3) -> np.ndarray:
            return rng.normal(0, size, shape).astype(np.float32)

        n = len(tags)
        w = {"out_bias": np.zeros(n, np.float32), "moves": np.eye(n, dtype=np.float32), "first": np.zeros(n, np.float32)}
        for way in ("ahead", "back"):
            w |= {f"{way}_in": draw(4, SYMBOLS, hidden), f"{way}_own": draw(4, hidden, hidden), f"{way}_out": draw(hidden, n)}
            w[f"{way}_in"][1] += 0.5  # remember at first
        return cls(tags, w)._deaf_to_padding()

    def _deaf_to_padding(self) -> CharTagger:
        """Shut the input gate for padding: the state stays zero before a text, however much padding there is."""
        for way in ("ahead", "back"):
            self.w[f"{way}_in"][0, 0] = -30
        return self

    def _run(self, x: np.ndarray, way: str, scores: np.ndarray, trace: list | None = None) -> None:
        """Add the scores by position, tag and window from one direction; ``trace`` takes what learning needs."""
        table, own, to_tags = (self.w[f"{way}_{k}"] for k in ("in", "own", "out"))
        half = np.float32(0.5)
        own, to_tags = own * half, np.ascontiguousarray(to_tags.T) * half  # as h below is twice the state
        cells = (x.shape[1], own.shape[1])
        h, c, seen, new = (np.zeros(cells, np.float32) for _ in range(4))
        gates, from_h = np.empty((4, *cells), np.float32), np.empty((4, *cells), np.float32)
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            np.take(table, x[t], axis=1, out=gates, mode="clip")
            np.matmul(h, own, out=from_h)
            np.add(gates, from_h, out=gates)
            np.tanh(gates, out=gates)
            if trace is not None:
                trace.append([t, h * half, c.copy(), gates.copy()])
            gates[:3] += 1
            c *= gates[1]
            np.multiply(gates[0], gates[3], out=new)
            c += new
            c *= half
            np.tanh(c, out=seen)
            np.multiply(gates[2], seen, out=h)
            if trace is not None:
                trace[-1].append(seen.copy())
            scores[t] += to_tags @ h.T

    def scores(self, x: np.ndarray, traces: dict[str, list] | None = None) -> np.ndarray:
        """How well each tag fits, by position, tag and window."""
        out = np.empty((len(x), len(self.tags), x.shape[1]), np.float32)
        out[:] = self.w["out_bias"][:, None]
        for way in ("ahead", "back"):
            self._run(x, way, out, None if traces is None else traces[way])
        out[:, 0] += (x == 0) * np.float32(20)  # outside the text
        return out

    # -- learning ----------------------------------------------------------

    def _chain_change(self, scores: np.ndarray, gold: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """How the log-likelihood of the gold tags changes with the scores and with the chain's own weights."""
        n, width, kinds = scores.shape
        moves, forward, backward = self.w["moves"], np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0] + self.w["first"]
        for t in range(1, n):
            forward[t] = scores[t] + _lse(forward[t - 1][:, :, None] + moves, 1)
        for t in range(n - 2, -1, -1):
            backward[t] = _lse(moves + (scores[t + 1] + backward[t + 1])[:, None], 2)
        total = _lse(forward[-1], 1)
        change = np.eye(kinds, dtype=np.float32)[gold] - np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[:-1, :, :, None] + moves + (scores[1:] + backward[1:])[:, :, None] - total[:, None, None])
        pairs = -pairs.sum(axis=(0, 1))
        np.add.at(pairs, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        return change * mask[..., None], {"moves": pairs / n, "first": change[0].sum(axis=0) / n}

    def _direction_change(self, x: np.ndarray, way: str, trace: list, change: np.ndarray) -> dict[str, np.ndarray]:
        own, to_tags = self.w[f"{way}_own"], self.w[f"{way}_out"]
        d_own, d_out = np.zeros_like(own), np.zeros_like(to_tags)
        d_gates = np.empty((4, *x.shape, own.shape[1]), np.float32)
        dh = dc = np.zeros((x.shape[1], own.shape[1]), np.float32)
        for t, before_h, before_c, gates, seen in reversed(trace):
            share = gates[:3] * np.float32(0.5) + np.float32(0.5)
            d_out += (share[2] * seen).T @ change[t]
            dh = dh + change[t] @ to_tags.T
            dc = dc + dh * share[2] * (1 - seen * seen)
            d = d_gates[:, t]
            d[0], d[1], d[2], d[3] = dc * gates[3] * 0.5, dc * before_c * 0.5, dh * seen * 0.5, dc * share[0]
            d *= 1 - gates * gates
            d_own += before_h.T @ d
            dh = (d @ own.transpose(0, 2, 1)).sum(axis=0)
            dc = dc * share[1]
        one = np.zeros((SYMBOLS, x.size), np.float32)
        one[x.ravel(), np.arange(x.size)] = 1
        return {f"{way}_in": one @ d_gates.reshape(4, x.size, -1), f"{way}_own": d_own, f"{way}_out": d_out}

    def fit(self, texts: list[str], tags: list[np.ndarray], steps: int = 500, batch: int = 64, rate: float = 0.02) -> CharTagger:
        """Climb the likelihood of tagged texts (no longer than a window) by Adam steps over random batches."""
        size = max(map(len, texts))
        x, gold = np.zeros((size, len(texts)), np.int16), np.zeros((size, len(texts)), np.int64)
        for k, (text, own) in enumerate(zip(texts, tags)):
            x[: len(text), k], gold[: len(text), k] = symbols(text), own
        rng = np.random.default_rng(1)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(texts), batch)
            own, wanted = x[:, pick], gold[:, pick]
            traces: dict[str, list] = {"ahead": [], "back": []}
            scores = self.scores(own, traces).transpose(0, 2, 1)
            change, grown = self._chain_change(scores, wanted, own > 0)
            grown["out_bias"] = change.sum(axis=(0, 1))
            for way, trace in traces.items():
                grown |= self._direction_change(own, way, trace, change)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grown.items():
                g = g / batch
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                self.w[k] += (pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            self._deaf_to_padding()
        return self

    # -- tagging -----------------------------------------------------------

    def best_tags(self, x: np.ndarray) -> np.ndarray:
        """The most likely tags by position and window (Viterbi).

        A tagged run gains its tags' leads over outside and what staying adds, and pays a toll for
        entering and leaving. A window whose gains together can't pay one toll is outside
        throughout; only the others are decoded.
        """
        scores, moves = self.scores(x), self.w["moves"] - self.w["moves"][0, 0]
        out = np.zeros(x.shape, np.int8)
        stay = float(moves[1:, 1:].max())
        enter = np.maximum(moves[0, 1:], self.w["first"][1:] - self.w["first"][0]).max()
        toll = stay - float(enter) - max(0.0, float(moves[1:, 0].max()))
        gains = scores[:, 1:].max(axis=1)
        gains -= scores[:, 0]
        gains += np.float32(stay)
        busy = np.flatnonzero(np.maximum(gains, 0, out=gains).sum(axis=0) > toll)
        if not len(busy):
            return out
        scores = scores[:, :, busy].transpose(0, 2, 1)
        best, back = scores[0] + self.w["first"], np.zeros(scores.shape, np.int8)
        for t in range(1, len(x)):
            paths = best[:, :, None] + moves
            back[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[t]
        tag, rows = best.argmax(axis=1), np.arange(len(busy))
        for t in range(len(x) - 1, -1, -1):
            out[t, busy] = tag
            tag = back[t, rows, tag]
        return out

    def spans(self, texts: list[str]) -> Iterator[tuple[int, int, int, str]]:
        """(text, start, end, tag) of the tagged spans of whole texts, in order."""
        x, owner, start = windows(texts)
        tags = np.zeros(x.shape, np.int8)
        length = (x > 0).sum(axis=0)
        by_length = np.argsort(-length, kind="stable")
        for a in range(0, len(by_length), SIDE_BY_SIDE):
            some = by_length[a : a + SIDE_BY_SIDE]
            steps = max(1, int(length[some[0]]))
            tags[:steps, some] = self.best_tags(x[:steps, some])
        tagged = np.unique(owner[(tags != 0).any(axis=0)])
        for k in tagged.tolist():
            whole = np.zeros(len(texts[k]) + 2, np.int8)  # one place more at each end
            for w in np.flatnonzero(owner == k).tolist():
                low = int(start[w]) and SHARED // 2
                piece = tags[low:, w][: max(0, len(texts[k]) - int(start[w]) - low)]
                whole[1 + start[w] + low :][: len(piece)] = piece
            edges = np.flatnonzero(np.diff(whole)).tolist()
            for a, b in zip(edges, edges[1:]):
                if whole[a + 1]:
                    yield k, a, b, self.tags[whole[a + 1]]
