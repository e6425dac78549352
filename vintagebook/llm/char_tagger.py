"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Texts are read in windows. Each character gets a tag: outside, or first or
later character of a span of some kind.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_CHARS = 130
PAD = 129
IMPOSSIBLE = -1e4
Span = tuple[int, int, int]  # start, end (exclusive), kind


def char_ids(text: str) -> np.ndarray:
    """Letters without case, one number for all digits, one for all non-ASCII."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.minimum(codes, 128).astype(np.int64)
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[(codes >= 48) & (codes <= 57)] = 48
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """``weights``: for each direction input, recurrent and bias weights; then
    output weights and bias, and transitions. Tag 0 is outside, 1 + 2k the first
    and 2 + 2k a later character of kind k."""
    kinds: int
    hidden: int
    weights: list[np.ndarray]

    @classmethod
    def new(cls, kinds: int, hidden: int, rng: np.random.Generator) -> Tagger:
        tags = 1 + 2 * kinds
        draw = lambda *shape: (rng.normal(size=shape) * shape[0] ** -0.5).astype(np.float32)
        weights = []
        for _ in range(2):
            bias = np.zeros(4 * hidden, np.float32)
            bias[hidden:2 * hidden] = 1  # remember at first
            weights += [draw(N_CHARS, 4 * hidden) * 3, draw(hidden, 4 * hidden), bias]
        return cls(kinds, hidden, weights + [draw(2 * hidden, tags), np.zeros(tags, np.float32),
                                             np.zeros((tags, tags), np.float32)])

    def allowed(self) -> np.ndarray:
        """Added to the transitions: a later character follows its own kind only."""
        tags = 1 + 2 * self.kinds
        wall = np.zeros((tags, tags), np.float32)
        for later in range(2, tags, 2):
            wall[:, later] = IMPOSSIBLE
            wall[[later - 1, later], later] = 0
        return wall

    def _lstm(self, ids: np.ndarray, direction: int, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states (time, row, unit) of ids (time, row), and what the way back needs."""
        into, again, bias = self.weights[3 * direction:3 * direction + 3]
        n, steps = self.hidden, range(len(ids))
        h = c = np.zeros((ids.shape[1], n), np.float32)
        out, kept = np.empty((*ids.shape, n), np.float32), []
        for t in reversed(steps) if direction else steps:
            z = into[ids[t]] + h @ again + bias
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])  # input, forget, output
            last_h, last_c = h, c
            c = gates[:, n:2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            h = out[t] = gates[:, 2 * n:] * squashed
            if keep:
                kept.append((t, gates, new, last_h, last_c, squashed))
        return out, kept

    def emissions(self, ids: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._lstm(ids, d, False)[0] for d in (0, 1)], axis=2)
        return states @ self.weights[6] + self.weights[7]

    def gradients(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of ``tags`` (time, row), and its gradients."""
        n, rows = self.hidden, ids.shape[1]
        runs = [self._lstm(ids, d, True) for d in (0, 1)]
        states = np.concatenate([r[0] for r in runs], axis=2)
        scores = states @ self.weights[6] + self.weights[7]
        scores[0, :, 2::2] += IMPOSSIBLE  # no window begins inside a span
        move = self.weights[8] + self.allowed()

        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, len(ids)):
            ahead[t] = scores[t] + _logsumexp(ahead[t - 1][:, :, None] + move, 1)
        for t in range(len(ids) - 2, -1, -1):
            back[t] = _logsumexp(move + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[-1], 1)
        at = np.arange(rows)
        truth = sum(scores[t, at, tags[t]] for t in range(len(ids))) + move[tags[:-1], tags[1:]].sum(axis=0)

        d_scores = np.exp(ahead + back - total[:, None])
        d_move = np.zeros_like(move)
        for t in range(len(ids)):
            if t:
                d_move += np.exp(ahead[t - 1][:, :, None] + move + (scores[t] + back[t])[:, None, :]
                                 - total[:, None, None]).sum(axis=0)
            d_scores[t, at, tags[t]] -= 1
        np.subtract.at(d_move, (tags[:-1], tags[1:]), 1)
        d_scores, d_move = d_scores / rows, d_move / rows

        grads = []
        d_states = d_scores @ self.weights[6].T
        for d in (0, 1):
            into, again, bias = (np.zeros_like(w) for w in self.weights[3 * d:3 * d + 3])
            recurrent = self.weights[3 * d + 1]
            d_h = d_c = np.zeros((rows, n), np.float32)
            for t, gates, new, last_h, last_c, squashed in reversed(runs[d][1]):
                i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
                d_h = d_h + d_states[t][:, d * n:(d + 1) * n]
                d_c = d_c + d_h * o * (1 - squashed ** 2)
                d_z = np.concatenate([d_c * new * i * (1 - i), d_c * last_c * f * (1 - f),
                                      d_h * squashed * o * (1 - o), d_c * i * (1 - new ** 2)], axis=1)
                np.add.at(into, ids[t], d_z)
                again += last_h.T @ d_z
                bias += d_z.sum(axis=0)
                d_h, d_c = d_z @ recurrent.T, d_c * f
            grads += [into, again, bias]
        flat = states.reshape(-1, 2 * n)
        grads += [flat.T @ d_scores.reshape(len(flat), -1), d_scores.sum(axis=(0, 1)), d_move]
        return float((total - truth).mean()), grads

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The likeliest tags (time, row), by Viterbi's algorithm."""
        scores = self.emissions(ids)
        scores[0, :, 2::2] += IMPOSSIBLE
        move = self.weights[8] + self.allowed()
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(ids)):
            ways = best[:, :, None] + move
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags, at = np.empty(ids.shape, np.int8), np.arange(ids.shape[1])
        tags[-1] = best.argmax(axis=1)
        for t in range(len(ids) - 1, 0, -1):
            tags[t - 1] = came[t, at, tags[t]]
        return tags


def fit(examples: list[tuple[str, list[Span]]], kinds: int, hidden: int = 24, passes: int = 6,
        batch: int = 32, rate: float = 0.01, seed: int = 5) -> Tagger:
    """Train on texts of about one length with their labelled spans (Adam)."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.new(kinds, hidden, rng)
    length = max(len(text) for text, _ in examples)
    ids = np.full((length, len(examples)), PAD, np.int64)
    tags = np.zeros((length, len(examples)), np.int64)
    for row, (text, spans) in enumerate(examples):
        ids[:len(text), row] = char_ids(text)
        for start, end, kind in spans:
            tags[start:end, row] = 2 + 2 * kind
            tags[start, row] = 1 + 2 * kind
    first, second = ([np.zeros_like(w) for w in tagger.weights] for _ in range(2))
    step = 0
    steps = passes * -(-len(examples) // batch)
    for _ in range(passes):
        order = rng.permutation(len(examples))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            _, grads = tagger.gradients(ids[:, rows], tags[:, rows])
            size = float(np.sqrt(sum(float((g ** 2).sum()) for g in grads)))
            step += 1
            speed = rate * (1 - step / (steps + 1))
            for w, g, a, b in zip(tagger.weights, grads, first, second):
                g = g * min(1.0, 5 / max(size, 1e-9))
                a += 0.1 * (g - a)
                b += 0.01 * (g ** 2 - b)
                w -= speed * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
    return tagger


def tagged_spans(tags: np.ndarray) -> list[Span]:
    """Spans of one window's tags."""
    spans, start = [], None
    for i, tag in enumerate([*tags.tolist(), 0]):
        if start is not None and (tag == 0 or tag % 2):
            spans.append((start, i, (tags[start] - 1) // 2))
            start = None
        if tag % 2:
            start = i
    return [(a, b, int(k)) for a, b, k in spans]


def reconcile(spans: list[tuple[int, int, int, bool, bool]]) -> list[Span]:
    """One set of spans from those of overlapping windows.

    Each is ``start, end, kind`` and whether its window's edge cut it on the
    left and right. Pieces of one kind that cuts left overlapping are joined;
    then the spans that don't overlap and together cover most are chosen, where
    a span that is still cut counts half.
    """
    joined: list[list] = []
    for start, end, kind, left, right in sorted(set(spans), key=lambda s: (s[2], s[0], s[1])):
        last = joined[-1] if joined else None
        if last and last[2] == kind and last[4] and left and start < last[1] < end:
            last[1], last[4] = end, right
        else:
            joined.append([start, end, kind, left, right])
    joined.sort(key=lambda s: (s[1], s[0], s[2]))
    ends = [s[1] for s in joined]
    best: list[tuple[float, tuple]] = [(0.0, ())]  # after so many spans: what they cover, and the chain of spans
    for i, (start, end, kind, left, right) in enumerate(joined):
        before = int(np.searchsorted(ends[:i], start, "right"))
        worth = best[before][0] + (end - start) * (0.5 if left or right else 1)
        best.append((worth, ((start, end, kind), best[before][1])) if worth > best[i][0] else best[i])
    chosen, chain = [], best[-1][1]
    while chain:
        span, chain = chain
        chosen.append(span)
    return chosen[::-1]
