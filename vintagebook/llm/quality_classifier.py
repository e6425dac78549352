"""Text quality from a naive Bayes support vector machine.

A text is a set of n-gram indicators: its words, and runs of up to three word
shapes (``Ab*`` for ``Word***``; a word that repeats the one before has a shape
of its own). Indicators are scaled by how much likelier they are in good texts
than in bad ones; on these a linear model with hinge loss is fitted by dual
coordinate descent. A logistic curve, fitted on rows that the model hasn't
seen, turns its margin into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vintagebook.llm.common import Remembered, id_and_text, python_ready, sample_by_id, slices, text_bytes

BUCKETS = 1 << 18
TRAINING_ROWS = 8000
SHAPES = bytes(97 if 97 <= c <= 122 or c >= 128 else 65 if 65 <= c <= 90 else 57 if 48 <= c <= 57 else c
               for c in range(256))
SAME_WORD = 0x5A5A5A5A
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Features:
    """Texts to sorted, distinct indicator numbers below ``BUCKETS``."""

    def __init__(self) -> None:
        self.known = Remembered(self._hashes)
        self.shapes = Remembered(lambda kinds: xxh64_intdigest(re.sub(rb"(.)\1+", rb"\1", kinds, flags=re.S)))

    def _hashes(self, word: bytes) -> bytes:
        """The hashes of a word and of its shape, 8 bytes each."""
        return pack("=QQ", xxh64_intdigest(word.lower()), self.shapes[word.translate(SHAPES)])

    def of(self, text: bytes) -> np.ndarray:
        words, known = text.split(), self.known
        if not words:
            return np.empty(0, np.int32)
        hashes = np.frombuffer(b"".join([known[w] for w in words]), np.uint64).reshape(-1, 2)
        word, shape = hashes[:, 0], hashes[:, 1].copy()
        shape[1:][word[1:] == word[:-1]] = SAME_WORD
        grams, run = [word, shape * _MIX], shape
        for n in (2, 3):
            run = run[:-1] * _MIX + shape[n - 1:]
            grams.append(run * _MIX + np.uint64(n))
        found = np.sort((np.concatenate(grams) >> np.uint64(46)).astype(np.int32))
        return found[np.r_[True, found[1:] != found[:-1]]]


@dataclass(frozen=True)
class Model:
    """``weights`` by indicator; ``slope`` and ``shift`` make a margin a score."""
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, indicators: np.ndarray) -> float:
        """Indicators count in proportion to the root of their number."""
        return float(self.weights[indicators].sum()) / max(1, len(indicators)) ** 0.5 + self.bias

    def score(self, indicators: np.ndarray) -> float:
        z = self.slope * self.margin(indicators) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(rows: list[np.ndarray], good: np.ndarray, penalty: float = 1.0, passes: int = 12, seed: int = 7) -> Model:
    """Fit to indicator sets and their labels; the last fifth of the rows, in a
    shuffled order, sets the logistic curve only."""
    order = np.random.default_rng(seed).permutation(len(rows))
    held = order[:len(rows) // 5]
    used = order[len(rows) // 5:]
    counts = np.ones((2, BUCKETS))
    for i in used:
        counts[int(good[i]), rows[i]] += 1
    both = len(set(good[used])) == 2
    if not both:  # nothing to tell apart: every text gets the share of good rows
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratio = np.log(shares[1] / shares[0])

    w, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    scaled = {i: ratio[rows[i]] / max(1, len(rows[i])) ** 0.5 for i in used}
    square = {i: float(x @ x) + 1 for i, x in scaled.items()}
    sign = np.where(good, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(used):
            x, y = scaled[i], sign[i]
            gradient = y * (float(w[rows[i]] @ x) + bias) - 1
            new = min(max(dual[i] - gradient / square[i], 0.0), penalty)
            if new != dual[i]:
                change = (new - dual[i]) * y
                w[rows[i]] += change * x
                bias += change
                dual[i] = new
    model = Model((w * ratio).astype(np.float32), bias, 1.0, 0.0)
    return Model(model.weights, bias, *_curve(np.array([model.margin(rows[i]) for i in held]), good[held]))


def _curve(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method; smoothed labels
    keep it finite when margins separate the classes."""
    n = len(good), good.sum()
    target = np.where(good, (n[1] + 1) / (n[1] + 2), 1 / (n[0] - n[1] + 2))
    x, at = np.c_[margin, np.ones(len(margin))], np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * (at - [1, 0])
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        at = at - step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return float(at[0]), float(at[1])


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a row is kept from training: one in ``folds``, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == 0


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Fit on labelled documents that aren't held out.

    Of more than ``max_rows`` labels, about so many are used, those with the
    smallest hash of their id; the fit itself is one task. Rows with a null label are
    left out. Without labels of both kinds, the model gives every text the same
    score.
    """
    texts = python_ready(id_and_text(docs, id_col, text_col))
    label = labels.select(labels["doc_id"].alias("its_id"), (labels[label_col] == 1).alias("good")).where("good is not null")
    label = sample_by_id(label.where(~held_out(F.col("its_id"))), max_rows, "its_id")
    chosen = (texts.join(F.broadcast(label), F.col("doc_id") == F.col("its_id"))  # at most 2 * max_rows short rows
              .repartition(1).sortWithinPartitions("doc_id", "good", F.xxhash64("text")).select("text", "good"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, rows, good = Features(), [], []
        for batch in slices(batches):
            rows += [features.of(t) for t in text_bytes(batch)]
            good += batch.column("good").to_pylist()
        m = fit(rows, np.array(good, bool))
        yield pa.RecordBatch.from_pydict({"weights": pa.array([m.weights.tobytes()], pa.binary()), "bias": [m.bias],
                                          "slope": [m.slope], "shift": [m.shift]})

    row = chosen.mapInArrow(run, "weights binary, bias double, slope double, shift double").first()
    if row is None:  # no labelled document, so no task ran
        return fit([], np.array([], bool))
    return Model(np.frombuffer(row["weights"], np.float32), row["bias"], row["slope"], row["shift"])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row; the score nears 1 for good texts.

    A null text is scored as an empty one. Repeated rows give a row each; an
    empty table gives an empty result.
    """
    texts = python_ready(id_and_text(docs, id_col, text_col))
    sent = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS weights, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, known = Features(), sent.value
        for batch in slices(batches):
            scores = [known.score(features.of(t)) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: Model, least_score: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score high enough."""
    sent = python_ready(docs).sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, known = Features(), sent.value
        for batch in slices(batches):
            yield batch.filter(pa.array([known.score(features.of(t or b"")) >= least_score
                                         for t in text_bytes(batch, text_col)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
