"""Quality rules run as a cascade that stops at the first rejection.

Each rule's running time and share of rejected texts are estimated on a small
sample; the rules then run in descending order of rejections per unit of time.
A text is kept if no rule rejects it, so the order changes the cost only.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagebook.llm.common import id_and_text, python_ready, slices, text_bytes

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
SAMPLE_ROWS = 400
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Text:
    """A text as bytes, with what several rules need worked out once."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()  # at ASCII white space only

    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    def word_chars(self) -> int:
        """Code points in words: bytes that don't continue a character."""
        joined = np.frombuffer(b"".join(self.words), np.uint8)
        return int(np.count_nonzero((joined & 0xC0) != 0x80))

    def n_dup_lines(self) -> int:
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that occur twice or more."""
        n = len(self.words) - WINDOW_WORDS + 1
        if n < 2:
            return 0
        h = np.fromiter(map(hash, self.words), np.int64, len(self.words)).astype(np.uint64)
        for step in (1, 2, 4):
            h = (h[:-step] * _MIX) ^ (h[step:] + (h[:-step] >> np.uint64(29)))
        order = np.argsort(h, kind="stable")
        same = h[order[1:]] == h[order[:-1]]
        if not same.any():
            return 0
        repeated = np.zeros(n, bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        at = np.flatnonzero(repeated)  # equal hashes; now compare the words, by number
        numbers: dict[bytes, int] = {}
        words = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.int32, len(self.words))
        at = at[np.lexsort([words[at + k] for k in range(WINDOW_WORDS)])]
        same = np.all([words[at[1:] + k] == words[at[:-1] + k] for k in range(WINDOW_WORDS)], axis=0)
        edges = np.zeros(len(words) + 1, np.int64)
        found = np.unique(np.concatenate([at[1:][same], at[:-1][same]]))
        edges[found] += 1
        edges[found + WINDOW_WORDS] -= 1
        return int(np.count_nonzero(np.cumsum(edges[:-1]) > 0))


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes a ``Text`` with at least one word."""
    name: str
    rejects: Callable[[Text], bool]


def symbol_heavy(text: Text) -> bool:
    """More than a quarter as many symbols as words."""
    return 4 * text.n_symbols() > len(text.words)


def shouting(text: Text) -> bool:
    """More than 40% of the ASCII letters are capitals."""
    small = len(text.data) - len(text.data.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    large = len(text.data) - len(text.data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return 5 * large > 2 * (small + large)


def stuttering(text: Text) -> bool:
    """More than 30% of the words equal the word before."""
    w = text.words
    return 10 * sum(a == b for a, b in zip(w, w[1:])) > 3 * len(w)


def exclaiming(text: Text) -> bool:
    """More than half as many exclamation marks as words."""
    return 2 * text.data.count(b"!") > len(text.words)


def repeated_lines(text: Text) -> bool:
    """Over half of at least four lines repeat an earlier one."""
    lines = sum(1 for line in text.data.split(b"\n") if line.strip())
    return lines >= 4 and 2 * text.n_dup_lines() > lines


RULES = (Rule("symbol_heavy", symbol_heavy), Rule("shouting", shouting), Rule("stuttering", stuttering),
         Rule("exclaiming", exclaiming), Rule("repeated_lines", repeated_lines))


def order_rules(rules: tuple[Rule, ...], sample: list[bytes],
                clock: Callable[[], float] = time.perf_counter) -> tuple[Rule, ...]:
    """The rules by rejections per second on ``sample``, most first."""
    texts = [t for t in map(Text, sample) if t.words]

    def worth(rule: Rule) -> float:
        began = clock()
        rejected = sum(map(rule.rejects, texts))
        return (rejected + 0.5) / max(clock() - began, 1e-9)  # a rule that rejects none still has a cost
    return tuple(sorted(rules, key=worth, reverse=True))


SCHEMA = ("doc_id {id}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean")


def judge(text: Text, rules: tuple[Rule, ...], min_words: int, max_repeat_percent: int) -> tuple:
    n, repeats = len(text.words), text.n_repeat_words()
    failed = n < min_words or 100 * repeats > max_repeat_percent * n
    kept = not failed and not any(rule.rejects(text) for rule in rules)
    return n, text.word_chars(), text.n_symbols(), text.n_dup_lines(), repeats, failed, kept


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20,
                max_repeat_percent: int = 30, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Text statistics and the verdict of the rule cascade for every row.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of their words in repeated eight-word windows;
    they skip the cascade. ``kept`` is true if nothing rejects the text. Words
    are separated by ASCII white space. The sample of ``sample_rows`` texts only
    sets the order of the rules, never a verdict.

    A null text has no words and fails. Repeated rows are judged alike, one
    row each. An empty table gives an empty result.
    """
    texts = python_ready(id_and_text(docs, id_col, text_col))
    sample = texts.where(F.octet_length("text") < 100_000).select("text").limit(sample_rows).collect()
    ordered = order_rules(rules, [r["text"].encode() for r in sample])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [judge(Text(t), ordered, min_words, max_repeat_percent) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in zip(*rows))],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "base_failed", "kept"])

    return texts.mapInArrow(run, SCHEMA.format(id=texts.schema["doc_id"].dataType.simpleString()))
