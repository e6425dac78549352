"""Bounded memory on very long texts."""

import random
import time
from collections import Counter

import pyarrow as pa

from vintagebook.llm.common import slices
from vintagebook.llm.quality_rules import WINDOW_WORDS, Text


def brute_repeat_words(words):
    windows = [tuple(words[i:i + WINDOW_WORDS]) for i in range(len(words) - WINDOW_WORDS + 1)]
    found = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(WINDOW_WORDS)})


def test_repeated_windows_equal_brute_force():
    random.seed(8)
    for kinds in (1, 2, 3, 50):
        for length in (0, 7, 8, 9, 40, 700):
            words = [random.choice("abcdefghijklmnopqrstuvwxyz") + str(random.randrange(kinds)) for _ in range(length)]
            words += words[3:30] + ["end"] + words[:9]
            assert Text(" ".join(words).encode()).n_repeat_words() == brute_repeat_words(words)


def test_a_long_repetitive_text_is_judged_in_seconds():
    start = time.perf_counter()
    assert Text(b"one two three four five " * 400_000).n_repeat_words() == 2_000_000
    assert time.perf_counter() - start < 30


def test_batches_are_cut_by_rows_and_bytes():
    texts = ["x" * n for n in (5, 900, 40, 40, 2000, 0, 1, 1, 1)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = list(slices(iter([batch, batch.slice(0, 0)]), 3, 1000))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert all(p.num_rows <= 3 and (p.num_rows == 1 or p.nbytes <= 1000) for p in parts)
