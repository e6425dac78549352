"""Concatenated sequences hold every id once, in order, without padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vintagebook.llm.concatenation import concatenate_and_cut, spaced_tokenizer

# Made-up texts with odd white space, marks and names of special tokens.
TEXTS = [None, "", " ", "a", " a", "a ", "a  b", "a\n b", "a \nb", "a\n\nb\n", "it's 'll x\n's", "\x1c x  y\n\n \tz",
         "é漢字 ½ don't  STOP!!! 12,345.67", "a.\x1cb c\x85d e\xa0f", "ab.\ncd.\nef gh", "<|endoftext|> a<|endoftext|>", "word " * 3000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_give_the_ids_of_the_whole_text(path):
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    fast = spaced_tokenizer(path)
    for text in TEXTS:
        ids = np.frombuffer(fast.encode(text or ""), "<u2").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [1, 16, 100, 1 << 20])
def test_sequences_are_whole_and_unpadded(spark, path, capacity):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text as ids", "doc_id as start").repartition(5)
    tokenizer = spaced_tokenizer(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in concatenate_and_cut(docs, path, capacity, with_ids=True).collect():
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        ids = [i for _, part, _ in sorted(pieces[doc_id]) for i in part]
        assert ids == [*np.frombuffer(tokenizer.encode(text or ""), "<u2").tolist(), 0]
        assert {n for *_, n in pieces[doc_id]} == {len(ids)}
    lengths = []
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))]).tolist()
        assert [offset for offset, _ in sorted(places)] == ends[:-1]
        lengths.append(ends[-1])
    rest = sum(lengths) % capacity
    assert sorted(n for n in lengths if n < capacity) == [1 << b for b in range(20) if rest >> b & 1]
    assert concatenate_and_cut(docs.limit(0), path).count() == 0
