"""Byte-level BPE encoding and decoding by a rank queue.

Merging always takes the pair of lowest rank, the leftmost first. Each rank has
a bucket of places in a linked list of tokens, and a bitmap in two levels of
words tells which buckets hold any, so the next rank is found by two
find-first-set steps however long the piece is. Places whose pair has changed
since are skipped when they come up. The time is near linear in the length of
a piece, which keeps very long runs of letters or spaces cheap.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from vintagebook.llm.common import Remembered, id_and_text, python_ready, slices

#: How the vocabulary's texts are split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")
REMEMBERED_LENGTH = 64
WORD_BITS = 9  # bitmap words of 512 bits
IN_WORD = (1 << WORD_BITS) - 1


class Vocabulary(dict):
    """Token bytes to ids. ids double as merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.split = regex.compile(SPLIT)
        tokens = {i: t for t, i in ranks.items()}
        self.by_id = pa.array([tokens.get(i) for i in range(max(tokens, default=-1) + 1)], pa.binary())
        self.pieces = Remembered(self._packed, 600_000)
        self.words_after_space = Remembered(self._after_space, 300_000)
        self.words = [0] * ((len(self.by_id) >> WORD_BITS) + 1)  # all zero between merges

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece of text."""
        if piece in self:
            return [self[piece]]
        n, get = len(piece), self.get
        end, before = list(range(1, n + 2)), list(range(-1, n))  # the next token starts at end
        pair = [get(piece[i:i + 2]) for i in range(n - 1)]  # rank of the merge of this token and the next
        pair += None, None
        buckets: dict[int, int | list[int]] = {}  # usually one place; else a heap of them
        words, filled = self.words, 0  # bit r of words: bucket r has places; bit w of filled: word w has bits
        for i, rank in enumerate(pair):
            if rank is None:
                continue
            if rank in buckets:
                bucket = buckets[rank]
                if bucket.__class__ is int:
                    buckets[rank] = [bucket, i]
                else:
                    bucket.append(i)
            else:
                buckets[rank] = i
                words[rank >> WORD_BITS] |= 1 << (rank & IN_WORD)
                filled |= 1 << (rank >> WORD_BITS)
        while filled:
            at = (filled & -filled).bit_length() - 1
            word = words[at]
            rank = at << WORD_BITS | (word & -word).bit_length() - 1
            bucket = buckets[rank]
            i = bucket if bucket.__class__ is int else heappop(bucket)
            if i is bucket or not bucket:
                del buckets[rank]
                words[at] = word = word & word - 1
                if not word:
                    filled &= filled - 1
            if pair[i] != rank:
                continue  # stale: merged away, or another pair by now
            gone = end[i]
            end[i] = after = end[gone]
            pair[gone] = None
            before[after] = i
            for j in (i, before[i]) if i else (i,):
                middle = end[j]
                pair[j] = rank = get(piece[j:end[middle]]) if middle < n else None
                if rank is None:
                    continue
                if rank in buckets:
                    bucket = buckets[rank]
                    if bucket.__class__ is int:
                        buckets[rank] = [bucket, j] if bucket < j else [j, bucket]
                    else:
                        heappush(bucket, j)
                else:
                    buckets[rank] = j
                    words[rank >> WORD_BITS] |= 1 << (rank & IN_WORD)
                    filled |= 1 << (rank >> WORD_BITS)
        ids, i = [], 0
        while i < n:
            ids.append(self[piece[i:end[i]]])
            i = end[i]
        return ids

    def _packed(self, piece: str) -> bytes:
        return array("i", self.merge(piece.encode())).tobytes()

    def _pieces(self, text: str) -> bytes:
        known, pack = self.pieces, self._packed
        return b"".join([known[p] if len(p) <= REMEMBERED_LENGTH else pack(p) for p in self.split.findall(text)])

    def _after_space(self, word: str) -> bytes:
        return self._pieces(" " + word)

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers in native order.

        A piece never goes on across a space that has other characters around
        it, so such texts are cut there and each word is encoded once.
        """
        if WIDE_SPACE.search(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        known, pack = self.words_after_space, self._after_space
        return self._pieces(first) + b"".join([known[w] if len(w) <= REMEMBERED_LENGTH else pack(w) for w in words])

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids.

        Arrow writes the tokens one after another, so only the places where
        texts end are worked out here.
        """
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        tokens = self.by_id.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id has no token in the vocabulary")
        _, offsets, data = tokens.buffers()
        starts = np.frombuffer(offsets, np.int32)[tokens.offset:][ends]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts.tobytes()), data])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One copy in each Python worker."""
    return Vocabulary.read(path)


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` (array of int) of every row, without special tokens.

    ``vocabulary_path`` must be readable on every executor. A null or empty
    text has no ids. Repeated rows give a row each; an empty table gives an
    empty result.
    """
    texts = python_ready(id_and_text(docs, id_col, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(vocabulary_path).encode
        for batch in slices(batches):
            ids = [encode(t) for t in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), values)], names=["doc_id", "ids"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, ids, data`` (binary): the bytes that each row's ids stand for.

    Null ids give no bytes. An id that the vocabulary lacks is an error.
    """
    rows = python_ready(encoded.select(encoded[id_col].alias("doc_id"), encoded[ids_col].alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = vocabulary(vocabulary_path).decode
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, decode(batch.column("ids"))], names=["doc_id", "ids", "data"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, data binary")
