"""Training sequences cut from one long row of tokens, without padding.

All documents, each closed by an end token, are thought of as joined in one row
that is cut every ``capacity`` tokens. No task ever holds that row: a first pass
tokenizes and adds up the tokens of each partition, the sums of the partitions
before it tell each where it starts, and a second pass cuts. The result records
every boundary, between documents as well as between sequences.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vintagebook.llm.byte_bpe import WIDE_SPACE
from vintagebook.llm.common import Remembered, checkpointed, id_and_text, python_ready, slices

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
REMEMBERED_LENGTH = 64


class SpacedTokenizer:
    """For byte-level tokenizers that join a space to the word after it.

    Unless white space is wide, a text cut before each space gives the same ids
    as the whole, so each word is encoded once and remembered. Words of letters
    only are one unit to the model and go to it directly.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.as_letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.space = self.as_letters.pre_tokenize_str(" ")[0][0]  # how the model writes one
        self.after_space = Remembered(lambda word: self._word(" ", word), 500_000)
        self.plain = Remembered(lambda word: self._word("", word), 250_000)

    def _ids(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, space: str, word: str) -> bytes:
        if word.isalpha():
            letters = word if word.isascii() else self.as_letters.pre_tokenize_str(word)[0][0]
            letters = self.space + letters if space else letters
            return array(self.code, [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        same = self.after_space if space else self.plain
        if word[-1:] in (",", ".") and word[:-1].isalpha():
            return same[word[:-1]] + self.plain[word[-1]]
        line, end, rest = word.partition("\n")
        if line and rest and not line[-1].isspace() and not rest[0].isspace():
            return same[line] + self.plain[end] + self.plain[rest]
        return self._ids(space + word)

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 16-bit integers if the vocabulary allows it,
        else 32-bit ones."""
        if WIDE_SPACE.search(text):
            return self._ids(text)
        known, ids = self.after_space, self._ids
        first, *words = text.split(" ")
        return ids(first) + b"".join([known[w] if len(w) <= REMEMBERED_LENGTH else ids(" " + w) for w in words])


@lru_cache(maxsize=2)
def spaced_tokenizer(path: str) -> SpacedTokenizer:
    """One in each Python worker."""
    return SpacedTokenizer(path)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = END_OF_DOCUMENT,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, width, ids``: each row's ids and ``end_id``, as little-endian
    integers of ``width`` bytes."""
    texts = python_ready(id_and_text(docs, id_col, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = spaced_tokenizer(tokenizer_path)
        last = array(tokenizer.code, [end_id])
        for batch in slices(batches):
            ids = [tokenizer.encode(t) + last.tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([last.itemsize] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
                names=["doc_id", "width", "ids"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, width int, ids binary")


def sequence_starts(total: int, capacity: int) -> np.ndarray:
    """Where the last full sequence ends and those of the rest start.

    The rest is cut at powers of two, the largest first, so that it needs no
    padding either. The last number is ``total``.
    """
    rest = total % capacity
    parts = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.array(list(accumulate(parts, initial=total - rest)))


def concatenate_and_cut(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                        end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text",
                        with_ids: bool = False) -> DataFrame:
    """The pieces into which sequences cut the documents.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``, and ``ids`` (array of int) if asked for. ``start`` is the piece's
    place in its document of ``doc_tokens`` ids, ``offset`` that in its
    sequence. The checksum is over little-endian unsigned 32-bit ids. All
    sequences are full, except that the rest of the row is cut at powers of two.

    A null text is an empty document of one id. Repeated rows are placed each.
    An empty table gives an empty result. ``tokenizer_path`` must be readable on
    every executor.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    # Stored, so that a partition stays the same in both passes whatever is lost between them.
    tokens = checkpointed(tokenize(docs, tokenizer_path, end_id, id_col, text_col)).withColumn("part", F.spark_partition_id())
    sums = sorted(map(tuple, tokens.groupBy("part").agg(
        F.sum((F.octet_length("ids") / F.col("width")).cast("long"))).collect()))  # a row for each partition
    ends = list(accumulate((n for _, n in sums), initial=0))
    first = {part: end for (part, _), end in zip(sums, ends)}
    tail = sequence_starts(ends[-1], capacity)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"][:7 + with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in slices(batches):
            if at is None:
                at = first[batch.column("part")[0].as_py()]
            rows, row_of = [], []
            for row, (width, data) in enumerate(zip(batch.column("width").to_pylist(), batch.column("ids").to_pylist())):
                ids = np.frombuffer(data, f"<u{width}")
                end = at + len(ids)
                cuts = np.arange(at - at % capacity, min(end, tail[0]), capacity)
                begins = np.concatenate([cuts, tail[(tail > at - capacity) & (tail < end)]])
                begins = begins[max(0, np.searchsorted(begins, at, "right") - 1):]
                for begin, until in zip(begins.tolist(), [*begins[1:].tolist(), end]):
                    number = begin // capacity if begin < tail[0] else tail[0] // capacity + np.searchsorted(tail, begin)
                    start = max(begin, at)
                    part = ids[start - at:until - at].astype("<u4")
                    rows.append((start - at, len(part), zlib.crc32(part), len(ids), int(number), start - begin, part)[:6 + with_ids])
                    row_of.append(row)
                at = end
            kinds = [pa.int64()] * 6 + [pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row_of, pa.int64())), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                names=names)

    kinds = [tokens.schema["doc_id"].dataType.simpleString(), *["long"] * 6, "array<int>"]
    return tokens.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
