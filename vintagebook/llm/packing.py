"""Packing documents into training sequences of a fixed length.

Documents become token ids, and only those longer than a sequence are cut. Full
pieces are sequences of their own. The rest, at most one piece per document,
are dealt at random into groups of bounded size. A group starts from a best-fit
packing; a local search then moves or exchanges documents between underfull
sequences, always raising the sum of squared fills, so that the emptiest
sequences empty out.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vintagebook.llm.common import Remembered, checkpointed, id_and_text, python_ready, slices

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
GROUP_PIECES = 40_000
SEARCH_STEPS = 2000
DONORS = 8  # bins that a round tries to empty
REMEMBERED_LENGTH = 64


class _ByteLetters(dict):
    """Characters as a byte-level model writes them, for ``str.translate``."""
    _write = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = written = self._write.pre_tokenize_str(chr(code))[0][0]
        return written


class WordTokenizer:
    """For tokenizers that never join text across a space, nor letters to marks.

    A text cut at spaces and line ends gives the same ids as the whole, so each
    word is encoded once and remembered. Words of Latin-1 letters only need
    lower case and no other preparation, so they go to the model directly.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model, self.letters = self.tokenizer.model, _ByteLetters()
        self.words = Remembered(self._word)

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        if word[-1:] in (",", ".") and word[:-1].isalpha():
            return self.words[word[:-1]] + self.words[word[-1]]
        if word.isalpha() and max(word) <= "\xff":
            return array("I", [t.id for t in self.model.tokenize(word.lower().translate(self.letters))]).tobytes()
        return self._ids(word)

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit integers."""
        known, ids = self.words, self._ids
        return b"".join([known[w] if len(w) <= REMEMBERED_LENGTH else ids(w) for w in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One in each Python worker."""
    return WordTokenizer(path)


PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                    end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text",
                    with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's pieces,
    and their ``ids`` as bytes if asked for.

    A document is its text's ids and ``end_id``; a null text has the latter
    only. ``start`` counts the document's ids before the piece. The checksum is
    over little-endian unsigned 32-bit ids. ``tokenizer_path`` must be readable
    on every executor.
    """
    texts = python_ready(id_and_text(docs, id_col, text_col))
    schema = PIECES.format(id=texts.schema["doc_id"].dataType.simpleString()) + (", ids binary" if with_ids else "")
    last, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path).encode
        for batch in slices(batches):
            rows, row_of = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text) + last
                for start in range(0, len(ids), step):
                    part = ids[start:start + step]
                    rows.append((start // step, start // 4, len(part) // 4, zlib.crc32(part), part)[:4 + with_ids])
                    row_of.append(row)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row_of, pa.int64())),
                 *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    return texts.mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of indexes: longest first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    free: list[int] = []  # free spaces that some bin has, ascending
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        at = bisect_left(free, need)
        if at == len(free):
            room, b = capacity, len(bins)
            bins.append([])
        else:
            room = free[at]
            b = rooms[room].pop()
            if not rooms[room]:
                del free[at]
        bins[b].append(i)
        if (left := room - need) > 0:
            if not rooms[left]:
                insort(free, left)
            rooms[left].append(b)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Empty the emptiest bins into other underfull ones.

    A step moves a document into a bin that is at least as full, or exchanges
    one or two for a smaller one from there, so each step raises the sum of
    squared fills. It ends when no fewer bins are possible, when no step is
    left to take, or after ``steps`` of them.
    """
    fewest = -(-int(lengths.sum()) // capacity)
    filled = [(int(lengths[b].sum()), b) for b in bins]
    full, underfull = [b for f, b in filled if f == capacity], [x for x in filled if x[0] < capacity]
    moved = True
    while moved and steps > 0 and len(full) + len(underfull) > fewest:
        moved = False
        underfull.sort()
        for low in range(min(DONORS, len(underfull))):
            fill, donor = underfull[low]
            offers = _offers(donor, lengths)
            for high in range(low + 1, len(underfull)):
                other_fill, taker = underfull[high]
                if not fill <= other_fill < capacity:
                    continue
                gain = _exchange(donor, taker, offers, lengths, capacity - other_fill)
                if gain:
                    moved, steps, fill = True, steps - 1, fill - gain
                    underfull[high] = other_fill + gain, taker
                    if not donor or steps <= 0:
                        break
                    offers = _offers(donor, lengths)
            underfull[low] = fill, donor
        full += [b for f, b in underfull if f == capacity]
        underfull = [x for x in underfull if 0 < x[0] < capacity]
    return full + [b for _, b in underfull]


def _offers(donor: list[int], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What one or two documents of a bin add up to, ascending, and which."""
    _, first = np.unique(lengths[donor], return_index=True)
    members = np.array(donor)[first]
    a, b = np.triu_indices(len(members), 1)
    totals = np.concatenate([lengths[members], lengths[members[a]] + lengths[members[b]]])
    which = np.concatenate([np.c_[members, np.full(len(members), -1)], np.c_[members[a], members[b]]])
    totals, first = np.unique(totals, return_index=True)
    return totals, which[first]


def _exchange(donor: list[int], taker: list[int], offers: tuple[np.ndarray, np.ndarray],
              lengths: np.ndarray, room: int) -> int:
    """Make the step that adds most to ``taker`` within ``room``; what it adds."""
    totals, which = offers
    back = np.array([0, *lengths[taker]])  # first: nothing comes back
    at = np.searchsorted(totals, back + room, "right") - 1
    gains = np.where(at >= 0, totals[at] - back, 0)
    best = int(gains.argmax())
    if gains[best] <= 0:
        return 0
    given = [int(i) for i in which[at[best]] if i >= 0]
    returned = [taker[best - 1]] if best else []
    donor[:] = [i for i in donor if i not in given] + returned
    taker[:] = [i for i in taker if i not in returned] + given
    return int(gains[best])


PACKED = PIECES + ", sequence_id long, offset long"


def pack(pieces: DataFrame, n_documents: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (as ``tokenize_pieces``
    gives them).

    The pieces of a sequence lie one after another from offset 0, ``capacity``
    tokens at most. Ids of sequences are distinct but not gapless.
    ``n_documents`` sets the number of groups packed on their own. ``pieces``
    must be stored, so that reading it again gives its rows in the same order.
    """
    groups = max(1, -(-n_documents // GROUP_PIECES))
    names = [c.split()[0] for c in PIECES.format(id="x").split(", ")]
    # By place, not by content, so that rows alike in everything spread as well.
    grouped = pieces.select(*names, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("pack_group"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("length", "doc_id", "ids_crc32", "piece")])
        lengths = table["length"].to_numpy()
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for number, members in enumerate(bins):
            sequence[members] = number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        group = table["pack_group"][0].as_py() if len(lengths) else 0
        return table.select(names).append_column("sequence_id", pa.array((sequence * groups + group) * 2)) \
            .append_column("offset", pa.array(offset))

    kind = pieces.schema["doc_id"].dataType.simpleString()
    tails = python_ready(grouped.where(F.col("length") < capacity)).groupBy("pack_group").applyInArrow(
        run, PACKED.format(id=kind))
    whole = grouped.where(F.col("length") == capacity).select(
        *names, (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return tails.unionByName(whole)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and pack whole documents into as few sequences as possible.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, a
    row per piece. A null text is an empty document of one id. Repeated rows
    are packed each. An empty table gives an empty result.
    """
    pieces = checkpointed(tokenize_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col))
    return pack(pieces, pieces.where("piece = 0").count(), capacity)
