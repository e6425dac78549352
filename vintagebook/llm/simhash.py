"""Near duplicates by SimHash fingerprints, searched in BK-trees.

Two fingerprints within ``max_bits`` differing bits agree fully on at least
``bands - max_bits`` of ``bands`` bands. Fingerprints are therefore dealt into
shards by every such choice of bands and its bits; two that link meet in at
least one shard. Each shard is indexed by a BK-tree, in which the children of a
node are keyed by their Hamming distance to it, and a search follows only edges
whose key is within the radius of its own distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vintagebook.llm.common import checkpointed, id_and_text, join_spread, python_ready, slices, text_bytes, text_digest
from vintagebook.llm.components import components

HASH_SEED = 42
BANDS = 6
TREE_SIZE = 4096
GROUP_ROWS = 50_000
QUERIES_AT_ONCE = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if over half of the shingles' hashes have it."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8", n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_sha256, code``: each row's fingerprint, as a signed 64-bit integer."""
    texts = python_ready(id_and_text(docs, id_col, text_col)).withColumn("text_sha256", text_digest(F.col("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_sha256"), pa.array(codes)],
                                             names=["doc_id", "text_sha256", "code"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_sha256 string, code long")


class Forest:
    """BK-trees over ``codes``, one for each value of ``shard``, in flat arrays.

    All trees grow together, a level at a time: codes that reach the same node
    at the same distance go to one child; the first becomes the child, and the
    rest go on below it.
    """

    def __init__(self, shard: np.ndarray, codes: np.ndarray):
        self.codes = codes
        order = np.argsort(shard, kind="stable")
        new = np.r_[True, shard[order[1:]] != shard[order[:-1]]][:len(order)]
        self.root_of = shard[order[new]]
        self.roots = order[new]
        waiting = order[~new]
        at = self.roots[np.cumsum(new) - 1][~new]
        keys, children = [], []
        while len(waiting):
            edge = at * 65 + np.bitwise_count(codes[waiting] ^ codes[at])
            order = np.argsort(edge, kind="stable")
            edge, waiting = edge[order], waiting[order]
            first = np.r_[True, edge[1:] != edge[:-1]]
            keys.append(edge[first])
            children.append(waiting[first])
            at = waiting[first][np.cumsum(first) - 1][~first]
            waiting = waiting[~first]
        keys = np.concatenate(keys or [np.empty(0, np.int64)])
        order = np.argsort(keys)
        self.keys, self.children = keys[order], np.concatenate(children or [np.empty(0, np.int64)])[order]

    def search(self, shard: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) within ``radius``, each query in its shard's tree."""
        place = np.searchsorted(self.root_of, shard)
        place[place == len(self.root_of)] = 0
        query = np.flatnonzero(self.root_of[place] == shard)
        node = self.roots[place[query]]
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(query):
            distance = np.bitwise_count(codes[query] ^ self.codes[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            query = np.repeat(query, n)
            node = self.children[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 2


def _join_up(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places the same, smallest label."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label[:] = up


def shard_links(shard: np.ndarray, codes: np.ndarray, indexed: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all codes of a shard that are within ``radius`` of an
    ``indexed`` one, directly or through others: one link for each code but the
    first of every connected set, not one for each pair."""
    place = np.flatnonzero(indexed)
    if not len(place):
        return codes[:0], codes[:0]
    tree = Forest(shard[place], codes[place])
    label = np.arange(len(codes))
    for start in range(0, len(codes), QUERIES_AT_ONCE):
        query, node = tree.search(shard[start:start + QUERIES_AT_ONCE], codes[start:start + QUERIES_AT_ONCE], radius)
        _join_up(label, query + start, place[node])
    moved = np.flatnonzero(label != np.arange(len(codes)))
    return codes[moved], codes[label[moved]]


def _band_keys(code: Column, max_bits: int, bands: int) -> Column:
    """For every choice of ``bands - max_bits`` bands, a hash of it and its bits."""
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(bands)]
    keys = []
    for chosen in combinations(range(bands), bands - max_bits):
        mask = sum(masks[i] for i in chosen)
        mask -= (mask >> 63) << 64  # as a signed integer
        keys.append(F.xxhash64(F.lit(len(keys)), code.bitwiseAND(F.lit(mask).cast("long"))))
    return F.array(*keys)


def near_links(codes: DataFrame, max_bits: int = 4, bands: int = BANDS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``code`` values within
    ``max_bits`` bits, directly or through others.

    Shards above ``TREE_SIZE`` codes are cut into parts, and every two parts
    meet in a task of their own.
    """
    if bands <= max_bits:
        raise ValueError("bands must exceed max_bits")
    keyed = codes.select("code", F.explode(_band_keys(F.col("code"), max_bits, bands)).alias("shard"))
    sizes = (keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("shard", F.ceil(F.col("n") / TREE_SIZE).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    met = (keyed.join(sizes, "shard").withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("code", F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other")).alias("shard"),
                   (F.col("part") <= F.col("other")).alias("indexed")))
    groups = max(1, codes.count() * len(list(combinations(range(bands), max_bits))) // GROUP_ROWS)

    def link(table: pa.Table) -> pa.Table:
        a, b = shard_links(table["shard"].to_numpy(), table["code"].to_numpy().view(np.uint64),
                           table["indexed"].to_numpy(), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (python_ready(met).groupBy(F.pmod("shard", F.lit(groups)).alias("task"))
            .applyInArrow(link, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, bands: int = BANDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id, kept, text_sha256, copies`` of every document.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links. One document of
    each component is ``kept``: that with this id and, if several have it, the
    smallest fingerprint.

    Texts shorter than a shingle count as one shingle; texts without words
    (null too) have fingerprint zero and link like others. Rows that repeat an
    id with the same fingerprint are one document with so many ``copies``;
    ``text_sha256`` is of one of their texts. Null ids never name a component unless
    it has no other. An empty table gives an empty result.
    """
    rows = checkpointed(fingerprints(docs, shingle_words, id_col, text_col)
                        .groupBy("doc_id", "code").agg(F.count(F.lit(1)).alias("copies"), F.min("text_sha256").alias("text_sha256")))
    codes = checkpointed(rows.groupBy("code").agg(F.min("doc_id").alias("least_id")))
    roots = checkpointed(components(near_links(codes, max_bits, bands)))
    rooted = (codes.join(roots, codes["code"] == roots["node"], "left")
              .select("code", "least_id", F.coalesce("root", "code").alias("root")))
    first = F.min(F.struct(F.col("least_id").isNull().alias("no_id"), "least_id", "code"))
    named = rooted.groupBy("root").agg(first.alias("first"))
    names = join_spread(rooted, named, "root", by="code").select(
        "code", F.col("first.least_id").alias("component_id"), (F.col("code") == F.col("first.code")).alias("is_first"))
    return join_spread(rows, names, "code", by="doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id",
        (F.col("is_first") & F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"), "text_sha256", "copies")
