"""Exact duplicates by polynomial fingerprints that combine from chunks.

A text is read as the digits of a number in a fixed base, modulo a prime. The
number of a text is the sum of its chunks' numbers, each shifted by the length
of what follows, so chunks of a huge text can be hashed by different tasks and
summed in any order. Texts with equal fingerprints are then compared chunk by
chunk, so a collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagebook.llm.common import SPREAD, checkpointed, id_and_text, python_ready, slices, text_bytes, text_digest

CHUNK_BYTES = 1 << 16
MEMBERS_PER_TASK = 2000


@dataclass(frozen=True)
class Fingerprint:
    """Two polynomial hashes; primes below 2**31 keep products in 64 bits."""
    primes: tuple[int, int] = (2_147_483_647, 2_147_483_629)
    bases: tuple[int, int] = (1_103_515_245, 1_812_433_253)
    chunk_bytes: int = CHUNK_BYTES
    _powers: dict = field(default_factory=dict, compare=False, repr=False)

    def powers(self, k: int) -> np.ndarray:
        """base**(chunk_bytes - 1), ..., base, 1 for hash ``k``."""
        if k not in self._powers:
            out, x = np.empty(self.chunk_bytes, np.uint64), 1
            for i in range(self.chunk_bytes - 1, -1, -1):
                out[i], x = x, x * self.bases[k] % self.primes[k]
            self._powers[k] = out
        return self._powers[k]

    def of(self, chunk: bytes, bytes_after: int = 0) -> tuple[int, int]:
        """The chunk's share in the fingerprint of a text that goes on for
        ``bytes_after`` bytes. Shares add up, modulo the primes."""
        digits = np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)
        share = (int(np.dot(digits, self.powers(k)[self.chunk_bytes - len(digits):])) % p
                 * pow(self.bases[k], bytes_after, p) % p for k, p in enumerate(self.primes))
        return tuple(share)


CHUNKS = "doc_id {id}, tag long, text_sha256 string, n_bytes long, chunk int, bytes_after long, data binary"
HASHED = "doc_id {id}, tag long, text_sha256 string, n_bytes long, chunk int, h1 long, h2 long"


def _cut(chunk_bytes: int):
    """Rows with a text to a row for each of its chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16):
            for i, text in enumerate(text_bytes(batch)):
                starts = range(0, max(1, len(text)), chunk_bytes)
                row = batch.slice(i, 1)
                for at in range(0, len(starts), 64):  # so many chunks leave at a time
                    some = starts[at:at + 64]
                    parts = [text[s:s + chunk_bytes] for s in some]
                    columns = {name: pa.concat_arrays([row.column(name)] * len(some))
                               for name in row.schema.names if name != "text"}
                    columns |= {"chunk": pa.array([s // chunk_bytes for s in some], pa.int32()),
                                "bytes_after": pa.array([len(text) - s - len(p) for s, p in zip(some, parts)], pa.int64()),
                                "data": pa.array(parts, pa.binary())}
                    yield pa.RecordBatch.from_pydict(columns)
    return run


def _hash(fingerprint: Fingerprint):
    """Rows with a chunk (or a whole text that is one) to rows with its hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            after = batch.column("bytes_after").to_pylist()
            shares = [fingerprint.of(d, n) for d, n in zip(batch.column("data").to_pylist(), after)]
            kept = {name: batch.column(name) for name in ("doc_id", "tag", "text_sha256", "n_bytes", "chunk")}
            yield pa.RecordBatch.from_pydict(kept | {
                f"h{k + 1}": pa.array([s[k] for s in shares], pa.int64()) for k in (0, 1)})
    return run


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 fingerprint: Fingerprint = Fingerprint()) -> DataFrame:
    """``doc_id, text_sha256, n_bytes, h1, h2, copies`` of every document.

    Rows that repeat both the id and the text are one document with so many
    ``copies``. Texts above the chunk length are cut, and their chunks dealt
    out to all tasks.
    """
    texts = python_ready(id_and_text(docs, id_col, text_col))
    kind = texts.schema["doc_id"].dataType.simpleString()
    about = texts.select("doc_id", F.xxhash64("text").alias("tag"), F.sha2("text", 256).alias("text_sha256"),
                         F.octet_length("text").cast("long").alias("n_bytes"), "text")
    long = F.col("n_bytes") > fingerprint.chunk_bytes
    short = about.where(~long).select(
        "doc_id", "tag", "text_sha256", "n_bytes", F.lit(0).alias("chunk"),
        F.lit(0).cast("long").alias("bytes_after"), F.encode("text", "UTF-8").alias("data"))
    cut = about.where(long).mapInArrow(_cut(fingerprint.chunk_bytes), CHUNKS.format(id=kind))
    cut = cut.repartition("tag", "chunk")
    hashed = [x.mapInArrow(_hash(fingerprint), HASHED.format(id=kind)) for x in (short, cut)]
    p1, p2 = fingerprint.primes
    by_chunk = (hashed[0].unionByName(hashed[1])
                .groupBy("doc_id", "tag", "text_sha256", "n_bytes", "chunk")
                .agg(F.first("h1").alias("h1"), F.first("h2").alias("h2"), F.count(F.lit(1)).alias("copies")))
    return (by_chunk.groupBy("doc_id", "tag", "text_sha256", "n_bytes")
            .agg((F.sum("h1") % p1).alias("h1"), (F.sum("h2") % p2).alias("h2"), F.max("copies").alias("copies"))
            .drop("tag"))


def _with_text(texts: DataFrame, rows: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """``rows`` with the ``text`` that has their id and digest. Many texts can
    share an id, above all a null one, so the id alone would pair them all."""
    text_of = texts.select(F.col("doc_id").alias("its_id"), text_digest(F.col("text")).alias("its_sha256"), "text")
    return rows.join(text_of, rows[id_col].eqNullSafe(text_of["its_id"])
                     & (rows[digest_col] == text_of["its_sha256"])).drop("its_id", "its_sha256")


def _differing(texts: DataFrame, members: DataFrame, chunk_bytes: int) -> DataFrame:
    """The ``members`` (``doc_id, text_sha256, keep_id, keep_sha256, n_members``)
    whose text differs from that of ``keep_id`` and ``keep_sha256``.

    Texts meet in chunks, and the members of a large group meet copies of the
    kept text in several tasks.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    parts = F.ceil(F.col("n_members") / MEMBERS_PER_TASK).cast("int")
    key = ["keep_id", "keep_sha256"]
    schema = (f"keep_id {kind}, keep_sha256 string, doc_id {kind}, text_sha256 string, part int, "
              "chunk int, bytes_after long, data binary")

    def chunks(rows: DataFrame) -> DataFrame:
        return rows.select(*key, "doc_id", "text_sha256", "part", "text").mapInArrow(_cut(chunk_bytes), schema)

    own = members.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
    theirs = chunks(_with_text(texts, own, "doc_id", "text_sha256"))
    kept = (_with_text(texts, members.select(*key, parts.alias("parts")).distinct(), *key)
            .dropDuplicates(key)  # rows can repeat both id and text
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"doc_id": F.col("keep_id"), "text_sha256": F.col("keep_sha256")}))
    first = chunks(kept).select(F.col("keep_id").alias("k"), F.col("keep_sha256").alias("s"), F.col("part").alias("p"),
                                F.col("chunk").alias("c"), F.col("data").alias("kept_data"))
    met = theirs.join(first, theirs["keep_id"].eqNullSafe(first["k"]) & (theirs["keep_sha256"] == first["s"])
                      & (theirs["part"] == first["p"]) & (theirs["chunk"] == first["c"]), "left")
    return met.where(~F.col("data").eqNullSafe(F.col("kept_data"))).select("doc_id", "text_sha256").distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fingerprint: Fingerprint = Fingerprint()) -> DataFrame:
    """Group documents with identical texts; the largest id of a group stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, copies`` for
    every document, dropped ones too.

    A null text counts as empty. Rows that repeat both id and text count as
    one document (``copies`` tells how many rows it has). A null id stays only
    if its group has no other. An empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col)
    # The members of a large group learn about it in several tasks.
    rows = checkpointed(fingerprints(docs, id_col, text_col, fingerprint)).withColumn(
        "spread", F.pmod(F.xxhash64("doc_id", "text_sha256"), F.lit(SPREAD)))
    key = ["n_bytes", "h1", "h2"]
    whole = Window.partitionBy(*key)  # at most SPREAD rows each
    groups = (rows.groupBy(*key, "spread").agg(F.max(F.struct("doc_id", "text_sha256")).alias("keep"), F.count(F.lit(1)).alias("n"))
              .select(*key, "spread", F.max("keep").over(whole).alias("keep"), F.sum("n").over(whole).alias("group_size"))
              .select(*key, "spread", F.col("keep.doc_id").alias("keep_id"), F.col("keep.text_sha256").alias("keep_sha256"), "group_size"))
    grouped = rows.join(groups, [*key, "spread"]).drop("spread")
    members = (grouped.where("group_size > 1 and not (doc_id <=> keep_id and text_sha256 = keep_sha256)")
               .select("doc_id", "text_sha256", "keep_id", "keep_sha256", F.col("group_size").alias("n_members")))
    grouped = grouped.drop("keep_sha256")
    collided = checkpointed(_differing(texts, members, fingerprint.chunk_bytes))
    if not collided.isEmpty():
        grouped = _regroup(texts, grouped, collided, key)
    return grouped.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          "text_sha256", "copies")


def _regroup(texts: DataFrame, grouped: DataFrame, collided: DataFrame, key: list[str]) -> DataFrame:
    """Group anew, by the text itself, every fingerprint that a differing text shares."""
    collided = collided.select(F.col("doc_id").alias("its_id"), F.col("text_sha256").alias("its_sha256"))
    shared = (grouped.join(collided, F.col("doc_id").eqNullSafe(F.col("its_id"))
                           & (F.col("text_sha256") == F.col("its_sha256")), "left_semi")
              .select(*key).distinct())
    rows = grouped.drop("keep_id", "group_size")
    text_of = texts.select(F.col("doc_id").alias("its_id"), "text").distinct()
    again = rows.join(shared, key, "left_semi")
    again = again.join(text_of, again["doc_id"].eqNullSafe(F.col("its_id"))
                       & (F.sha2("text", 256) == again["text_sha256"])).drop("its_id")
    by_text = again.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (grouped.join(shared, key, "left_anti")
            .unionByName(again.join(by_text, "text").drop("text").select(grouped.columns)))
