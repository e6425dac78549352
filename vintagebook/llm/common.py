"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagebook.session import shared_dir, ship_package
from vintagebook.sources.tables import read_table

ROWS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 25
SPREAD = 32  # tasks that a group of any size is dealt to


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of each row, as ``doc_id`` and ``text``.

    Operators start from these two, so other columns of the input can have
    any name. A null text reads as empty.
    """
    return docs.select(docs[id_col].alias("doc_id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def python_ready(df: DataFrame) -> DataFrame:
    """``df``, once its executors can import this package."""
    ship_package(df.sparkSession)
    return df


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that few texts are Python objects at any time: at
    most ``rows``, and ``size`` bytes unless a single row has more."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, rows)
            while part.num_rows > 1 and part.nbytes > size:
                part = part.slice(0, part.num_rows // 2)
            yield part
            start += part.num_rows


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A text column as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def sample_by_id(df: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df``, those with the smallest hash of their id;
    never more than twice as many, however often an id repeats.

    The share is known from the number of rows, so nothing is sorted or moved.
    """
    total = df.count()
    if total <= rows:
        return df
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(df[id_col]), F.lit(steps)) < steps * rows // total).limit(2 * rows)


class Remembered(dict):
    """What ``make`` gives for a key, kept for keys in recent use.

    When ``size`` new keys have come in, the keys before them are forgotten, so
    at most twice as many are held.
    """

    def __init__(self, make: Callable, size: int = 800_000):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def join_spread(rows: DataFrame, groups: DataFrame, key: str, by: str) -> DataFrame:
    """``rows`` with the one row of ``groups`` that has their ``key``.

    Rows that share a key meet it in up to ``SPREAD`` tasks, dealt out by the
    column ``by``, so no key is a task of its own.
    """
    dealt = rows.withColumn("spread", F.pmod(F.xxhash64(by), F.lit(SPREAD)))
    wanted = dealt.select(key, "spread").distinct().join(groups, key)  # at most SPREAD rows a key
    return dealt.join(wanted, [key, "spread"]).drop("spread")


def text_digest(text: Column) -> Column:
    """SHA-256 of a text; a null text reads as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each id and text in ``kept`` (``doc_id,
    text_sha256, copies``).

    Different texts may share an id, above all a null one. ``copies`` is one
    only if a single row of ``docs`` has the id and text; only others are
    shuffled with all their columns beyond the join.
    """
    def having(keys: DataFrame) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256"))
        return docs.join(keys, docs[id_col].eqNullSafe(keys["kept_id"])
                         & (text_digest(docs[text_col]) == keys["kept_sha256"]), "left_semi")
    repeated = having(kept.where("copies > 1"))
    # In a struct, columns of any name stay apart from the key.
    once = (repeated.select(F.struct("*").alias("row"),
                            repeated[id_col].alias("doc_id"), text_digest(repeated[text_col]).alias("text_sha256"))
            .dropDuplicates(["doc_id", "text_sha256"]).select("row.*"))
    return having(kept.where("copies = 1")).unionByName(once)
