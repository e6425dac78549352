"""Phrases whose words come together more often than chance would have it.

Phrases are counted by dynamic itemset counting. The corpus is dealt to a few
shards that are read in turn, over and over. At first only single words count. A
longer phrase joins in as soon as the two phrases one word shorter inside it have
reached the threshold, and is counted until it has seen every shard once. So
lengths overlap and two to three readings replace one for each length.

Which phrases have reached the threshold is told to tasks by tables of fixed size,
with a byte for each hash value. Two phrases with the same value can only cause
needless counting: a last reading counts the texts of the phrases found.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vintagebook.llm.common import Remembered, checkpointed, python_ready, slices
from vintagebook.session import fresh_dir

LONGEST = 5
LEAST_COUNT = 100
SHARDS = 3
TABLE_BITS = 22  # of each length's table; more bits prune better on large corpora
NO_LANGUAGE = "und"
NEVER = 255
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lower case, one byte for all ends of pieces and one for all spaces.
SAME = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(PIECE_ENDS))
SPLIT_BYTES = 1 << 20
WORDS_AT_ONCE = 1 << 20
END, GAP = 0, 1  # in place of a word's hash
_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _hasher(lang: str) -> Remembered:
    """Hashes of a language's words."""
    seed = xxh64_intdigest(lang.encode())
    return Remembered(lambda word: max(2, xxh64_intdigest(word, seed)), 300_000)


def _tokens(text: bytes) -> Iterator[list[bytes]]:
    """Words, empty strings and ends of pieces, in lists of bounded length."""
    text, at = text.translate(SAME), 0
    while at < len(text):
        cut = text.find(b" ", at + SPLIT_BYTES)
        until = len(text) if cut < 0 else cut
        yield text[at:until].replace(b"\n", b" \n ").split(b" ")
        at = until


def _coded(tokens: list[bytes], hashes: Remembered) -> np.ndarray:
    """A hash for each token, ``END`` for an end of a piece, ``GAP`` for nothing."""
    hashes[b""], hashes[b"\n"] = GAP, END
    return np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))


def phrase_keys(words: np.ndarray, longest: int = LONGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1: keys of the phrases that start at every word, and
    which of them lie within a piece."""
    keys, whole = words, words != END
    yield keys, whole
    for length in range(2, longest + 1):
        keys = (keys[:-1] ^ keys[:-1] >> np.uint64(32)) * _STEP + words[length - 1:]
        whole = whole[:-1] & (words[length - 1:] != END)
        yield keys, whole


def _told(context: SparkContext, tables: np.ndarray) -> Broadcast:
    """The tables for tasks, packed: most of their bytes are alike."""
    return context.broadcast(zlib.compress(tables.tobytes(), 1))


def _unpacked(told: Broadcast, longest: int) -> np.ndarray:
    return np.frombuffer(zlib.decompress(told.value), np.uint8).reshape(longest, -1)


def table_places(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * _SPREAD >> np.uint64(64 - bits)).astype(np.int64)


def _by_language(batch: pa.RecordBatch) -> dict[str, list[bytes]]:
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
        texts.setdefault(lang, []).append(text)
    return texts


def _hash_words(shards: int):
    """Texts to blocks of word hashes, dealt to shards in turn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, turn = {}, 0
        for batch in slices(batches):
            rows = []
            for lang, texts in _by_language(batch).items():
                known = hashes.setdefault(lang, _hasher(lang))
                coded = [x for text in texts for x in (*(_coded(t, known) for t in _tokens(text)), np.zeros(1, np.uint64))]
                words = np.concatenate(coded)
                words = words[words != GAP]
                rows.append((turn % shards, lang, int((words != END).sum()), words.tobytes()))
                turn += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                zip(*rows), (pa.int32(), pa.string(), pa.int64(), pa.binary()))], names=["shard", "lang", "n", "words"])
    return run


def _count_active(tables: Broadcast, step: int, shards: int, bits: int, longest: int):
    """Count, in one shard, the phrases that haven't seen it yet.

    A phrase counts from the step after both its parts reached the threshold,
    for as many steps as there are shards.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = _unpacked(tables, longest)
        for batch in batches:
            for data in batch.column("words"):
                words = np.frombuffer(data.as_buffer(), np.uint64)
                for at in range(0, len(words), WORDS_AT_ONCE):
                    yield from count(words[at:at + WORDS_AT_ONCE + longest - 1], since)

    def count(words: np.ndarray, since: np.ndarray) -> Iterator[pa.RecordBatch]:
        begun = np.zeros(len(words), np.uint8)  # the step from which each phrase counts
        for length, (keys, whole) in enumerate(phrase_keys(words, longest), 1):
            if length > 1:
                begun = np.maximum(reached[:-1], reached[1:])
            now = whole & (begun <= step) & (begun.astype(np.int16) > step - shards)
            now[WORDS_AT_ONCE:] = False  # the next stretch counts these
            found, first, n = np.unique(keys[now], return_index=True, return_counts=True)
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), length, np.int8)),
                     pa.array(begun[now][first].astype(np.int16)), pa.array(n)], names=["key", "length", "begun", "n"])
            if length == longest or not len(keys):
                return
            reached = np.where(whole, since[length - 1][table_places(keys, bits)], NEVER).astype(np.uint8)
            if (reached == NEVER).all():
                return
    return run


def frequent_phrases(blocks: DataFrame, least_count: int = LEAST_COUNT, shards: int = SHARDS,
                     longest: int = LONGEST, bits: int = TABLE_BITS) -> np.ndarray:
    """Tables of the phrases found at least ``least_count`` times in ``blocks``.

    A row for each length: at a phrase's place, the step after which it reached
    the count, or ``NEVER``. Only places leave Spark, at most as many as a table
    has.
    """
    context = blocks.sparkSession.sparkContext
    tables = np.full((longest, 1 << bits), NEVER, np.uint8)
    running, step, last_change = None, 0, 0
    while step < last_change + shards:
        told = _told(context, tables)
        counts = blocks.where(F.col("shard") == step % shards).select("words").mapInArrow(
            _count_active(told, step, shards, bits, longest), "key long, length byte, begun short, n long")
        counts = counts if running is None else counts.unionByName(running)
        totals = counts.groupBy("key", "length", "begun").agg(F.sum("n").alias("n"))
        # Phrases that have seen every shard and stayed rare are done with.
        running = checkpointed(totals.where((F.col("n") >= least_count) | (F.col("begun") + (shards - 1) > step)))
        step += 1
        reached = running.where(F.col("n") >= least_count).select("length", "key")
        for length, places in _new_places(reached, tables, bits):
            tables[length - 1][places] = step
            last_change = step
        told.destroy()
    return tables


def _new_places(reached: DataFrame, tables: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = table_places(batch.column("key").to_numpy().view(np.uint64), bits)
            yield pa.RecordBatch.from_arrays([batch.column("length"), pa.array(places.astype(np.int32))], names=["length", "place"])
    found = reached.mapInArrow(run, "length byte, place int").distinct().toArrow()
    lengths, places = found["length"].to_numpy(), found["place"].to_numpy()
    for length in np.unique(lengths).tolist():
        new = places[lengths == length]
        new = new[tables[length - 1][new] == NEVER]
        if len(new):
            yield length, new


def _count_texts(tables: Broadcast, bits: int, longest: int):
    """Count the texts of the phrases that the tables have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, since = {}, _unpacked(tables, longest)
        for batch in slices(batches):
            for lang, texts in _by_language(batch).items():
                known = hashes.setdefault(lang, _hasher(lang))
                carried: list[bytes] = []
                for text in texts:
                    for tokens in _tokens(text):
                        carried += tokens
                        if len(carried) > WORDS_AT_ONCE:
                            yield from count(lang, carried, known, since, False)
                            carried = [t for t in carried if t][1 - longest:]
                    carried.append(b"\n")
                yield from count(lang, carried, known, since, True)

    def count(lang: str, tokens: list[bytes], known: Remembered, since: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
        words = _coded(tokens, known)
        where = np.flatnonzero(words != GAP)
        words = words[where]
        starts = len(words) if last else max(0, len(words) - longest + 1)  # later ones are carried on
        for length, (keys, whole) in enumerate(phrase_keys(words, longest), 1):
            found = whole & (since[length - 1][table_places(keys, bits)] != NEVER)
            found[starts:] = False
            at = np.flatnonzero(found)
            _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
            if len(first):
                phrases = [b" ".join([tokens[i] for i in where[s:s + length]]) for s in at[first].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(n), length, np.int32)), pa.array(n)], names=["lang", "phrase", "words", "n"])
    return run


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT, shards: int = SHARDS, longest: int = LONGEST,
                  bits: int = TABLE_BITS, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, a`` of every phrase found ``a`` times, at least
    ``least_count``, and ``lang, n`` with each language's number of words."""
    texts = python_ready(docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                                     docs[text_col].cast("string").alias("text")).where("text is not null"))
    path = fresh_dir(docs.sparkSession, "word-hashes")
    texts.mapInArrow(_hash_words(shards), "shard int, lang string, n long, words binary").write.partitionBy("shard").parquet(path)
    blocks = docs.sparkSession.read.schema("lang string, n long, words binary, shard int").parquet(path)
    tables = _told(docs.sparkSession.sparkContext, frequent_phrases(blocks, least_count, shards, longest, bits))
    counted = (texts.mapInArrow(_count_texts(tables, bits, longest), "lang string, phrase string, words int, n long")
               .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= least_count))
    counted = checkpointed(counted)
    tables.destroy()
    return counted, blocks.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, top: int = 2000, least_count: int = LEAST_COUNT, shards: int = SHARDS,
                 longest: int = LONGEST, bits: int = TABLE_BITS, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language, of 2 to ``longest`` words.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase is found ``a``
    times, its parts before and after a cut ``l`` and ``r`` times, among ``n``
    words. The score, 1000 a n / (l r) rounded down, is the lowest of all cuts;
    ties go to the first. A phrase is left out if a longer one around it is found
    as often. Ties in rank go by ``a``, then phrase.

    Words are what spaces and tabs separate; phrases end at punctuation and line
    ends, and only A to Z change case. A null or empty text has no words, a null
    language is ``und``. Repeated rows count each time. An empty table gives an
    empty result.
    """
    counts, totals = phrase_counts(docs, least_count, shards, longest, bits, lang_col, text_col)
    phrases = counts.where("words > 1")

    def part(first: int, words) -> F.Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")

    # As often as a phrase around it means: always within it.
    inner = phrases.where("words > 2").select("lang", "a", F.explode(F.array(
        part(1, F.col("words") - 1), part(2, F.col("words") - 1))).alias("phrase")).distinct()
    cuts = phrases.join(inner, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("before"), part(F.col("cut") + 1, F.col("words")).alias("after"))
    for side, name in (("before", "l"), ("after", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")}
    scored = cuts.join(F.broadcast(totals), "lang").withColumns(  # a row for each language
        {"over": 1000 * wide["a"] * wide["n"], "under": wide["l"] * wide["r"]}).withColumn("score", F.expr("over div under"))
    least = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    return (least.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "least.l", "least.r", "n", "least.score"))
