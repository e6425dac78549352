"""Corpus jobs over a folder of landed tables: ``(spark, tables_dir)`` to a DataFrame.

Each runs one operator on every row and whole text of its table and returns a
digest of the result that is easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagebook.llm import (
    byte_bpe, collocations, concatenation, exact_dedup, packing, personal_data, quality_classifier, quality_rules, secret_scan,
    sharding, simhash,
)
from vintagebook.llm.common import read_documents
from vintagebook.sources.tables import read_table

SHARDS = 24
GOOD_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and all places."""
    docs = read_documents(spark, tables_dir)
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    return found.select("doc_id", *(_count("base", k) for k in personal_data.KINDS),
                        F.sha2(secret_scan.as_text(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.as_text(F.col("spans")).alias("spans"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the
    bytes they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_documents(spark, tables_dir), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("data", 256).alias("decoded_sha256"))


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_rules.apply_rules(read_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in training sequences of 4096 tokens."""
    return packing.pack_documents(read_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it is in."""
    return simhash.near_duplicates(read_documents(spark, tables_dir)).select("doc_id", "fingerprint", "component_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learnt from those with labels."""
    docs = read_documents(spark, tables_dir)
    model = quality_classifier.train(docs, read_table(spark, tables_dir, "labels"))
    return quality_classifier.score(docs, model).select(
        "doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and all places."""
    docs = read_documents(spark, tables_dir)
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    return found.select("doc_id", *(_count("base", kind) for kind, *_ in secret_scan.PATTERNS),
                        F.sha2(secret_scan.as_text(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.as_text(F.col("spans")).alias("spans"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which one of those with its text stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, tables_dir)).drop("copies")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard for each document; the number of rows differs by one at most."""
    placed = sharding.shard_documents(read_documents(spark, tables_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_documents(spark, tables_dir))


def unpadded_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of documents in training sequences of 1024 tokens, cut freely."""
    return concatenation.concatenate_and_cut(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
