"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``. ``run`` writes its result as
Parquet to the shared folder and hands the reread table to the next stage, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagebook.llm import exact_dedup, packing, quality_classifier, secret_scan, simhash
from vintagebook.llm.common import keep_rows, read_documents
from vintagebook.llm.queries import GOOD_FROM, tokenizer_file
from vintagebook.session import fresh_dir
from vintagebook.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Repeated rows stay."""
    model = quality_classifier.train(docs, read_table(spark, tables_dir, "labels"))
    return quality_classifier.keep_good(docs, model, GOOD_FROM)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each text: that with the largest id."""
    return keep_rows(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    return keep_rows(docs, simhash.near_duplicates(docs).where("kept"))


def drop_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a secret. Repeated rows stay."""
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    return docs.where(~secret_scan.has_secret(docs["text"], ratios))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("secret scan", drop_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_documents(spark, tables_dir)
    for place, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"corpus-stage-{place}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
