"""Loans that drop out of the closing files, told as the files land.

Every batch is merged into the current-row table. A report depends on two
successive closing months only, so a batch renews the reports of the months it
touched and of the month before each; a late file that brings a missing row
withdraws its report that way. Batches can be repeated or cut anywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions.dates import month_start
from vintagebook.operators import enrich
from vintagebook.plans.quality import CURRENT_SCHEMA, CurrentTable
from vintagebook.sources.store import VersionedTable
from vintagebook.streaming.jobs import run_stream

REPORTS = (f"numero_credito bigint, missing_month date, unit string, bucket string, "
           f"balance {config.AMOUNT_TYPE}, last_month date")


class MissingLoans:
    """The stored reports, with the current rows they come from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.current = CurrentTable(spark, os.path.join(path, "rows"))
        self.reports = VersionedTable(spark, os.path.join(path, "reports"), ("last_month",))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.current.merge(batch, batch_id)
        stored = self.current.month_paths()
        months = sorted(stored)  # one for each calendar month of the book
        following = dict(zip(months, months[1:]))
        redo = sorted(m for m in following if m in touched or following[m] in touched)
        if not redo:
            return
        pairs = self.spark.createDataFrame([tuple(x.split("=")[1] for x in (m, following[m])) for m in redo], "last string, missing string") \
            .select(F.to_date("last").alias("last_month"), F.to_date("missing").alias("missing_month"))
        paths = [stored[m] for m in sorted({*redo, *(following[m] for m in redo)})]
        rows = enrich.enrich_snapshots(self.spark.read.schema(CURRENT_SCHEMA).parquet(*paths)).select(
            "numero_credito", month_start(F.col("close_date")).alias("last_month"), "close_date", "unit", "bucket", "balance")
        # The loan's next row, if it has one in these months, tells whether it is in the next closing month.
        by_date = Window.partitionBy("numero_credito").orderBy("close_date")
        missing = (rows.withColumn("seen", F.lead("last_month").over(by_date)).join(F.broadcast(pairs), "last_month")
                   .where("seen is null or seen > missing_month"))
        columns = [c.split()[0] for c in REPORTS.split(", ")]
        # A row without a loan for each month, so that a month without reports replaces its earlier ones too.
        self.reports.write(missing.select(*columns).unionByName(pairs, allowMissingColumns=True), batch_id)

    def read(self) -> DataFrame:
        """All reports that stand, with the month in which each loan came back."""
        paths = list(self.reports.newest_parts("last_month").values())
        if not paths:
            return self.spark.createDataFrame([], REPORTS + ", returned_month date")
        reports = self.spark.read.schema(REPORTS).option("basePath", self.reports.path).parquet(*paths).where("numero_credito is not null")
        months = self.current.read().select("numero_credito", month_start(F.col("close_date")).alias("month"))
        back = F.min(F.when(F.col("month") > F.col("last_month"), F.col("month"))).alias("returned_month")
        return reports.join(months, "numero_credito").groupBy(*reports.columns).agg(back)


def missing_loans_stream(stream: DataFrame, state_dir: str, once: bool = True):
    """Report loans that are absent from the closing month after one they were in."""
    table = MissingLoans(stream.sparkSession, os.path.join(state_dir, "table"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table.merge(batch, batch_id)  # reads few columns but once, so it needs no cache

    return run_stream(stream.writeStream.foreachBatch(merge), os.path.join(state_dir, "checkpoint"), once), table
