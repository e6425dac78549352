"""Streaming jobs over landed closing files.

Closing files land as Parquet files in a folder; Spark's file source picks
them up in modification-time order, ``max_files`` per micro-batch, and
records in its checkpoint which files it has taken. Aggregations sum each
batch by itself and add its few rows to the stored, versioned table, under the
batch's number. A re-executed batch starts again from the version before it,
so replays are harmless.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions.dates import month_start
from vintagebook.operators import cells, enrich, ranking, selection
from vintagebook.operators.current import CURRENT_COLUMNS
from vintagebook.plans.ingest import WorkbookIngest
from vintagebook.plans.quality import CurrentTable
from vintagebook.sources.store import VersionedTable

RAW_SCHEMA = (
    "numero_credito bigint, uen string, nombre_sucursal string, origen string, "
    "mes_apertura string, fecha_cierre string, bucket string, "
    "saldo_capital_total string, archivo string, cargado_en timestamp"
)
KEPT_VERSIONS = 3  # of a result table, for readers that are still on an earlier one
DELINQUENT = {"balance_30_150": "delinquent_30_150", "balance_8_90": "delinquent_8_90"}
BINARY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def snapshot_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """Raw closing rows of the Parquet files landing under ``landing``."""
    return (spark.readStream.schema(RAW_SCHEMA)
            .option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def run_stream(writer, checkpoint: str, once: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def add_to_stored(store: VersionedTable, total: Callable[[DataFrame], DataFrame]):
    """A foreachBatch function adding the totals of a batch to the stored ones."""
    def add(batch: DataFrame, batch_id: int) -> None:
        stored = store.read(before=batch_id)
        store.write(total(stored.unionByName(total(batch))), batch_id)
    return add


def stream_aggregate(rows: DataFrame, keys: tuple[str, ...], aggs: list[Column],
                     state_dir: str, once: bool = True):
    """Keep ``aggs`` per ``keys`` of a stream in a stored table.

    Totals are totalled again as batches arrive, so each of ``aggs`` is a sum,
    greatest or least value, named as the column it is taken from.
    """
    def total(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*aggs)

    store = VersionedTable(rows.sparkSession, os.path.join(state_dir, "table"),
                           schema=total(rows).schema, keep=KEPT_VERSIONS)
    writer = rows.writeStream.foreachBatch(add_to_stored(store, total))
    return run_stream(writer, os.path.join(state_dir, "checkpoint"), once), store


def _sum(c: str) -> Column:
    return F.sum(c).cast(config.SUM_TYPE).alias(c)


def _count(c: str) -> Column:
    return F.sum(c).alias(c)


def vintage_cells_stream(stream: DataFrame, state_dir: str, once: bool = True):
    """Cells per unit, cohort and age 0..24, every row counted on arrival."""
    rows = enrich.enrich_snapshots(stream).where(
        F.col("cohort").isNotNull() & F.col("age").between(0, config.MAX_AGE)).withColumnsRenamed(
        {"balance": "exposure", **DELINQUENT})
    return stream_aggregate(
        rows, ("unit", "cohort", "age"),
        [_sum("exposure"), _sum("delinquent_30_150"), _sum("delinquent_8_90"), _count("operations")],
        state_dir, once)


def read_vintage_cells(store: VersionedTable) -> DataFrame:
    t = store.read()
    return t.select("unit", "cohort", F.col("age").cast("int").alias("age"),
                    "exposure", "delinquent_30_150", "delinquent_8_90", "operations",
                    cells.rate(F.col("delinquent_30_150"), F.col("exposure")).alias("rate_30_150"),
                    cells.rate(F.col("delinquent_8_90"), F.col("exposure")).alias("rate_8_90"))


def channel_volume_stream(stream: DataFrame, state_dir: str, once: bool = True):
    """Balance and rows per unit, cohort and channel at every age."""
    rows = enrich.enrich_snapshots(stream).where(F.col("cohort").isNotNull()).withColumnRenamed("operations", "rows")
    return stream_aggregate(rows, ("unit", "cohort", "channel"), [_sum("balance"), _count("rows")], state_dir, once)


def closing_month_stream(stream: DataFrame, state_dir: str, once: bool = True):
    """Size and delinquency per closing month; late files update past months."""
    rows = (enrich.enrich_snapshots(stream).where(F.col("close_date").isNotNull())
            .withColumn("close_month", month_start(F.col("close_date")))
            .withColumnsRenamed({"operations": "rows", **DELINQUENT}))
    return stream_aggregate(
        rows, ("close_month",),
        [_count("rows"), _sum("balance"), _sum("delinquent_30_150"), _sum("delinquent_8_90")],
        state_dir, once)


def read_closing_months(store: VersionedTable) -> DataFrame:
    t = store.read()
    return t.select("close_month", "rows", "balance", "delinquent_30_150", "delinquent_8_90",
                    cells.rate(F.col("delinquent_30_150"), F.col("balance")).alias("rate_30_150"),
                    cells.rate(F.col("delinquent_8_90"), F.col("balance")).alias("rate_8_90"))


def branch_ranking_stream(stream: DataFrame, state_dir: str, once: bool = True):
    """Condensed rows per unit, branch, cohort and age, from which the
    ranking is taken on the latest cohorts at read time (so cohorts leaving
    the window stop counting)."""
    rows = enrich.enrich_snapshots(stream).where(F.col("cohort").isNotNull())
    age = F.col("age")
    rows = rows.withColumn("age", F.when(age.between(0, config.MAX_AGE), age).cast("int"))
    return stream_aggregate(
        rows, ("unit", "branch", "cohort", "age"),
        [_sum("balance"), _sum("balance_30_150"), _sum("balance_8_90"), _count("operations"),
         F.max("close_date").alias("close_date")],
        state_dir, once)


def read_branch_ranking(store: VersionedTable) -> DataFrame:
    window = selection.latest_cohorts(store.read())
    return ranking.rank_branches(window)


def upsert_stream(stream: DataFrame, state_dir: str, once: bool = True):
    """Merge every batch of closing rows into the stored current table."""
    table = CurrentTable(stream.sparkSession, os.path.join(state_dir, "table"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table.merge(batch, batch_id)  # reads few columns but once, so it needs no cache

    writer = stream.writeStream.foreachBatch(merge)
    return run_stream(writer, os.path.join(state_dir, "checkpoint"), once), table


def read_current(table: CurrentTable) -> DataFrame:
    return table.read().select(*CURRENT_COLUMNS)


def workbook_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """Workbook files landing under ``landing``, as binary records."""
    return (spark.readStream.format("binaryFile").schema(BINARY_SCHEMA)
            .option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files).load(landing))


def relative_paths(files: DataFrame, root: str) -> DataFrame:
    """Paths relative to the landing root, and the binaryFile time column
    under the name the decoder reads."""
    marker = "\\Q" + root.rstrip("/") + "/\\E"
    rel = F.regexp_replace(F.col("path"), "^.*?" + marker, "")
    return files.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"),
                        "length", "content")


def workbook_ingest_stream(spark: SparkSession, landing: str, state_dir: str,
                           max_files: int = 1, once: bool = True):
    """Decode every new workbook once into the raw table; bad files go to
    quarantine."""
    job = WorkbookIngest(spark, os.path.join(state_dir, "table"))
    files = relative_paths(workbook_stream(spark, landing, max_files), landing)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                job.ingest(batch)
        finally:
            batch.unpersist()

    writer = files.writeStream.foreachBatch(ingest)
    return run_stream(writer, os.path.join(state_dir, "checkpoint"), once), job
