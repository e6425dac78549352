"""Keeping the enriched table current by processing only new loads.

A load is one delivered file, identified by (archivo, cargado_en). Each
run enriches the rows of loads not yet in the ledger, appends them to the
data folder (partitioned by cohort) tagged with the run's id, and only then
records those loads in the ledger under the same id. Readers keep data of
recorded runs only, so a run that stops half-way leaves rows nobody reads,
and the next run processes those loads again under a new id.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagebook.operators import enrich
from vintagebook.session import fresh_dir
from vintagebook.sources.store import exists
from vintagebook.sources.tables import read_snapshots

LOAD_KEY = ("archivo", "cargado_en")


class IncrementalEnrich:
    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.data_path = os.path.join(table_dir, "data")
        self.ledger_path = os.path.join(table_dir, "loads")
        self.pending_path = os.path.join(table_dir, "pending")

    def _ledger(self) -> DataFrame | None:
        if not exists(self.spark, self.ledger_path):
            return None
        return self.spark.read.parquet(self.ledger_path)

    def run(self, raw: DataFrame) -> int:
        """Process the loads of ``raw`` not processed before; return how many."""
        run_id = uuid.uuid4().hex
        loads = raw.select(*LOAD_KEY).distinct()
        ledger = self._ledger()
        if ledger is not None:
            loads = loads.join(ledger.select(*LOAD_KEY), list(LOAD_KEY), "left_anti")
        pending = os.path.join(self.pending_path, f"run={run_id}")
        loads.write.parquet(pending)
        new_loads = self.spark.read.parquet(pending)
        n = new_loads.count()
        if n == 0:
            return 0
        rows = raw.join(new_loads, list(LOAD_KEY), "left_semi")
        (enrich.enrich_snapshots(rows).withColumn("_run", F.lit(run_id))
         .hint("rebalance", "cohort")
         .write.mode("append").partitionBy("cohort").parquet(self.data_path))
        new_loads.withColumn("_run", F.lit(run_id)).write.mode("append").parquet(self.ledger_path)
        return n

    def read(self) -> DataFrame:
        """The enriched table over every recorded load."""
        data = self.spark.read.parquet(self.data_path)
        runs = self.spark.read.parquet(self.ledger_path).select("_run").distinct()
        return (data.join(runs, "_run", "left_semi")
                .withColumn("cohort", F.col("cohort").cast("date"))  # untyped if no row has one
                .select(*enrich.ENRICHED_COLUMNS))


def incremental_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every unprocessed load of the snapshot table; a second run
    over the same table finds nothing new."""
    job = IncrementalEnrich(spark, fresh_dir(spark, "incremental"))
    raw = read_snapshots(spark, tables_dir)
    job.run(raw)
    job.run(raw)
    return job.read()
