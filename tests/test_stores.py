"""Stored tables updated by jobs: current rows, incremental enrichment."""

import datetime
import os

from pyspark.sql import functions as F

from vintagebook.operators import current, enrich
from vintagebook.plans.incremental import IncrementalEnrich
from vintagebook.session import fresh_dir
from vintagebook.sources.tables import read_snapshots
from vintagebook.streaming.jobs import RAW_SCHEMA


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_incremental_enrich_over_runs_and_an_interrupted_run(spark, data_root):
    raw = read_snapshots(spark, os.path.join(data_root, "sf0.001"))
    expected = rows_of(enrich.enrich_snapshots(raw))
    job = IncrementalEnrich(spark, fresh_dir(spark, "inc-test"))
    early = raw.where(F.col("cargado_en") < F.lit("2023-01-01").cast("timestamp"))
    assert job.run(early) > 0
    # A run that stops after writing data but before recording its loads.
    (enrich.enrich_snapshots(raw.where(F.col("cargado_en") >= F.lit("2023-01-01").cast("timestamp")))
     .withColumn("_run", F.lit("interrupted"))
     .write.mode("append").partitionBy("cohort").parquet(job.data_path))
    assert job.run(raw) > 0
    assert job.run(raw) == 0
    assert rows_of(job.read()) == expected
