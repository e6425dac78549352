"""Loading closing workbooks into the raw snapshot table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vintagebook.session import fresh_dir
from vintagebook.sources import workbooks
from vintagebook.sources.tables import read_workbook_files


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files of a landing folder, read as binary."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.xlsx").load(folder)
            .withColumnRenamed("modificationTime", "modification_time"))


class WorkbookIngest:
    """Appends decoded workbook rows to a raw table and bad files to a
    quarantine, skipping files whose path is already loaded."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.raw_path = os.path.join(out_dir, "raw")
        self.quarantine_path = os.path.join(out_dir, "quarantine")
        self.loaded_path = os.path.join(out_dir, "loaded_files")

    def _loaded(self) -> DataFrame | None:
        if not self._exists(self.loaded_path):
            return None
        return self.spark.read.schema("path string").parquet(self.loaded_path)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def ingest(self, files: DataFrame) -> None:
        loaded = self._loaded()
        if loaded is not None:
            files = files.join(loaded.select("path"), "path", "left_anti")
        staged = fresh_dir(self.spark, "decoded")
        workbooks.decode_workbooks(files).write.partitionBy("kind").parquet(staged)
        decoded = self.spark.read.schema(workbooks.PARSED_SCHEMA).parquet(staged)
        workbooks.workbook_rows(decoded).write.mode("append").parquet(self.raw_path)
        workbooks.bad_files(decoded).write.mode("append").parquet(self.quarantine_path)
        # Recording the files last makes a rerun after a failure redo them;
        # readers drop the repeated (path, row_number) rows that leaves.
        decoded.select("path").distinct().write.mode("append").parquet(self.loaded_path)

    def rows(self) -> DataFrame:
        """The raw table, one row per (path, row_number)."""
        raw = self.spark.read.schema(workbooks.ROW_SCHEMA).parquet(self.raw_path)
        return raw.dropDuplicates(["path", "row_number"]).select(*workbooks.ROW_COLUMNS)

    def quarantine(self) -> DataFrame:
        bad = self.spark.read.schema(workbooks.BAD_SCHEMA).parquet(self.quarantine_path)
        return bad.dropDuplicates(["path"])


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw snapshot rows of every valid landed workbook."""
    job = WorkbookIngest(spark, fresh_dir(spark, "workbooks"))
    job.ingest(read_workbook_files(spark, tables_dir))
    return job.rows()
