"""Reading the landed tables by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vintagebook import config


class MissingColumnsError(ValueError):
    """The input lacks columns a job needs."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, columns=config.REQUIRED_COLUMNS) -> DataFrame:
    """Fail with the names of any missing columns; return ``df`` unchanged."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw closing rows, ``loan_snapshots``."""
    return require_columns(read_table(spark, tables_dir, "loan_snapshots"))


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved report selections, ``report_requests``."""
    return read_table(spark, tables_dir, "report_requests")


def read_workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The binary listing of landed closing workbooks, ``workbook_files``."""
    return read_table(spark, tables_dir, "workbook_files")
