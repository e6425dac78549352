"""Row-level jobs over the raw closing rows: cleaning steps and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagebook import config
from vintagebook.functions import amounts, dates, text
from vintagebook.operators import enrich, selection
from vintagebook.plans import common
from vintagebook.plans.common import enriched
from vintagebook.session import fresh_dir
from vintagebook.sources.tables import read_snapshots

ROW_ID = ("numero_credito", "archivo")


def _raw(spark, tables_dir):
    return read_snapshots(spark, tables_dir)


def normalize_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit, branch and origin text cleaned."""
    raw = _raw(spark, tables_dir)
    return raw.select(*ROW_ID, enrich.unit_col(raw).alias("unit"),
                      enrich.branch_col(raw).alias("branch"),
                      enrich.origin_col(raw).alias("origin"))


def parse_open_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening dates read from their mixed forms."""
    raw = _raw(spark, tables_dir)
    return raw.select(*ROW_ID, "mes_apertura", enrich.open_date_col(raw).alias("open_date"))


def parse_close_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing dates read from their mixed forms."""
    raw = _raw(spark, tables_dir)
    return raw.select(*ROW_ID, "fecha_cierre", enrich.close_date_col(raw).alias("close_date"))


def coerce_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance text as an amount in cents; unreadable gives 0."""
    raw = _raw(spark, tables_dir)
    return raw.select(*ROW_ID, "saldo_capital_total",
                      amounts.coerce_amount(raw["saldo_capital_total"]).alias("balance"))


def assign_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening date and its month, the cohort."""
    raw = _raw(spark, tables_dir)
    od = enrich.open_date_col(raw)
    return raw.select(*ROW_ID, od.alias("open_date"), dates.month_start(od).alias("cohort"))


def months_on_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months from cohort to closing date."""
    raw = _raw(spark, tables_dir)
    cohort = enrich.cohort_col(raw)
    close = enrich.close_date_col(raw)
    return raw.select(*ROW_ID, cohort.alias("cohort"), close.alias("close_date"),
                      dates.calendar_months(cohort, close).alias("age"))


def classify_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origination source cleaned and classified Digital or Físico."""
    raw = _raw(spark, tables_dir)
    origin = enrich.origin_col(raw)
    return raw.select(*ROW_ID, origin.alias("origin"),
                      text.classify_channel(origin).alias("channel"))


def flag_delinquency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band membership of each row's bucket."""
    raw = _raw(spark, tables_dir)
    return raw.select(*ROW_ID, "bucket",
                      text.in_band(raw["bucket"], config.BAND_30_150).alias("is_30_150"),
                      text.in_band(raw["bucket"], config.BAND_8_90).alias("is_8_90"))


def delinquent_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance, balance per band and the operation counter of each row."""
    return enriched(spark, tables_dir).select(
        *ROW_ID, "balance", "balance_30_150", "balance_8_90", "operations")


def enrich_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched table partitioned by cohort, and read it back.

    Later jobs reading the stored table prune partitions on ``cohort``.
    """
    out = fresh_dir(spark, "enriched")
    write_enriched(enriched(spark, tables_dir), out)
    return read_enriched(spark, out)


def write_enriched(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write partitioned by cohort. The rebalance hint lets adaptive
    execution split a hot cohort over several tasks and merge small ones,
    so files stay near the advisory size instead of one per task and
    cohort."""
    df.hint("rebalance", "cohort").write.mode(mode).partitionBy("cohort").parquet(path)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.parquet(path)  # the cohort is untyped if no row has one
    return rows.withColumn("cohort", rows["cohort"].cast("date")).select(*enrich.ENRICHED_COLUMNS)


def spread_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows with their three measures spread over ages 0..24."""
    return enrich.spread_by_age(enriched(spark, tables_dir))


def drop_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows that have a cohort."""
    return enrich.drop_undated(enriched(spark, tables_dir))


def filter_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows of unit SOLIDAR."""
    return enrich.filter_unit(enriched(spark, tables_dir), "SOLIDAR")


def filter_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows of units PR and SOLIDAR on the digital channel."""
    return enrich.filter_portfolio(enriched(spark, tables_dir),
                                   units=["PR", "SOLIDAR"], channels=["Digital"],
                                   branches=None)


def latest_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the 24 latest cohorts."""
    return selection.latest_cohorts(enriched(spark, tables_dir)).select(
        "numero_credito", "archivo", "unit", "branch", "channel", "cohort", "age", "balance")


# Reference SQL (DuckDB), compared with the jobs by the tests.
_E = "WITH " + common.ENRICHED_SNAPSHOTS_SQL + "\n"
_B = "WITH " + common.PARSED_SNAPSHOTS_SQL + "\n"
NORMALIZE_DIMENSIONS_SQL = _B + "SELECT numero_credito, archivo, unit, branch, origin FROM b"
PARSE_OPEN_DATES_SQL = _B + "SELECT numero_credito, archivo, mes_apertura, open_date FROM b"
PARSE_CLOSE_DATES_SQL = _B + "SELECT numero_credito, archivo, fecha_cierre, close_date FROM b"
COERCE_BALANCES_SQL = _B + "SELECT numero_credito, archivo, saldo_capital_total, balance FROM b"
ASSIGN_COHORT_SQL = _E + "SELECT numero_credito, archivo, open_date, cohort FROM e"
MONTHS_ON_BOOK_SQL = _E + "SELECT numero_credito, archivo, cohort, close_date, age FROM e"
CLASSIFY_CHANNEL_SQL = _E + "SELECT numero_credito, archivo, origin, channel FROM e"
FLAG_DELINQUENCY_SQL = _E + "SELECT numero_credito, archivo, bucket, is_30_150, is_8_90 FROM e"
DELINQUENT_BALANCES_SQL = _E + (
    "SELECT numero_credito, archivo, balance, balance_30_150, balance_8_90, operations FROM e")
ENRICHED_SQL = _E + "SELECT * FROM e"
DROP_UNDATED_SQL = _E + "SELECT * FROM e WHERE cohort IS NOT NULL"
FILTER_UNIT_SQL = _E + "SELECT * FROM e WHERE unit = 'SOLIDAR'"
FILTER_PORTFOLIO_SQL = _E + (
    "SELECT * FROM e WHERE unit IN ('PR', 'SOLIDAR') AND channel IN ('Digital')")
LATEST_COHORTS_SQL = "WITH " + common.WINDOW_ROWS_SQL + (
    "\nSELECT numero_credito, archivo, unit, branch, channel, cohort, age, balance FROM w")
SPREAD_BY_AGE_SQL = _E + "SELECT *, " + ", ".join(
    f"CAST(CASE WHEN age = {n} THEN {m} ELSE 0 END AS DECIMAL(18,2)) AS {m}_age_{n}"
    for m in ("balance", "balance_30_150", "balance_8_90") for n in range(25)) + " FROM e"
