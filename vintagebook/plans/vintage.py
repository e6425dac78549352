"""Jobs over the long vintage table (whole snapshot table, no window)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.operators import cells
from vintagebook.plans import common
from vintagebook.plans.common import condensed, enriched, report_rows


def cohort_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance and row count per cohort, at every age."""
    return cells.cohort_totals(condensed(spark, tables_dir, ()))


def vintage_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled sums per cohort and age 0..24."""
    return cells.vintage_cells(condensed(spark, tables_dir, ())).select(
        "cohort", "age", "exposure", "delinquent_30_150", "delinquent_8_90", "operations")


def vintage_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate per cohort, band and age."""
    return cells.vintage_rates(condensed(spark, tables_dir, ())).select(
        "cohort", "band", "age", "exposure", "delinquent", "rate")


def vintage_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cohort with totals and every band-and-age rate."""
    return cells.rate_matrix(cells.vintage_rates(condensed(spark, tables_dir, ())))


def vintage_matrix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's matrix with month headings: the as-of month, then back in
    time, one for each age. No rows and plain headings if nothing is dated."""
    rows = report_rows(spark, tables_dir)
    matrix = cells.rate_matrix(cells.vintage_rates(rows))
    as_of = rows.agg(F.max("close_date")).first()[0]
    return matrix if as_of is None else cells.month_headings(matrix, as_of)


def attach_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's cohorts with the unit's as-of date."""
    return cells.attach_as_of(condensed(spark, tables_dir, ("unit",)), ("unit",))


def mask_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reached flag and masked rate of every cell of the whole table."""
    return cells.labelled_cells(condensed(spark, tables_dir, ())).select(
        "cohort", "band", "age", "as_of", "observable",
        F.col("masked_rate").alias("rate"))


def vintage_cells_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The central long table with labels and reach."""
    return cells.labelled_cells(condensed(spark, tables_dir, ())).drop("masked_rate")


def vintage_cells_all_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked rates of every unit, each with its own as-of."""
    return cells.labelled_cells(condensed(spark, tables_dir, ("unit",)), ("unit",)).select(
        "unit", "cohort", "band", "age", "exposure", "delinquent", "rate", "as_of",
        "observable", "masked_rate")


def select_band(spark: SparkSession, tables_dir: str,
                band: str = config.BAND_8_90) -> DataFrame:
    """One band's cells with the cohort totals."""
    rates = cells.vintage_rates(condensed(spark, tables_dir, ()), (), (band,))
    return rates.select("cohort", "age", "total_balance",
                        F.col("total_operations").alias("operations"),
                        "exposure", "delinquent", "rate")


def rate_at_age(spark: SparkSession, tables_dir: str,
                age: int = config.RANKING_AGE) -> DataFrame:
    """Each cohort's unmasked rate at one age, per band."""
    rates = cells.vintage_rates(condensed(spark, tables_dir, ()))
    return rates.where(F.col("age") == age).select("band", "cohort", "exposure", "rate")


def branch_vintage_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates per unit, branch, cohort, band and age."""
    return cells.vintage_rates(condensed(spark, tables_dir, ("unit", "branch")), ("unit", "branch")).select(
        "unit", "branch", "cohort", "band", "age", "exposure", "delinquent", "rate")


def channel_vintage_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates per unit, channel, cohort, band and age."""
    return cells.vintage_rates(condensed(spark, tables_dir, ("unit", "channel")), ("unit", "channel")).select(
        "unit", "channel", "cohort", "band", "age", "exposure", "delinquent", "rate")


def closing_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio size and delinquency per closing month."""
    return cells.closing_month_summary(enriched(spark, tables_dir))


# Reference SQL (DuckDB), compared with the jobs by the tests.
_E = "WITH " + common.ENRICHED_SNAPSHOTS_SQL + ",\n"
_AS_OF = "(SELECT max(close_date) FROM e WHERE cohort IS NOT NULL)"


def _observable(as_of: str) -> str:
    return (f"coalesce(CAST(cohort + to_months(age) AS DATE) <= "
            f"CAST(date_trunc('month', {as_of}) AS DATE), false)")


COHORT_TOTALS_SQL = _E.rstrip(",\n") + """
SELECT cohort, CAST(sum(balance) AS DECIMAL(38,2)) AS total_balance,
       CAST(count(*) AS BIGINT) AS operations
FROM e WHERE cohort IS NOT NULL GROUP BY cohort"""

VINTAGE_CELLS_SQL = _E + common.AGES_SQL + """,
c AS (SELECT DISTINCT cohort FROM e WHERE cohort IS NOT NULL),
s AS (SELECT cohort, age, sum(balance) AS ex, sum(balance_30_150) AS d1,
        sum(balance_8_90) AS d2, count(*) AS n
      FROM e WHERE cohort IS NOT NULL AND age BETWEEN 0 AND 24 GROUP BY ALL)
SELECT c.cohort, ages.age,
  CAST(coalesce(s.ex, 0) AS DECIMAL(38,2)) AS exposure,
  CAST(coalesce(s.d1, 0) AS DECIMAL(38,2)) AS delinquent_30_150,
  CAST(coalesce(s.d2, 0) AS DECIMAL(38,2)) AS delinquent_8_90,
  CAST(coalesce(s.n, 0) AS BIGINT) AS operations
FROM c CROSS JOIN ages LEFT JOIN s ON s.cohort = c.cohort AND s.age = ages.age"""

VINTAGE_RATES_SQL = _E + common.sql_cells("e") + f"""
SELECT cohort, band, age, exposure, delinquent, {common.sql_rate('delinquent', 'exposure')} AS rate
FROM cl"""

MASK_TRIANGLE_SQL = _E + common.sql_cells("e") + f"""
SELECT cohort, band, age, {_AS_OF} AS as_of, {_observable(_AS_OF)} AS observable,
  CASE WHEN {_observable(_AS_OF)} THEN {common.sql_rate('delinquent', 'exposure')} END AS rate
FROM cl"""

VINTAGE_CELLS_LABELLED_SQL = _E + common.sql_cells("e") + f"""
SELECT cohort, band, age, exposure, delinquent, {common.sql_rate('delinquent', 'exposure')} AS rate,
  total_balance, total_operations AS operations, {_AS_OF} AS as_of,
  CAST(date_trunc('month', {_AS_OF}) - to_months(age) AS DATE) AS label_month,
  CAST(cohort + to_months(age) AS DATE) AS observed_month,
  {_observable(_AS_OF)} AS observable
FROM cl"""

VINTAGE_CELLS_ALL_UNITS_SQL = _E + common.sql_cells("e", "unit,") + f"""
SELECT unit, cohort, band, age, exposure, delinquent,
  {common.sql_rate('delinquent', 'exposure')} AS rate, as_of,
  {_observable('as_of')} AS observable,
  CASE WHEN {_observable('as_of')} THEN {common.sql_rate('delinquent', 'exposure')} END AS masked_rate
FROM (SELECT *, max(max_close) OVER (PARTITION BY unit) AS as_of FROM cl)"""

SELECT_BAND_SQL = _E + common.sql_cells("e") + f"""
SELECT cohort, age, total_balance, total_operations AS operations, exposure, delinquent,
  {common.sql_rate('delinquent', 'exposure')} AS rate
FROM cl WHERE band = '8-90'"""

RATE_AT_AGE_SQL = _E + common.sql_cells("e") + f"""
SELECT band, cohort, exposure, {common.sql_rate('delinquent', 'exposure')} AS rate
FROM cl WHERE age = 1"""

ATTACH_AS_OF_SQL = _E.rstrip(",\n") + """
SELECT DISTINCT unit, cohort, max(close_date) OVER (PARTITION BY unit) AS as_of
FROM e WHERE cohort IS NOT NULL"""

BRANCH_VINTAGE_RATES_SQL = _E + common.sql_cells("e", "unit, branch,") + f"""
SELECT unit, branch, cohort, band, age, exposure, delinquent,
  {common.sql_rate('delinquent', 'exposure')} AS rate
FROM cl"""

CHANNEL_VINTAGE_RATES_SQL = _E + common.sql_cells("e", "unit, channel,") + f"""
SELECT unit, channel, cohort, band, age, exposure, delinquent,
  {common.sql_rate('delinquent', 'exposure')} AS rate
FROM cl"""

CLOSING_MONTH_SUMMARY_SQL = _E.rstrip(",\n") + f"""
SELECT close_month, rows, balance, delinquent_30_150, delinquent_8_90,
  {common.sql_rate('delinquent_30_150', 'balance')} AS rate_30_150,
  {common.sql_rate('delinquent_8_90', 'balance')} AS rate_8_90
FROM (SELECT CAST(date_trunc('month', close_date) AS DATE) AS close_month,
        CAST(count(*) AS BIGINT) AS rows, CAST(sum(balance) AS DECIMAL(38,2)) AS balance,
        CAST(sum(balance_30_150) AS DECIMAL(38,2)) AS delinquent_30_150,
        CAST(sum(balance_8_90) AS DECIMAL(38,2)) AS delinquent_8_90
      FROM e WHERE close_date IS NOT NULL GROUP BY 1)"""

VINTAGE_MATRIX_SQL = _E + common.sql_cells("e") + f""",
rt AS (SELECT cohort, total_balance, total_operations,
         'rate_' || replace(band, '-', '_') || '_age_' || CAST(age AS VARCHAR) AS col,
         {common.sql_rate('delinquent', 'exposure')} AS rate FROM cl)
SELECT cohort, total_balance, total_operations AS operations,
""" + ",\n".join(
    f"  max(rate) FILTER (WHERE col = 'rate_{b}_age_{a}') AS rate_{b}_age_{a}"
    for a in range(25) for b in ("30_150", "8_90")) + """
FROM rt GROUP BY cohort, total_balance, total_operations"""
