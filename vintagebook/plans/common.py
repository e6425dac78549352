"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagebook import config
from vintagebook.functions.text import WHITESPACE
from vintagebook.operators import cells, enrich, selection
from vintagebook.session import shared_dir
from vintagebook.sources.tables import read_snapshots


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned analysis table over the raw snapshot rows."""
    return enrich.enrich_snapshots(read_snapshots(spark, tables_dir))


DIMENSIONS = ("unit", "channel", "branch")


def condensed(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The fact rows condensed per (by..., cohort, age).

    Jobs name only the dimensions they use: without the branch, a thousand
    times fewer groups can remain. One scan of the snapshot table and one
    aggregation with map-side combining; the result, bounded by the
    cardinalities of these dimensions, is
    checkpointed to the shared folder so the report steps built on it never
    rescan the facts, and a lost executor never forces a rescan either.
    Every aggregate job reads this instead of the fact rows.
    """
    shared_dir(spark)
    return cells.condense(enriched(spark, tables_dir), by).checkpoint(eager=True)


def window_rows(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = DIMENSIONS,
                n: int = config.WINDOW_COHORTS) -> DataFrame:
    """Condensed rows of the ``n`` latest cohorts of the whole table."""
    return selection.latest_cohorts(condensed(spark, tables_dir, by), n)


def report_rows(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = ("unit",)) -> DataFrame:
    """Window rows kept by the report's default selection."""
    return selection.apply_default_selection(window_rows(spark, tables_dir, by))


# Reference SQL (DuckDB) stating what the jobs compute, over the landed
# tables registered as views under their names. Tests compare the jobs with
# it. The fragments below are WITH-clause entries shared by those queries.

def _sql_chars(chars: str) -> str:
    return " || ".join(f"chr({ord(c)})" for c in chars)


def _sql_date(col: str) -> str:
    s = f"trim({col}, {_WS})"
    part = f"regexp_extract({s}, '{_DATE_TIME}', 1)"
    return f"""(CASE
  WHEN {s} IS NULL OR {s} IN ('', 'nan', 'NaN') THEN NULL
  WHEN regexp_full_match({s}, '[0-9]+(\\.[0-9]+)?') THEN
    CASE WHEN CAST({s} AS DOUBLE) > 1000 AND CAST({s} AS DOUBLE) <= 132320
         THEN CAST(DATE '1899-12-30' + CAST(floor(CAST({s} AS DOUBLE)) AS INTEGER) AS DATE) END
  WHEN regexp_full_match({s}, '{_DATE_TIME}') THEN
    coalesce(CAST(try_strptime({part}, '%Y-%m-%d') AS DATE),
             CAST(try_strptime({part}, '%m/%d/%Y') AS DATE),
             CAST(try_strptime({part}, '%d/%m/%Y') AS DATE))
END)"""


_WS = "(" + _sql_chars(WHITESPACE) + ")"
_DATE_TIME = (r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})"
              r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?")
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_AMOUNT = (f"(CASE WHEN regexp_full_match(trim(saldo_capital_total, {_WS}), '{_NUMBER}') "
           f"THEN TRY_CAST(trim(saldo_capital_total, {_WS}) AS DECIMAL(18,2)) END)")

# Raw rows with every cleaned column: b (base).
PARSED_SNAPSHOTS_SQL = f"""b AS (
  SELECT * REPLACE (timezone('UTC', cargado_en) AS cargado_en),
    coalesce(upper(trim(uen, {_WS})), 'NAN') AS unit,
    coalesce(trim(nombre_sucursal, {_WS}), 'nan') AS branch,
    coalesce(trim(origen, {_WS}), 'nan') AS origin,
    {_sql_date('mes_apertura')} AS open_date,
    {_sql_date('fecha_cierre')} AS close_date,
    {_AMOUNT} AS parsed_amount,
    CAST(coalesce({_AMOUNT}, 0) AS DECIMAL(18,2)) AS balance,
    coalesce(bucket IN ('031-060', '061-090', '091-120', '121-150'), false) AS is_30_150,
    coalesce(bucket IN ('008-030', '031-060', '061-090'), false) AS is_8_90
  FROM loan_snapshots)"""

# The enriched table: e.
ENRICHED_SNAPSHOTS_SQL = PARSED_SNAPSHOTS_SQL + """,
e AS (
  SELECT numero_credito, unit, branch, origin,
    CASE WHEN origin IN ('Promotor Digital', 'Chatbot') THEN 'Digital' ELSE 'Físico' END AS channel,
    bucket, open_date, close_date, cohort,
    CAST((year(close_date) - year(cohort)) * 12 + month(close_date) - month(cohort) AS INTEGER) AS age,
    balance, is_30_150, is_8_90,
    CAST(CASE WHEN is_30_150 THEN balance ELSE 0 END AS DECIMAL(18,2)) AS balance_30_150,
    CAST(CASE WHEN is_8_90 THEN balance ELSE 0 END AS DECIMAL(18,2)) AS balance_8_90,
    CAST(1 AS BIGINT) AS operations, archivo, cargado_en
  FROM (SELECT *, CAST(date_trunc('month', open_date) AS DATE) AS cohort FROM b))"""

# Rows of the 24 latest cohorts: w.
WINDOW_ROWS_SQL = ENRICHED_SNAPSHOTS_SQL + """,
k AS (SELECT DISTINCT cohort FROM e WHERE cohort IS NOT NULL ORDER BY cohort DESC LIMIT 24),
w AS (SELECT * FROM e WHERE cohort IN (SELECT cohort FROM k))"""

# Window rows of the default units: r.
REPORT_ROWS_SQL = WINDOW_ROWS_SQL + """,
wu AS (SELECT DISTINCT unit FROM w),
pref AS (SELECT count(*) AS n FROM wu WHERE unit IN ('PR', 'SOLIDAR')),
sel AS (
  SELECT unit FROM wu WHERE unit IN ('PR', 'SOLIDAR') AND (SELECT n FROM pref) = 2
  UNION ALL
  SELECT unit FROM (SELECT unit FROM wu ORDER BY unit LIMIT 2) WHERE (SELECT n FROM pref) < 2),
r AS (SELECT * FROM w WHERE unit IN (SELECT unit FROM sel))"""

AGES_SQL = "ages AS (SELECT CAST(range AS INTEGER) AS age FROM range(0, 25))"
BANDS_SQL = "bands AS (SELECT * FROM (VALUES ('30-150'), ('8-90')) t(band))"


def sql_rate(d: str, x: str) -> str:
    """The rate expression, as the jobs compute it."""
    return f"(CASE WHEN {x} <> 0 THEN CAST({d} AS DOUBLE) / CAST({x} AS DOUBLE) * 100.0 ELSE 0.0 END)"


def sql_cells(rows: str, by: str = "") -> str:
    """WITH entries giving cl: dense cells per (by, cohort, band, age) over
    ``rows``, with totals; by is a comma-terminated column list or ''."""
    on = " AND ".join([f"g.{c.strip()} IS NOT DISTINCT FROM s.{c.strip()}"
                       for c in by.split(",") if c.strip()] + ["g.cohort = s.cohort"])
    gcols = ", ".join(f"g.{c.strip()}" for c in by.split(",") if c.strip())
    gcols = gcols + ", " if gcols else ""
    return f"""{AGES_SQL}, {BANDS_SQL},
g AS (SELECT {by} cohort, CAST(sum(balance) AS DECIMAL(38,2)) AS total_balance,
        CAST(count(*) AS BIGINT) AS total_operations, max(close_date) AS max_close
      FROM {rows} WHERE cohort IS NOT NULL GROUP BY ALL),
s AS (SELECT {by} cohort, age, sum(balance) AS ex, sum(balance_30_150) AS d1,
        sum(balance_8_90) AS d2, count(*) AS n
      FROM {rows} WHERE cohort IS NOT NULL AND age BETWEEN 0 AND 24 GROUP BY ALL),
cl AS (
  SELECT {gcols}g.cohort, bands.band, ages.age,
    CAST(coalesce(s.ex, 0) AS DECIMAL(38,2)) AS exposure,
    CAST(coalesce(CASE WHEN bands.band = '30-150' THEN s.d1 ELSE s.d2 END, 0) AS DECIMAL(38,2)) AS delinquent,
    CAST(coalesce(s.n, 0) AS BIGINT) AS operations_at_age,
    g.total_balance, g.total_operations, g.max_close
  FROM g CROSS JOIN bands CROSS JOIN ages
  LEFT JOIN s ON {on} AND s.age = ages.age)"""
