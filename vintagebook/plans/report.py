"""Jobs of the vintage and cohort-trends tabs, over the report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagebook.operators import explore, report, selection
from vintagebook.plans import common
from vintagebook.plans.common import report_rows, window_rows


def default_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default filter values of the report."""
    return selection.default_selection(window_rows(spark, tables_dir))


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter options present in the window."""
    return selection.dimension_values(window_rows(spark, tables_dir))


def cohort_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and bounds of the cohort window."""
    return selection.cohort_window_bounds(window_rows(spark, tables_dir, ()))


def summarize_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max, min and mean cohort balance and row count."""
    return report.summarize_totals(report_rows(spark, tables_dir))


def summarize_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band and age: mean, max and smallest positive reached rate."""
    return report.summarize_rates(report.report_cells(report_rows(spark, tables_dir)))


def vintage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked triangles of both bands with summary rows."""
    return report.vintage_report(report_rows(spark, tables_dir))


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display position of every report row."""
    return report.order_report(report.vintage_report(report_rows(spark, tables_dir)))


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as display text."""
    return report.format_report(report.vintage_report(report_rows(spark, tables_dir)))


def parse_percent_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered rates read back as numbers."""
    return report.parse_percent_columns(format_report(spark, tables_dir))


def heat_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat score of every triangle cell."""
    return report.heat_scores(report.report_cells(report_rows(spark, tables_dir)))


def label_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month headings of the report's age columns."""
    return report.label_periods(report_rows(spark, tables_dir))


def latest_curve_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-150 cells of the 12 latest report cohorts."""
    return explore.latest_curve_cohorts(report_rows(spark, tables_dir))


def vintage_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curve points of the 12 latest report cohorts."""
    return explore.vintage_curves(report_rows(spark, tables_dir))


def plotted_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings and read-back ages of the curve points."""
    return explore.plotted_age(explore.vintage_curves(report_rows(spark, tables_dir)))


def volume_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance per cohort and channel in the report selection."""
    return explore.volume_by_channel(report_rows(spark, tables_dir, ("unit", "channel")))


# Reference SQL (DuckDB), compared with the jobs by the tests.
_R = "WITH " + common.REPORT_ROWS_SQL + ",\n"
_W = "WITH " + common.WINDOW_ROWS_SQL + "\n"
_AS_OF_R = "(SELECT max(close_date) FROM r)"
_OBS = (f"coalesce(CAST(cohort + to_months(age) AS DATE) <= "
        f"CAST(date_trunc('month', {_AS_OF_R}) AS DATE), false)")
_MASKED = (_R + common.sql_cells("r") + f""",
m AS (SELECT *, CASE WHEN {_OBS} THEN {common.sql_rate('delinquent', 'exposure')} END AS masked_rate,
        {_OBS} AS observable, {common.sql_rate('delinquent', 'exposure')} AS rate FROM cl)""")

DEFAULT_SELECTION_SQL = _W.rstrip("\n") + """,
wu AS (SELECT DISTINCT unit FROM w),
pref AS (SELECT count(*) AS n FROM wu WHERE unit IN ('PR', 'SOLIDAR'))
SELECT 'unit' AS dimension, unit AS value FROM wu
  WHERE unit IN ('PR', 'SOLIDAR') AND (SELECT n FROM pref) = 2
UNION ALL SELECT 'unit', unit FROM (SELECT unit FROM wu ORDER BY unit LIMIT 2)
  WHERE (SELECT n FROM pref) < 2
UNION ALL SELECT DISTINCT 'channel', channel FROM w
UNION ALL SELECT DISTINCT 'branch', branch FROM w"""

DIMENSION_VALUES_SQL = _W + """
SELECT DISTINCT 'unit' AS dimension, unit AS value FROM w
UNION ALL SELECT DISTINCT 'channel', channel FROM w
UNION ALL SELECT DISTINCT 'branch', branch FROM w"""

COHORT_WINDOW_BOUNDS_SQL = _W + """
SELECT CAST(count(DISTINCT cohort) AS BIGINT) AS cohorts, min(cohort) AS first_cohort,
       max(cohort) AS last_cohort FROM w"""

SUMMARIZE_TOTALS_SQL = _R + """
t AS (SELECT cohort, CAST(sum(balance) AS DOUBLE) AS b, CAST(count(*) AS DOUBLE) AS o
      FROM r GROUP BY cohort)
SELECT 'max' AS stat, max(b) AS balance, max(o) AS operations FROM t
UNION ALL SELECT 'min', min(b), min(o) FROM t
UNION ALL SELECT 'mean', avg(b), avg(o) FROM t"""

SUMMARIZE_RATES_SQL = _MASKED + """
SELECT band, age, avg(masked_rate) AS mean_rate, max(masked_rate) AS max_rate,
  coalesce(min(masked_rate) FILTER (WHERE masked_rate > 0), 0.0) AS min_rate
FROM m GROUP BY band, age"""

VINTAGE_REPORT_SQL = _MASKED + """,
t AS (SELECT cohort, CAST(sum(balance) AS DOUBLE) AS b, CAST(count(*) AS DOUBLE) AS o
      FROM r GROUP BY cohort),
sr AS (SELECT band, age, avg(masked_rate) AS mean_r, max(masked_rate) AS max_r,
         coalesce(min(masked_rate) FILTER (WHERE masked_rate > 0), 0.0) AS min_r
       FROM m GROUP BY band, age)
SELECT band, 'cohort' AS row_kind, cohort, age, CAST(total_balance AS DOUBLE) AS balance,
  CAST(total_operations AS DOUBLE) AS operations, masked_rate AS rate FROM m
UNION ALL SELECT band, 'max', NULL, age, (SELECT max(b) FROM t), (SELECT max(o) FROM t), max_r FROM sr
UNION ALL SELECT band, 'min', NULL, age, (SELECT min(b) FROM t), (SELECT min(o) FROM t), min_r FROM sr
UNION ALL SELECT band, 'mean', NULL, age, (SELECT avg(b) FROM t), (SELECT avg(o) FROM t), mean_r FROM sr"""

ORDER_REPORT_SQL = _R + """
c AS (SELECT DISTINCT cohort FROM r),
n AS (SELECT count(*) AS n FROM c),
bands AS (SELECT * FROM (VALUES ('30-150'), ('8-90')) t(band))
SELECT band, 'cohort' AS row_kind, cohort,
  CAST(row_number() OVER (PARTITION BY band ORDER BY cohort) AS INTEGER) AS row_order
FROM bands CROSS JOIN c
UNION ALL SELECT band, 'max', NULL, CAST((SELECT n FROM n) + 1 AS INTEGER) FROM bands
UNION ALL SELECT band, 'min', NULL, CAST((SELECT n FROM n) + 2 AS INTEGER) FROM bands
UNION ALL SELECT band, 'mean', NULL, CAST((SELECT n FROM n) + 3 AS INTEGER) FROM bands"""

_FORMATTED = """
SELECT band, row_kind, cohort, age,
  CASE row_kind WHEN 'cohort' THEN strftime(cohort, '%Y-%m') WHEN 'max' THEN 'MÁXIMO'
    WHEN 'min' THEN 'MÍNIMO' ELSE 'PROMEDIO' END AS row_label,
  coalesce(format('{:,.0f}', balance), 'N/A') AS balance_text,
  coalesce(format('{:,.0f}', operations), 'N/A') AS operations_text,
  CASE WHEN rate IS NOT NULL THEN format('{:,.2f}', rate) || '%'
       WHEN row_kind = 'cohort' THEN '' ELSE 'N/A' END AS rate_text
FROM rep"""
_REPORT_CTE = VINTAGE_REPORT_SQL.replace("\nSELECT band, 'cohort' AS row_kind", ",\nrep AS (SELECT band, 'cohort' AS row_kind", 1) + ")"
FORMAT_REPORT_SQL = _REPORT_CTE + _FORMATTED
PARSE_PERCENT_COLUMNS_SQL = _REPORT_CTE + ", fr AS (" + _FORMATTED + """)
SELECT band, row_kind, cohort, age, rate_text,
  CASE WHEN rate_text LIKE '%\\%' ESCAPE '\\'
       THEN TRY_CAST(replace(replace(rate_text, '%', ''), ',', '') AS DOUBLE)
       ELSE TRY_CAST(rate_text AS DOUBLE) END AS value
FROM fr"""

HEAT_SCORES_SQL = _MASKED + """,
el AS (SELECT *, CASE WHEN observable AND age >= 3 THEN rate END AS er FROM m),
st AS (SELECT *, min(er) OVER (PARTITION BY band, cohort) AS lo,
         max(er) OVER (PARTITION BY band, cohort) AS hi,
         count(er) OVER (PARTITION BY band, cohort) AS n FROM el)
SELECT band, cohort, age, masked_rate AS rate,
  CASE WHEN er IS NULL OR n < 2 THEN NULL WHEN hi = lo THEN 0.5
       ELSE (rate - lo) / (hi - lo) END AS score
FROM st"""

LABEL_PERIODS_SQL = _R + common.AGES_SQL + f""",
lm AS (SELECT age, CAST(date_trunc('month', {_AS_OF_R}) - to_months(age) AS DATE) AS label_month
       FROM ages)
SELECT age, label_month, strftime(label_month, '%Y-%m') AS label,
  strftime(label_month, '%Y-%m') || ' (30-150)' AS header_30_150,
  strftime(label_month, '%Y-%m') || ' (8-90)' AS header_8_90
FROM lm"""

_CURVES = _R + """
c12 AS (SELECT DISTINCT cohort FROM r ORDER BY cohort DESC LIMIT 12),
rc AS (SELECT * FROM r WHERE cohort IN (SELECT cohort FROM c12)),
""" + common.sql_cells("rc") + f""",
cv AS (SELECT cohort, age, exposure, delinquent,
         {common.sql_rate('delinquent', 'exposure')} AS rate,
         CAST(date_trunc('month', {_AS_OF_R}) - to_months(age) AS DATE) AS label_month
       FROM cl WHERE band = '30-150')
"""
LATEST_CURVE_COHORTS_SQL = _CURVES + "SELECT cohort, age, exposure, delinquent, rate FROM cv"
VINTAGE_CURVES_SQL = _CURVES + """SELECT cohort, age, rate, label_month,
  CAST((year(label_month) - year(cohort)) * 12 + month(label_month) - month(cohort) AS INTEGER)
    AS plotted_age FROM cv"""
PLOTTED_AGE_SQL = _CURVES + """SELECT cohort, age, strftime(label_month, '%Y-%m') || ' (30-150)' AS header,
  CAST((year(label_month) - year(cohort)) * 12 + month(label_month) - month(cohort) AS INTEGER)
    AS plotted_age FROM cv"""

VOLUME_BY_CHANNEL_SQL = _R.rstrip(",\n") + """
SELECT cohort, channel, CAST(sum(balance) AS DECIMAL(38,2)) AS balance
FROM r GROUP BY cohort, channel"""
