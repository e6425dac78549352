"""Jobs of the branch-risk tab: rankings and forecasts over the window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.operators import forecast, ranking
from vintagebook.plans import common
from vintagebook.plans.common import window_rows


def require_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches with positive age-1 exposure, per unit."""
    sums = ranking.branch_age_sums(window_rows(spark, tables_dir, ("unit", "branch")))
    return ranking.require_exposure(sums).select("unit", "branch", "exposure")


def branch_rate_30_150(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled age-1 30-150 rate per unit and branch."""
    return ranking.branch_rate(window_rows(spark, tables_dir, ("unit", "branch")), config.BAND_30_150)


def branch_rate_8_90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled age-1 8-90 rate per unit and branch, with its metric name."""
    return (ranking.branch_rate(window_rows(spark, tables_dir, ("unit", "branch")), config.BAND_8_90)
            .withColumn("metric", F.lit("Mora 8-90 C2")))


def rank_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PR and SOLIDAR branches ranked on their bands, nothing excluded."""
    return ranking.rank_branches(window_rows(spark, tables_dir, ("unit", "branch")))


def ranking_after_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_branches(window_rows(spark, tables_dir, ("unit", "branch")),
                                 exclusions=config.DEFAULT_EXCLUSIONS)


def exclude_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PR's ranking without the staff-payroll branch."""
    return ranking.rank_branches(window_rows(spark, tables_dir, ("unit", "branch")),
                                 unit_bands={"PR": config.UNIT_BANDS["PR"]},
                                 exclusions=config.DEFAULT_EXCLUSIONS)


def top_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten riskiest branches per unit."""
    return ranking.top_branches(ranking_after_exclusions(spark, tables_dir))


def bottom_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten least risky branches per unit, best first."""
    return ranking.bottom_branches(ranking_after_exclusions(spark, tables_dir))


def branch_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst and best branch per unit."""
    return ranking.branch_extremes(ranking_after_exclusions(spark, tables_dir))


def cohort_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's cohorts numbered 0..n-1."""
    return forecast.age_rate_series(window_rows(spark, tables_dir, ("unit",))).select(
        "unit", "cohort", "ordinal")


def _unit_forecast(spark, tables_dir, band):
    series = forecast.age_rate_series(window_rows(spark, tables_dir, ("unit",)))
    return forecast.fit_forecasts(series, ("unit",), band).select(
        "unit", "n_points", "forecast")


def forecast_30_150(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, next cohort's age-1 30-150 rate."""
    return _unit_forecast(spark, tables_dir, config.BAND_30_150)


def forecast_8_90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, next cohort's age-1 8-90 rate."""
    return _unit_forecast(spark, tables_dir, config.BAND_8_90)


def forecast_all_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both fits for every unit and band."""
    return forecast.forecast_all(window_rows(spark, tables_dir, ("unit",)))


def forecast_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and forecast points of PR and SOLIDAR."""
    return forecast.forecast_series(window_rows(spark, tables_dir, ("unit",)))


def branch_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch forecast on the unit's band."""
    return forecast.branch_trend_forecast(window_rows(spark, tables_dir, ("unit", "branch")))


def risk_report(window: DataFrame, unit_bands=None, exclusions=None) -> DataFrame:
    """The ranking after exclusions with the unit's forecast on every row.

    The forecast side is one row per configured unit, so the join is a
    broadcast of a table bounded by the configuration.
    """
    unit_bands = config.UNIT_BANDS if unit_bands is None else unit_bands
    exclusions = config.DEFAULT_EXCLUSIONS if exclusions is None else exclusions
    ranked = ranking.rank_branches(window, unit_bands, exclusions)
    fc = (forecast.forecast_series(window, unit_bands)
          .where(F.col("kind") == "forecast")
          .select("unit", F.col("rate").alias("forecast"),
                  F.col("month").alias("forecast_month")))
    return ranked.join(F.broadcast(fc), "unit", "left")


def branch_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking after exclusions with band and forecast per unit."""
    return risk_report(window_rows(spark, tables_dir, ("unit", "branch")))


# Reference SQL (DuckDB), compared with the jobs by the tests.
_W = "WITH " + common.WINDOW_ROWS_SQL + ",\n"
_SUMS = """bs AS (
  SELECT unit, branch,
    CAST(sum(balance) FILTER (WHERE age = 1) AS DECIMAL(38,2)) AS exposure,
    CAST(sum(balance_30_150) FILTER (WHERE age = 1) AS DECIMAL(38,2)) AS d1,
    CAST(sum(balance_8_90) FILTER (WHERE age = 1) AS DECIMAL(38,2)) AS d2,
    CAST(count(*) AS BIGINT) AS operations
  FROM {rows} GROUP BY unit, branch)"""


def _ranking_sql(rows: str = "w", units=("PR", "SOLIDAR")) -> str:
    unit_list = ", ".join(f"'{u}'" for u in units)
    return _SUMS.format(rows=rows) + f""",
rb AS (SELECT unit, CASE unit WHEN 'PR' THEN '30-150' ELSE '8-90' END AS band, branch,
         CASE WHEN unit = 'PR' THEN {common.sql_rate('d1', 'exposure')}
              ELSE {common.sql_rate('d2', 'exposure')} END AS rate, exposure, operations
       FROM bs WHERE exposure > 0 AND unit IN ({unit_list})),
rk AS (SELECT unit, band,
         CAST(row_number() OVER (PARTITION BY unit ORDER BY rate DESC, branch ASC) AS INTEGER) AS rank,
         branch, rate, exposure, operations FROM rb)"""


_EXCLUDED = ("wx AS (SELECT * FROM w WHERE NOT (unit = 'PR' AND branch = '999.NOMINA EMPLEADOS')),\n"
             + _ranking_sql("wx"))
_COLS = "unit, band, rank, branch, rate, exposure, operations"

REQUIRE_EXPOSURE_SQL = _W + _SUMS.format(rows="w") + """
SELECT unit, branch, exposure FROM bs WHERE exposure > 0"""
BRANCH_RATE_30_150_SQL = _W + _SUMS.format(rows="w") + f"""
SELECT unit, branch, {common.sql_rate('d1', 'exposure')} AS rate, exposure, d1 AS delinquent,
  operations FROM bs WHERE exposure > 0"""
BRANCH_RATE_8_90_SQL = _W + _SUMS.format(rows="w") + f"""
SELECT unit, branch, {common.sql_rate('d2', 'exposure')} AS rate, exposure, d2 AS delinquent,
  operations, 'Mora 8-90 C2' AS metric FROM bs WHERE exposure > 0"""
RANK_BRANCHES_SQL = _W + _ranking_sql() + f"\nSELECT {_COLS} FROM rk"
EXCLUDE_BRANCHES_SQL = _W + _EXCLUDED + f"\nSELECT {_COLS} FROM rk WHERE unit = 'PR'"
TOP_BRANCHES_SQL = _W + _EXCLUDED + f"\nSELECT {_COLS} FROM rk WHERE rank <= 10"
BOTTOM_BRANCHES_SQL = _W + _EXCLUDED + f""",
rm AS (SELECT *, max(rank) OVER (PARTITION BY unit) AS m FROM rk)
SELECT {_COLS}, CAST(m - rank + 1 AS INTEGER) AS position FROM rm WHERE rank > m - 10"""
BRANCH_EXTREMES_SQL = _W + _EXCLUDED + """,
rm AS (SELECT *, max(rank) OVER (PARTITION BY unit) AS m FROM rk)
SELECT unit, 'worst' AS extreme, band, branch, rate, exposure FROM rm WHERE rank = 1
UNION ALL SELECT unit, 'best', band, branch, rate, exposure FROM rm WHERE rank = m"""

_SERIES = f"""ser AS (
  SELECT unit, cohort,
    CAST(row_number() OVER (PARTITION BY unit ORDER BY cohort) - 1 AS INTEGER) AS ordinal,
    {common.sql_rate('d1', 'ex')} AS rate_30_150, {common.sql_rate('d2', 'ex')} AS rate_8_90,
    max(mc) OVER (PARTITION BY unit) AS as_of
  FROM (SELECT unit, cohort,
          coalesce(sum(balance) FILTER (WHERE age = 1), 0) AS ex,
          coalesce(sum(balance_30_150) FILTER (WHERE age = 1), 0) AS d1,
          coalesce(sum(balance_8_90) FILTER (WHERE age = 1), 0) AS d2,
          max(close_date) AS mc
        FROM {{rows}} GROUP BY unit, cohort))"""


def _fit(y: str, x: str = "CAST(ordinal AS DOUBLE)", n: str = "count(*)") -> str:
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 THEN greatest(0.0, "
            f"regr_intercept({y}, {x}) + regr_slope({y}, {x}) * {n}) END")


COHORT_ORDINAL_SQL = _W + _SERIES.format(rows="w") + "\nSELECT unit, cohort, ordinal FROM ser"
FORECAST_30_150_SQL = _W + _SERIES.format(rows="w") + f"""
SELECT unit, CAST(count(*) AS BIGINT) AS n_points, {_fit('rate_30_150')} AS forecast
FROM ser GROUP BY unit"""
FORECAST_8_90_SQL = _W + _SERIES.format(rows="w") + f"""
SELECT unit, CAST(count(*) AS BIGINT) AS n_points, {_fit('rate_8_90')} AS forecast
FROM ser GROUP BY unit"""
_REACHED = "CAST(cohort + INTERVAL 1 MONTH AS DATE) <= CAST(date_trunc('month', as_of) AS DATE)"
FORECAST_ALL_UNITS_SQL = _W + _SERIES.format(rows="w") + f"""
SELECT unit, '30-150' AS band, CAST(count(*) AS BIGINT) AS n_points,
  {_fit('rate_30_150')} AS forecast,
  {_fit(f'CASE WHEN {_REACHED} THEN rate_30_150 END')} AS forecast_observable
FROM ser GROUP BY unit
UNION ALL
SELECT unit, '8-90', CAST(count(*) AS BIGINT), {_fit('rate_8_90')},
  {_fit(f'CASE WHEN {_REACHED} THEN rate_8_90 END')}
FROM ser GROUP BY unit"""
_UNIT_SERIES = _SERIES.format(rows="w") + """,
us AS (SELECT unit, CASE unit WHEN 'PR' THEN '30-150' ELSE '8-90' END AS band, cohort, ordinal,
         CASE WHEN unit = 'PR' THEN rate_30_150 ELSE rate_8_90 END AS rate
       FROM ser WHERE unit IN ('PR', 'SOLIDAR')),
fc AS (SELECT unit, band, CAST(max(cohort) + INTERVAL 1 MONTH AS DATE) AS month,
         """ + _fit("rate") + """ AS rate FROM us GROUP BY unit, band)"""
FORECAST_SERIES_SQL = _W + _UNIT_SERIES + """
SELECT unit, band, 'history' AS kind, cohort AS month, rate FROM us
UNION ALL SELECT unit, band, 'forecast', month, rate FROM fc"""
BRANCH_RISK_REPORT_SQL = _W + _UNIT_SERIES + ",\n" + _EXCLUDED + f"""
SELECT rk.unit, rk.band, rank, branch, rk.rate, exposure, operations,
  fc.rate AS forecast, fc.month AS forecast_month
FROM rk LEFT JOIN fc ON fc.unit = rk.unit"""
BRANCH_TREND_FORECAST_SQL = _W + f"""bser AS (
  SELECT unit, branch, cohort,
    CAST(row_number() OVER (PARTITION BY unit, branch ORDER BY cohort) - 1 AS DOUBLE) AS x,
    CASE WHEN unit = 'PR' THEN {common.sql_rate('d1', 'ex')} ELSE {common.sql_rate('d2', 'ex')} END AS y
  FROM (SELECT unit, branch, cohort,
          coalesce(sum(balance) FILTER (WHERE age = 1), 0) AS ex,
          coalesce(sum(balance_30_150) FILTER (WHERE age = 1), 0) AS d1,
          coalesce(sum(balance_8_90) FILTER (WHERE age = 1), 0) AS d2
        FROM w WHERE unit IN ('PR', 'SOLIDAR') GROUP BY unit, branch, cohort))
SELECT unit, CASE unit WHEN 'PR' THEN '30-150' ELSE '8-90' END AS band, branch,
  CAST(count(*) AS BIGINT) AS n_points, {_fit('y', 'x')} AS forecast
FROM bser GROUP BY unit, branch"""
