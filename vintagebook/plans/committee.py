"""The committee report end to end, and the saved-request batch runs.

These jobs read the fact rows once: enrichment and the first aggregation
condense them into a table keyed by the report's dimensions, cohort and age,
written to the shared folder (which also cuts the lineage, so a lost
executor never forces a rescan). Every tab — triangles, curves, volumes,
rankings, forecasts — is then computed from that small table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.operators import cells, enrich, explore, forecast, ranking, report, requests, selection
from vintagebook.plans import common
from vintagebook.plans import report as report_sql
from vintagebook.plans import risk as risk_sql
from vintagebook.plans.common import condensed, enriched
from vintagebook.plans.ingest import WorkbookIngest
from vintagebook.plans.risk import risk_report
from vintagebook.session import fresh_dir
from vintagebook.sources.tables import read_requests, read_workbook_files


def condensed_rows(rows: DataFrame, out_dir: str, by: tuple[str, ...] = common.DIMENSIONS) -> DataFrame:
    """Condense enriched rows by the dimensions that the report uses, store
    them, and read them back."""
    sums = cells.condense(rows, by)
    return rows.sparkSession.read.schema(sums.schema).parquet(_write(sums, out_dir, "condensed"))


def _write(df: DataFrame, out_dir: str, name: str, partition_by=()) -> str:
    path = os.path.join(out_dir, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def triangles(rows: DataFrame) -> DataFrame:
    """Both bands' report tables, each row stamped with the as-of date."""
    as_of = rows.agg(F.max("close_date")).scalar()
    return report.vintage_report(rows).withColumn("as_of", as_of)


def trends(rows: DataFrame) -> DataFrame:
    """The cohort-trends tab as one long table with a ``section`` column:
    curve points, each cohort's age-1 30-150 rate, and channel volumes."""
    curves = explore.vintage_curves(rows).select(
        F.lit("curve").alias("section"), "cohort", "age", "rate", "label_month",
        "plotted_age", F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast(config.SUM_TYPE).alias("balance"))
    age1 = (cells.vintage_rates(rows, (), (config.BAND_30_150,))
            .where(F.col("age") == config.RANKING_AGE)
            .select(F.lit("age_1_rate").alias("section"), "cohort", "age", "rate",
                    F.lit(None).cast("date").alias("label_month"),
                    F.lit(None).cast("int").alias("plotted_age"),
                    F.lit(None).cast("string").alias("channel"),
                    F.col("exposure").alias("balance")))
    volume = explore.volume_by_channel(rows).select(
        F.lit("channel_volume").alias("section"), "cohort",
        F.lit(None).cast("int").alias("age"), F.lit(None).cast("double").alias("rate"),
        F.lit(None).cast("date").alias("label_month"),
        F.lit(None).cast("int").alias("plotted_age"), "channel", "balance")
    return curves.unionByName(age1).unionByName(volume)


def branch_risk_summary(ranked_with_forecast: DataFrame) -> DataFrame:
    """Per unit: band, ranked branch count, worst and best branch, forecast."""
    row = F.struct("branch", "rate")
    return ranked_with_forecast.groupBy("unit", "band").agg(
        F.count("*").alias("ranked_branches"),
        F.min_by(row, "rank").alias("w"), F.max_by(row, "rank").alias("b"),
        F.first("forecast").alias("forecast"),
        F.first("forecast_month").alias("forecast_month"),
    ).select("unit", "band", "ranked_branches",
             F.col("w.branch").alias("worst_branch"), F.col("w.rate").alias("worst_rate"),
             F.col("b.branch").alias("best_branch"), F.col("b.rate").alias("best_rate"),
             "forecast", "forecast_month")


def write_triangles(rows: DataFrame, out: str) -> DataFrame:
    """Write the triangles of report rows by band and as-of date; return them."""
    found = triangles(rows)
    path = _write(found, out, "vintage_report", ("band", "as_of"))
    return rows.sparkSession.read.schema(found.schema).parquet(path).drop("as_of").select(
        "band", "row_kind", "cohort", "age", "balance", "operations", "rate")


def write_trends(rows: DataFrame, out: str) -> DataFrame:
    """Write the cohort trends of report rows by section; return them."""
    found = trends(rows)
    return rows.sparkSession.read.schema(found.schema).parquet(_write(found, out, "cohort_trends", ("section",)))


def entry_vintage_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vintage tab from raw rows."""
    out = fresh_dir(spark, "vintage_tab")
    return write_triangles(selection.report_rows(condensed_rows(enriched(spark, tables_dir), out, ("unit",))), out)


def selection_report(spark: SparkSession, tables_dir: str, units: Sequence[str] | None = ("PR", "CONSUMO"),
                     channels: Sequence[str] | None = (config.CHANNEL_DIGITAL,),
                     branches: Sequence[str] | None = None) -> DataFrame:
    """Triangles and cohort trends for chosen units, channels and branches.

    ``None`` keeps every value, an empty list none. Both tables are written;
    the triangles are returned. The 24 cohorts are chosen before the selection,
    the as-of date after it.
    """
    out = fresh_dir(spark, "selection")
    by = ("unit", "channel") if branches is None else common.DIMENSIONS
    window = selection.latest_cohorts(condensed_rows(enriched(spark, tables_dir), out, by))
    rows = enrich.filter_portfolio(window, units, channels, branches)
    write_trends(rows, out)
    return write_triangles(rows, out)


def report_on_workbooks(spark: SparkSession, files: DataFrame) -> DataFrame:
    """From closing workbooks (``ingest.read_landing_folder`` reads a folder of
    them) to the triangles of the default selection.

    Their rows go to a raw table and unreadable files to a quarantine, each
    with its reason, next to the written report.
    """
    out = fresh_dir(spark, "workbook_report")
    job = WorkbookIngest(spark, out)
    job.ingest(files)
    raw = job.rows().withColumnRenamed("path", "archivo")
    return write_triangles(selection.report_rows(condensed_rows(enrich.enrich_snapshots(raw), out, ("unit",))), out)


def workbook_vintage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vintage triangles of every landed workbook."""
    return report_on_workbooks(spark, read_workbook_files(spark, tables_dir))


def entry_cohort_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort-trends tab from raw rows, written and returned."""
    out = fresh_dir(spark, "trends_tab")
    return write_trends(
        selection.report_rows(condensed_rows(enriched(spark, tables_dir), out, ("unit", "channel"))), out)


def write_branch_risk(window: DataFrame, out: str) -> DataFrame:
    """Write each unit's ranking, top and bottom lists and forecast series;
    return the per-unit summary."""
    ranked = risk_report(window)
    ranked_path = _write(ranked, out, "branch_ranking", ("unit",))
    ranked = window.sparkSession.read.schema(ranked.schema).parquet(ranked_path)
    _write(ranking.top_branches(ranked), out, "top_branches", ("unit",))
    _write(ranking.bottom_branches(ranked), out, "bottom_branches", ("unit",))
    _write(forecast.forecast_series(window), out, "forecast_series", ("unit",))
    return branch_risk_summary(ranked)


def entry_branch_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branch-risk tab from raw rows."""
    out = fresh_dir(spark, "risk_tab")
    window = selection.latest_cohorts(condensed_rows(enriched(spark, tables_dir), out, ("unit", "branch")))
    return write_branch_risk(window, out)


def committee_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three tabs in one job; returns the written tables and row counts."""
    out = fresh_dir(spark, "committee")
    condensed = condensed_rows(enriched(spark, tables_dir), out)
    window = selection.latest_cohorts(condensed)
    rows = selection.apply_default_selection(window)
    written = {
        "vintage_report": _write(triangles(rows), out, "vintage_report", ("band", "as_of")),
        "cohort_trends": _write(trends(rows), out, "cohort_trends", ("section",)),
    }
    summary_path = _write(write_branch_risk(window, out), out, "branch_risk_summary")
    written["branch_risk_summary"] = summary_path
    for name in ("branch_ranking", "top_branches", "bottom_branches", "forecast_series"):
        written[name] = os.path.join(out, name)
    parts = [spark.read.parquet(p).agg(F.count("*").alias("rows"))
             .select(F.lit(name).alias("table"), F.lit(p).alias("path"), "rows")
             for name, p in written.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def batch_request_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The masked triangle cells of every saved request."""
    window = selection.latest_cohorts(condensed(spark, tables_dir))
    return requests.batch_request_cells(window, read_requests(spark, tables_dir))


def request_selection_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request entries naming values absent from the current window."""
    known = selection.dimension_values(selection.latest_cohorts(condensed(spark, tables_dir)))
    return requests.request_selection_check(read_requests(spark, tables_dir), known)


# Reference SQL (DuckDB), compared with the jobs by the tests.
ENTRY_VINTAGE_TRIANGLES_SQL = report_sql.VINTAGE_REPORT_SQL
SELECTION_REPORT_SQL = report_sql.VINTAGE_REPORT_SQL.replace(
    "r AS (SELECT * FROM w WHERE unit IN (SELECT unit FROM sel))",
    "r AS (SELECT * FROM w WHERE unit IN ('PR', 'CONSUMO') AND channel = 'Digital')")
ENTRY_BRANCH_RISK_SQL = risk_sql.BRANCH_RISK_REPORT_SQL.replace(
    "\nSELECT rk.unit, rk.band, rank,", ",\nbr AS (SELECT rk.unit, rk.band, rank,", 1) + """),
ends AS (SELECT unit, band, count(*) AS n, arg_min(branch, rank) AS worst_branch,
           arg_min(rate, rank) AS worst_rate, arg_max(branch, rank) AS best_branch,
           arg_max(rate, rank) AS best_rate, any_value(forecast) AS forecast,
           any_value(forecast_month) AS forecast_month FROM br GROUP BY unit, band)
SELECT unit, band, CAST(n AS BIGINT) AS ranked_branches, worst_branch, worst_rate,
  best_branch, best_rate, forecast, forecast_month FROM ends"""

_REQ = "WITH " + common.WINDOW_ROWS_SQL + f""",
req AS (SELECT id_solicitud, list_transform(uens, lambda x: upper(trim(x, {common._WS}))) AS units,
          origenes AS channels, sucursales AS branches,
          coalesce(banda, '30-150') AS band FROM report_requests)"""

BATCH_REQUEST_REPORTS_SQL = _REQ + ",\n" + common.AGES_SQL + f""",
m AS (SELECT req.id_solicitud, req.band, w.* FROM req JOIN w
      ON (req.units IS NULL OR list_contains(req.units, w.unit))
     AND (req.channels IS NULL OR list_contains(req.channels, w.channel))
     AND (req.branches IS NULL OR list_contains(req.branches, w.branch))),
ao AS (SELECT id_solicitud, max(close_date) AS as_of FROM m GROUP BY id_solicitud),
g AS (SELECT DISTINCT id_solicitud, band, cohort FROM m),
s AS (SELECT id_solicitud, cohort, age, sum(balance) AS ex,
        sum(CASE WHEN band = '30-150' THEN balance_30_150 ELSE balance_8_90 END) AS d
      FROM m WHERE age BETWEEN 0 AND 24 GROUP BY ALL),
c AS (SELECT g.id_solicitud, g.band, g.cohort, ages.age, ao.as_of,
        CAST(coalesce(s.ex, 0) AS DECIMAL(38,2)) AS exposure,
        CAST(coalesce(s.d, 0) AS DECIMAL(38,2)) AS delinquent
      FROM g CROSS JOIN ages JOIN ao ON ao.id_solicitud = g.id_solicitud
      LEFT JOIN s ON s.id_solicitud = g.id_solicitud AND s.cohort = g.cohort AND s.age = ages.age),
o AS (SELECT *, coalesce(CAST(cohort + to_months(age) AS DATE)
                 <= CAST(date_trunc('month', as_of) AS DATE), false) AS observable FROM c)
SELECT id_solicitud, band, cohort, age, exposure,
  CASE WHEN observable THEN {common.sql_rate('delinquent', 'exposure')} END AS rate,
  observable, as_of FROM o"""

REQUEST_SELECTION_CHECK_SQL = _REQ + """,
known AS (SELECT DISTINCT 'unit' AS dimension, unit AS value FROM w
          UNION SELECT DISTINCT 'channel', channel FROM w
          UNION SELECT DISTINCT 'branch', branch FROM w),
ent AS (SELECT DISTINCT id_solicitud, dimension, value FROM (
          SELECT id_solicitud, 'unit' AS dimension, unnest(units) AS value FROM req
          UNION ALL SELECT id_solicitud, 'channel', unnest(channels) FROM req
          UNION ALL SELECT id_solicitud, 'branch', unnest(branches) FROM req))
SELECT * FROM ent WHERE NOT EXISTS (
  SELECT 1 FROM known k WHERE k.dimension = ent.dimension AND k.value = ent.value)"""
