"""The vintage triangle report: masked cells, summary rows, ordering,
display text and heat scores.

All of it runs on the aggregated cell table (cohorts × bands × 25 ages), so
none of these steps touches fact rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions import formatting
from vintagebook.functions.dates import month_start
from vintagebook.operators import cells as cells_ops

ROW_KINDS = ("cohort", "max", "min", "mean")
ROW_LABELS = {"max": "MÁXIMO", "min": "MÍNIMO", "mean": "PROMEDIO"}


def report_cells(rows: DataFrame, bands: tuple[str, ...] = config.BANDS) -> DataFrame:
    """Masked long cells over the given rows, as-of taken from those rows."""
    return cells_ops.labelled_cells(rows, (), bands)


def summarize_totals(rows: DataFrame) -> DataFrame:
    """Max, min and mean of per-cohort balance and row count (three rows)."""
    per_cohort = cells_ops.cohort_totals(rows)
    stats = per_cohort.agg(
        F.max("total_balance").cast("double").alias("max_b"),
        F.min("total_balance").cast("double").alias("min_b"),
        F.avg(F.col("total_balance").cast("double")).alias("mean_b"),
        F.max("operations").cast("double").alias("max_o"),
        F.min("operations").cast("double").alias("min_o"),
        F.avg("operations").cast("double").alias("mean_o"),
    )
    return stats.select(F.explode(F.array(
        *[F.struct(F.lit(s).alias("stat"), F.col(f"{s}_b").alias("balance"),
                   F.col(f"{s}_o").alias("operations")) for s in ("max", "min", "mean")]
    )).alias("s")).select("s.*")


def summarize_rates(masked: DataFrame) -> DataFrame:
    """Per band and age over reached cells: plain mean and max (null when
    none), and the smallest positive rate (0 when none)."""
    r = F.col("masked_rate")
    return masked.groupBy("band", "age").agg(
        F.avg(r).alias("mean_rate"),
        F.max(r).alias("max_rate"),
        F.coalesce(F.min(F.when(r > 0, r)), F.lit(0.0)).alias("min_rate"),
    )


def vintage_report(rows: DataFrame, bands: tuple[str, ...] = config.BANDS) -> DataFrame:
    """Per band: one row per cohort and age with the masked rate, then the
    max, min and mean rows.

    The summary rows come from one aggregation of the dense cell table: at
    each band and age every cohort appears exactly once, so statistics of
    the cohort totals there are statistics over cohorts.
    """
    masked = report_cells(rows, bands)
    cohort_rows = masked.select(
        "band", F.lit("cohort").alias("row_kind"), "cohort", "age",
        F.col("total_balance").cast("double").alias("balance"),
        F.col("operations").cast("double").alias("operations"),
        F.col("masked_rate").alias("rate"))
    r = F.col("masked_rate")
    bal = F.col("total_balance").cast("double")
    ops = F.col("operations").cast("double")
    stats = masked.groupBy("band", "age").agg(
        F.max(bal).alias("max_b"), F.min(bal).alias("min_b"), F.avg(bal).alias("mean_b"),
        F.max(ops).alias("max_o"), F.min(ops).alias("min_o"), F.avg(ops).alias("mean_o"),
        F.max(r).alias("max_r"),
        F.coalesce(F.min(F.when(r > 0, r)), F.lit(0.0)).alias("min_r"),
        F.avg(r).alias("mean_r"),
    )
    summary_rows = stats.select("band", "age", F.explode(F.array(
        *[F.struct(F.lit(k).alias("row_kind"), F.col(f"{k}_b").alias("balance"),
                   F.col(f"{k}_o").alias("operations"), F.col(f"{k}_r").alias("rate"))
          for k in ("max", "min", "mean")])).alias("s")).select(
        "band", "s.row_kind", F.lit(None).cast("date").alias("cohort"), "age",
        "s.balance", "s.operations", "s.rate")
    return cohort_rows.unionByName(summary_rows)


def order_report(report: DataFrame) -> DataFrame:
    """Display position per band: cohorts oldest first, then max, min, mean."""
    rows = report.select("band", "row_kind", "cohort").distinct()
    is_cohort = F.col("row_kind") == "cohort"
    n = F.sum(F.when(is_cohort, 1).otherwise(0)).over(Window.partitionBy("band"))
    pos = F.row_number().over(Window.partitionBy("band", is_cohort).orderBy("cohort"))
    offset = (F.when(F.col("row_kind") == "max", 1)
              .when(F.col("row_kind") == "min", 2).otherwise(3))
    return rows.select(
        "band", "row_kind", "cohort",
        F.when(is_cohort, pos).otherwise(n + offset).cast("int").alias("row_order"))


def format_report(report: DataFrame) -> DataFrame:
    """Display text of every report row."""
    is_cohort = F.col("row_kind") == "cohort"
    label = F.when(is_cohort, F.date_format("cohort", "yyyy-MM"))
    for kind, text in ROW_LABELS.items():
        label = label.when(F.col("row_kind") == kind, F.lit(text))

    def amount(c):
        return F.coalesce(formatting.format_amount(F.col(c)), F.lit("N/A"))

    rate_text = (F.when(F.col("rate").isNotNull(), formatting.format_percent(F.col("rate")))
                 .when(is_cohort, F.lit("")).otherwise(F.lit("N/A")))
    return report.select(
        "band", "row_kind", "cohort", "age", label.alias("row_label"),
        amount("balance").alias("balance_text"),
        amount("operations").alias("operations_text"),
        rate_text.alias("rate_text"))


def parse_percent_columns(formatted: DataFrame) -> DataFrame:
    """Rendered rate text read back as numbers."""
    return formatted.select("band", "row_kind", "cohort", "age", "rate_text",
                            formatting.parse_percent(F.col("rate_text")).alias("value"))


def heat_scores(masked: DataFrame, min_age: int = 3) -> DataFrame:
    """Min-max score of each reached cell within its band and cohort.

    Only reached cells at ``min_age`` or more take part: under two such
    cells the score is null, equal rates score 0.5.
    """
    eligible = F.col("observable") & (F.col("age") >= min_age)
    r = F.when(eligible, F.col("rate"))
    w = Window.partitionBy("band", "cohort")
    lo, hi, n = F.min(r).over(w), F.max(r).over(w), F.count(r).over(w)
    score = (F.when(~eligible | (n < 2), F.lit(None).cast("double"))
             .when(hi == lo, F.lit(0.5))
             .otherwise((F.col("rate") - lo) / (hi - lo)))
    return masked.select("band", "cohort", "age", F.col("masked_rate").alias("rate"),
                         score.alias("score"))


def label_periods(rows: DataFrame, max_age: int = config.MAX_AGE) -> DataFrame:
    """Month heading of each age: as-of's month minus the age, with the
    column titles for both bands."""
    as_of = rows.agg(F.max("close_date").alias("as_of"))
    ages = as_of.select("as_of", F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age"))
    lm = F.add_months(month_start(F.col("as_of")), -F.col("age"))
    label = F.date_format(lm, "yyyy-MM")
    return ages.select(
        F.col("age").cast("int").alias("age"), lm.alias("label_month"), label.alias("label"),
        F.concat(label, F.lit(f" ({config.BAND_30_150})")).alias("header_30_150"),
        F.concat(label, F.lit(f" ({config.BAND_8_90})")).alias("header_8_90"))
