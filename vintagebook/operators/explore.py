"""The cohort-trends tab: recent cohorts' curves and channel volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions.dates import calendar_months, month_start
from vintagebook.operators import cells as cells_ops
from vintagebook.operators.selection import latest_cohort_keys


def latest_curve_cohorts(rows: DataFrame, n: int = config.CURVE_COHORTS,
                         band: str = config.BAND_30_150) -> DataFrame:
    """Unmasked cells of one band for the ``n`` latest cohorts of ``rows``."""
    keys = latest_cohort_keys(rows, n)
    kept = rows.join(F.broadcast(keys), "cohort", "left_semi")
    rates = cells_ops.vintage_rates(kept, (), (band,))
    return rates.select("cohort", "age", "exposure", "delinquent", "rate")


def vintage_curves(rows: DataFrame, n: int = config.CURVE_COHORTS,
                   band: str = config.BAND_30_150) -> DataFrame:
    """Curve points with the month label heading each age and the age the
    label implies when read back against the cohort (mirrored, negative
    for ages not yet reached)."""
    as_of = rows.agg(F.max("close_date")).scalar()
    lm = F.add_months(month_start(as_of), -F.col("age"))
    return latest_curve_cohorts(rows, n, band).select(
        "cohort", "age", "rate", lm.alias("label_month"),
        calendar_months(F.col("cohort"), lm).alias("plotted_age"))


def plotted_age(curves: DataFrame, band: str = config.BAND_30_150) -> DataFrame:
    """Each curve point's column heading and the age read back from it."""
    header = F.concat(F.date_format("label_month", "yyyy-MM"), F.lit(f" ({band})"))
    label = F.to_date(F.substring_index(header, " ", 1), "yyyy-MM")
    return curves.select("cohort", "age", header.alias("header"),
                         calendar_months(F.col("cohort"), label).alias("plotted_age"))


def volume_by_channel(rows: DataFrame) -> DataFrame:
    """Balance per cohort and channel over every row, at every age."""
    return (rows.where(F.col("cohort").isNotNull())
            .groupBy("cohort", "channel")
            .agg(F.sum("balance").cast(config.SUM_TYPE).alias("balance")))
