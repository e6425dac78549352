"""Choosing the report's cohorts and filter values.

Every selection here is tiny by construction: the latest cohorts are at most
``n`` rows (a top-n by ``orderBy().limit()``), the default unit choice at
most four. Those small results are broadcast into semi joins, so the fact
rows are filtered where they are read, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagebook import config


def latest_cohort_keys(enriched: DataFrame, n: int = config.WINDOW_COHORTS) -> DataFrame:
    """The ``n`` latest distinct non-null cohorts: at most ``n`` rows, from
    a distinct over the cohort column and a top-n."""
    cohorts = enriched.where(F.col("cohort").isNotNull()).select("cohort").distinct()
    return cohorts.orderBy(F.col("cohort").desc()).limit(n)


def latest_cohorts(enriched: DataFrame, n: int = config.WINDOW_COHORTS) -> DataFrame:
    """Rows of the ``n`` latest distinct cohorts of the whole table.

    The window is chosen on all rows, before any unit, channel or branch
    filter; rows with a null cohort drop out.
    """
    keys = latest_cohort_keys(enriched, n)
    return enriched.join(F.broadcast(keys), "cohort", "left_semi")


def cohort_window_bounds(window_rows: DataFrame) -> DataFrame:
    """Count, first and last cohort of the window (one row)."""
    return window_rows.agg(
        F.count_distinct("cohort").cast("bigint").alias("cohorts"),
        F.min("cohort").alias("first_cohort"),
        F.max("cohort").alias("last_cohort"),
    )


def dimension_values(window_rows: DataFrame) -> DataFrame:
    """Distinct units, channels and branches, each found independently."""
    parts = [window_rows.select(F.lit(d).alias("dimension"), F.col(d).alias("value"))
             for d in ("unit", "channel", "branch")]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.distinct()


def default_units(window_rows: DataFrame,
                  preferred: tuple[str, ...] = config.PREFERRED_UNITS) -> DataFrame:
    """The report's default units: the preferred ones if all are present,
    otherwise the first ``len(preferred)`` units in ascending order."""
    units = window_rows.select("unit").distinct()
    k = len(preferred)
    found = units.where(F.col("unit").isin(*preferred)).select(
        "unit", F.lit(True).alias("_preferred"))
    fallback = units.orderBy("unit").limit(k).select("unit", F.lit(False).alias("_preferred"))
    all_found = found.agg((F.count("*") == F.lit(k)).alias("ok")).scalar()
    return (found.unionByName(fallback)
            .where(F.col("_preferred") == all_found)
            .select("unit"))


def default_selection(window_rows: DataFrame,
                      preferred: tuple[str, ...] = config.PREFERRED_UNITS) -> DataFrame:
    """Default filter values as (dimension, value): the default units plus
    every channel and branch of the window."""
    units = default_units(window_rows, preferred).select(
        F.lit("unit").alias("dimension"), F.col("unit").alias("value"))
    others = dimension_values(window_rows).where(F.col("dimension") != "unit")
    return units.unionByName(others)


def apply_default_selection(window_rows: DataFrame,
                            preferred: tuple[str, ...] = config.PREFERRED_UNITS) -> DataFrame:
    """Window rows kept by the default selection.

    Channels and branches default to every value present, so only the unit
    choice filters; it is at most ``len(preferred)`` values, broadcast.
    """
    units = default_units(window_rows, preferred)
    return window_rows.join(F.broadcast(units), "unit", "left_semi")


def report_rows(enriched: DataFrame, n: int = config.WINDOW_COHORTS) -> DataFrame:
    """The rows the vintage tab reports on: cohort window, default selection."""
    return apply_default_selection(latest_cohorts(enriched, n))
