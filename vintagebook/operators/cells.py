"""The vintage cell table: sums per group, cohort and age, and their rates.

Plan shape. Fact rows are aggregated once by ``(by..., cohort, age)``, with
every age outside 0..24 folded into one null-age group so that cohort totals
still see them. Partial aggregation runs map-side, so a hot cohort or branch
costs nothing extra, and the shuffled data is at most one row per group,
cohort and age per map task. Everything after that first aggregation —
totals, densifying to 25 ages, as-of dates, masking, labels — runs on the
small aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions.dates import month_start

BAND_DELINQUENT = {config.BAND_30_150: "delinquent_30_150",
                   config.BAND_8_90: "delinquent_8_90"}


def cohort_age_sums(enriched: DataFrame, by: tuple[str, ...] = (),
                    max_age: int = config.MAX_AGE) -> DataFrame:
    """Sums per ``(by..., cohort, age)`` over rows with a cohort.

    ``age`` is null for rows whose age is null or outside 0..max_age.
    Carries exposure, both delinquent sums, a row count and the latest
    closing date.
    """
    age = F.col("age")
    age_key = F.when((age >= 0) & (age <= max_age), age).cast("int")
    return (
        enriched.where(F.col("cohort").isNotNull())
        .groupBy(*by, "cohort", age_key.alias("age"))
        .agg(
            F.sum("balance").cast(config.SUM_TYPE).alias("exposure"),
            F.sum("balance_30_150").cast(config.SUM_TYPE).alias("delinquent_30_150"),
            F.sum("balance_8_90").cast(config.SUM_TYPE).alias("delinquent_8_90"),
            F.sum("operations").cast("bigint").alias("operations"),
            F.max("close_date").alias("max_close"),
        )
    )


def dense_cells(sums: DataFrame, by: tuple[str, ...] = (),
                max_age: int = config.MAX_AGE) -> DataFrame:
    """Per ``(by..., cohort)``: totals over every age, and one row per age
    0..max_age with its sums, zero when no row has that age.

    Each group collects at most ``max_age + 2`` small structs, so the
    regrouping is bounded whatever the input size.
    """
    zero = F.lit(0).cast(config.SUM_TYPE)
    cell = F.struct("exposure", "delinquent_30_150", "delinquent_8_90", "operations")
    per_cohort = sums.groupBy(*by, "cohort").agg(
        F.sum("exposure").cast(config.SUM_TYPE).alias("total_balance"),
        F.sum("operations").alias("total_operations"),
        F.max("max_close").alias("max_close"),
        F.map_from_entries(F.collect_list(
            F.when(F.col("age").isNotNull(), F.struct(F.col("age"), cell)))).alias("_cells"),
    )
    exploded = per_cohort.select(
        *by, "cohort", "total_balance", "total_operations", "max_close", "_cells",
        F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age"))
    got = F.col("_cells")[F.col("age")]
    return exploded.select(
        *by, "cohort", "age",
        F.coalesce(got["exposure"], zero).alias("exposure"),
        F.coalesce(got["delinquent_30_150"], zero).alias("delinquent_30_150"),
        F.coalesce(got["delinquent_8_90"], zero).alias("delinquent_8_90"),
        F.coalesce(got["operations"], F.lit(0).cast("bigint")).alias("operations"),
        "total_balance", "total_operations", "max_close",
    )


def vintage_cells(enriched: DataFrame, by: tuple[str, ...] = (),
                  max_age: int = config.MAX_AGE) -> DataFrame:
    """Exposure, delinquent sums and row count per cohort and age 0..max_age."""
    return dense_cells(cohort_age_sums(enriched, by, max_age), by, max_age)


def rate(delinquent: Column, exposure: Column) -> Column:
    """100 × delinquent / exposure in double; 0 when exposure is 0."""
    return (F.when(exposure != 0, delinquent.cast("double") / exposure.cast("double") * 100.0)
            .otherwise(F.lit(0.0)))


def to_bands(cells: DataFrame, bands: tuple[str, ...] = config.BANDS) -> DataFrame:
    """One row per band of each cell, with that band's delinquent sum and rate.

    Columns other than the two delinquent sums are kept.
    """
    keep = [c for c in cells.columns if c not in BAND_DELINQUENT.values()]
    parts = [
        cells.select(*keep, F.lit(b).alias("band"),
                     F.col(BAND_DELINQUENT[b]).alias("delinquent"))
        for b in bands
    ]
    long = reduce(DataFrame.unionByName, parts)
    return long.withColumn("rate", rate(F.col("delinquent"), F.col("exposure")))


def vintage_rates(enriched: DataFrame, by: tuple[str, ...] = (),
                  bands: tuple[str, ...] = config.BANDS) -> DataFrame:
    """The long vintage table: per group, cohort, band and age, the rate."""
    return to_bands(vintage_cells(enriched, by), bands)


def with_as_of(cells: DataFrame, as_of_by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``as_of``: the latest closing date over the cells' rows, per
    ``as_of_by`` group (the cells carry ``max_close`` per cohort).

    Without groups the date is a scalar subquery, computed once; with groups
    it is a window over the already aggregated cells.
    """
    if as_of_by:
        w = Window.partitionBy(*as_of_by)
        return cells.withColumn("as_of", F.max("max_close").over(w))
    as_of = cells.agg(F.max("max_close")).scalar()
    return cells.withColumn("as_of", as_of)


def observable(cohort: Column, age: Column, as_of: Column) -> Column:
    """Whether cohort + age months is on or before as-of's month; false
    when as-of is null."""
    reached = F.add_months(month_start(cohort), age) <= month_start(as_of)
    return F.coalesce(reached, F.lit(False))


def label_month(as_of: Column, age: Column) -> Column:
    """The month heading an age column: as-of's month minus ``age`` months."""
    return F.add_months(month_start(as_of), -age)


def with_mask(cells: DataFrame) -> DataFrame:
    """Add ``observable`` and ``masked_rate`` (rate where reached, else null)."""
    obs = observable(F.col("cohort"), F.col("age"), F.col("as_of"))
    return (cells.withColumn("observable", obs)
            .withColumn("masked_rate", F.when(F.col("observable"), F.col("rate"))))


def labelled_cells(enriched: DataFrame, by: tuple[str, ...] = (),
                   bands: tuple[str, ...] = config.BANDS) -> DataFrame:
    """The central long table: sums, rate, cohort totals, as-of, label and
    observed months, and whether each cell is reached."""
    cells = with_as_of(vintage_cells(enriched, by), by)
    long = to_bands(cells, bands)
    return with_mask(long).select(
        *by, "cohort", "band", "age", "exposure", "delinquent", "rate",
        "total_balance", F.col("total_operations").alias("operations"), "as_of",
        label_month(F.col("as_of"), F.col("age")).alias("label_month"),
        F.add_months(F.col("cohort"), F.col("age")).alias("observed_month"),
        "observable", "masked_rate",
    )


def cohort_totals(enriched: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Balance and row count per cohort over every row, whatever its age."""
    return (enriched.where(F.col("cohort").isNotNull())
            .groupBy(*by, "cohort")
            .agg(F.sum("balance").cast(config.SUM_TYPE).alias("total_balance"),
                 F.sum("operations").cast("bigint").alias("operations")))


def attach_as_of(enriched: DataFrame, by: tuple[str, ...] = ("unit",)) -> DataFrame:
    """Each group's cohorts with the group's latest closing date among rows
    that have a cohort."""
    per_cohort = (enriched.where(F.col("cohort").isNotNull())
                  .groupBy(*by, "cohort").agg(F.max("close_date").alias("max_close")))
    return with_as_of(per_cohort, by).select(*by, "cohort", "as_of")


def rate_matrix(rates: DataFrame, by: tuple[str, ...] = (),
                max_age: int = config.MAX_AGE) -> DataFrame:
    """Pivot the long table to one row per cohort with a rate column per
    band and age, named ``rate_<band>_age_<n>``."""
    tag = F.concat(F.lit("rate_"), F.regexp_replace(F.col("band"), "-", "_"),
                   F.lit("_age_"), F.col("age").cast("string"))
    names = [f"rate_{b.replace('-', '_')}_age_{a}"
             for a in range(max_age + 1) for b in config.BANDS]
    wide = (rates.withColumn("_col", tag)
            .groupBy(*by, "cohort", "total_balance", "total_operations")
            .pivot("_col", names).agg(F.first("rate")))
    return wide.select(*by, "cohort", "total_balance",
                       F.col("total_operations").alias("operations"), *names)


def month_headings(matrix: DataFrame, as_of, max_age: int = config.MAX_AGE) -> DataFrame:
    """Rename a rate matrix's age columns to month headings, ``yyyy-MM
    (band)``, counting back from ``as_of`` (a date the caller supplies, so
    the plan does not depend on the data). The heading is not the month a
    cell was observed; it is the month ``age`` months before as-of.
    """
    renamed = matrix
    for age in range(max_age + 1):
        months = as_of.year * 12 + as_of.month - 1 - age
        label = f"{months // 12:04d}-{months % 12 + 1:02d}"
        for band in config.BANDS:
            old = f"rate_{band.replace('-', '_')}_age_{age}"
            renamed = renamed.withColumnRenamed(old, f"{label} ({band})")
    return renamed


def closing_month_summary(enriched: DataFrame) -> DataFrame:
    """Portfolio size and delinquency per closing month, over every row."""
    sums = (enriched.where(F.col("close_date").isNotNull())
            .groupBy(month_start(F.col("close_date")).alias("close_month"))
            .agg(F.count("*").alias("rows"),
                 F.sum("balance").cast(config.SUM_TYPE).alias("balance"),
                 F.sum("balance_30_150").cast(config.SUM_TYPE).alias("delinquent_30_150"),
                 F.sum("balance_8_90").cast(config.SUM_TYPE).alias("delinquent_8_90")))
    return sums.select(
        "*",
        rate(F.col("delinquent_30_150"), F.col("balance")).alias("rate_30_150"),
        rate(F.col("delinquent_8_90"), F.col("balance")).alias("rate_8_90"),
    )


def condense(enriched: DataFrame,
             by: tuple[str, ...] = ("unit", "channel", "branch"),
             max_age: int = config.MAX_AGE) -> DataFrame:
    """Fact rows condensed to one row per (by..., cohort, age), in the shape
    of enriched rows: ``balance`` and the band balances are sums,
    ``operations`` the row count and ``close_date`` the latest closing date.

    Every report step sums ``operations`` instead of counting rows, so the
    condensed table answers them exactly as the fact rows would, while
    being bounded by the dimension cardinalities rather than the row count.
    Ages outside 0..max_age are kept together as a null age. Rows without a
    cohort are kept as their own group rather than filtered out here: a
    filter on the cohort would be pushed below the cleaning projection and
    parse every opening date twice; consumers drop the group instead.
    """
    age = F.col("age")
    age_key = F.when((age >= 0) & (age <= max_age), age).cast("int")
    return (
        enriched.groupBy(*by, "cohort", age_key.alias("age"))
        .agg(
            F.sum("balance").cast(config.SUM_TYPE).alias("balance"),
            F.sum("balance_30_150").cast(config.SUM_TYPE).alias("balance_30_150"),
            F.sum("balance_8_90").cast(config.SUM_TYPE).alias("balance_8_90"),
            F.sum("operations").cast("bigint").alias("operations"),
            F.max("close_date").alias("close_date"),
        )
    )
