"""Saved report requests: validation and the batch triangle run.

The batch run never pairs fact rows with requests. Window rows are first
aggregated per (unit, channel, branch, cohort, age) — a table bounded by
the dimension cardinalities, not the row count — and only that aggregate
is matched to requests: their distinct selections first find the combinations of
dimensions that they keep, then the sums by an equi-join on the combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions import text
from vintagebook.operators import cells as cells_ops

DIMENSIONS = ("unit", "channel", "branch")


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Request lists as matched: units stripped and upper-cased, channels
    and branches as written; band defaults to 30-150."""
    return requests.select(
        "id_solicitud",
        F.transform("uens", lambda u: F.upper(text.strip(u))).alias("units"),
        F.col("origenes").alias("channels"),
        F.col("sucursales").alias("branches"),
        F.coalesce(F.col("banda"), F.lit(config.BAND_30_150)).alias("band"),
    )


def selection_entries(requests: DataFrame) -> DataFrame:
    """(id_solicitud, dimension, value) for every distinct list entry."""
    req = normalize_requests(requests)
    parts = [req.select("id_solicitud", F.lit(dim).alias("dimension"),
                        F.explode(col).alias("value"))
             for dim, col in (("unit", "units"), ("channel", "channels"),
                              ("branch", "branches"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def request_selection_check(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Entries that name a value absent from the known (dimension, value)s."""
    return (selection_entries(requests).join(known, ["dimension", "value"], "left_anti")
            .select("id_solicitud", "dimension", "value"))


def matched_dimensions(sums: DataFrame, selections: DataFrame) -> DataFrame:
    """``selection, unit, channel, branch``: the combinations present in
    ``sums`` that each distinct selection keeps.

    A missing list of units or channels stands for all that are present, so
    every selection finds its combinations by an equi-join on both.
    """
    present = sums.select(*DIMENSIONS).distinct()

    def listed(column: str, dimension: str) -> Column:
        every = present.agg(F.collect_set(dimension)).scalar()  # a report's units or channels
        return F.explode(F.array_distinct(F.coalesce(F.col(column), every))).alias(dimension)
    asked = (selections.select("selection", "channels", "branches", listed("units", "unit"))
             .select("selection", "branches", "unit", listed("channels", "channel")))
    return (present.join(asked, ["unit", "channel"])
            .where(F.col("branches").isNull() | F.array_contains("branches", F.col("branch")))
            .select("selection", *DIMENSIONS))


def batch_request_cells(window_rows: DataFrame, requests: DataFrame,
                        max_age: int = config.MAX_AGE) -> DataFrame:
    """The masked triangle cells of every request's own selection and band.

    Requests with the same lists share one selection, which is summed once.
    An unknown band is an error.
    """
    sums = cells_ops.cohort_age_sums(window_rows, DIMENSIONS, max_age)
    lists = ("units", "channels", "branches")
    req = normalize_requests(requests).distinct().withColumns({c: F.array_sort(F.array_distinct(c)) for c in lists})
    req = req.withColumn("selection", F.to_json(F.struct(*lists)))
    matched = sums.join(matched_dimensions(sums, req.select("selection", *lists).distinct()), list(DIMENSIONS))
    per_selection = matched.groupBy("selection", "cohort", "age").agg(
        *(F.sum(c).cast(config.SUM_TYPE).alias(c) for c in ("exposure", *cells_ops.BAND_DELINQUENT.values())),
        F.max("max_close").alias("max_close"))
    delinquent = F.raise_error(F.concat(F.lit("unknown band: "), F.col("band"))).cast(config.SUM_TYPE)
    for band, column in cells_ops.BAND_DELINQUENT.items():
        delinquent = F.when(F.col("band") == band, F.col(column)).otherwise(delinquent)
    per_age = per_selection.join(req.select("id_solicitud", "band", "selection"), "selection").select(
        "id_solicitud", "band", "cohort", "age", "exposure", delinquent.alias("delinquent"), "max_close")
    per_cohort = per_age.groupBy("id_solicitud", "band", "cohort").agg(
        F.max("max_close").alias("max_close"),
        F.map_from_entries(F.collect_list(F.when(
            F.col("age").isNotNull(),
            F.struct("age", F.struct("exposure", "delinquent"))))).alias("_cells"))
    zero = F.lit(0).cast(config.SUM_TYPE)
    dense = per_cohort.select(
        "id_solicitud", "band", "cohort", "_cells",
        F.max("max_close").over(Window.partitionBy("id_solicitud")).alias("as_of"),
        F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age"))
    got = F.col("_cells")[F.col("age")]
    exposure = F.coalesce(got["exposure"], zero)
    delinq = F.coalesce(got["delinquent"], zero)
    reached = cells_ops.observable(F.col("cohort"), F.col("age"), F.col("as_of"))
    return dense.select(
        "id_solicitud", "band", "cohort", F.col("age").cast("int").alias("age"),
        exposure.alias("exposure"),
        F.when(reached, cells_ops.rate(delinq, exposure)).alias("rate"),
        reached.alias("observable"), "as_of")
