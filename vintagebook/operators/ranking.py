"""Branch risk: age-1 delinquency per branch, ranked within each unit.

One aggregation by ``(unit, branch)`` carries both bands, so every unit is
ranked in the same plan whatever its band. Ranking windows partition by
unit over that aggregate (one row per branch), never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions import text
from vintagebook.operators.cells import rate

BAND_BALANCE = {config.BAND_30_150: "balance_30_150", config.BAND_8_90: "balance_8_90"}
RANK_COLUMNS = ("unit", "band", "rank", "branch", "rate", "exposure", "operations")


def branch_age_sums(window_rows: DataFrame, age: int = config.RANKING_AGE) -> DataFrame:
    """Per (unit, branch): balance and both delinquent sums at ``age``, and
    the row count at every age."""
    at_age = F.col("age") == age

    def at(c):
        return F.sum(F.when(at_age, F.col(c))).cast(config.SUM_TYPE)

    return window_rows.groupBy("unit", "branch").agg(
        at("balance").alias("exposure"),
        at("balance_30_150").alias("delinquent_30_150"),
        at("balance_8_90").alias("delinquent_8_90"),
        F.sum("operations").cast("bigint").alias("operations"),
    )


def require_exposure(sums: DataFrame) -> DataFrame:
    """Groups with strictly positive age-1 exposure."""
    return sums.where(F.col("exposure") > 0)


def branch_rate(window_rows: DataFrame, band: str,
                age: int = config.RANKING_AGE) -> DataFrame:
    """Per unit and branch with positive exposure: the band's pooled rate."""
    d = F.col("delinquent_30_150" if band == config.BAND_30_150 else "delinquent_8_90")
    return require_exposure(branch_age_sums(window_rows, age)).select(
        "unit", "branch", rate(d, F.col("exposure")).alias("rate"),
        "exposure", d.alias("delinquent"), "operations")


def rank_branches(window_rows: DataFrame,
                  unit_bands: dict[str, str] | None = None,
                  exclusions: dict[str, tuple[str, ...]] | None = None,
                  age: int = config.RANKING_AGE) -> DataFrame:
    """Each configured unit's branches ranked by its band's rate, worst
    first; equal rates by branch name. Excluded branches are removed
    before ranks are given, so ranks have no gaps."""
    unit_bands = config.UNIT_BANDS if unit_bands is None else unit_bands
    exclusions = exclusions or {}
    rows = window_rows.where(F.col("unit").isin(*unit_bands))
    for unit, names in exclusions.items():
        if names:
            rows = rows.where(~((F.col("unit") == unit) & F.col("branch").isin(*names)))
    sums = require_exposure(branch_age_sums(rows, age))
    band = text.band_of_unit(F.col("unit"), unit_bands)
    delinquent = F.when(band == config.BAND_30_150, F.col("delinquent_30_150")) \
        .otherwise(F.col("delinquent_8_90"))
    rated = sums.select("unit", band.alias("band"), "branch",
                        rate(delinquent, F.col("exposure")).alias("rate"),
                        "exposure", "operations")
    w = Window.partitionBy("unit").orderBy(F.col("rate").desc(), F.col("branch").asc())
    return rated.withColumn("rank", F.row_number().over(w).cast("int")).select(*RANK_COLUMNS)


def top_branches(ranking: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` riskiest branches of each unit."""
    return ranking.where(F.col("rank") <= k)


def bottom_branches(ranking: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` least risky branches of each unit, best first."""
    m = F.max("rank").over(Window.partitionBy("unit"))
    return (ranking.withColumn("_m", m)
            .where(F.col("rank") > F.col("_m") - k)
            .withColumn("position", (F.col("_m") - F.col("rank") + 1).cast("int"))
            .drop("_m"))


def branch_extremes(ranking: DataFrame) -> DataFrame:
    """Worst (rank 1) and best (last rank) branch of each unit."""
    row = F.struct("band", "branch", "rate", "exposure")
    ends = ranking.groupBy("unit").agg(F.min_by(row, "rank").alias("worst"),
                                       F.max_by(row, "rank").alias("best"))
    return ends.select("unit", F.explode(F.array(
        F.struct(F.lit("worst").alias("extreme"), F.col("worst").alias("r")),
        F.struct(F.lit("best").alias("extreme"), F.col("best").alias("r")),
    )).alias("e")).select("unit", "e.extreme", "e.r.band", "e.r.branch", "e.r.rate",
                          "e.r.exposure")
