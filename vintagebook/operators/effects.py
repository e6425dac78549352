"""How far loan age, calendar month and cohort each drive arrears."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.operators.arrears import FLAGS, current
from vintagebook.operators.history import LATEST_LOAD
from vintagebook.session import ship_package

EFFECTS = ("age_effect", "month_effect", "cohort_effect")
CLOSE_ENOUGH = 1e-7
MOST_ROUNDS = 200_000


def fit_effects(loans: np.ndarray, delinquent: np.ndarray, margins: list[np.ndarray]) -> list[np.ndarray]:
    """An effect for every value of each margin, so that ``loans`` times the
    effects of a cell adds up to ``delinquent`` for every single value.

    Each margin in turn scales its effects to its own sums, until all agree. The
    trends that margins can pass to each other make that slow, so Newton steps on
    the log effects come first.
    """
    sums = [np.bincount(m, delinquent) for m in margins]
    effects = [(s > 0).astype(float) for s in sums]

    def fitted() -> np.ndarray:
        return loans * np.prod([e[m] for e, m in zip(effects, margins)], axis=0)

    def error() -> float:
        return max(float(np.abs(np.bincount(m, fitted()) - s).max()) for m, s in zip(margins, sums))

    def scale() -> None:
        for m, s, e in zip(margins, sums, effects):
            got = np.bincount(m, fitted())
            e *= np.divide(s, got, out=np.zeros(len(s)), where=got > 0)

    for _ in range(20):
        scale()
    offsets = np.cumsum([0, *(len(s) for s in sums)])
    design = np.zeros((len(loans), offsets[-1]))
    for m, offset in zip(margins, offsets):
        design[np.arange(len(loans)), m + offset] = 1
    for _ in range(60):
        before = error()
        if before < CLOSE_ENOUGH:
            return effects
        now = fitted()
        step = np.linalg.lstsq(design.T @ (design * now[:, None]), design.T @ (delinquent - now), rcond=1e-11)[0].clip(-2, 2)
        kept = [e.copy() for e in effects]
        for e, start in zip(effects, offsets):
            e *= np.exp(step[start:start + len(e)])
        if not error() < before:
            effects[:] = kept
            break
    for _ in range(MOST_ROUNDS):
        if error() < CLOSE_ENOUGH:
            break
        scale()
    return effects


def age_period_cohort_effects(enriched: DataFrame, max_age: int = config.MAX_AGE) -> DataFrame:
    """Loans and delinquent loans of each cohort and age, with a fit that gives
    every age, calendar month and cohort an effect of its own.

    Spark counts the loans; what is fitted has a row for each cohort and age,
    whatever the size of the book. The fit is determined, but its effects can
    pass a common scale and a trend to each other.
    """
    rows = current(enriched.select("numero_credito", "close_date", "cohort", "age", *FLAGS.values(), *LATEST_LOAD)) \
        .where(F.col("cohort").isNotNull() & F.col("age").between(0, max_age))
    loans = rows.groupBy("cohort", "age", "numero_credito").agg(*(F.bool_or(flag).alias(flag) for flag in FLAGS.values()))
    counts = loans.groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("loans"), *(F.count_if(flag).alias(flag) for flag in FLAGS.values()))
    bands = F.explode(F.array(*(F.struct(F.lit(band).alias("band"), F.col(flag).alias("delinquent")) for band, flag in FLAGS.items())))
    cells = counts.select("cohort", "age", F.add_months("cohort", F.col("age")).alias("close_month"), "loans", bands.alias("b")).select(
        "b.band", "cohort", "age", "close_month", "loans", "b.delinquent")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cohort", "ascending"), ("age", "ascending")])
        margins = [np.unique(table[c].to_numpy(), return_inverse=True)[1] for c in ("age", "close_month", "cohort")]
        loans = table["loans"].to_numpy().astype(float)
        effects = [e[m] for e, m in zip(fit_effects(loans, table["delinquent"].to_numpy().astype(float), margins), margins)]
        for name, effect in zip((*EFFECTS, "fitted"), (*effects, loans * np.prod(effects, axis=0))):
            table = table.append_column(name, pa.array(effect))
        return table

    ship_package(enriched.sparkSession)
    return cells.groupBy("band").applyInArrow(fit, (
        "band string, cohort date, age int, close_month date, loans long, delinquent long, "
        "age_effect double, month_effect double, cohort_effect double, fitted double"))
