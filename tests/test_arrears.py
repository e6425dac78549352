"""Arrears reports against values worked out by hand, on made-up loans."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintagebook.operators import effects, intervals, overlap, scorecard
from vintagebook.operators.enrich import enrich_snapshots

JAN, FEB, MAR, APR = "2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"
OK, LATE = "000-000", "031-060"
#: loan, closing date, bucket, balance, file, load time; all opened in January.
ROWS = [
    (1, JAN, OK, 100, "a", "2024-02-01"), (1, FEB, OK, 90, "b", "2024-03-01"), (1, MAR, LATE, 80, "c", "2024-04-01"),
    (2, JAN, OK, 50, "a", "2024-02-01"), (2, FEB, OK, 40, "b", "2024-03-01"),
    (3, FEB, LATE, 70, "b", "2024-03-01"), (3, MAR, LATE, 75, "c", "2024-04-01"), (3, APR, OK, 60, "d", "2024-05-01"),
    (4, JAN, LATE, 30, "a", "2024-02-01"), (4, FEB, OK, 30, "b", "2024-03-01"), (4, APR, LATE, 20, "d", "2024-05-01"),
    (2, FEB, LATE, 45, "b0", "2024-02-15"),  # replaced by a later load
    (1, JAN, OK, 110, "a2", "2024-06-01"),  # replaces an earlier one
]


@pytest.fixture(scope="module")
def loans(spark):
    raw = [(n, "PR", "7.NORTE", "Chatbot", "2024-01-10", close, bucket, str(balance), name, loaded) for n, close, bucket, balance, name, loaded in ROWS]
    columns = ["numero_credito", "uen", "nombre_sucursal", "origen", "mes_apertura", "fecha_cierre", "bucket", "saldo_capital_total", "archivo", "loaded"]
    return enrich_snapshots(spark.createDataFrame(raw, columns).withColumn("cargado_en", F.to_timestamp("loaded"))).cache()


def brute_segments(points):
    n = len(points)
    cut = 3 * np.log(n) * np.mean(np.diff(points) ** 2) / 2 if n > 1 else 0

    def cost(starts):
        return round(sum(((p - p.mean()) ** 2).sum() for p in np.split(points, starts)) + cut * len(starts), 7)
    return [0, *min((cost(c), k, c) for k in range(n) for c in combinations(range(1, n), k))[2]]


def test_effects_fit_every_single_value(loans):
    rng = np.random.default_rng(9)
    cohort, age = np.indices((12, 9)).reshape(2, -1)
    count = rng.integers(1, 400, len(age)).astype(float)
    late = rng.binomial(count.astype(int), 0.05 + 0.02 * age / 9).astype(float)
    late[(cohort == 3) | (age == 0)] = 0  # nobody late: their effect is nought
    margins = [age, age + cohort, cohort]
    fitted = count * np.prod([e[m] for e, m in zip(effects.fit_effects(count, late, margins), margins)], axis=0)
    for margin in margins:
        assert np.abs(np.bincount(margin, fitted) - np.bincount(margin, late)).max() < 1e-6
    assert effects.age_period_cohort_effects(loans).count() == 8


def test_ranges_hold_the_middle_of_new_draws(spark):
    rng = np.random.default_rng(10)
    balance, share = rng.integers(100, 9000, 60), rng.random(60) < 0.3
    rows = [(i, date(2024, 1, 1), 2, int(b), int(b * s)) for i, (b, s) in enumerate(zip(balance, share))] + [(99, date(2024, 2, 1), 0, 700, 700)]
    table = spark.createDataFrame(rows, "numero_credito long, cohort date, age int, x int, d int").select(
        "numero_credito", "cohort", "age", *(F.col(c).cast("decimal(18,2)").alias(n) for c, n in zip("xdd", intervals.MEASURES)))
    got = {(r.cohort.month, r.band): (r.lower, r.upper) for r in intervals.rate_intervals(table.repartition(3)).collect()}
    assert got[2, "30-150"] == got[2, "8-90"] == (100, 100)  # a single loan
    drawn = rng.poisson(1, (100_000, 60))
    rates = drawn @ (balance * share) / (drawn @ balance) * 100
    lower, upper = got[1, "30-150"]
    assert 0.005 < (rates <= lower).mean() < 0.05 and 0.005 < (rates >= upper).mean() < 0.05


def test_a_new_file_meets_the_stored_summaries(spark):
    raw = spark.range(3000).select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("archivo"), (F.col("id") + shift).alias("numero_credito")) for name, shift in (("a", 0), ("b", 1000), ("c", 9000))))).alias("r")).select("r.*")
    sketches = overlap.file_sketches(raw.unionByName(raw))
    assert sorted(map(tuple, overlap.loan_overlap(sketches).collect())) == [
        ("a", "b", 3000, 3000, 2000), ("a", "c", 3000, 3000, 0), ("b", "c", 3000, 3000, 0)]
    new, old = sketches.where("archivo = 'c'"), sketches.where("archivo <> 'c'")
    assert overlap.loan_overlap(new, old).count() == 2


def test_scorecard_reads_the_closing_rows_once(spark, loans):
    register = spark.createDataFrame([(1, "Nomina", 12)], "numero_credito long, producto string, plazo_meses int")
    opened = scorecard.opened_loans(loans, register, last_age=3)
    assert "InMemoryTableScan" not in opened._jdf.queryExecution().toString()  # the closing rows are cached here
    got = {r.numero_credito: (r.part, r.in_arrears, round(float(np.expm1(r.amount))), r.product) for r in opened.collect()}
    assert got == {1: ("test", True, 110, "NOMINA"), 2: ("test", False, 50, "nan"), 4: ("test", True, 30, "nan")}


def test_draws_count_each_loan_as_the_poisson_distribution_says():
    hashes = np.random.default_rng(7).integers(-2**63, 2**63 - 1, 500)
    counts = intervals.loan_weights(hashes, 1998)
    assert counts.shape == (500, 1998)
    for k in range(5):
        assert abs((counts == k).mean() - math.exp(-1) / math.factorial(k)) < 0.002
    assert np.array_equal(intervals.loan_weights(hashes[100:110], 1998), counts[100:110])
