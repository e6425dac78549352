"""A 14-row loan book (made up for the test) whose answers are worked out
by hand: trimming, serial dates, one-day ages, overlapping bands, zero
exposure, rows without cohort or closing date, a second unit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.operators import cells, enrich, explore, forecast, ranking, report, selection

D = dt.date
RAW = [
    (1, " pr ", "Norte ", "Chatbot", "2024-01-15", "2024-01-31", "000-000", "1000"),
    (2, "PR", "Norte", "Chatbot", "45306", "2024-02-29", "031-060", "200"),
    (3, "PR", "Sur", "Sucursal", "2024-01-20", "2024-02-29", "008-030", "300"),
    (4, "PR", "Sur", None, "2024-01-31", "2024-02-01", "000-000", "500"),
    (5, "PR", "Norte", " Promotor Digital ", "2024-01-15", "2024-03-31", "121-150", "100"),
    (6, "PR", "Sur", "Sucursal", "2024-01-20", "2024-03-31", "151-180", "300"),
    (7, "PR", "Norte", "Sucursal", "2024-02-10", "2024-03-31", "000-000", "400"),
    (8, "PR", "999.STAFF", "Sucursal", "2024-02-10", "2024-03-31", "091-120", "600"),
    (9, "PR", "Sur", "chatbot", "2024-04-05", "2024-04-30", "000-000", "700"),
    (10, "PR", "Sur", "Sucursal", "2024-02-10", "junk", "031-060", "50"),
    (11, "PR", "Norte", "Sucursal", "nan", "2024-06-30", "031-060", "999"),
    (12, "PR", "Centro", "Sucursal", "2024-02-10", "2024-03-31", "000-000", "abc"),
    (13, "solidar", "Norte", "Sucursal", "2024-02-01", "2024-03-31", "008-030", "250"),
    (14, "SOLIDAR", None, "Chatbot", "2024-02-01", "2024-03-31", None, "750"),
]
SCHEMA = ("numero_credito bigint, uen string, nombre_sucursal string, origen string, "
          "mes_apertura string, fecha_cierre string, bucket string, saldo_capital_total string")
EXCLUDE = {"PR": ("999.STAFF",)}


@pytest.fixture(scope="module")
def book(spark):
    return enrich.enrich_snapshots(spark.createDataFrame(RAW, SCHEMA)).cache()


def test_pr_triangle(book):
    rows = enrich.filter_unit(book, "PR")
    rep = report.vintage_report(rows).where((F.col("band") == "30-150") & (F.col("age") <= 4))
    got = {(r.row_kind, r.cohort, r.age): (r.balance, r.operations, r.rate) for r in rep.collect()}
    jan, feb, apr = D(2024, 1, 1), D(2024, 2, 1), D(2024, 4, 1)
    assert [got[("cohort", jan, a)][2] for a in range(5)] == [0, 20, 25, 0, None]
    assert [got[("cohort", feb, a)][2] for a in range(5)] == [0, 60, 0, None, None]
    assert [got[("cohort", apr, a)][2] for a in range(5)] == [0, None, None, None, None]
    assert got[("cohort", jan, 0)][:2] == (2400, 6)
    assert got[("cohort", feb, 0)][:2] == (1050, 4)
    assert got[("cohort", apr, 0)][:2] == (700, 1)
    assert [got[("max", None, a)][2] for a in range(5)] == [0, 60, 25, 0, None]
    assert [got[("min", None, a)][2] for a in range(5)] == [0, 20, 25, 0, 0]
    assert [got[("mean", None, a)][2] for a in range(5)] == [0, 40, 12.5, 0, None]
    assert got[("mean", None, 0)][0] == pytest.approx(1383.333333)
    assert got[("mean", None, 0)][1] == pytest.approx(3.666667, rel=1e-6)


def test_pr_8_90_rates(book):
    rates = cells.vintage_rates(enrich.filter_unit(book, "PR"), (), ("8-90",))
    nonzero = [(r.cohort, r.age, r.rate) for r in rates.where("rate != 0").collect()]
    assert nonzero == [(D(2024, 1, 1), 1, 50.0)]


def test_rankings(book):
    window = selection.latest_cohorts(book)
    ranked = ranking.rank_branches(window).orderBy("unit", "rank").collect()
    pr = [(r.branch, round(r.rate, 6), float(r.exposure), r.operations)
          for r in ranked if r.unit == "PR"]
    assert pr == [("999.STAFF", 100.0, 600.0, 1), ("Norte", 33.333333, 600.0, 4),
                  ("Sur", 0.0, 800.0, 5)]
    sol = [(r.branch, r.rate, float(r.exposure), r.operations)
           for r in ranked if r.unit == "SOLIDAR"]
    assert sol == [("Norte", 100.0, 250.0, 1), ("nan", 0.0, 750.0, 1)]
    excluded = ranking.rank_branches(window, exclusions=EXCLUDE).where("unit = 'PR'")
    assert [(r.rank, r.branch) for r in excluded.orderBy("rank").collect()] == [
        (1, "Norte"), (2, "Sur")]


def test_forecasts(book):
    book = selection.latest_cohorts(book)
    series = forecast.age_rate_series(book)
    fits = {r.unit: r for r in forecast.fit_forecasts(series, ("unit",), "30-150",
                                                      observable_only=True).collect()}
    assert fits["PR"].forecast == pytest.approx(6.666667, rel=1e-6)
    assert fits["PR"].forecast_observable == pytest.approx(140.0)
    assert fits["SOLIDAR"].forecast is None
    pr_890 = forecast.fit_forecasts(series, ("unit",), "8-90").where("unit = 'PR'").first()
    assert pr_890.forecast == 0.0
    fs = forecast.forecast_series(book).where("kind = 'forecast'").collect()
    assert {(r.unit, r.month, r.rate is None) for r in fs} == {
        ("PR", D(2024, 5, 1), False), ("SOLIDAR", D(2024, 3, 1), True)}


def test_curve_and_volume(book):
    pr = enrich.filter_unit(selection.latest_cohorts(book), "PR")
    curve = explore.vintage_curves(pr).where(
        (F.col("cohort") == D(2024, 1, 1)) & (F.col("age") <= 4)).orderBy("age")
    assert [r.plotted_age for r in curve.collect()] == [3, 2, 1, 0, -1]
    vol = {(r.cohort, r.channel): float(r.balance)
           for r in explore.volume_by_channel(pr).collect()}
    assert vol == {(D(2024, 1, 1), "Digital"): 1300.0, (D(2024, 1, 1), "Físico"): 1100.0,
                   (D(2024, 2, 1), "Físico"): 1050.0, (D(2024, 4, 1), "Físico"): 700.0}


def test_window_and_selection(book):
    b = selection.cohort_window_bounds(selection.latest_cohorts(book)).first()
    assert (b.cohorts, b.first_cohort, b.last_cohort) == (3, D(2024, 1, 1), D(2024, 4, 1))
    units = {r.value for r in selection.default_selection(selection.latest_cohorts(book))
             .where("dimension = 'unit'").collect()}
    assert units == set(config.PREFERRED_UNITS)


def test_condensed_rows_answer_like_fact_rows(book):
    condensed = cells.condense(book)
    a = report.vintage_report(selection.report_rows(book))
    b = report.vintage_report(selection.report_rows(condensed))
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
    ra = ranking.rank_branches(selection.latest_cohorts(book)).collect()
    rb = ranking.rank_branches(selection.latest_cohorts(condensed)).collect()
    assert sorted(ra, key=str) == sorted(rb, key=str)


def test_month_headings(book):
    matrix = cells.rate_matrix(cells.vintage_rates(enrich.filter_unit(book, "PR")))
    labelled = cells.month_headings(matrix, D(2024, 4, 30))
    assert "2024-04 (30-150)" in labelled.columns and "2024-03 (8-90)" in labelled.columns
    assert "2022-04 (30-150)" in labelled.columns
    row = labelled.where(F.col("cohort") == D(2024, 1, 1)).first()
    assert row["2024-03 (30-150)"] == 20.0


def test_missing_columns_are_named(spark):
    from vintagebook.sources.tables import MissingColumnsError
    raw = spark.createDataFrame(RAW, SCHEMA).drop("bucket", "origen")
    with pytest.raises(MissingColumnsError) as err:
        enrich.enrich_snapshots(raw)
    assert "origen" in str(err.value) and "bucket" in str(err.value)
