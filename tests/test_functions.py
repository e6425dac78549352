"""Column functions on small hand-built inputs, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vintagebook.functions import amounts, dates, formatting, text
from vintagebook.operators.enrich import enrich_snapshots

D = dt.date


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_mixed_date(spark):
    cases = {
        "45306": D(2024, 1, 15), "45306.75": D(2024, 1, 15), "45306.0": D(2024, 1, 15),
        " 2024-01-15 ": D(2024, 1, 15), "2024-01-15 10:00:00": D(2024, 1, 15),
        " 2024-01-15\t": D(2024, 1, 15),
        "03/02/2024": D(2024, 3, 2), "13/02/2024": D(2024, 2, 13),
        "1000": None, "1000.5": D(1902, 9, 26), "132320": D(2262, 4, 11), "132321": None,
        "nan": None, "NaN": None, "": None, "   ": None, None: None, "2024-02-30": None,
        "00/00/0000": None, "pendiente": None, "#N/A": None, "31/02/2024": None,
        "sin fecha": None, "2024-01-15T10:00:00": None, "2024-1-5": None, "-45306": None,
        "2024-01-5T": None, "2024-01- 5": None, "+202-01-05": None, "2024-0١-05": None,
    }
    got = one_col(spark, list(cases), dates.parse_mixed_date)
    assert dict(zip(cases, got)) == cases


def test_calendar_months(spark):
    df = spark.createDataFrame(
        [(D(2023, 12, 1), D(2024, 1, 1)), (D(2024, 3, 1), D(2024, 2, 29)),
         (D(2024, 1, 31), D(2024, 2, 1)), (None, D(2024, 1, 1)), (D(2024, 1, 1), None)],
        "a date, b date")
    got = [r[0] for r in df.select(dates.calendar_months(F.col("a"), F.col("b"))).collect()]
    assert got == [1, -1, 1, None, None]


def test_coerce_amount(spark):
    cases = {
        "12.5": Decimal("12.50"), "-3": Decimal("-3.00"), "1e3": Decimal("1000.00"),
        "1.2346e+03": Decimal("1234.60"), " 2339 ": Decimal("2339.00"),
        "0.125": Decimal("0.13"), "-0.125": Decimal("-0.13"), "+.5": Decimal("0.50"),
        "1,234": Decimal("0.00"), "1,234.50": Decimal("0.00"), "NaN": Decimal("0.00"),
        "abc": Decimal("0.00"), "N/D": Decimal("0.00"), "#VALUE!": Decimal("0.00"),
        "": Decimal("0.00"), None: Decimal("0.00"), "Infinity": Decimal("0.00"),
        "12345678901234567": Decimal("0.00"), "1234567890123456": Decimal("1234567890123456.00"),
        "1e20": Decimal("0.00"), "1١2": Decimal("0.00"), "5.": Decimal("5.00"), "\u30007": Decimal("7.00"), "1-2": Decimal("0.00"),
    }
    got = one_col(spark, list(cases), amounts.coerce_amount)
    assert dict(zip(cases, got)) == cases


def test_normalize_dimensions(spark):
    units = [" pr ", "Solidar", " PR ", "nan", None, "", "Pr x"]
    assert one_col(spark, units, text.normalize_unit) == [
        "PR", "SOLIDAR", "PR", "NAN", "NAN", "", "PR X"]
    branches = [" 101.MATRIZ CENTRO ", "101.matriz centro", None, "\t"]
    assert one_col(spark, branches, text.normalize_text) == [
        "101.MATRIZ CENTRO", "101.matriz centro", "nan", ""]


def test_strip_is_idempotent(spark):
    values = [" a ", " b ", "c", "  ", None, "　d e "]
    once = one_col(spark, values, text.strip)
    assert one_col(spark, once, text.strip) == once


def test_channel_and_bands(spark):
    origins = ["Promotor Digital", "Chatbot", "chatbot", "PROMOTOR DIGITAL", "", "nan", "Sucursal"]
    assert one_col(spark, origins, text.classify_channel) == [
        "Digital", "Digital", "Físico", "Físico", "Físico", "Físico", "Físico"]
    buckets = ["031-060", " 031-060", "31-60", "008-030", "151-180", None, "121-150"]
    assert one_col(spark, buckets, lambda c: text.in_band(c, "30-150")) == [
        True, False, False, False, False, False, True]
    assert one_col(spark, buckets, lambda c: text.in_band(c, "8-90")) == [
        True, False, False, True, False, False, False]


@pytest.mark.parametrize("value,amount,percent", [
    (1234.5, "1,234", "1,234.50%"), (0.125, "0", "0.12%"), (2.675, "3", "2.67%"),
    (1234567.0, "1,234,567", "1,234,567.00%"), (12.345, "12", "12.35%")])
def test_formatting(spark, value, amount, percent):
    df = spark.createDataFrame([(value,)], "v double")
    row = df.select(formatting.format_amount(F.col("v")),
                    formatting.format_percent(F.col("v"))).first()
    assert (row[0], row[1]) == (amount, percent)
    assert f"{value:,.2f}%" == percent


def test_parse_percent(spark):
    cases = {"1,234.50%": 1234.5, "7": 7.0, "1,234": None, "N/A": None, "": None,
             "12.34%": 12.34, "NaN": None, None: None}
    got = one_col(spark, list(cases), formatting.parse_percent)
    assert dict(zip(cases, got)) == cases


def test_enriching_parses_dates_in_compiled_code(spark):
    """A lambda would leave each row's dates to Spark's interpreter, which is several times slower."""
    raw = spark.createDataFrame([(1, "PR", "Centro", "Chatbot", " 45306", "31/01/2024", "000-000", " 5 ")], (
        "numero_credito long, uen string, nombre_sucursal string, origen string, mes_apertura string, "
        "fecha_cierre string, bucket string, saldo_capital_total string"))
    rows = enrich_snapshots(raw)
    assert "lambda" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.select("open_date", "close_date", "balance").first() == (D(2024, 1, 15), D(2024, 1, 31), Decimal("5.00"))


def test_each_date_layout_is_searched_for_once(spark):
    assert str(dates.parse_stripped_date(F.col("s"))).upper().count("RLIKE") == 3
    forms = {"2024-02-29 23:59:59": "2024-02-29", "2024-02-30 10:00:00": None, "45351.75": "2024-02-29", "0045351": "2024-02-29",
             "13/02/2024": "2024-02-13", "02/13/2024": "2024-02-13", "02/03/2024 08:00:00": "2024-02-03", "31/02/2024": None,
             "1000": None, "1e5": None, "2024-2-29": None, "12/3-/2024": None}
    rows = spark.createDataFrame(list(forms.items()), "s string, day string")
    wrong = rows.where(~dates.parse_stripped_date(F.col("s")).cast("string").eqNullSafe(F.col("day")))
    assert wrong.collect() == []
