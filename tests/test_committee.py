"""Committee jobs: chosen selections, workbooks to report, and every written table."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.test_workbooks import HEADERS, make_xlsx
from vintagebook.operators import requests
from vintagebook.plans import committee, vintage
from vintagebook.plans.ingest import read_landing_folder


def rows_of(df):
    """All rows; the last digits of a mean depend on the order of its sum."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_default_lists_give_the_default_report_and_empty_ones_nothing(spark, small):
    default = rows_of(committee.entry_vintage_triangles(spark, small))
    assert rows_of(committee.selection_report(spark, small, ["SOLIDAR", "PR", "PR", "?"], None)) == default
    assert committee.selection_report(spark, small, branches=[]).count() == 0


def workbook(*rows):
    """A made-up closing workbook; rows are in the order of the headers."""
    sheet = [[(v, "inline") for v in row] for row in (HEADERS, *rows)]
    return make_xlsx([("cartera", sheet)])


def test_a_folder_of_workbooks_becomes_a_report(spark, tmp_path):
    january = {"numero_credito": "1", "uen": "pr", "nombre_sucursal": "Norte", "origen": "Chatbot", "mes_apertura": "45306",
               "fecha_cierre": "2024-01-31", "bucket": "000-000", "saldo_capital_total": "100"}
    february = january | {"fecha_cierre": "45351", "bucket": "031-060", "saldo_capital_total": "80"}
    for name, content in (("a.xlsx", workbook([january[h] for h in HEADERS])),
                          ("b.xlsx", workbook([february[h] for h in HEADERS])), ("c.xlsx", b"broken")):
        (tmp_path / name).write_bytes(content)
    report = committee.report_on_workbooks(spark, read_landing_folder(spark, str(tmp_path)))
    got = {r.age: (r.cohort, r.balance, r.operations, r.rate)
           for r in report.where("band = '30-150' and row_kind = 'cohort' and age < 3").collect()}
    cohort = dt.date(2024, 1, 1)
    assert got == {0: (cohort, 180, 2, 0), 1: (cohort, 180, 2, 100), 2: (cohort, 180, 2, None)}
    only_broken = read_landing_folder(spark, str(tmp_path)).where("path like '%c.xlsx'")
    assert committee.report_on_workbooks(spark, only_broken).count() == 0


def test_committee_report_and_trends_agree(spark, small):
    written = {r.table: r for r in committee.committee_report(spark, small).collect()}
    assert len(written) == 7 and all(r.rows for r in written.values())
    trends = committee.entry_cohort_trends(spark, small)
    assert rows_of(spark.read.parquet(written["cohort_trends"].path).select(trends.columns)) == rows_of(trends)
    assert {r.section for r in trends.select("section").distinct().collect()} == {"curve", "age_1_rate", "channel_volume"}


def test_matrix_headings_count_back_from_the_as_of_month(spark, small):
    by_month, as_of = vintage.vintage_matrix_by_month(spark, small), dt.date(2024, 12, 1)
    assert by_month.columns[3:5] == [f"{as_of:%Y-%m} (30-150)", f"{as_of:%Y-%m} (8-90)"]
    assert by_month.columns[-1] == "2022-12 (8-90)" and by_month.count() == 24


def test_requests_with_an_unknown_band_fail(spark):
    rows = spark.createDataFrame([("PR", "Digital", "a", dt.date(2024, 1, 1), 0, dt.date(2024, 1, 31))],
                                 "unit string, channel string, branch string, cohort date, age int, close_date date")
    sums = rows.select("*", *(F.lit(1).cast("decimal(18,2)").alias(c) for c in ("balance", "balance_30_150", "balance_8_90")),
                       F.lit(1).alias("operations"))
    asked = "id_solicitud long, uens array<string>, origenes array<string>, sucursales array<string>, banda string"
    good = requests.batch_request_cells(sums, spark.createDataFrame([(1, None, None, None, "8-90"), (2, [], None, None, None)], asked))
    assert {(r.id_solicitud, r.age) for r in good.collect()} == {(1, age) for age in range(25)}
    with pytest.raises(Exception, match="unknown band"):
        requests.batch_request_cells(sums, spark.createDataFrame([(1, None, None, None, "1-7")], asked)).collect()
