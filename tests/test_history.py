"""Audit, quarantine, current rows and loan history on a book made up for the
test, with answers worked out by hand."""

import datetime as dt

import pytest

from vintagebook.operators import enrich, quality, report
from vintagebook.streaming.jobs import RAW_SCHEMA

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))
FILES = {"jan": ("2024-01-31", dt.datetime(2024, 2, 1)), "feb": ("2024-02-29", dt.datetime(2024, 3, 1)),
         "feb-more": ("2024-02-29", dt.datetime(2024, 3, 5)), "mar": ("2024-03-31", dt.datetime(2024, 4, 1))}
LOANS = [  # loan, opening date, file, bucket, balance
    (1, "2024-01-10", "jan", "000-000", "100"), (2, "2024-01-10", "jan", "000-000", "300"), (3, "2024-01-20", "jan", "008-030", "200"),
    (1, "2024-01-10", "feb", "031-060", "90"), (2, "2024-01-10", "feb", "000-000", "280"),
    (2, "2024-01-10", "feb-more", "061-090", "280"), (4, "2024-02-05", "feb-more", "000-000", "50"),
    (1, "2024-01-10", "mar", "000-000", "80"),
]


def raw_rows(spark, loans):
    return spark.createDataFrame([(loan, "PR", "Centro", "Chatbot", opened, FILES[file][0], bucket, balance, file, FILES[file][1])
                                  for loan, opened, file, bucket, balance in loans], RAW_SCHEMA)


@pytest.fixture(scope="module")
def book(spark):
    return enrich.enrich_snapshots(raw_rows(spark, LOANS + LOANS[:2])).cache()


def dirty_rows(spark):
    row = (1, "PR", "Centro", "Chatbot", "2024-01-10", "2024-01-31", "000-000", "100", "a", FILES["jan"][1])
    changes = [{}, {}, {4: " nan "}, {4: "soon"}, {5: None}, {7: "-5"}, {7: "much", 6: "0-0"}, {1: "NaN", 2: " "}, {8: "b", 6: None}]
    rows = [tuple(change.get(i, (n if n > 1 else 1) if i == 0 else value) for i, value in enumerate(row))
            for n, change in enumerate(changes)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_audit_counts_each_kind_of_dirt(spark):
    found = {r.archivo: r.asDict() for r in quality.snapshot_quality_audit(dirty_rows(spark)).collect()}
    none = dict.fromkeys(found["a"], 0)
    assert found == {
        "a": none | {"archivo": "a", "rows": 8, "exact_repeats": 1, "open_date_blank": 1, "open_date_invalid": 1, "close_date_invalid": 1,
                     "balance_invalid": 1, "negative_balance": 1, "bucket_unknown": 1, "unit_missing": 1, "branch_missing": 1},
        "b": none | {"archivo": "b", "rows": 1, "bucket_unknown": 1}}


def test_heat_scores_of_reached_cells(spark):
    cells = [("30-150", JAN, age, float(rate), None if age > 6 else float(rate), age <= 6) for age, rate in enumerate([90, 0, 0, 2, 6, 4, 10, 99])]
    cells += [("8-90", JAN, age, 7.0, 7.0, True) for age in (2, 3, 4)] + [("8-90", FEB, 3, 7.0, 7.0, True)]
    masked = spark.createDataFrame(cells, "band string, cohort date, age int, rate double, masked_rate double, observable boolean")
    scores = {(r.band, r.cohort, r.age): r.score for r in report.heat_scores(masked).collect()}
    assert [scores["30-150", JAN, age] for age in range(8)] == [None, None, None, 0, 0.5, 0.25, 1, None]
    assert [scores["8-90", JAN, age] for age in (2, 3, 4)] == [None, 0.5, 0.5] and scores["8-90", FEB, 3] is None
