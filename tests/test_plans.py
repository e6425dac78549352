"""Plan shape: no Python on the fact rows, pruned scans, one fact scan for
the report, bounded broadcasts."""

import os

from vintagebook.operators import cells, enrich, selection
from vintagebook.plans import common
from vintagebook.sources.tables import read_snapshots


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_path_runs_no_python_and_prunes_columns(spark, data_root):
    raw = read_snapshots(spark, os.path.join(data_root, "sf0.001"))
    df = cells.condense(enrich.enrich_snapshots(raw))
    plan = plan_of(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "archivo" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "numero_credito" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_cohort_window_broadcasts_only_the_top_n(spark, data_root):
    raw = read_snapshots(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(selection.latest_cohorts(enrich.enrich_snapshots(raw)))
    assert "TakeOrderedAndProject" in plan and "limit=24" in plan
    assert "Broadcast" in plan


def test_report_rows_come_from_one_checkpointed_scan(spark, data_root):
    rows = common.report_rows(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(rows)
    assert "loan_snapshots" not in plan


def test_filters_on_age_do_not_parse_dates_again(spark, data_root):
    raw = read_snapshots(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(enrich.enrich_snapshots(raw).where("cohort is not null and age between 0 and 24").select("cohort", "age"))
    filters = [line for line in plan.split("\n") if "Filter (" in line]
    assert filters and not any("fecha_cierre" in line or "mes_apertura" in line for line in filters)
