"""Properties over generated loan books (made up by Hypothesis): rates of
non-negative balances stay within 0..100, channel volumes add up to the
cohort totals, and neither row order nor partitioning changes results."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vintagebook.operators import cells, enrich, explore, ranking, selection

UNITS = st.sampled_from(["PR", " pr", "SOLIDAR", "solidar ", "PYME", None, "nan"])
BRANCHES = st.sampled_from(["101.MATRIZ CENTRO", "101.matriz centro", "210.NORTE", " 210.NORTE",
                            "999.NOMINA EMPLEADOS", None, ""])
ORIGINS = st.sampled_from(["Chatbot", "chatbot", "Promotor Digital", "Sucursal", None, ""])
BUCKETS = st.sampled_from(["000-000", "008-030", "031-060", "061-090", "091-120", "121-150",
                           "151-180", " 031-060", None])
MONTHS = st.dates(dt.date(2022, 1, 1), dt.date(2024, 12, 28))
OPEN = st.one_of(MONTHS.map(str), MONTHS.map(lambda d: d.strftime("%d/%m/%Y")),
                 MONTHS.map(lambda d: str((d - dt.date(1899, 12, 30)).days)),
                 st.sampled_from(["nan", "", None, "pendiente"]))
CLOSE = st.one_of(MONTHS.map(str), st.sampled_from(["sin fecha", None]))
AMOUNT = st.one_of(st.decimals(0, 100000, places=2).map(str), st.sampled_from(["N/D", None, ""]))
ROW = st.tuples(st.integers(1, 40), UNITS, BRANCHES, ORIGINS, OPEN, CLOSE, BUCKETS, AMOUNT)
SCHEMA = ("numero_credito bigint, uen string, nombre_sucursal string, origen string, "
          "mes_apertura string, fecha_cierre string, bucket string, saldo_capital_total string")
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def book(spark, rows, parts=1):
    return enrich.enrich_snapshots(spark.createDataFrame(rows, SCHEMA).repartition(parts))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_rates_stay_within_bounds(spark, rows):
    rates = cells.vintage_rates(book(spark, rows))
    bad = rates.where((F.col("rate") < 0) | (F.col("rate") > 100)).count()
    assert bad == 0


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_channel_volumes_add_up_to_cohort_totals(spark, rows):
    b = book(spark, rows)
    vol = explore.volume_by_channel(b).groupBy("cohort").agg(F.sum("balance").alias("v"))
    tot = cells.cohort_totals(b)
    joined = tot.join(vol, "cohort", "full_outer").collect()
    assert all(r.v == r.total_balance for r in joined)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40), st.randoms())
def test_order_and_partitioning_do_not_matter(spark, rows, rnd):
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a, b = book(spark, rows, 1), book(spark, shuffled, 3)

    def results(x):
        w = selection.latest_cohorts(x)
        return (sorted(map(tuple, cells.vintage_rates(x).collect()), key=repr),
                sorted(map(tuple, ranking.rank_branches(w).collect()), key=repr))

    assert results(a) == results(b)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_condensed_rows_give_the_same_cells(spark, rows):
    b = book(spark, rows)
    direct = sorted(map(tuple, cells.vintage_rates(b, ("unit",)).collect()), key=repr)
    via = sorted(map(tuple, cells.vintage_rates(cells.condense(b), ("unit",)).collect()), key=repr)
    assert direct == via
