"""Jobs on how loans moved over time, and on how later files changed the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions import text
from vintagebook.operators import cells, history, selection
from vintagebook.plans import common
from vintagebook.plans.common import enriched
from vintagebook.session import shared_dir
from vintagebook.sources.tables import read_table


def roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each bucket's balance that moves to each bucket by the next
    closing month, per unit."""
    return history.roll_rates(enriched(spark, tables_dir))


def ever_delinquent_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cohort's loans ever delinquent by each age."""
    shared_dir(spark)
    firsts = history.first_delinquent_ages(enriched(spark, tables_dir)).checkpoint()
    return history.ever_delinquent_curves(firsts)


def closing_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each closing month in its first file and after all later ones."""
    return history.closing_restatements(enriched(spark, tables_dir))


def product_vintage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vintage triangles by loan product and by agreed term.

    The 24 latest cohorts' rows meet the loan register by loan number, keep no
    more than the sums of each product and term, and only those are split.
    """
    shared_dir(spark)
    register = read_table(spark, tables_dir, "loan_register").select(
        "numero_credito", text.normalize_unit(F.col("producto")).alias("product"),
        F.col("plazo_meses").cast("string").alias("term"))
    known = selection.latest_cohorts(enriched(spark, tables_dir)).join(register, "numero_credito", "left")
    missing = F.lit(config.MISSING_UNIT)
    sums = cells.condense(known.withColumns({c: F.coalesce(c, missing) for c in ("product", "term")}),
                          ("product", "term")).checkpoint()
    splits = F.explode(F.array(*(F.struct(F.lit(c).alias("split"), F.col(c).alias("value")) for c in ("product", "term"))))
    split = sums.select("*", splits.alias("s")).select("s.*", *(c for c in sums.columns if c not in ("product", "term")))
    by = ("split", "value")
    return cells.with_mask(cells.to_bands(cells.with_as_of(cells.vintage_cells(split, by)))).select(
        *by, "cohort", "band", "age", "exposure", "delinquent", "observable", F.col("masked_rate").alias("rate"))


# Reference SQL (DuckDB), compared with the jobs by the tests.
_E = "WITH " + common.ENRICHED_SNAPSHOTS_SQL + ",\n"
CURRENT_SQL = _E + """cur AS (
  SELECT *, CAST(date_trunc('month', close_date) AS DATE) AS close_month FROM e WHERE close_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY numero_credito, close_date ORDER BY cargado_en DESC, archivo DESC) = 1)"""

ROLL_RATES_SQL = CURRENT_SQL + f""",
m AS (SELECT *, coalesce(bucket, 'nan') AS b FROM cur
  QUALIFY row_number() OVER (PARTITION BY numero_credito, close_month ORDER BY close_date DESC) = 1),
months AS (SELECT close_month, lead(close_month) OVER (ORDER BY close_month) AS next_month
           FROM (SELECT DISTINCT close_month FROM m)),
moves AS (SELECT m.unit, m.close_month, m.b AS from_bucket, coalesce(n.b, 'none') AS to_bucket, m.balance
  FROM m JOIN months USING (close_month)
  LEFT JOIN m n ON n.numero_credito = m.numero_credito AND n.close_month = months.next_month
  WHERE months.next_month IS NOT NULL),
s AS (SELECT unit, close_month, from_bucket, to_bucket, count(*) AS loans,
        CAST(sum(balance) AS DECIMAL(38,2)) AS balance FROM moves GROUP BY ALL),
t AS (SELECT *, sum(balance) OVER (PARTITION BY unit, close_month, from_bucket) AS total FROM s)
SELECT unit, close_month, from_bucket, to_bucket, loans, balance, {common.sql_rate('balance', 'total')} AS share FROM t"""

EVER_DELINQUENT_CURVES_SQL = CURRENT_SQL + f""",
c AS (SELECT * FROM cur WHERE cohort IS NOT NULL),
{common.AGES_SQL}, {common.BANDS_SQL},
n AS (SELECT cohort, count(DISTINCT numero_credito) AS loans FROM c GROUP BY cohort),
d AS (SELECT n.cohort, band, ages.age, loans,
        (SELECT count(DISTINCT numero_credito) FROM c WHERE c.cohort = n.cohort AND c.age <= ages.age
           AND CASE WHEN band = '30-150' THEN is_30_150 ELSE is_8_90 END) AS ever_delinquent
      FROM n CROSS JOIN ages CROSS JOIN bands
      WHERE CAST(n.cohort + to_months(ages.age) AS DATE) <= (SELECT max(close_month) FROM c))
SELECT cohort, band, age, loans, ever_delinquent, {common.sql_rate('ever_delinquent', 'loans')} AS rate FROM d"""

CLOSING_RESTATEMENTS_SQL = CURRENT_SQL + f""",
d AS (SELECT *, CAST(date_trunc('month', close_date) AS DATE) AS close_month FROM e WHERE close_date IS NOT NULL),
f AS (SELECT close_month, archivo, cargado_en FROM d
  QUALIFY row_number() OVER (PARTITION BY close_month ORDER BY cargado_en, archivo) = 1),
o AS (SELECT DISTINCT d.* FROM d JOIN f USING (close_month, archivo, cargado_en)),
s AS (SELECT close_month, count(o.close_date) AS first_rows, count(*) AS current_rows,
        count(*) FILTER (WHERE o.close_date IS NOT NULL
          AND (o.bucket IS DISTINCT FROM cur.bucket OR o.balance <> cur.balance)) AS changed_rows,
        CAST(sum(o.balance) AS DECIMAL(38,2)) AS fb, CAST(sum(cur.balance) AS DECIMAL(38,2)) AS cb,
        sum(o.balance_30_150) AS f1, sum(cur.balance_30_150) AS c1, sum(o.balance_8_90) AS f2, sum(cur.balance_8_90) AS c2
      FROM cur LEFT JOIN o USING (numero_credito, close_date, close_month) GROUP BY close_month)
SELECT close_month, f.archivo AS first_file, first_rows, current_rows, changed_rows, fb AS first_balance, cb AS current_balance,
  {common.sql_rate('f1', 'fb')} AS first_rate_30_150, {common.sql_rate('c1', 'cb')} AS current_rate_30_150,
  {common.sql_rate('f2', 'fb')} AS first_rate_8_90, {common.sql_rate('c2', 'cb')} AS current_rate_8_90
FROM s JOIN f USING (close_month)"""

_SPLIT_RATE = common.sql_rate("coalesce(d, 0)", "coalesce(x, 0)")
PRODUCT_VINTAGE_REPORT_SQL = "WITH " + common.WINDOW_ROWS_SQL + f""",
{common.AGES_SQL}, {common.BANDS_SQL},
p AS (SELECT w.*, coalesce(upper(trim(producto, {common._WS})), 'NAN') AS product,
        coalesce(CAST(plazo_meses AS VARCHAR), 'NAN') AS term FROM w LEFT JOIN loan_register USING (numero_credito)),
v AS (SELECT 'product' AS split, product AS value, * FROM p UNION ALL SELECT 'term', term, * FROM p),
g AS (SELECT DISTINCT split, value, cohort FROM v),
s AS (SELECT split, value, cohort, band, age, sum(balance) AS x,
        sum(CASE WHEN band = '30-150' THEN balance_30_150 ELSE balance_8_90 END) AS d FROM v CROSS JOIN bands GROUP BY ALL),
c AS (SELECT g.*, bands.band, ages.age, x, d, coalesce(CAST(g.cohort + to_months(ages.age) AS DATE)
        <= (SELECT CAST(date_trunc('month', max(close_date)) AS DATE) FROM w), false) AS observable
      FROM g CROSS JOIN bands CROSS JOIN ages LEFT JOIN s ON s.split = g.split AND s.value = g.value
        AND s.cohort = g.cohort AND s.band = bands.band AND s.age = ages.age)
SELECT split, value, cohort, band, age, CAST(coalesce(x, 0) AS DECIMAL(38,2)) AS exposure,
  CAST(coalesce(d, 0) AS DECIMAL(38,2)) AS delinquent, observable, CASE WHEN observable THEN {_SPLIT_RATE} END AS rate
FROM c"""
