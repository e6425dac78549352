"""The current-row table: one row per loan and closing date.

Re-delivered and late files replace earlier loads. The winner of a
(loan, closing date) is the row with the latest load time, then the
greatest file name; that choice is a ``max`` over a struct, an associative
and idempotent aggregate, so merging loads in any order, in any batches,
or twice, gives the same table. Rows are dealt by loan before they are
combined: few have a rival, so combining them earlier would only sort all
rows once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagebook.functions.dates import month_start, parse_stripped_date
from vintagebook.functions.text import strip

CURRENT_COLUMNS = ("numero_credito", "close_date", "uen", "nombre_sucursal", "origen",
                   "mes_apertura", "fecha_cierre", "bucket", "saldo_capital_total",
                   "archivo", "cargado_en")
# Order of preference among rows of one key: load time, then file name.
_PAYLOAD = ("cargado_en", "archivo", "uen", "nombre_sucursal", "origen",
            "mes_apertura", "fecha_cierre", "bucket", "saldo_capital_total")


def with_close_date(raw: DataFrame) -> DataFrame:
    """``raw`` with its ``close_date``, parsed once a row, filters on it included."""
    stripped = raw.withColumn("close_text", strip(F.col("fecha_cierre")))
    return stripped.select("*", F.explode(F.array(parse_stripped_date(F.col("close_text")))).alias("close_date")).drop("close_text")


def split_dated(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a readable closing date, rows without one)."""
    dated = with_close_date(raw)
    ok = F.col("close_date").isNotNull()
    return dated.where(ok), dated.where(~ok).drop("close_date")


def reduce_current(dated: DataFrame) -> DataFrame:
    """Keep the winning row of each (loan, closing date)."""
    return current_by_month(dated).select(*CURRENT_COLUMNS)


def current_by_month(dated: DataFrame) -> DataFrame:
    """``reduce_current`` with each row's ``close_month``. A task's rows come in order of
    it, so that a write into a folder for each month needn't sort them again."""
    best = F.max(F.struct(*_PAYLOAD)).alias("r")
    return (dated.withColumn("close_month", month_start(F.col("close_date"))).repartition("numero_credito")
            .groupBy("close_month", "numero_credito", "close_date").agg(best)
            .select("numero_credito", "close_date", *[F.col(f"r.{c}").alias(c) for c in _PAYLOAD], "close_month"))


def current_rows(raw: DataFrame) -> DataFrame:
    """The current table over all given raw rows (undated rows left out)."""
    dated, _ = split_dated(raw)
    return reduce_current(dated.select(*CURRENT_COLUMNS))


def latest_raw_per_loan(raw: DataFrame) -> DataFrame:
    """Each loan's current row at its greatest readable closing date.

    The current row of the latest closing date is the maximum over
    (closing date, load time, file, ...) of all the loan's dated rows, so
    one aggregation per loan, after one shuffle, gives it without first
    building the whole current table.
    """
    dated, _ = split_dated(raw)
    best = F.max(F.struct("close_date", *_PAYLOAD)).alias("r")
    return (dated.repartition("numero_credito").groupBy("numero_credito").agg(best)
            .select("numero_credito", *[F.col(f"r.{c}").alias(c) for c in ("close_date", *_PAYLOAD)])
            .select(*CURRENT_COLUMNS))


LATEST_COLUMNS = ("numero_credito", "close_date", "unit", "branch", "channel", "cohort", "age",
                  "bucket", "balance", "archivo")
