"""Cleaning raw snapshot rows into the reusable analysis table.

Enrichment is one narrow projection: every derived column is a built-in
expression, so the whole step runs inside one whole-stage-codegen span and
needs no shuffle. Raw rows are never dropped or deduplicated here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions import amounts, dates, text
from vintagebook.sources.tables import require_columns

ENRICHED_COLUMNS = (
    "numero_credito", "unit", "branch", "origin", "channel", "bucket",
    "open_date", "close_date", "cohort", "age", "balance", "is_30_150",
    "is_8_90", "balance_30_150", "balance_8_90", "operations", "archivo",
    "cargado_en",
)


def unit_col(df: DataFrame) -> Column:
    return text.normalize_unit(df["uen"])


def branch_col(df: DataFrame) -> Column:
    return text.normalize_text(df["nombre_sucursal"])


def origin_col(df: DataFrame) -> Column:
    return text.normalize_text(df["origen"])


def open_date_col(df: DataFrame) -> Column:
    return dates.parse_mixed_date(df["mes_apertura"])


def close_date_col(df: DataFrame) -> Column:
    return dates.parse_mixed_date(df["fecha_cierre"])


def cohort_col(df: DataFrame) -> Column:
    return dates.month_start(open_date_col(df))


def balance_col(df: DataFrame) -> Column:
    return amounts.coerce_amount(df["saldo_capital_total"])


def enrich_snapshots(raw: DataFrame) -> DataFrame:
    """Clean raw rows and derive cohort, age, channel, band flags and balances.

    Fails naming any missing raw column. Columns other than the raw ones
    used here are dropped; ``numero_credito``, ``archivo`` and ``cargado_en``
    are passed through when present.
    """
    require_columns(raw)
    stripped = raw.select(
        _passthrough(raw, "numero_credito", "bigint"),
        unit_col(raw).alias("unit"),
        branch_col(raw).alias("branch"),
        origin_col(raw).alias("origin"),
        raw["bucket"].alias("bucket"),
        text.strip(raw["mes_apertura"]).alias("open_text"),
        text.strip(raw["fecha_cierre"]).alias("close_text"),
        balance_col(raw).alias("balance"),
        _passthrough(raw, "archivo", "string"),
        _passthrough(raw, "cargado_en", "timestamp"),
    )
    # As columns of a generator, the dates are parsed once a row. Spark would copy
    # their parsing into every filter on a date, cohort or age, once for each use.
    cleaned = stripped.select("*", F.inline(F.array(F.struct(
        dates.parse_stripped_date(F.col("open_text")).alias("open_date"),
        dates.parse_stripped_date(F.col("close_text")).alias("close_date")))))
    balance = F.col("balance")
    zero = F.lit(0).cast(config.AMOUNT_TYPE)
    is_30_150 = text.in_band(F.col("bucket"), config.BAND_30_150)
    is_8_90 = text.in_band(F.col("bucket"), config.BAND_8_90)
    cohort = dates.month_start(F.col("open_date"))
    return cleaned.select(
        "numero_credito", "unit", "branch", "origin",
        text.classify_channel(F.col("origin")).alias("channel"),
        "bucket", "open_date", "close_date",
        cohort.alias("cohort"),
        dates.calendar_months(cohort, F.col("close_date")).alias("age"),
        "balance",
        is_30_150.alias("is_30_150"),
        is_8_90.alias("is_8_90"),
        F.when(is_30_150, balance).otherwise(zero).alias("balance_30_150"),
        F.when(is_8_90, balance).otherwise(zero).alias("balance_8_90"),
        F.lit(1).cast("bigint").alias("operations"),
        "archivo", "cargado_en",
    )


def _passthrough(df: DataFrame, name: str, dtype: str) -> Column:
    if name in df.columns:
        return df[name].cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def drop_undated(enriched: DataFrame) -> DataFrame:
    """Rows whose opening date could be read (non-null cohort), unchanged."""
    return enriched.where(F.col("cohort").isNotNull())


def filter_unit(enriched: DataFrame, unit: str) -> DataFrame:
    """Rows of one business unit, compared after cleaning."""
    return enriched.where(F.col("unit") == F.lit(unit))


def filter_portfolio(enriched: DataFrame, units=None, channels=None,
                     branches=None) -> DataFrame:
    """Rows matching every selection; ``None`` keeps all, ``[]`` keeps none."""
    cond = F.lit(True)
    for name, values in (("unit", units), ("channel", channels), ("branch", branches)):
        if values is None:
            continue
        values = list(values)
        cond = cond & (F.col(name).isin(*values) if values else F.lit(False))
    return enriched.where(cond)


def spread_by_age(enriched: DataFrame, max_age: int = config.MAX_AGE) -> DataFrame:
    """Add, per row, its balance, 30-150 and 8-90 balances spread over one
    column per age 0..max_age (``balance_age_<n>``, ``balance_30_150_age_<n>``,
    ``balance_8_90_age_<n>``): the row's own age holds the amount, every
    other age 0. Rows with a null or out-of-range age get zeros throughout.

    This is the wide per-row layout for export to spreadsheet users; the
    vintage aggregations group by ``age`` instead of summing these columns.
    """
    zero = F.lit(0).cast(config.AMOUNT_TYPE)
    spread = [
        F.when(F.col("age") == n, F.col(measure)).otherwise(zero).alias(f"{measure}_age_{n}")
        for measure in ("balance", "balance_30_150", "balance_8_90")
        for n in range(max_age + 1)
    ]
    return enriched.select("*", *spread)
