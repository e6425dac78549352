"""Data quality of the raw closing rows: audit counts, quarantine, repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions import amounts, dates, text

QUARANTINE_REASONS = ("open_date", "close_date", "balance", "bucket")
ROWS_A_TASK = 500_000  # whose groups fit in a task's memory, even if no row has a copy


def dealt_by_loan(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, of which there are ``count``, with those of a loan in one task.

    Closing files pack so well that a task may read ten million rows. Grouping
    them there, before the shuffle, would fill its memory and then its disk.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, count // ROWS_A_TASK)
    return rows.repartition(tasks, "numero_credito")


def bucket_unknown(bucket: Column) -> Column:
    return F.coalesce(~bucket.isin(*config.KNOWN_BUCKETS), F.lit(True))


def failure_flags(raw: DataFrame) -> dict[str, Column]:
    """Per-row failure tests, by reason."""
    return {
        "open_date": dates.parse_mixed_date(raw["mes_apertura"]).isNull(),
        "close_date": dates.parse_mixed_date(raw["fecha_cierre"]).isNull(),
        "balance": amounts.parse_amount(raw["saldo_capital_total"]).isNull(),
        "bucket": bucket_unknown(raw["bucket"]),
    }


def with_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed checks of each row, in a fixed order.

    As the column of a generator, they are found once a row, filters on them included.
    """
    flags = failure_flags(raw)
    listed = F.array(*[F.when(flags[r], F.lit(r)) for r in QUARANTINE_REASONS])
    return raw.select("*", F.explode(F.array(F.array_compact(listed))).alias("reasons"))


def audit_flags(raw: DataFrame) -> dict[str, Column]:
    """Per-row dirty-value tests counted by the audit, of rows without white space
    around their dates."""
    amount = amounts.parse_amount(raw["saldo_capital_total"])
    open_blank = raw["mes_apertura"].isNull() | raw["mes_apertura"].isin(*dates.BLANK_DATES)
    unit = F.lower(text.strip(raw["uen"]))
    return {
        "open_date_blank": open_blank,
        "open_date_invalid": ~open_blank & dates.parse_stripped_date(raw["mes_apertura"]).isNull(),
        "close_date_invalid": dates.parse_stripped_date(raw["fecha_cierre"]).isNull(),
        "balance_invalid": amount.isNull(),
        "negative_balance": F.coalesce(amount < 0, F.lit(False)),
        "bucket_unknown": bucket_unknown(raw["bucket"]),
        "unit_missing": F.coalesce(unit.isin("", "nan"), F.lit(True)),
        "branch_missing": F.coalesce(text.strip(raw["nombre_sucursal"]) == "", F.lit(True)),
    }


def snapshot_quality_audit(raw: DataFrame) -> DataFrame:
    """Per delivered file: row count, exact repeats and dirty-value counts.

    Rows sharing loan and file are copies of one another, so the first
    aggregation by (file, loan) both counts copies and collapses them;
    only keys and eight flags are shuffled, never the text columns. The
    second aggregation per file is map-side combined.
    """
    stripped = raw.withColumns({c: text.strip(F.col(c)) for c in ("mes_apertura", "fecha_cierre")})
    flags = audit_flags(stripped)
    per_row = stripped.select("archivo", "numero_credito",
                              *[f.cast("int").alias(k) for k, f in flags.items()])
    per_loan = dealt_by_loan(per_row, raw.count()).groupBy("archivo", "numero_credito").agg(
        F.count("*").alias("copies"), *[F.max(k).alias(k) for k in flags])
    return per_loan.groupBy("archivo").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count("*")).alias("exact_repeats"),
        *[F.sum(F.col(k) * F.col("copies")).cast("bigint").alias(k) for k in flags])


def dedupe_repeated(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row, with how many copies it had."""
    cols = list(config.RAW_COLUMNS)
    return dealt_by_loan(raw, raw.count()).groupBy(*cols).agg(F.count("*").alias("copies"))
