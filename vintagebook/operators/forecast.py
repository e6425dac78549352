"""Next-cohort forecasts of the age-1 rate.

A group's series is its cohorts in time order, numbered 0..n-1 with gaps
closed up, each with its unmasked age-1 rate. The least-squares line is
fitted with Spark's ``regr_slope``/``regr_intercept`` aggregates per group,
so every unit (or branch) is fitted in one aggregation over a table of at
most ``window`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions import text
from vintagebook.functions.dates import month_start
from vintagebook.operators.cells import rate


def age_rate_series(rows: DataFrame, by: tuple[str, ...] = ("unit",),
                    age: int = config.RANKING_AGE) -> DataFrame:
    """Per group and cohort: exposure and both bands' unmasked rates at
    ``age`` (0 when nothing is exposed), the cohort's ordinal within the
    group, and the group's latest closing date."""
    at_age = F.col("age") == age
    zero = F.lit(0).cast(config.SUM_TYPE)

    def at(c):
        return F.coalesce(F.sum(F.when(at_age, F.col(c))).cast(config.SUM_TYPE), zero)

    per_cohort = (rows.where(F.col("cohort").isNotNull())
                  .groupBy(*by, "cohort")
                  .agg(at("balance").alias("exposure"),
                       at("balance_30_150").alias("delinquent_30_150"),
                       at("balance_8_90").alias("delinquent_8_90"),
                       F.max("close_date").alias("max_close")))
    group = Window.partitionBy(*by)
    ordinal = F.row_number().over(group.orderBy("cohort")) - 1
    return per_cohort.select(
        *by, "cohort", ordinal.cast("int").alias("ordinal"), "exposure",
        rate(F.col("delinquent_30_150"), F.col("exposure")).alias("rate_30_150"),
        rate(F.col("delinquent_8_90"), F.col("exposure")).alias("rate_8_90"),
        F.max("max_close").over(group).alias("as_of"))


def band_rate(band: str) -> Column:
    return F.col("rate_30_150" if band == config.BAND_30_150 else "rate_8_90")


def fitted_line(y: Column, x: Column, n: Column) -> Column:
    """Aggregate: the least-squares line through (x, y) evaluated at ``n``,
    floored at 0; null under two points with a non-null ``y``."""
    pts = F.regr_count(y, x)
    pred = F.regr_intercept(y, x) + F.regr_slope(y, x) * n
    return F.when(pts >= 2, F.greatest(F.lit(0.0), pred))


def fit_forecasts(series: DataFrame, by: tuple[str, ...], band: Column | str,
                  observable_only: bool = False) -> DataFrame:
    """Per group: n_points, forecast and (optionally) the forecast fitted
    only on cohorts whose age-1 cell is reached by the group's as-of."""
    y = band_rate(band) if isinstance(band, str) else band
    x = F.col("ordinal").cast("double")
    n = F.count("*")
    aggs = [n.alias("n_points"), fitted_line(y, x, n).alias("forecast"),
            F.max("cohort").alias("last_cohort")]
    if observable_only:
        reached = F.add_months(F.col("cohort"), 1) <= month_start(F.col("as_of"))
        aggs.append(fitted_line(F.when(reached, y), x, n).alias("forecast_observable"))
    return series.groupBy(*by).agg(*aggs)


def unit_band_series(window_rows: DataFrame, unit_bands: dict[str, str] | None = None,
                     by: tuple[str, ...] = ("unit",)) -> DataFrame:
    """The age-1 series of each configured unit on that unit's band, as
    (by..., band, cohort, ordinal, rate, as_of)."""
    unit_bands = config.UNIT_BANDS if unit_bands is None else unit_bands
    series = age_rate_series(window_rows.where(F.col("unit").isin(*unit_bands)), by)
    band = text.band_of_unit(F.col("unit"), unit_bands)
    r = F.when(band == config.BAND_30_150, F.col("rate_30_150")).otherwise(F.col("rate_8_90"))
    return series.select(*by, band.alias("band"), "cohort", "ordinal",
                         r.alias("rate"), "as_of")


def forecast_series(window_rows: DataFrame,
                    unit_bands: dict[str, str] | None = None) -> DataFrame:
    """History points (cohort, rate) and one forecast point a month after
    the last cohort, per configured unit; the forecast row is present even
    when the forecast is null."""
    series = unit_band_series(window_rows, unit_bands)
    fits = fit_forecasts(series, ("unit", "band"), F.col("rate"))
    history = series.select("unit", "band", F.lit("history").alias("kind"),
                            F.col("cohort").alias("month"), "rate")
    forecast = fits.select("unit", "band", F.lit("forecast").alias("kind"),
                           F.add_months("last_cohort", 1).alias("month"),
                           F.col("forecast").alias("rate"))
    return history.unionByName(forecast)


def forecast_all(window_rows: DataFrame,
                 bands: tuple[str, ...] = config.BANDS) -> DataFrame:
    """Per unit and band: the reference fit and the reached-cohorts fit."""
    series = age_rate_series(window_rows, ("unit",))
    parts = []
    for band in bands:
        fit = fit_forecasts(series, ("unit",), band, observable_only=True)
        parts.append(fit.select("unit", F.lit(band).alias("band"), "n_points",
                                "forecast", "forecast_observable"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def branch_trend_forecast(window_rows: DataFrame,
                          unit_bands: dict[str, str] | None = None) -> DataFrame:
    """Per configured unit and branch: the forecast on the unit's band."""
    series = unit_band_series(window_rows, unit_bands, ("unit", "branch"))
    fits = fit_forecasts(series, ("unit", "branch", "band"), F.col("rate"))
    return fits.select("unit", "band", "branch", "n_points", "forecast")
