"""KPIs of forecast tables: projected totals, fitted baselines, growth, previews and reports.

A forecast table holds ``(keys..., ds, is_future, yhat[, yhat_lower, yhat_upper])``
rows; "the future" is the last ``h`` rows by ``ds`` of each forecast, ``h``
being its number of ``is_future`` rows unless given. All positional slices are
one ranking window per forecast followed by conditional aggregation on the same
partitioning, so each KPI costs one shuffle of the forecast rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.formatting import money_text, percent_text

RUN_KEYS = ("run_id",)


def positioned(fc: DataFrame, keys: Sequence[str] = RUN_KEYS, h: int | None = None) -> DataFrame:
    """Add ``__rn`` (1 = latest date) and ``__h`` (the horizon) to every forecast row."""
    if h is not None and h < 0:
        raise ValueError("horizon must not be negative")
    latest_first = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    out = fc.withColumn("__rn", F.row_number().over(latest_first))
    if h is None:
        whole = Window.partitionBy(*keys)
        return out.withColumn("__h", F.sum(F.col("is_future").cast("int")).over(whole))
    return out.withColumn("__h", F.lit(h))


def _in_future() -> Column:
    return F.col("__rn") <= F.col("__h")


def _in_prior() -> Column:
    return (F.col("__rn") > F.col("__h")) & (F.col("__rn") <= 2 * F.col("__h"))


def growth(total: Column, prior: Column) -> Column:
    """100 × (total − prior) ÷ prior, and 0 when prior is 0; a negative prior flips the sign."""
    return F.when(prior != 0, (total - prior) / prior * F.lit(100.0)).otherwise(F.lit(0.0))


def direction(growth_pct: Column) -> Column:
    """``positive`` when growth ≥ 0 (zero included), else ``negative``."""
    return F.when(growth_pct >= 0, F.lit("positive")).otherwise(F.lit("negative"))


def kpi_table(
    fc: DataFrame,
    keys: Sequence[str] = RUN_KEYS,
    carry: Sequence[str] = ("series_id",),
    h: int | None = None,
    scale: float | Column = 1000.0,
) -> DataFrame:
    """One row per forecast: ``h``, projected total and daily mean, prior window size and total, growth, direction.

    ``scale`` multiplies the money figures (1000 reproduces the dashboard's
    display scale; pass 1 for real money) and may be a column.
    """
    scale_col = scale if isinstance(scale, Column) else F.lit(float(scale))
    rows = positioned(fc, keys, h)
    group = [*keys, *carry] if isinstance(scale, (int, float)) else [*keys, *carry, "__scale"]
    if not isinstance(scale, (int, float)):
        rows = rows.withColumn("__scale", scale_col)
        scale_col = F.col("__scale")
    agg = rows.groupBy(*group).agg(
        F.first("__h").cast("int").alias("h"),
        F.coalesce(F.sum(F.when(_in_future(), F.col("yhat"))), F.lit(0.0)).alias("__total"),
        F.avg(F.when(_in_future(), F.col("yhat"))).alias("__mean"),
        F.count_if(_in_prior()).cast("int").alias("n_prior"),
        F.coalesce(F.sum(F.when(_in_prior(), F.col("yhat"))), F.lit(0.0)).alias("__prior"),
    )
    total = F.col("__total") * scale_col
    prior = F.col("__prior") * scale_col
    out = agg.select(
        *keys, *carry, "h",
        total.alias("projected_total"),
        (F.col("__mean") * scale_col).alias("projected_daily_mean"),
        "n_prior",
        prior.alias("prior_total"),
        growth(total, prior).alias("growth_pct"),
    )
    return out.withColumn("direction", direction(F.col("growth_pct")))


def kpi_summary(fc: DataFrame, keys: Sequence[str] = RUN_KEYS, carry: Sequence[str] = ("series_id",), h: int | None = None, scale: float = 1000.0) -> DataFrame:
    """KPI rows with the card strings: ``$`` totals with separators and growth with one decimal."""
    return kpi_table(fc, keys, carry, h, scale).select(
        *keys, *carry, "h", "projected_total", "projected_daily_mean", "prior_total", "growth_pct", "direction",
        money_text("projected_total").alias("total_text"),
        money_text("projected_daily_mean").alias("mean_text"),
        percent_text("growth_pct").alias("growth_text"),
    )


def forecast_tail_mean(fc: DataFrame, n: int = 7, keys: Sequence[str] = RUN_KEYS, carry: Sequence[str] = ("series_id",)) -> DataFrame:
    """Mean ``yhat`` of each forecast's last ``n`` rows: the end of the horizon, not its start."""
    rows = positioned(fc, keys, h=0)
    return rows.where(F.col("__rn") <= n).groupBy(*keys, *carry).agg(F.avg("yhat").alias("predicted_mean"))


def last_rows(fc: DataFrame, n: int, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Each forecast's ``n`` rows with the latest dates (all if fewer)."""
    latest_first = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    return fc.withColumn("__rn", F.row_number().over(latest_first)).where(F.col("__rn") <= n).drop("__rn")


def forecast_preview(fc: DataFrame, n: int = 10, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """``ds`` and ``yhat`` of each forecast's last ``n`` rows."""
    return last_rows(fc.select(*keys, "ds", "yhat"), n, keys)


def forecast_report(fc: DataFrame, keys: Sequence[str] = RUN_KEYS, h: int | None = None) -> DataFrame:
    """The future rows under the report's names, unrounded and unscaled."""
    rows = positioned(fc, keys, h)
    return rows.where(_in_future()).select(
        *keys,
        F.col("ds").alias("date"),
        F.col("yhat").alias("predicted_sales"),
        F.col("yhat_lower").alias("lower_estimate"),
        F.col("yhat_upper").alias("upper_estimate"),
    )


REPORT_HEADER = ["Date", "Predicted Sales", "Lower Estimate", "Upper Estimate"]


def report_display_names(report: DataFrame) -> DataFrame:
    """Rename report columns to the download's header names."""
    return report.withColumnsRenamed({
        "date": "Date",
        "predicted_sales": "Predicted Sales",
        "lower_estimate": "Lower Estimate",
        "upper_estimate": "Upper Estimate",
    })


def report_for_display(report: DataFrame) -> DataFrame:
    """The report with ISO date text and two-decimal numbers, for showing (never for export)."""
    named = report_display_names(report)
    keys = [c for c in named.columns if c not in REPORT_HEADER]
    return named.select(
        *keys,
        F.date_format("Date", "yyyy-MM-dd").alias("Date"),
        *[F.when(F.col(f"`{c}`").isNotNull(), F.format_string("%.2f", F.col(f"`{c}`"))).alias(c) for c in REPORT_HEADER[1:]],
    )
