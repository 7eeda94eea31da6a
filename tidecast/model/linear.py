"""Least-squares linear trend over each series' recent months, fitted with Spark's regression aggregates.

The fit is one aggregation per series (``regr_slope``, ``regr_intercept`` and
the residual sum of squares from ``regr_syy − regr_sxy²/regr_sxx``), so it
needs no Python at all and partial aggregation runs map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.seasonality import epoch_days
from tidecast.model.config import interval_z
from tidecast.model.features import future_frame, usable_rows
from tidecast.operators.joins import join_on_keys
from tidecast.operators.kpis import direction, growth


def _window_flag(months: int, keys: Sequence[str]) -> Column:
    last = F.max("ds").over(Window.partitionBy(*keys))
    return F.col("ds") > F.add_months(last, -months)


def _line_aggs(in_window: Column) -> list[Column]:
    d = F.when(in_window, epoch_days("ds"))
    y = F.when(in_window, F.col("y"))
    return [
        F.regr_slope(y, d).alias("slope"),
        F.regr_intercept(y, d).alias("intercept"),
        F.regr_count(y, d).alias("n"),
        F.greatest(F.regr_syy(y, d) - F.try_divide(F.regr_sxy(y, d) * F.regr_sxy(y, d), F.regr_sxx(y, d)), F.lit(0.0)).alias("rss"),
        F.count_distinct(F.when(in_window, F.col("ds"))).alias("n_dates"),
        F.max("ds").alias("last_ds"),
    ]


def fit_lines(history: DataFrame, keys: Sequence[str] = ("series_id",), months: int = 24) -> DataFrame:
    """One line per series fitted on usable rows dated after ``months`` before its last usable date.

    Series with under two distinct dates in that window are left out.
    """
    rows = usable_rows(history, keys)
    flagged = rows.withColumn("__in", _window_flag(months, keys))
    lines = flagged.groupBy(*keys).agg(*_line_aggs(F.col("__in")))
    return lines.where(F.col("n_dates") >= 2)


def linear_trend_forecast(history: DataFrame, h: int = 30, keys: Sequence[str] = ("series_id",), months: int = 24, width: float = 0.8) -> DataFrame:
    """Score the line on every stored date and ``h`` days ahead, with a band from the residual spread.

    ``yhat`` = intercept + slope·d; the band is yhat ± z·√(RSS/(n − 2)), null when n ≤ 2.
    """
    lines = fit_lines(history, keys, months)
    frame = future_frame(history, h, keys)
    joined = join_on_keys(frame, lines, keys)
    return line_band(joined, width).select(
        *keys, "ds", "is_future", F.col("yhat").alias("trend"), F.lit(0.0).alias("weekly"), F.lit(0.0).alias("yearly"), "yhat", "yhat_lower", "yhat_upper",
    )


def line_band(rows: DataFrame, width: float = 0.8) -> DataFrame:
    """Add ``yhat`` and its band to rows that hold a date and their line from :func:`fit_lines`."""
    yhat = F.col("intercept") + F.col("slope") * epoch_days("ds")
    half = F.when(F.col("n") > 2, F.lit(interval_z(width)) * F.sqrt(F.col("rss") / (F.col("n") - 2)))
    return rows.withColumns({"yhat": yhat, "yhat_lower": yhat - half, "yhat_upper": yhat + half})


def linear_outlook(history: DataFrame, keys: Sequence[str], h: int = 30, months: int = 24, scale: float = 1000.0, tail: int = 7) -> DataFrame:
    """Per series: a line over its recent months, projected ``h`` days ahead, in closed form.

    ``projected_total`` = scale × Σ_{i=1..h} yhat(last + i); ``prior_total`` =
    scale × Σ yhat over the last ``h`` history rows (fewer if short);
    ``predicted_mean`` = mean yhat of the last ``tail`` scored dates;
    ``recent_mean`` = mean ``y`` of the last ``tail`` history rows. No date
    rows are generated: the sums over future days are arithmetic series.
    """
    if h < tail:
        raise ValueError("the horizon must cover the advice tail")
    rows = history.select(*keys, F.col("ds").cast("date").alias("ds"), F.col("y"))
    latest_first = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    flagged = rows.withColumn("__in", _window_flag(months, keys)).withColumn("__rn", F.row_number().over(latest_first))
    d = epoch_days("ds")
    agg = flagged.groupBy(*keys).agg(
        *_line_aggs(F.col("__in")),
        F.sum(F.when(F.col("__rn") <= h, d)).alias("__prior_d"),
        F.count_if(F.col("__rn") <= h).alias("__prior_n"),
        F.avg(F.when(F.col("__rn") <= tail, F.col("y"))).alias("recent_mean"),
    ).where(F.col("n_dates") >= 2)
    a, b = F.col("intercept"), F.col("slope")
    last_d = epoch_days("last_ds")
    future_sum = a * h + b * (last_d * h + F.lit(h * (h + 1) / 2.0))
    prior_sum = a * F.col("__prior_n") + b * F.col("__prior_d")
    total = future_sum * F.lit(scale)
    prior = prior_sum * F.lit(scale)
    predicted_mean = a + b * (last_d + F.lit(h - (tail - 1) / 2.0))
    g = growth(total, prior)
    return agg.select(
        *keys,
        total.alias("projected_total"),
        prior.alias("prior_total"),
        g.alias("growth_pct"),
        direction(g).alias("direction"),
        "recent_mean",
        predicted_mean.alias("predicted_mean"),
    )

