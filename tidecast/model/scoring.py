"""Scoring a model table on dates with Spark expressions: prediction, components, bands, profiles.

The model row is joined to the dates of its series; the trend's changepoint
sum and the Fourier sums are higher-order array expressions evaluated in the
JVM, so scoring never leaves Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.seasonality import WEEK_PERIOD, YEAR_PERIOD, checked_length, epoch_days, seasonal_effect
from tidecast.model.config import ModelConfig, interval_z
from tidecast.operators.joins import join_on_keys

SCORABLE = ("ok", "constant")


def model_time(ds: Column) -> Column:
    """t = (ds − start) ÷ (end − start) in days."""
    span = F.datediff("end_ds", "start_ds")
    return F.when(span > 0, F.datediff(ds, F.col("start_ds")) / span).otherwise(F.lit(0.0)).cast("double")


def _running_sum(arr: Column) -> Column:
    """Running totals of an array: [a1, a1 + a2, ...]."""
    return F.aggregate(
        arr,
        F.array().cast("array<double>"),
        lambda acc, x: F.concat(acc, F.array(F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0.0)) + x)),
    )


def trend_expr(t: Column, unrolled: int = 0) -> Column:
    """m + k·t + Σ δ_j·max(t − s_j, 0), on the scaled values.

    Two exact forms. By default the changepoints before t are counted and the
    sum is read as t·Σδ − Σδ·s from per-model running totals (``__cum_d``,
    ``__cum_ds``): a short expression. With ``unrolled`` > 0 the sum is written
    out for that many changepoints: about four times faster, but its generated
    code needs ``spark.sql.codegen.hugeMethodLimit`` at the JVM's compile limit
    (8000) to avoid running uncompiled.
    """
    if unrolled:
        bends = F.lit(0.0)
        for j in range(unrolled):
            hinge = F.get(F.col("deltas"), j) * F.greatest(t - F.get(F.col("changepoints"), j), F.lit(0.0))
            bends = bends + F.coalesce(hinge, F.lit(0.0))
        guard = checked_length(F.col("deltas"), unrolled, "a trend").cast("double")
        return F.coalesce(guard, F.col("m") + F.col("k") * t + bends)
    passed = F.size(F.filter(F.col("changepoints"), lambda s: s < t))
    bends = F.when(passed > 0, t * F.get(F.col("__cum_d"), passed - 1) - F.get(F.col("__cum_ds"), passed - 1)).otherwise(F.lit(0.0))
    return F.col("m") + F.col("k") * t + bends


def compiles_large_methods(spark) -> bool:
    """Whether the session falls back from whole-stage code too large for the JIT (see ``RECOMMENDED_CONF``)."""
    return int(spark.conf.get("spark.sql.codegen.hugeMethodLimit", "65535")) <= 8000


def trend_variance(t: Column) -> Column:
    """σ² + (2/3)·S·λ²·max(t − 1, 0)³ with S changepoints and λ = mean |δ| (columns ``__S``, ``__lam``).

    The variance of future slope changes as frequent as past ones with Laplace
    sizes of scale λ, plus observation noise: a repeatable normal approximation
    of the band that simulated paths would give.
    """
    ahead = F.greatest(t - F.lit(1.0), F.lit(0.0))
    return F.col("sigma") * F.col("sigma") + F.lit(2.0 / 3.0) * F.col("__S") * F.col("__lam") * F.col("__lam") * ahead * ahead * ahead


def with_model_constants(models: DataFrame) -> DataFrame:
    """Add per-model constants once per model row, before the join to the dates.

    ``__S`` changepoints, ``__lam`` = mean |δ|, and running totals of δ and δ·s
    for the trend.
    """
    S = F.size("deltas")
    total = F.aggregate(F.col("deltas"), F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return (
        models.withColumn("__S", S)
        .withColumn("__lam", F.when(S > 0, total / S).otherwise(F.lit(0.0)))
        .withColumn("__cum_d", _running_sum(F.col("deltas")))
        .withColumn("__cum_ds", _running_sum(F.zip_with("deltas", "changepoints", lambda dl, cp: dl * cp)))
    )


def score(
    models: DataFrame,
    frame: DataFrame,
    keys: Sequence[str] = ("series_id",),
    width: float = 0.8,
    cfg: ModelConfig = ModelConfig(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Predictions with components and an 80% (``width``) band for every frame date of every scorable model.

    Output: ``keys..., ds, is_future, trend, weekly, yearly, yhat, yhat_lower, yhat_upper``
    on the original scale, after any ``carry`` columns of the frame. Series whose
    model has no coefficients give no rows. The work is staged in three projections (time columns, component sums, band)
    so each generated expression stays small.
    """
    return score_rows(join_on_keys(frame, scorable(models), keys), keys, width, cfg, carry)


def scorable(models: DataFrame) -> DataFrame:
    """The models that have coefficients, with the constants that scoring needs."""
    return with_model_constants(models.where(F.col("status").isin(*SCORABLE)))


def score_rows(rows: DataFrame, keys: Sequence[str] = ("series_id",), width: float = 0.8, cfg: ModelConfig = ModelConfig(), carry: Sequence[str] = ()) -> DataFrame:
    """:func:`score` for rows that already hold their date and their :func:`scorable` model."""
    model_cols = ["y_scale", "k", "m", "sigma", "changepoints", "deltas", "weekly_beta", "yearly_beta", "__S", "__lam", "__cum_d", "__cum_ds"]
    timed = rows.select(*keys, *carry, "ds", "is_future", *model_cols, model_time(F.col("ds")).alias("__t"), epoch_days("ds").alias("__d"))
    t, d, scale = F.col("__t"), F.col("__d"), F.col("y_scale")
    z = F.lit(interval_z(width))
    parts = timed.select(
        *keys, *carry, "ds", "is_future",
        (scale * trend_expr(t, cfg.n_changepoints if compiles_large_methods(rows.sparkSession) else 0)).alias("trend"),
        (scale * seasonal_effect(d, F.col("weekly_beta"), WEEK_PERIOD, cfg.weekly_order)).alias("weekly"),
        (scale * seasonal_effect(d, F.col("yearly_beta"), YEAR_PERIOD, cfg.yearly_order)).alias("yearly"),
        (z * scale * F.sqrt(trend_variance(t))).alias("__half"),
    )
    yhat = F.col("trend") + F.col("weekly") + F.col("yearly")
    return parts.select(
        *keys, *carry, "ds", "is_future", "trend", "weekly", "yearly",
        yhat.alias("yhat"),
        (yhat - F.col("__half")).alias("yhat_lower"),
        (yhat + F.col("__half")).alias("yhat_upper"),
    )


def predict(models: DataFrame, frame: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """``yhat`` for every frame date."""
    return score(models, frame, keys).select(*keys, "ds", "is_future", "yhat")


def predict_intervals(models: DataFrame, frame: DataFrame, keys: Sequence[str] = ("series_id",), width: float = 0.8) -> DataFrame:
    """``yhat`` with the band's lower and upper ends."""
    return score(models, frame, keys, width).select(*keys, "ds", "is_future", "yhat", "yhat_lower", "yhat_upper")


def decompose(models: DataFrame, frame: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Each prediction split into trend, weekly and yearly parts that add up to ``yhat``."""
    return score(models, frame, keys).select(*keys, "ds", "is_future", "trend", "weekly", "yearly", "yhat")


PROFILE_START = "2017-01-01"  # a Sunday


def weekly_profile(models: DataFrame, keys: Sequence[str] = ("series_id",), start: str = PROFILE_START) -> DataFrame:
    """The weekly effect on each of seven consecutive days from ``start``, with the English day name."""
    days = models.where(F.col("status").isin(*SCORABLE)).select(
        *keys, "y_scale", "weekly_beta",
        F.explode(F.sequence(F.lit(start).cast("date"), F.date_add(F.lit(start).cast("date"), 6))).alias("ds"),
    )
    effect = F.col("y_scale") * seasonal_effect(epoch_days("ds"), F.col("weekly_beta"), WEEK_PERIOD, ModelConfig().weekly_order)
    return days.select(*keys, "ds", F.date_format("ds", "EEEE").alias("weekday"), effect.alias("weekly"))


def yearly_profile(models: DataFrame, keys: Sequence[str] = ("series_id",), start: str = PROFILE_START, n_days: int = 365) -> DataFrame:
    """The yearly effect on each of ``n_days`` consecutive days from ``start``."""
    days = models.where(F.col("status").isin(*SCORABLE)).select(
        *keys, "y_scale", "yearly_beta",
        F.posexplode(F.sequence(F.lit(start).cast("date"), F.date_add(F.lit(start).cast("date"), n_days - 1))).alias("__i", "ds"),
    )
    effect = F.col("y_scale") * seasonal_effect(epoch_days("ds"), F.col("yearly_beta"), YEAR_PERIOD, ModelConfig().yearly_order)
    return days.select(*keys, "ds", (F.col("__i") + 1).cast("int").alias("day_of_year"), effect.alias("yearly"))

