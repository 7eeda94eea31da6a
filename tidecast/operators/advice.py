"""Stock advice: compare the recent actual level with the predicted level at the end of the horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.joins import join_on_keys


def advice_binary_rule(predicted: Column, recent: Column) -> tuple[Column, Column]:
    """Two-way rule: a predicted level below the recent one is ``decline``/``discount``, anything else ``grow``/``add_stock``."""
    falls = predicted < recent
    outlook = F.when(falls, F.lit("decline")).otherwise(F.lit("grow"))
    action = F.when(falls, F.lit("discount")).otherwise(F.lit("add_stock"))
    return outlook, action


def advice_ternary_rule(predicted: Column, recent: Column) -> tuple[Column, Column]:
    """Three-way rule: below is ``decline``, above is ``grow``, equal or unknown is ``stable``; no tolerance band."""
    outlook = (
        F.when(predicted < recent, F.lit("decline"))
        .when(predicted > recent, F.lit("grow"))
        .otherwise(F.lit("stable"))
    )
    action = (
        F.when(predicted < recent, F.lit("discount_or_market"))
        .when(predicted > recent, F.lit("add_stock"))
        .otherwise(F.lit("hold"))
    )
    return outlook, action


def with_advice(means: DataFrame, ternary: bool = True) -> DataFrame:
    """Add ``outlook`` and ``action`` from ``predicted_mean`` and ``recent_mean``."""
    rule = advice_ternary_rule if ternary else advice_binary_rule
    outlook, action = rule(F.col("predicted_mean"), F.col("recent_mean"))
    return means.withColumn("outlook", outlook).withColumn("action", action)


def recent_mean_before(
    history: DataFrame,
    cuts: DataFrame,
    n: int = 7,
    series_keys: Sequence[str] = ("series_id",),
    cut_keys: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Mean of non-null ``y`` over the last ``n`` history rows at or before each cut date.

    ``history`` holds ``(series_keys..., ds, y)``, ``cuts`` holds
    ``(cut_keys..., series_keys..., cut)``; a series may have many cuts. Exact
    copies count once and null ``y`` rows take a slot. Rather than pairing every
    cut with every history row, cut markers are merged into the history and a
    running count gives each cut the row numbers it needs; the ``n`` rows are
    then fetched with an equi-join on ``(series, row number)``. Work stays
    linear in history rows plus ``n`` × cuts.
    """
    rows = history.select(*series_keys, "ds", "y").distinct()
    oldest_first = Window.partitionBy(*series_keys).orderBy(F.col("ds").asc(), F.col("y").asc_nulls_first())
    numbered = rows.withColumn("__pos", F.row_number().over(oldest_first))

    markers = cuts.select(*cut_keys, *series_keys, F.col("cut").alias("ds"))
    merged = numbered.select(*series_keys, "ds", F.lit(0).alias("__kind"), F.lit(None).cast("string").alias("__cut_id"), *[F.lit(None).cast(cuts.schema[k].dataType).alias(k) for k in cut_keys]).unionByName(
        markers.select(*series_keys, "ds", F.lit(1).alias("__kind"), F.lit("cut").alias("__cut_id"), *cut_keys)
    )
    running = Window.partitionBy(*series_keys).orderBy("ds", "__kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = merged.withColumn("__seen", F.sum(1 - F.col("__kind")).over(running)).where(F.col("__kind") == 1)
    wanted = counted.select(
        *cut_keys, *series_keys,
        F.explode(F.sequence(F.greatest(F.col("__seen") - n + 1, F.lit(1)), F.greatest(F.col("__seen"), F.lit(1)))).alias("__pos"),
        (F.col("__seen") > 0).alias("__any"),
    ).where(F.col("__any"))
    picked = wanted.join(numbered, [*series_keys, "__pos"], "inner")
    means = picked.groupBy(*cut_keys).agg(F.avg("y").alias("recent_mean"))
    return cuts.select(*cut_keys, *series_keys).join(means, list(cut_keys), "left")


def saved_forecast_advice(fc: DataFrame, history: DataFrame, n: int = 7, ternary: bool = True) -> DataFrame:
    """Advice per saved forecast run against the run's own series history up to its cut-off."""
    from tidecast.operators.kpis import forecast_tail_mean

    cuts = fc.groupBy("run_id", "series_id").agg(F.max(F.when(~F.col("is_future"), F.col("ds"))).alias("cut"))
    recent = recent_mean_before(history, cuts, n)
    predicted = forecast_tail_mean(fc, n)
    means = recent.join(predicted.drop("series_id"), ["run_id"], "left")
    out = with_advice(means, ternary)
    return out.select("run_id", "series_id", "recent_mean", "predicted_mean", "outlook", "action")


def series_advice(history: DataFrame, fc: DataFrame, keys: Sequence[str], n: int = 7, ternary: bool = True) -> DataFrame:
    """Advice per series: last ``n`` history rows against the last ``n`` forecast rows."""
    latest_first = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    recent = (
        history.withColumn("__rn", F.row_number().over(latest_first)).where(F.col("__rn") <= n)
        .groupBy(*keys).agg(F.avg("y").alias("recent_mean"))
    )
    predicted = (
        fc.withColumn("__rn", F.row_number().over(latest_first)).where(F.col("__rn") <= n)
        .groupBy(*keys).agg(F.avg("yhat").alias("predicted_mean"))
    )
    means = join_on_keys(recent, predicted, keys)
    return with_advice(means, ternary).select(*keys, "recent_mean", "predicted_mean", "outlook", "action")
