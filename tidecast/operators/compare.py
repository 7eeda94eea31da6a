"""Forecasts beside observed values: chart tables and accuracy scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.cleaning import nan_to_null


def observed(history: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Distinct observed rows ``(keys..., ds, y)`` with NaN as null."""
    return history.select(*keys, "ds", nan_to_null("y").alias("y")).distinct()


def with_actuals(fc: DataFrame, history: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Each forecast row with the matching observed ``y`` on history dates; future rows get null ``y``.

    A left equi-join on ``(keys, ds)`` whose condition also requires a history
    row, so future rows never pick up later observations.
    """
    obs = observed(history, keys).withColumnRenamed("ds", "__ds")
    cond = [fc[k] == obs[k] for k in keys] + [fc["ds"] == obs["__ds"], ~fc["is_future"]]
    joined = fc.join(obs, cond, "left")
    return joined.select(*[fc[c] for c in fc.columns], obs["y"])


def actual_vs_predicted(fc: DataFrame, history: DataFrame) -> DataFrame:
    """``y`` beside ``yhat`` for every forecast date."""
    return with_actuals(fc, history).select("run_id", "series_id", "ds", "y", "yhat")


def forecast_band(fc: DataFrame, history: DataFrame) -> DataFrame:
    """Actuals beside predictions with the band and the future flag: the forecast chart's table."""
    return with_actuals(fc, history).select("run_id", "series_id", "ds", "is_future", "y", "yhat", "yhat_lower", "yhat_upper")


def unambiguous_actuals(history: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """One observed value per (keys, ds); dates holding two different non-null values are left out."""
    vals = observed(history, keys).where(F.col("y").isNotNull())
    return vals.groupBy(*keys, "ds").agg(F.min("y").alias("y"), F.max("y").alias("__hi")).where(F.col("y") == F.col("__hi")).drop("__hi")


def forecast_accuracy(fc: DataFrame, history: DataFrame) -> DataFrame:
    """Per run: rows scored against later actuals, MAE, bias, WAPE and band coverage."""
    actual = unambiguous_actuals(history).withColumnRenamed("ds", "__ds")
    cond = [fc["series_id"] == actual["series_id"], fc["ds"] == actual["__ds"], fc["is_future"]]
    j = fc.join(actual, cond, "left").select(fc["run_id"], fc["series_id"], fc["yhat"], fc["yhat_lower"], fc["yhat_upper"], actual["y"])
    err = F.abs(F.col("y") - F.col("yhat"))
    inside = ((F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))).cast("double")
    return j.groupBy("run_id", "series_id").agg(
        F.count("y").alias("n_scored"),
        F.avg(err).alias("mae"),
        F.avg(F.col("yhat") - F.col("y")).alias("bias"),
        F.try_divide(F.sum(err), F.sum(F.abs(F.col("y")))).alias("wape"),
        F.avg(F.when(F.col("y").isNotNull(), inside)).alias("coverage"),
    )
