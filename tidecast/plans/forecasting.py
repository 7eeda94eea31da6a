"""Forecasting jobs: fit every series in parallel, score history and horizon, and summarise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.model.config import ModelConfig
from tidecast.model.features import usable_rows
from tidecast.model.fit import fit_models, fit_series_table, series_table, with_dates
from tidecast.model.linear import fit_lines, line_band
from tidecast.model.scoring import scorable, score, score_rows
from tidecast.model.tuning import tune_trend
from tidecast.operators.rollups import daily_sales, product_daily_sales, segment_daily_sales
from tidecast.operators.series import load_series
from tidecast.sources.tables import read_table, written

FORECAST_COLUMNS = ["ds", "is_future", "trend", "weekly", "yearly", "yhat", "yhat_lower", "yhat_upper"]
FORCED = ModelConfig(yearly="on", weekly="on")
AUTOMATIC = ModelConfig(yearly="auto", weekly="auto")


def forecast_series(history: DataFrame, keys: Sequence[str] = ("series_id",), h: int = 30, cfg: ModelConfig = FORCED) -> DataFrame:
    """Fit each series of ``history`` and score its stored dates plus ``h`` days ahead.

    Returns ``keys..., ds, is_future, trend, weekly, yearly, yhat, yhat_lower,
    yhat_upper``. Series with under two usable dates give no rows; a series'
    rows do not depend on the other series.
    """
    models = fit_series_table(series_table(history, keys), keys, cfg)
    return score_rows(with_dates(scorable(models), h), keys, cfg.interval_width, cfg).select(*keys, *FORECAST_COLUMNS)


def forecast_daily_series(spark: SparkSession, base_dir: str, h: int = 30) -> DataFrame:
    """Forecast every prepared daily series with yearly and weekly seasonality forced on."""
    history = load_series(read_table(spark, base_dir, "daily_series"))
    return forecast_series(history, ("series_id",), h, FORCED)


def forecast_auto(lines: DataFrame, h: int = 30) -> DataFrame:
    """Raw order lines to a forecast of total daily sales, seasonalities chosen from span and spacing."""
    history = daily_sales(lines)
    return forecast_series(history, (), h, AUTOMATIC)


def forecast_by_segment(lines: DataFrame, h: int = 30, keys: Sequence[str] = ("region", "category")) -> DataFrame:
    """One forecast per segment (region and category pair by default), all fitted in parallel."""
    return forecast_series(segment_daily_sales(lines, keys).select(*keys, "ds", "y"), keys, h, FORCED)


def product_forecasts(lines: DataFrame, h: int = 30) -> DataFrame:
    """One forecast per product. A hot product is one bounded daily series after the rollup."""
    return forecast_series(product_daily_sales(lines).select("product_id", "ds", "y"), ("product_id",), h, FORCED)


def split_holdout(history: DataFrame, keys: Sequence[str], holdout_days: int) -> tuple[DataFrame, DataFrame]:
    """Usable rows before the last ``holdout_days`` calendar days of each series, and those within them."""
    last = F.max("ds").over(Window.partitionBy(*keys))
    rows = written(usable_rows(history, keys).select(*keys, "ds", "y", (F.col("ds") > F.date_sub(last, holdout_days)).alias("held_out")), "holdout_history")
    return rows.where("not held_out").drop("held_out"), rows.where("held_out").drop("held_out")


def _inside() -> Column:
    return ((F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))).cast("double")


def holdout_backtest(history: DataFrame, keys: Sequence[str] = ("series_id",), holdout_days: int = 30, cfg: ModelConfig = FORCED) -> DataFrame:
    """Refit every series without its last ``holdout_days`` days and score the held-out observations.

    One row per series: model status, training and test sizes, MAE, RMSE,
    bias, WAPE and coverage of the band.
    """
    train, test = split_holdout(history, keys, holdout_days)
    models = written(fit_models(train, keys, cfg), "holdout_models")
    frame = test.select(*keys, "ds").distinct().withColumn("is_future", F.lit(True))
    pairs = test.join(score(models, frame, keys, cfg.interval_width, cfg), [*keys, "ds"], "inner")
    err = F.col("y") - F.col("yhat")
    metrics = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(-err).alias("bias"),
        F.try_divide(F.sum(F.abs(err)), F.sum(F.abs("y"))).alias("wape"),
        F.avg(_inside()).alias("coverage"),
    )
    fitted = models.select(*keys, "status", F.col("n_obs").alias("n_train"))
    status = test.select(*keys).distinct().join(fitted, list(keys), "left").select(
        *keys, F.coalesce(F.col("status"), F.lit("too_short")).alias("status"), F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train")
    )
    return status.join(metrics, list(keys), "left")


def segment_forecast_accuracy(lines: DataFrame, keys: Sequence[str] = ("region", "category"), holdout_days: int = 30) -> DataFrame:
    """Which model forecasts each segment better: both fitted without the last ``holdout_days`` days and scored on them.

    Gives the mean absolute error and the band coverage of the additive model and of the
    straight line. A model with under two dates to fit has null figures.
    """
    keys = list(keys)
    train, test = split_holdout(segment_daily_sales(lines, keys).select(*keys, "ds", "y"), keys, holdout_days)
    figures = [F.avg(F.abs(F.col("y") - F.col("yhat"))), F.avg(_inside())]
    additive = test.join(scorable(fit_models(train, keys, FORCED)), keys).withColumn("is_future", F.lit(True))
    additive = score_rows(additive, keys, FORCED.interval_width, FORCED, carry=("y",)).groupBy(*keys).agg(figures[0].alias("additive_mae"), figures[1].alias("additive_coverage"))
    linear = line_band(test.join(fit_lines(train, keys), keys)).groupBy(*keys).agg(figures[0].alias("linear_mae"), figures[1].alias("linear_coverage"))
    sizes = test.groupBy(*keys).agg(F.count("*").alias("n_scored")).join(train.groupBy(*keys).agg(F.count("*").alias("n_train")), keys, "left")
    better = F.when(F.col("linear_mae") < F.col("additive_mae"), "linear").when(F.coalesce("linear_mae", "additive_mae").isNotNull(), "additive")
    return sizes.join(additive, keys, "left").join(linear, keys, "left").select(
        *keys, F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "n_scored",
        "additive_mae", "additive_coverage", "linear_mae", "linear_coverage", better.alias("better_model"),
    )


def fit_models_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table of every prepared daily series (yearly and weekly on)."""
    return fit_models(load_series(read_table(spark, base_dir, "daily_series")), ("series_id",), FORCED)


def forecast_job(spark: SparkSession, base_dir: str, h: int = 30) -> DataFrame:
    return forecast_daily_series(spark, base_dir, h)


def forecast_auto_job(spark: SparkSession, base_dir: str, h: int = 30) -> DataFrame:
    return forecast_auto(read_table(spark, base_dir, "order_lines"), h)


def forecast_by_segment_job(spark: SparkSession, base_dir: str, h: int = 30) -> DataFrame:
    return forecast_by_segment(read_table(spark, base_dir, "order_lines"), h)


def product_forecasts_job(spark: SparkSession, base_dir: str, h: int = 30) -> DataFrame:
    return product_forecasts(read_table(spark, base_dir, "order_lines"), h)


def holdout_backtest_job(spark: SparkSession, base_dir: str, holdout_days: int = 30) -> DataFrame:
    return holdout_backtest(load_series(read_table(spark, base_dir, "daily_series")), ("series_id",), holdout_days)


def segment_forecast_accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_forecast_accuracy(read_table(spark, base_dir, "order_lines"))


def tune_forecast_settings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How freely each prepared series' trend should bend, by backtests of the last three months."""
    return tune_trend(load_series(read_table(spark, base_dir, "daily_series")), ("series_id",), FORCED)
