"""Nightly refresh: refit only the series whose saved forecast no longer covers their history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.model.features import usable_rows
from tidecast.plans.forecasting import forecast_series
from tidecast.plans.series_jobs import daily_series
from tidecast.session import run_dir
from tidecast.sources.tables import read_stored, read_table, written

RUN_COLUMNS = ["run_id", "series_id", "created_at", "ds", "is_future", "yhat", "yhat_lower", "yhat_upper"]
RUN_SCHEMA = "run_id bigint, series_id bigint, created_at timestamp, ds date, is_future boolean, yhat double, yhat_lower double, yhat_upper double"


def series_due(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Series to refit as ``series_id, reason``: ``new`` without a run, ``stale`` with usable rows after the latest run's cut-off.

    The latest run has the greatest ``created_at``, then ``run_id``; its cut-off is its last date
    that is not in the future. A latest run without such a date is stale.
    """
    cutoff = F.max(F.when(~F.col("is_future"), F.col("ds"))).alias("cutoff")
    latest = runs.groupBy("series_id", "created_at", "run_id").agg(cutoff).groupBy("series_id").agg(F.max(F.struct("created_at", "run_id", "cutoff")).alias("latest"))
    last = usable_rows(history).groupBy("series_id").agg(F.max("ds").alias("last_ds"))
    cut = F.col("latest.cutoff")
    reason = F.when(F.col("latest").isNull(), "new").when(cut.isNull() | (F.col("last_ds") > cut), "stale")
    return last.join(latest, "series_id", "left").select("series_id", reason.alias("reason")).where("reason is not null")


def nightly_forecast_refresh(history: DataFrame, saved: DataFrame, store_dir: str, h: int = 30) -> DataFrame:
    """Refit the series that are due and append each forecast to ``store_dir`` as a new run.

    Runs in ``saved`` and in the store count alike, and none is changed. Returns the new rows:
    ``series_id, reason, ds, is_future, yhat, yhat_lower, yhat_upper``. A second call without
    new history fits and writes nothing.
    """
    spark, runs = history.sparkSession, saved.select(*RUN_COLUMNS)
    runs = runs.unionByName(read_stored(spark, store_dir, RUN_SCHEMA))
    newest = F.lit(runs.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0])
    due = written(series_due(history, runs).withColumn("run_id", newest + 1 + F.monotonically_increasing_id()), "series_due")
    fitted = forecast_series(history.join(due, "series_id", "left_semi"), ("series_id",), h)
    fresh = written(fitted.join(due, "series_id").withColumn("created_at", F.lit(datetime.now(timezone.utc))), "refreshed_forecasts")
    if not fresh.isEmpty():
        fresh.select(*RUN_COLUMNS).write.mode("append").parquet(store_dir)
    return fresh.select("series_id", "reason", "ds", "is_future", "yhat", "yhat_lower", "yhat_upper")


def nightly_forecast_refresh_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Refresh against the saved forecasts and the store at ``store_dir``; without one, a new store is opened."""
    return nightly_forecast_refresh(daily_series(spark, base_dir), read_table(spark, base_dir, "saved_forecasts"), store_dir or run_dir(spark, "refreshed_runs"))
