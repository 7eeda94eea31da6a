"""Serving stored forecasts and exporting report files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.model.linear import fit_lines, linear_trend_forecast
from tidecast.plans.outlook import LINEAR_TREND_FORECAST_SQL
from tidecast.operators.kpis import forecast_report
from tidecast.plans.series_jobs import daily_series
from tidecast.session import run_dir
from tidecast.sources.export import export_reports, read_reports
from tidecast.sources.tables import read_stored, read_table

FORECAST_ROW = ["series_id", "ds", "is_future", "yhat", "yhat_lower", "yhat_upper"]
STORE_SCHEMA = "series_id bigint, ds date, is_future boolean, yhat double, yhat_lower double, yhat_upper double, created_at timestamp"


def latest_saved_runs(saved: DataFrame) -> DataFrame:
    """The rows of each series' latest saved run (greatest ``created_at``, then ``run_id``), with ``created_at``."""
    runs = saved.select("run_id", "series_id", "created_at").distinct()
    newest = Window.partitionBy("series_id").orderBy(F.col("created_at").desc(), F.col("run_id").desc())
    latest = runs.withColumn("__rank", F.row_number().over(newest)).where(F.col("__rank") == 1).select("run_id")
    return saved.join(latest, ["run_id"], "left_semi").select(*FORECAST_ROW, F.col("created_at").cast("timestamp").alias("created_at"))


def latest_forecasts(rows: DataFrame) -> DataFrame:
    """Each series' rows with its greatest ``created_at``; of a saved and a computed forecast of one moment, the computed one."""
    newest = rows.groupBy("series_id").agg(F.max(F.struct("created_at", "computed")).alias("newest"))
    return rows.join(newest.select("series_id", "newest.*"), ["series_id", "created_at", "computed"], "left_semi")


def forecast_store(history: DataFrame, saved: DataFrame, store_dir: str, refresh: bool = False, h: int = 30) -> DataFrame:
    """Each series' stored forecast; compute (linear trend) and save only where none is stored or on refresh.

    Computed forecasts are appended to the Parquet table at ``store_dir`` with their time. Of
    those and the runs in ``saved``, each series' newest one is served. Nothing is written when
    no series lacks a forecast. Returns ``series_id, ds, is_future, yhat, yhat_lower,
    yhat_upper, source``.
    """
    spark, now = history.sparkSession, F.lit(datetime.now(timezone.utc))
    wanted = history
    if not refresh:
        known = saved.select("series_id").union(read_stored(spark, store_dir, STORE_SCHEMA).select("series_id")).distinct()
        wanted = history.join(fit_lines(history.join(known, "series_id", "left_anti")).select("series_id"), "series_id", "left_semi")
    if not wanted.isEmpty():
        linear_trend_forecast(wanted, h).select(*FORECAST_ROW, now.alias("created_at")).write.mode("append").parquet(store_dir)
    own = read_stored(spark, store_dir, STORE_SCHEMA).withColumn("computed", F.lit(True))
    if refresh:
        served = own.where(F.col("created_at") == now)
    else:
        served = latest_forecasts(own.unionByName(latest_saved_runs(saved).withColumn("computed", F.lit(False))))
    source = F.when(F.col("computed") & (F.col("created_at") == now), "computed").otherwise("stored")
    return served.join(history.select("series_id").distinct(), "series_id", "left_semi").select(*FORECAST_ROW, source.alias("source"))


def forecast_store_job(spark: SparkSession, base_dir: str, refresh: bool = False, store_dir: str | None = None) -> DataFrame:
    """Serve forecasts from the store at ``store_dir``; without one, a new store is opened (a first call)."""
    return forecast_store(daily_series(spark, base_dir), read_table(spark, base_dir, "saved_forecasts"), store_dir or run_dir(spark, "forecast_store"), refresh)


def export_forecast_csv_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one report CSV per saved run and return the files' rows read back."""
    tag = "".join(ch if ch.isalnum() else "_" for ch in base_dir.strip("/"))
    path = out_dir or run_dir(spark, f"reports/{tag}")
    export_reports(forecast_report(read_table(spark, base_dir, "saved_forecasts")), path, ("run_id",))
    back = read_reports(spark, path)
    return back.select(
        "run_id",
        F.col("Date").alias("date"),
        F.col("Predicted Sales").alias("predicted_sales"),
        F.col("Lower Estimate").alias("lower_estimate"),
        F.col("Upper Estimate").alias("upper_estimate"),
    )


# SQL (DuckDB, tables as views) for a first call on an empty store.
FORECAST_STORE_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id, series_id, created_at FROM saved_forecasts),
latest AS (SELECT run_id FROM runs QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY created_at DESC, run_id DESC) = 1),
series AS (SELECT DISTINCT series_id FROM daily_series),
stored AS (SELECT series_id, ds, is_future, yhat, yhat_lower, yhat_upper, 'stored' AS source
           FROM saved_forecasts WHERE run_id IN (SELECT run_id FROM latest) AND series_id IN (SELECT series_id FROM series)),
computed AS (SELECT series_id, ds, is_future, yhat, yhat_lower, yhat_upper, 'computed' AS source
             FROM ({LINEAR_TREND_FORECAST_SQL}) WHERE series_id NOT IN (SELECT series_id FROM stored))
SELECT * FROM stored UNION ALL SELECT * FROM computed
"""
