"""The dashboard job at scale: forecast every series, then KPI cards and a report file per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.model.config import ModelConfig
from tidecast.model.fit import fit_series_table, series_table, with_dates
from tidecast.model.scoring import scorable, score_rows
from tidecast.operators.kpis import forecast_report, kpi_table
from tidecast.operators.series import load_series
from tidecast.plans.forecasting import FORCED, FORECAST_COLUMNS
from tidecast.session import run_dir
from tidecast.sources.export import export_reports
from tidecast.sources.tables import read_table

KPI_COLUMNS = ["series_id", "status", "h", "projected_total", "projected_daily_mean", "prior_total", "growth_pct", "direction"]


def dashboard_forecast(history: DataFrame, out_dir: str, h: int = 30, scale: float = 1000.0, cfg: ModelConfig = FORCED) -> DataFrame:
    """Forecast every series ``h`` days ahead and write forecasts, report CSVs and KPIs under ``out_dir``.

    The model table is written first, so the forecast, the reports and the KPIs
    all read the same fitted coefficients without refitting. Series with under
    two usable dates get ``status`` = ``too_short`` and null figures.
    """
    spark = history.sparkSession
    fit_series_table(series_table(history, ("series_id",)), ("series_id",), cfg).write.mode("overwrite").parquet(f"{out_dir}/models")
    models = spark.read.parquet(f"{out_dir}/models")
    fc = score_rows(with_dates(scorable(models), h), ("series_id",), cfg.interval_width, cfg).select("series_id", *FORECAST_COLUMNS)
    fc.write.mode("overwrite").parquet(f"{out_dir}/forecast")
    fc = spark.read.parquet(f"{out_dir}/forecast")
    export_reports(forecast_report(fc, ("series_id",), h), out_dir, ("series_id",))
    figures = kpi_table(fc, ("series_id",), (), h, scale)
    status = models.select("series_id", F.when(F.col("status") == "too_short", F.lit("too_short")).otherwise(F.lit("ok")).alias("status"))
    kpi = status.join(figures.drop("h"), ["series_id"], "left").select(
        "series_id", "status", F.lit(h).cast("int").alias("h"),
        *[F.when(F.col("status") == "ok", F.col(c)).alias(c) for c in ("projected_total", "projected_daily_mean", "prior_total", "growth_pct", "direction")],
    )
    kpi.write.mode("overwrite").parquet(f"{out_dir}/kpis")
    return spark.read.parquet(f"{out_dir}/kpis").select(*KPI_COLUMNS)


def dashboard_forecast_job(spark: SparkSession, base_dir: str, h: int = 30, scale: float = 1000.0, out_dir: str | None = None) -> DataFrame:
    history = load_series(read_table(spark, base_dir, "daily_series"))
    return dashboard_forecast(history, out_dir or run_dir(spark, "dashboard"), h, scale)
