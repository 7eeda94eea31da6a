"""Serving dashboard forecast requests: validation, per-request slices, forecasts and KPI cards.

All requests are served by one job. Clean lines are summed once per region,
category and day; grouping sets turn those sums into the four slice shapes a
request can ask for (region and category, region only, category only,
everything). Each distinct slice and seasonality setting is fitted once, and
every accepted request scores its own horizon from the model of its slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.cleaning import normalize_label, sum_or_zero
from tidecast.model.config import MODES, ModelConfig
from tidecast.model.fit import fit_series_table, series_table, with_dates
from tidecast.model.scoring import scorable, score_rows
from tidecast.operators.cleaning import dated_lines
from tidecast.operators.kpis import kpi_table
from tidecast.session import run_dir
from tidecast.sources.export import export_histories, export_reports, read_histories, read_reports
from tidecast.sources.tables import read_table, written

DEFAULT_HORIZON = 30
KEYS = ("request_id",)
MODEL_KEYS = ("model_id",)


def validate_requests(requests: DataFrame, default_horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """``request_id, horizon, status, reason`` plus the request's own columns.

    A missing horizon takes the default; a horizon below 1 is ``bad_horizon``;
    a seasonality setting other than ``auto``, ``on``, ``off`` is
    ``bad_seasonality``. Long horizons are accepted: the model has no upper bound.
    """
    horizon = F.coalesce(F.col("horizon_days"), F.lit(default_horizon)).cast("int")
    good_modes = F.col("yearly").isin(*MODES) & F.col("weekly").isin(*MODES)
    reason = F.when(horizon < 1, F.lit("bad_horizon")).when(~F.coalesce(good_modes, F.lit(False)), F.lit("bad_seasonality"))
    return requests.withColumn("horizon", horizon).withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )


def slice_histories(lines: DataFrame) -> DataFrame:
    """Daily sales of every slice shape: ``(all_regions, all_categories, region, category, ds, y)``.

    ``all_regions`` is true where the row sums over every region (null-labelled
    lines included); otherwise ``region`` is the normalised label (possibly null).
    """
    clean = dated_lines(lines, ["region", "category", "sales"])
    sets = [["region", "category", "ds"], ["region", "ds"], ["category", "ds"], ["ds"]]
    summed = clean.groupBy("region", "category", "ds").agg(sum_or_zero("sales").alias("y"))
    rolled = summed.groupingSets(sets, "region", "category", "ds").agg(
        F.sum("y").alias("y"),
        F.grouping("region").alias("__gr"),
        F.grouping("category").alias("__gc"),
    )
    return rolled.select(
        (F.col("__gr") == 1).alias("all_regions"),
        (F.col("__gc") == 1).alias("all_categories"),
        "region", "category", "ds", "y",
    )


SLICE_COLUMNS = ["all_regions", "all_categories", "region", "category"]


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests with their slice (normalised labels), settings and slice and model ids.

    Requests asking for the same slice share its history; requests that also
    share the seasonality settings share one fitted model.
    """
    accepted = validate_requests(requests).where(F.col("status") == "accepted").select(
        "request_id", F.col("horizon").alias("h"), "yearly", "weekly", "kpi_scale",
        F.col("region").isNull().alias("all_regions"),
        F.col("category").isNull().alias("all_categories"),
        normalize_label("region").alias("region"),
        normalize_label("category").alias("category"),
    )
    return accepted.withColumn("slice_id", F.to_json(F.struct(*SLICE_COLUMNS))).withColumn(
        "model_id", F.to_json(F.struct(*SLICE_COLUMNS, "yearly", "weekly"))
    )


def with_slice_id(slices: DataFrame) -> DataFrame:
    return slices.select(F.to_json(F.struct(*SLICE_COLUMNS)).alias("slice_id"), "ds", "y")


def request_histories(requests: DataFrame, slices: DataFrame) -> DataFrame:
    """The daily history that each accepted request's forecast is fitted on, from :func:`slice_histories`: ``request_id, ds, y``."""
    return accepted_requests(requests).select("request_id", "slice_id").join(with_slice_id(slices), "slice_id").select("request_id", "ds", "y")


def request_forecast_rows(requests: DataFrame, slices: DataFrame, cfg: ModelConfig = ModelConfig(), history_tail: bool = False) -> DataFrame:
    """Forecast rows of every accepted request: its ``h`` future days, after its last ``h`` history dates if asked for.

    ``slices`` are the histories that :func:`slice_histories` returns.

    One model is fitted per distinct (slice, seasonality settings), so the
    number of fits is bounded by the label combinations, not by the number of
    requests. Slices with under two dates give no rows.
    """
    accepted = accepted_requests(requests)
    wanted = accepted.select("model_id", "slice_id", "yearly", "weekly").distinct()
    history = with_slice_id(slices).join(wanted, "slice_id").select("model_id", "ds", "y", "yearly", "weekly")
    modes = ("yearly", "weekly")
    models = fit_series_table(series_table(history, MODEL_KEYS, modes), MODEL_KEYS, cfg, modes)
    asked = accepted.select("request_id", "model_id", "h").join(scorable(models), "model_id")
    rows = with_dates(asked, F.col("h"), F.col("h") if history_tail else 0)
    return score_rows(rows, KEYS, cfg.interval_width, cfg)


def request_forecasts(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """The report rows (future days) of every accepted request."""
    return report_rows(requests, slice_histories(lines))


def report_rows(requests: DataFrame, slices: DataFrame) -> DataFrame:
    """:func:`request_forecasts` from the histories of :func:`slice_histories`."""
    fc = request_forecast_rows(requests, slices)
    return fc.select(
        "request_id",
        F.col("ds").alias("date"),
        F.col("yhat").alias("predicted_sales"),
        F.col("yhat_lower").alias("lower_estimate"),
        F.col("yhat_upper").alias("upper_estimate"),
    )


def request_kpis(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """KPI cards per accepted request, money figures times the request's own scale."""
    fc = request_forecast_rows(requests, slice_histories(lines), history_tail=True)
    scales = validate_requests(requests).select("request_id", "kpi_scale")
    rows = fc.join(scales, ["request_id"], "inner")
    out = kpi_table(rows, KEYS, (), None, F.col("kpi_scale"))
    return out.select("request_id", "h", "projected_total", "projected_daily_mean", "prior_total", "growth_pct", "direction")


def request_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_requests(read_table(spark, base_dir, "forecast_requests")).select("request_id", "horizon", "status", "reason")


def request_forecasts_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a report file for every accepted request and return the files' rows."""
    path = out_dir or run_dir(spark, "request_reports")
    export_reports(request_forecasts(read_table(spark, base_dir, "forecast_requests"), read_table(spark, base_dir, "order_lines")), path, KEYS)
    return read_reports(spark, path, "request_id").select(
        "request_id", F.col("Date").alias("date"), F.col("Predicted Sales").alias("predicted_sales"),
        F.col("Lower Estimate").alias("lower_estimate"), F.col("Upper Estimate").alias("upper_estimate"),
    )


def request_history_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every accepted request's forecast report and, beside it, the history behind it; return the histories' rows."""
    path = out_dir or run_dir(spark, "request_audit")
    requests = read_table(spark, base_dir, "forecast_requests")
    slices = written(slice_histories(read_table(spark, base_dir, "order_lines")), "slice_histories")
    export_reports(report_rows(requests, slices), path, KEYS)
    export_histories(request_histories(requests, slices), path, KEYS)
    return read_histories(spark, path, "request_id").select("request_id", F.col("Date").alias("ds"), F.col("Sales").alias("y"))


def request_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return request_kpis(read_table(spark, base_dir, "forecast_requests"), read_table(spark, base_dir, "order_lines"))


# SQL (DuckDB, tables as views) stating what validation returns.
REQUEST_VALIDATION_SQL = """
SELECT request_id, CAST(coalesce(horizon_days, 30) AS INT) AS horizon,
       CASE WHEN coalesce(horizon_days, 30) < 1 THEN 'rejected'
            WHEN coalesce(yearly IN ('auto', 'on', 'off') AND weekly IN ('auto', 'on', 'off'), false) THEN 'accepted'
            ELSE 'rejected' END AS status,
       CASE WHEN coalesce(horizon_days, 30) < 1 THEN 'bad_horizon'
            WHEN coalesce(yearly IN ('auto', 'on', 'off') AND weekly IN ('auto', 'on', 'off'), false) THEN NULL
            ELSE 'bad_seasonality' END AS reason
FROM forecast_requests
"""
