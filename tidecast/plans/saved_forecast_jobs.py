"""Jobs over stored forecast runs: KPIs, previews, reports, advice and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.sql_text import nan_null_sql
from tidecast.operators import advice, compare, kpis
from tidecast.plans.series_jobs import daily_series
from tidecast.sources.tables import read_table


def saved_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "saved_forecasts")


def projected_total_job(spark: SparkSession, base_dir: str, scale: float = 1000.0) -> DataFrame:
    return kpis.kpi_table(saved_forecasts(spark, base_dir), scale=scale).select("run_id", "series_id", "h", "projected_total")


def projected_daily_mean_job(spark: SparkSession, base_dir: str, scale: float = 1000.0) -> DataFrame:
    return kpis.kpi_table(saved_forecasts(spark, base_dir), scale=scale).select("run_id", "series_id", "h", "projected_daily_mean")


def prior_window_total_job(spark: SparkSession, base_dir: str, scale: float = 1000.0) -> DataFrame:
    return kpis.kpi_table(saved_forecasts(spark, base_dir), scale=scale).select("run_id", "series_id", "h", "n_prior", "prior_total")


def growth_pct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.kpi_table(saved_forecasts(spark, base_dir)).select("run_id", "series_id", "growth_pct")


def growth_direction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.kpi_table(saved_forecasts(spark, base_dir)).select("run_id", "series_id", "growth_pct", "direction")


def kpi_summary_job(spark: SparkSession, base_dir: str, scale: float = 1000.0) -> DataFrame:
    return kpis.kpi_summary(saved_forecasts(spark, base_dir), scale=scale)


def forecast_tail_mean_job(spark: SparkSession, base_dir: str, n: int = 7) -> DataFrame:
    return kpis.forecast_tail_mean(saved_forecasts(spark, base_dir), n)


def forecast_preview_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return kpis.forecast_preview(saved_forecasts(spark, base_dir), n)


def forecast_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.forecast_report(saved_forecasts(spark, base_dir))


def advice_binary_job(spark: SparkSession, base_dir: str, n: int = 7) -> DataFrame:
    return advice.saved_forecast_advice(saved_forecasts(spark, base_dir), daily_series(spark, base_dir), n, ternary=False)


def advice_ternary_job(spark: SparkSession, base_dir: str, n: int = 7) -> DataFrame:
    return advice.saved_forecast_advice(saved_forecasts(spark, base_dir), daily_series(spark, base_dir), n, ternary=True)


def actual_vs_predicted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare.actual_vs_predicted(saved_forecasts(spark, base_dir), daily_series(spark, base_dir))


def forecast_band_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare.forecast_band(saved_forecasts(spark, base_dir), daily_series(spark, base_dir))


def forecast_accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare.forecast_accuracy(saved_forecasts(spark, base_dir), daily_series(spark, base_dir))


# SQL (DuckDB, tables as views) stating what the jobs above return.
_RUN_KPIS_SQL = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ds DESC) AS rn,
         sum(CASE WHEN is_future THEN 1 ELSE 0 END) OVER (PARTITION BY run_id) AS hh
  FROM saved_forecasts),
a AS (
  SELECT run_id, any_value(series_id) AS series_id, CAST(any_value(hh) AS INT) AS h,
         1000 * coalesce(sum(yhat) FILTER (WHERE rn <= hh), 0) AS projected_total,
         1000 * avg(yhat) FILTER (WHERE rn <= hh) AS projected_daily_mean,
         CAST(count(*) FILTER (WHERE rn > hh AND rn <= 2 * hh) AS INT) AS n_prior,
         1000 * coalesce(sum(yhat) FILTER (WHERE rn > hh AND rn <= 2 * hh), 0) AS prior_total
  FROM p GROUP BY run_id)
SELECT *, CASE WHEN prior_total != 0 THEN (projected_total - prior_total) / prior_total * 100 ELSE 0.0 END AS growth_pct FROM a
"""

PROJECTED_TOTAL_SQL = f"SELECT run_id, series_id, h, projected_total FROM ({_RUN_KPIS_SQL})"

PROJECTED_DAILY_MEAN_SQL = f"SELECT run_id, series_id, h, projected_daily_mean FROM ({_RUN_KPIS_SQL})"

PRIOR_WINDOW_TOTAL_SQL = f"SELECT run_id, series_id, h, n_prior, prior_total FROM ({_RUN_KPIS_SQL})"

GROWTH_PCT_SQL = f"SELECT run_id, series_id, growth_pct FROM ({_RUN_KPIS_SQL})"

GROWTH_DIRECTION_SQL = f"""
SELECT run_id, series_id, growth_pct, CASE WHEN growth_pct >= 0 THEN 'positive' ELSE 'negative' END AS direction
FROM ({_RUN_KPIS_SQL})
"""

KPI_SUMMARY_SQL = f"""
SELECT run_id, series_id, h, projected_total, projected_daily_mean, prior_total, growth_pct,
       CASE WHEN growth_pct >= 0 THEN 'positive' ELSE 'negative' END AS direction,
       '$' || format('{{:,.0f}}', projected_total) AS total_text,
       '$' || format('{{:,.0f}}', projected_daily_mean) AS mean_text,
       format('{{:.1f}}', growth_pct) || '%' AS growth_text
FROM ({_RUN_KPIS_SQL})
"""

FORECAST_TAIL_MEAN_SQL = """
SELECT run_id, any_value(series_id) AS series_id, avg(yhat) AS predicted_mean
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ds DESC) AS rn FROM saved_forecasts) WHERE rn <= 7 GROUP BY run_id
"""

FORECAST_PREVIEW_SQL = """
SELECT run_id, ds, yhat FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ds DESC) AS rn FROM saved_forecasts) WHERE rn <= 10
"""

FORECAST_REPORT_SQL = """
SELECT run_id, ds AS date, yhat AS predicted_sales, yhat_lower AS lower_estimate, yhat_upper AS upper_estimate
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ds DESC) AS rn,
             sum(CASE WHEN is_future THEN 1 ELSE 0 END) OVER (PARTITION BY run_id) AS hh FROM saved_forecasts)
WHERE rn <= hh
"""

EXPORT_FORECAST_CSV_SQL = FORECAST_REPORT_SQL

_ADVICE_MEANS_SQL = f"""
WITH cuts AS (SELECT run_id, any_value(series_id) AS series_id, max(ds) FILTER (WHERE NOT is_future) AS cut FROM saved_forecasts GROUP BY run_id),
hist AS (SELECT DISTINCT series_id, ds, {nan_null_sql('y')} AS y FROM daily_series),
recent AS (
  SELECT run_id, avg(y) AS recent_mean FROM (
    SELECT c.run_id, h.y, row_number() OVER (PARTITION BY c.run_id ORDER BY h.ds DESC, h.y DESC NULLS LAST) AS rn
    FROM cuts c JOIN hist h ON h.series_id = c.series_id AND h.ds <= c.cut)
  WHERE rn <= 7 GROUP BY run_id)
SELECT c.run_id, c.series_id, r.recent_mean, t.predicted_mean
FROM cuts c LEFT JOIN recent r USING (run_id) LEFT JOIN ({FORECAST_TAIL_MEAN_SQL}) t USING (run_id)
"""

ADVICE_BINARY_SQL = f"""
SELECT run_id, series_id, recent_mean, predicted_mean,
       CASE WHEN predicted_mean < recent_mean THEN 'decline' ELSE 'grow' END AS outlook,
       CASE WHEN predicted_mean < recent_mean THEN 'discount' ELSE 'add_stock' END AS action
FROM ({_ADVICE_MEANS_SQL})
"""

ADVICE_TERNARY_SQL = f"""
SELECT run_id, series_id, recent_mean, predicted_mean,
       CASE WHEN predicted_mean < recent_mean THEN 'decline' WHEN predicted_mean > recent_mean THEN 'grow' ELSE 'stable' END AS outlook,
       CASE WHEN predicted_mean < recent_mean THEN 'discount_or_market' WHEN predicted_mean > recent_mean THEN 'add_stock' ELSE 'hold' END AS action
FROM ({_ADVICE_MEANS_SQL})
"""

_WITH_ACTUALS_SQL = f"""
SELECT f.*, h.y FROM saved_forecasts f
LEFT JOIN (SELECT DISTINCT series_id, ds, {nan_null_sql('y')} AS y FROM daily_series) h
  ON h.series_id = f.series_id AND h.ds = f.ds AND NOT f.is_future
"""

ACTUAL_VS_PREDICTED_SQL = f"SELECT run_id, series_id, ds, y, yhat FROM ({_WITH_ACTUALS_SQL})"

FORECAST_BAND_SQL = f"SELECT run_id, series_id, ds, is_future, y, yhat, yhat_lower, yhat_upper FROM ({_WITH_ACTUALS_SQL})"

FORECAST_ACCURACY_SQL = f"""
WITH a AS (
  SELECT series_id, ds, min(y) AS y FROM (SELECT DISTINCT series_id, ds, {nan_null_sql('y')} AS y FROM daily_series)
  WHERE y IS NOT NULL GROUP BY 1, 2 HAVING min(y) = max(y)),
j AS (SELECT f.run_id, f.series_id, f.yhat, f.yhat_lower, f.yhat_upper, a.y FROM saved_forecasts f
      LEFT JOIN a ON a.series_id = f.series_id AND a.ds = f.ds AND f.is_future)
SELECT run_id, any_value(series_id) AS series_id, count(y) AS n_scored, avg(abs(y - yhat)) AS mae, avg(yhat - y) AS bias,
       CASE WHEN sum(abs(y)) != 0 THEN sum(abs(y - yhat)) / sum(abs(y)) END AS wape,
       avg(CASE WHEN y IS NULL THEN NULL WHEN yhat_lower <= y AND y <= yhat_upper THEN 1.0 ELSE 0.0 END) AS coverage
FROM j GROUP BY run_id
"""
