"""Each job whose result SQL can state equals that SQL run by DuckDB over the same tables."""

import os

import pytest

from tests.oracle import compare, duckdb_rows
from tidecast.plans import incremental, outlook, requests, saved_forecast_jobs as sf, sales_jobs as sales, series_jobs as ser, store_jobs
from tidecast.streaming import daily_sales_stream as stream

CASES = {
    "parse_order_dates": (sales.parse_order_dates_job, sales.PARSE_ORDER_DATES_SQL),
    "to_series": (sales.to_series_job, sales.TO_SERIES_SQL),
    "daily_sales": (sales.daily_sales_job, sales.DAILY_SALES_SQL),
    "sales_by_region": (sales.sales_by_region_job, sales.SALES_BY_REGION_SQL),
    "sales_by_category": (sales.sales_by_category_job, sales.SALES_BY_CATEGORY_SQL),
    "category_share": (sales.category_share_job, sales.CATEGORY_SHARE_SQL),
    "filter_region": (sales.filter_region_job, sales.FILTER_REGION_SQL),
    "filter_category": (sales.filter_category_job, sales.FILTER_CATEGORY_SQL),
    "clean_order_lines": (lambda s, d: sales.clean_order_lines_job(s, d, out_dir=_tmp("clean")), sales.CLEAN_ORDER_LINES_SQL),
    "segment_daily_sales": (sales.segment_daily_sales_job, sales.SEGMENT_DAILY_SALES_SQL),
    "product_daily_sales": (sales.product_daily_sales_job, sales.PRODUCT_DAILY_SALES_SQL),
    "event_daily_series": (sales.event_daily_series_job, sales.EVENT_DAILY_SERIES_SQL),
    "weekday_sales_profile": (sales.weekday_sales_profile_job, sales.WEEKDAY_SALES_PROFILE_SQL),
    "order_lines_upsert": (lambda s, d: incremental.order_lines_upsert_job(s, d, _tmp("upsert")), incremental.ORDER_LINES_UPSERT_SQL),
    "incremental_daily_sales": (lambda s, d: incremental.incremental_daily_sales_job(s, d, _tmp("incr")), incremental.INCREMENTAL_DAILY_SALES_SQL),
    "streaming_daily_sales": (lambda s, d: stream.streaming_daily_sales_job(s, d, _tmp("stream")), stream.STREAMING_DAILY_SALES_SQL),
    "load_series": (ser.load_series_job, ser.LOAD_SERIES_SQL),
    "sort_series": (ser.sort_series_job, ser.SORT_SERIES_SQL),
    "preview": (ser.preview_job, ser.PREVIEW_SQL),
    "last_n": (ser.last_n_job, ser.LAST_N_SQL),
    "prior_n": (ser.prior_n_job, ser.PRIOR_N_SQL),
    "recent_actual_mean": (ser.recent_actual_mean_job, ser.RECENT_ACTUAL_MEAN_SQL),
    "series_health": (ser.series_health_job, ser.SERIES_HEALTH_SQL),
    "scale_history": (ser.scale_history_job, ser.SCALE_HISTORY_SQL),
    "select_seasonalities": (ser.select_seasonalities_job, ser.SELECT_SEASONALITIES_SQL),
    "changepoint_grid": (ser.changepoint_grid_job, ser.CHANGEPOINT_GRID_SQL),
    "fourier_features": (ser.fourier_features_job, ser.FOURIER_FEATURES_SQL),
    "future_frame": (ser.future_frame_job, ser.FUTURE_FRAME_SQL),
    "projected_total": (sf.projected_total_job, sf.PROJECTED_TOTAL_SQL),
    "projected_daily_mean": (sf.projected_daily_mean_job, sf.PROJECTED_DAILY_MEAN_SQL),
    "prior_window_total": (sf.prior_window_total_job, sf.PRIOR_WINDOW_TOTAL_SQL),
    "growth_pct": (sf.growth_pct_job, sf.GROWTH_PCT_SQL),
    "growth_direction": (sf.growth_direction_job, sf.GROWTH_DIRECTION_SQL),
    "kpi_summary": (sf.kpi_summary_job, sf.KPI_SUMMARY_SQL),
    "forecast_tail_mean": (sf.forecast_tail_mean_job, sf.FORECAST_TAIL_MEAN_SQL),
    "forecast_preview": (sf.forecast_preview_job, sf.FORECAST_PREVIEW_SQL),
    "forecast_report": (sf.forecast_report_job, sf.FORECAST_REPORT_SQL),
    "export_forecast_csv": (lambda s, d: store_jobs.export_forecast_csv_job(s, d, _tmp("export")), sf.EXPORT_FORECAST_CSV_SQL),
    "advice_binary": (sf.advice_binary_job, sf.ADVICE_BINARY_SQL),
    "advice_ternary": (sf.advice_ternary_job, sf.ADVICE_TERNARY_SQL),
    "actual_vs_predicted": (sf.actual_vs_predicted_job, sf.ACTUAL_VS_PREDICTED_SQL),
    "forecast_band": (sf.forecast_band_job, sf.FORECAST_BAND_SQL),
    "forecast_accuracy": (sf.forecast_accuracy_job, sf.FORECAST_ACCURACY_SQL),
    "linear_trend_forecast": (outlook.linear_trend_forecast_job, outlook.LINEAR_TREND_FORECAST_SQL),
    "region_outlook_slice": (outlook.region_outlook_slice_job, outlook.REGION_OUTLOOK_SLICE_SQL),
    "segment_outlook": (outlook.segment_outlook_job, outlook.SEGMENT_OUTLOOK_SQL),
    "segment_advice": (outlook.segment_advice_job, outlook.SEGMENT_ADVICE_SQL),
    "request_validation": (requests.request_validation_job, requests.REQUEST_VALIDATION_SQL),
    "forecast_store": (lambda s, d: store_jobs.forecast_store_job(s, d, store_dir=_tmp("store")), store_jobs.FORECAST_STORE_SQL),
}

_TMP = {}


def _tmp(name: str) -> str:
    return os.path.join(_TMP["root"], name)


@pytest.fixture(autouse=True)
def _scratch_root(tmp_path):
    _TMP["root"] = str(tmp_path)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, table_set, name):
    job, sql = CASES[name]
    base = os.path.join(data_root, table_set)
    df = job(spark, base)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(base, sql)
    msg = compare(df.columns, got, cols, want)
    assert msg is None, msg
