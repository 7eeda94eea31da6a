"""Choosing a model per segment, and how often a forecast reads its lines."""

import datetime as dt
import math

import pytest

from tidecast.plans.forecasting import product_forecasts, segment_forecast_accuracy
from tidecast.plans.requests import request_forecasts_job, request_history_export_job
from tidecast.sources.tables import read_table

LINES = "line_id long, order_date string, region string, category string, product_id long, sales double"


def made_up_lines(value, region, first_id, days=800):
    """One sale a day, ending on the same date."""
    start = dt.date(2022, 1, 1)
    return [(first_id + i, f"{start + dt.timedelta(days=i):%d/%m/%Y}", region, "Toys", 1, float(value(i))) for i in range(days)]


def test_a_weekly_cycle_favours_the_additive_model(spark):
    rows = made_up_lines(lambda i: 200 + 80 * math.sin(2 * math.pi * i / 7), "West", 0) + made_up_lines(lambda i: i, "East", 10_000, 3)
    found = {r.region: r for r in segment_forecast_accuracy(spark.createDataFrame(rows, LINES)).collect()}
    west, east = found["WEST"], found["EAST"]
    assert (west.n_train, west.n_scored, west.better_model) == (770, 30, "additive")
    assert west.additive_mae < 5 < 40 < west.linear_mae
    # A line through a plain cycle stays at its mean, so its error is the cycle's mean size.
    assert west.linear_mae == pytest.approx(80 * 2 / math.pi, rel=0.05)
    assert (east.n_train, east.n_scored, east.additive_mae, east.linear_mae, east.better_model) == (0, 3, None, None, None)


def test_a_forecast_scans_its_lines_once_without_sorting_them(spark, small_dir):
    plan = product_forecasts(read_table(spark, small_dir, "order_lines"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and "SortAggregate" not in plan


def test_histories_are_written_beside_the_reports(spark, odd_dir, scratch):
    rows = request_history_export_job(spark, odd_dir, scratch)
    reported = {r[0] for r in request_forecasts_job(spark, odd_dir, scratch).select("request_id").distinct().collect()}
    assert reported and reported <= {r[0] for r in rows.select("request_id").distinct().collect()}
    assert rows.count() == rows.select("request_id", "ds").distinct().count()
