"""Dashboard requests: validation, slices and forecasts against forecasting each slice alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidecast.functions.cleaning import sum_or_zero
from tidecast.model.config import ModelConfig
from tidecast.operators.cleaning import dated_lines
from tidecast.plans.forecasting import forecast_series
from tidecast.plans.requests import request_forecasts, request_kpis, validate_requests
from tidecast.sources.tables import read_table

SCHEMA = "request_id long, requested_at timestamp, requested_by string, region string, category string, horizon_days int, yearly string, weekly string, kpi_scale double"
T0 = dt.datetime(2024, 6, 1)

# Made-up requests: two share a slice and settings, one asks for everything,
# and three are invalid (horizon 0, a bad seasonality word, a negative horizon).
REQUESTS = [
    (1, T0, "analyst_a", "West", "Kitchenware", 14, "on", "on", 1000.0),
    (2, T0, "analyst_b", "West", "Kitchenware", 30, "on", "on", 1.0),
    (3, T0, "analyst_c", None, None, None, "auto", "auto", 1000.0),
    (4, T0, "analyst_d", "Côte-Sud", None, 7, "off", "on", 1000.0),
    (5, T0, "analyst_e", "West", None, 0, "on", "on", 1000.0),
    (6, T0, "analyst_f", "West", None, 10, "On", "on", 1000.0),
    (7, T0, "analyst_g", None, "Garden", -3, "on", "on", 1000.0),
]


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return spark.createDataFrame(REQUESTS, SCHEMA), read_table(spark, odd_dir, "order_lines")


def test_validation(inputs):
    got = {r.request_id: (r.horizon, r.status, r.reason) for r in validate_requests(inputs[0]).collect()}
    assert got[3] == (30, "accepted", None)
    assert got[5] == (0, "rejected", "bad_horizon")
    assert got[6] == (10, "rejected", "bad_seasonality")
    assert got[7] == (-3, "rejected", "bad_horizon")


def _slice_forecast(lines, region, category, h, yearly, weekly):
    clean = dated_lines(lines, ["region", "category", "sales"])
    if region is not None:
        clean = clean.where(F.col("region") == region.upper())
    if category is not None:
        clean = clean.where(F.col("category") == category.upper())
    history = clean.groupBy("ds").agg(sum_or_zero("sales").alias("y"))
    return forecast_series(history, (), h, ModelConfig(yearly=yearly, weekly=weekly)).where("is_future").toPandas().sort_values("ds")


def test_forecasts_equal_each_slice_alone(inputs):
    requests, lines = inputs
    out = request_forecasts(requests, lines).toPandas()
    assert set(out.request_id) == {1, 2, 3, 4}
    for rid, region, category, h, yearly, weekly in [(1, "West", "Kitchenware", 14, "on", "on"), (3, None, None, 30, "auto", "auto"), (4, "Côte-Sud", None, 7, "off", "on")]:
        got = out[out.request_id == rid].sort_values("date")
        want = _slice_forecast(lines, region, category, h, yearly, weekly)
        assert len(got) == h
        assert list(got.date) == list(want.ds)
        assert got.predicted_sales.to_numpy() == pytest.approx(want.yhat.to_numpy(), rel=1e-9, abs=1e-9)
        days = [d.toordinal() for d in got.date]
        assert days == list(range(days[0], days[0] + h))


def test_kpis_follow_the_forecast(inputs):
    requests, lines = inputs
    kpis = {r.request_id: r for r in request_kpis(requests, lines).collect()}
    fc = request_forecasts(requests, lines).toPandas()
    assert set(kpis) == {1, 2, 3, 4}
    assert kpis[1].projected_total == pytest.approx(1000 * fc[fc.request_id == 1].predicted_sales.sum())
    assert kpis[2].projected_total == pytest.approx(fc[fc.request_id == 2].predicted_sales.sum())
    for r in kpis.values():
        assert (r.direction == "positive") == (r.growth_pct >= 0)
