"""KPI and advice cases worked out by hand."""

import datetime as dt

import pytest

from tidecast.operators.advice import saved_forecast_advice, with_advice
from tidecast.operators.kpis import kpi_summary, kpi_table


def _forecast(spark, run_id, values, h):
    start = dt.date(2024, 1, 1)
    n = len(values)
    return [(run_id, 100 + run_id, start + dt.timedelta(days=i), i >= n - h, float(v), float(v) - 1, float(v) + 1) for i, v in enumerate(values)]


SCHEMA = "run_id long, series_id long, ds date, is_future boolean, yhat double, yhat_lower double, yhat_upper double"


@pytest.fixture(scope="module")
def kpis(spark):
    rows = (
        _forecast(spark, 1, range(1, 22), 7)
        + _forecast(spark, 2, range(1, 11), 7)
        + _forecast(spark, 3, [0] * 7 + [1] * 7, 7)
        + _forecast(spark, 4, [-1] * 7 + [1] * 7, 7)
    )
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.run_id: r for r in kpi_summary(df).collect()}


@pytest.mark.parametrize(
    "run, total, mean, prior, growth, direction",
    [
        (1, 126000, 18000, 77000, 63.6364, "positive"),
        (2, 49000, 7000, 6000, 716.6667, "positive"),
        (3, 7000, 1000, 0, 0, "positive"),
        (4, 7000, 1000, -7000, -200, "negative"),
    ],
)
def test_kpi_cases(kpis, run, total, mean, prior, growth, direction):
    r = kpis[run]
    assert (r.projected_total, r.projected_daily_mean, r.prior_total) == pytest.approx((total, mean, prior))
    assert r.growth_pct == pytest.approx(growth, abs=1e-4)
    assert r.direction == direction


def test_kpi_display_strings(kpis):
    assert kpis[1].total_text == "$126,000" and kpis[1].growth_text == "63.6%"
    assert kpis[4].growth_text == "-200.0%"


def test_kpi_zero_horizon(spark):
    df = spark.createDataFrame(_forecast(spark, 9, [1, 2, 3], 0), SCHEMA)
    r = kpi_table(df).first()
    assert r.h == 0 and r.projected_total == 0 and r.projected_daily_mean is None and r.n_prior == 0


@pytest.mark.parametrize(
    "recent, predicted, binary, ternary",
    [(20.0, 18.0, "decline", "decline"), (10.0, 18.0, "grow", "grow"), (18.0, 18.0, "grow", "stable"), (None, 18.0, "grow", "stable")],
)
def test_advice_rules(spark, recent, predicted, binary, ternary):
    df = spark.createDataFrame([(recent, predicted)], "recent_mean double, predicted_mean double")
    assert with_advice(df, ternary=False).first().outlook == binary
    assert with_advice(df, ternary=True).first().outlook == ternary


def test_advice_reads_history_up_to_each_cut(spark):
    # One series, two runs with different cut-offs; copies and a null value in the history.
    hist_rows = [(7, dt.date(2024, 1, d), float(d)) for d in range(1, 21)] + [(7, dt.date(2024, 1, 5), 5.0), (7, dt.date(2024, 1, 6), None)]
    history = spark.createDataFrame(hist_rows, "series_id long, ds date, y double")
    fc_rows = []
    for run, cut in ((1, 10), (2, 20)):
        for d in range(cut - 3, cut + 8):
            fc_rows.append((run, 7, dt.date(2024, 1, 1) + dt.timedelta(days=d - 1), d > cut, 100.0, 99.0, 101.0))
    fc = spark.createDataFrame(fc_rows, SCHEMA)
    out = {r.run_id: r for r in saved_forecast_advice(fc, history).collect()}
    # run 1: rows of days 4..10 by (ds desc, y desc nulls last): 10,9,8,7,6(5?),6(null),5 -> the null takes a slot
    days = [10, 9, 8, 7, 6, 6, 5]
    vals = [10, 9, 8, 7, 6, None, 5]
    assert days[-1] == 5
    assert out[1].recent_mean == pytest.approx(sum(v for v in vals if v is not None) / 6)
    assert out[2].recent_mean == pytest.approx(sum(range(14, 21)) / 7)
    assert out[1].outlook == "grow" and out[2].action == "add_stock"
