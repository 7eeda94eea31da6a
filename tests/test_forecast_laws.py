"""Laws of the forecasting jobs on small made-up series."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.model.config import ModelConfig
from tidecast.model.features import future_frame
from tidecast.model.fit import fit_models
from tidecast.model.scoring import score, weekly_profile, yearly_profile
from tidecast.plans.forecasting import FORCED, forecast_series, holdout_backtest


def _history(spark, series):
    rows = []
    for sid, (n, fn) in series.items():
        start = dt.date(2021, 1, 1)
        for i in range(n):
            rows.append((sid, start + dt.timedelta(days=i), fn(i)))
    return spark.createDataFrame(rows, "series_id long, ds date, y double")


SERIES = {
    1: (800, lambda i: 100 + 0.05 * i + 10 * math.sin(2 * math.pi * i / 7) + 5 * math.sin(2 * math.pi * i / 365.25)),
    2: (60, lambda i: 42.0),
    3: (1, lambda i: 5.0),
    4: (30, lambda i: float(i % 5)),
    5: (400, lambda i: max(0.0, 200 - 0.5 * i)),
}


@pytest.fixture(scope="module")
def forecast(spark):
    fc = forecast_series(_history(spark, SERIES), ("series_id",), 30, FORCED).toPandas()
    return fc


def test_rows_per_series(forecast):
    counts = forecast.groupby("series_id").size().to_dict()
    assert counts == {1: 830, 2: 90, 4: 60, 5: 430}
    assert forecast.groupby("series_id").is_future.sum().to_dict() == {1: 30, 2: 30, 4: 30, 5: 30}


def test_components_add_up_and_bounds_enclose(forecast):
    total = forecast.trend + forecast.weekly + forecast.yearly
    assert np.allclose(total, forecast.yhat, rtol=0, atol=1e-9 * forecast.yhat.abs().max())
    assert (forecast.yhat_lower <= forecast.yhat).all() and (forecast.yhat <= forecast.yhat_upper).all()


def test_constant_series_forecasts_its_value(forecast):
    rows = forecast[forecast.series_id == 2]
    assert np.allclose(rows.yhat, 42.0, rtol=1e-6)


def test_falling_series_may_go_negative(forecast):
    rows = forecast[(forecast.series_id == 5) & forecast.is_future]
    assert rows.yhat.min() < 10


def test_series_fitted_alone_equals_fitted_among_others(spark, forecast):
    alone = forecast_series(_history(spark, {1: SERIES[1]}), ("series_id",), 30, FORCED).toPandas()
    among = forecast[forecast.series_id == 1].sort_values("ds").reset_index(drop=True)
    alone = alone.sort_values("ds").reset_index(drop=True)
    assert np.allclose(alone.yhat, among.yhat, rtol=1e-12, atol=1e-9)


def test_band_widens_beyond_the_history(forecast):
    rows = forecast[forecast.series_id == 1].sort_values("ds")
    width = rows.yhat_upper - rows.yhat_lower
    hist = width[~rows.is_future]
    assert np.allclose(hist, hist.iloc[0])
    assert width.iloc[-1] >= hist.iloc[0] - 1e-12


def test_weekly_profile_sums_to_zero(spark):
    models = fit_models(_history(spark, {1: SERIES[1]}), ("series_id",), ModelConfig())
    prof = weekly_profile(models).toPandas()
    assert list(prof.weekday) == ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    assert abs(prof.weekly.sum()) < 1e-9 * 200
    assert len(yearly_profile(models).toPandas()) == 365


def test_auto_seasonality_switches_off_terms(spark):
    short = _history(spark, {9: (20, lambda i: 3.0 + (i % 3))})
    fc = forecast_series(short, ("series_id",), 10, ModelConfig(yearly="auto", weekly="auto")).toPandas()
    assert (fc.yearly == 0).all() and not (fc.weekly == 0).all()


def test_backtest_reports_every_series(spark):
    out = holdout_backtest(_history(spark, SERIES), ("series_id",), 30).toPandas().set_index("series_id")
    assert set(out.index) == set(SERIES)
    assert out.loc[3, "status"] == "too_short"
    assert out.loc[1, "mae"] < 5


def test_scoring_skips_models_without_coefficients(spark):
    hist = _history(spark, {3: SERIES[3]})
    models = fit_models(hist, ("series_id",), ModelConfig())
    assert models.first()["status"] == "too_short"
    assert score(models, future_frame(hist, 5), ("series_id",)).count() == 0
    assert models.where(F.col("start_ds").isNull()).count() == 1


def test_row_order_and_partitioning_do_not_matter(spark, forecast):
    shuffled = _history(spark, SERIES).orderBy(F.rand(3)).repartition(5)
    again = forecast_series(shuffled, ("series_id",), 30, FORCED).toPandas()
    key = ["series_id", "ds"]
    a = forecast.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert np.allclose(a.yhat, b.yhat, rtol=1e-12, atol=1e-9)
    assert np.allclose(a.yhat_upper, b.yhat_upper, rtol=1e-12, atol=1e-9)


def test_both_trend_forms_agree(spark):
    hist = _history(spark, {1: SERIES[1], 5: SERIES[5]})
    models = fit_models(hist, ("series_id",), ModelConfig())
    frame = future_frame(hist, 30)
    key = ["series_id", "ds"]
    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    try:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
        fast = score(models, frame).toPandas().sort_values(key).reset_index(drop=True)
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
        short = score(models, frame).toPandas().sort_values(key).reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", before)
    assert np.allclose(fast.trend, short.trend, rtol=1e-12, atol=1e-9)
