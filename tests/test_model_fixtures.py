"""Model behaviour on generated series: planted signals, automatic seasonality thresholds, gaps."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.model.config import ModelConfig
from tidecast.model.features import future_frame, select_seasonalities
from tidecast.model.fit import fit_models
from tidecast.model.scoring import score
from tidecast.operators.series import last_n, prior_n
from tidecast.sources.synthetic import synthetic_sales


@pytest.fixture(scope="module")
def demo(spark):
    spans = spark.createDataFrame([(1, dt.date(2023, 1, 1), dt.date(2024, 12, 31))], "series_id long, start date, end date")
    return synthetic_sales(spans, seed=11).cache()


def test_demo_series_recovers_trend_weekly_and_noise(spark, demo):
    assert demo.count() == 731
    models = fit_models(demo, ("series_id",), ModelConfig(yearly="off", weekly="on"))
    m = models.first()
    fc = score(models, future_frame(demo, 30), ("series_id",)).toPandas().sort_values("ds")
    hist = fc[~fc.is_future]
    slope = (hist.trend.iloc[-1] - hist.trend.iloc[0]) / 730
    assert slope == pytest.approx(100 / 730, rel=0.15)
    weekly_amplitude = (hist.weekly.max() - hist.weekly.min()) / 2
    assert weekly_amplitude == pytest.approx(20, rel=0.15)
    assert m["sigma"] * m["y_scale"] == pytest.approx(15, rel=0.15)
    y = demo.toPandas().sort_values("ds").y.to_numpy()
    inside = ((hist.yhat_lower.to_numpy() <= y) & (y <= hist.yhat_upper.to_numpy())).mean()
    assert 0.72 <= inside <= 0.88


def test_holdout_coverage_on_demo(spark, demo):
    train = demo.where(F.col("ds") <= "2024-12-01")
    test = demo.where(F.col("ds") > "2024-12-01").toPandas().sort_values("ds")
    models = fit_models(train, ("series_id",), ModelConfig(yearly="off"))
    fc = score(models, future_frame(train, 30), ("series_id",)).toPandas()
    fc = fc[fc.is_future].sort_values("ds")
    joined = fc.merge(test, on=["series_id", "ds"])
    assert len(joined) == 30
    assert np.mean(np.abs(joined.y - joined.yhat)) < 25
    inside = ((joined.yhat_lower <= joined.y) & (joined.y <= joined.yhat_upper)).mean()
    assert inside >= 0.6


def _daily(spark, sid, days, step=1):
    start = dt.date(2020, 1, 1)
    return [(sid, start + dt.timedelta(days=i), 1.0 + i % 3) for i in range(0, days + 1, step)]


def test_automatic_seasonality_thresholds(spark):
    rows = _daily(spark, 1, 13) + _daily(spark, 2, 14) + _daily(spark, 3, 729) + _daily(spark, 4, 730) + _daily(spark, 5, 730, step=7)
    hist = spark.createDataFrame(rows, "series_id long, ds date, y double")
    got = {r.series_id: (r.span_days, r.yearly, r.weekly, r.daily) for r in select_seasonalities(hist).collect()}
    assert got[1] == (13, False, False, False)
    assert got[2] == (14, False, True, False)
    assert got[3] == (729, False, True, False)
    assert got[4] == (730, True, True, False)
    assert got[5] == (728, False, False, False)


def test_gaps_are_not_filled_and_windows_count_rows(spark):
    rows = [r for i, r in enumerate(_daily(spark, 1, 100)) if i % 5 != 0]
    hist = spark.createDataFrame(rows, "series_id long, ds date, y double")
    frame = future_frame(hist, 10).toPandas()
    assert len(frame) == len(rows) + 10
    assert set(frame[~frame.is_future].ds) == {r[1] for r in rows}
    latest = last_n(hist, 7).toPandas().sort_values("rn")
    assert list(latest.ds) == sorted((r[1] for r in rows), reverse=True)[:7]
    before = prior_n(hist, 7).toPandas().sort_values("rn")
    assert list(before.ds) == sorted((r[1] for r in rows), reverse=True)[7:14]
