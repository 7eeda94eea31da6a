"""Choosing the trend's freedom by backtests."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidecast.model.config import ModelConfig
from tidecast.model.tuning import best_scale, tune_trend
from tidecast.operators.series import load_series
from tidecast.plans.forecasting import FORCED, forecast_series
from tidecast.sources.tables import read_table

START = dt.date(2022, 1, 1)


def series(number, values):
    return [(number, START + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]


def test_ties_go_to_the_default_then_to_the_smallest():
    assert best_scale({0.005: 1.0, 0.05: 1.0, 0.5: 2.0}, 0.05) == 0.05
    assert best_scale({0.005: 1.0, 0.05: 3.0, 0.5: 1.0}, 0.05) == 0.005
    assert best_scale({0.005: 1.0, 0.05: 0.9, 0.5: 0.5}, 0.05) == 0.5
    assert best_scale({0.005: None, 0.05: None, 0.5: None}, 0.05) == 0.05


def test_planted_bends_choose_a_loose_trend(spark):
    rng, days = np.random.default_rng(5), np.arange(800)
    bends = 100 + np.abs((days + 100) % 400 - 200) + rng.normal(0, 1, 800)
    rows = series(1, bends) + series(3, [5.0]) + series(4, [7.0] * 100) + [(5, START, None), (6, START, float("nan"))]
    rows += [rows[0], (1, START, None)]
    got = tune_trend(spark.createDataFrame(rows, "series_id long, ds date, y double"), cfg=FORCED).toPandas()
    chosen = got[got.chosen].set_index("series_id").prior_scale.to_dict()
    assert chosen == {1: 0.5, 3: 0.05, 4: 0.05} and len(got) == 9
    short = got[got.series_id == 3]
    assert (short.n_cutoffs == 0).all() and (short.n_scored == 0).all() and short.mae.isna().all()
    flat = got[got.series_id == 4]
    assert (flat.n_cutoffs == 3).all() and (flat.n_scored == 90).all() and np.allclose(flat.mae, 0)


def test_errors_are_those_of_forecasts_made_at_the_cutoffs(spark, small_dir):
    history = load_series(read_table(spark, small_dir, "daily_series"))
    rows = history.where(F.col("y").isNotNull()).distinct()
    last = rows.groupBy("series_id").agg(F.max("ds").alias("last"))
    rows = rows.join(last, "series_id").cache()
    errors = []
    for back in (30, 60, 90):
        cut = F.date_sub("last", back)
        made = forecast_series(rows.where(F.col("ds") <= cut).select("series_id", "ds", "y"), cfg=replace(FORCED, changepoint_prior_scale=0.5), h=400).where("is_future")
        scored = rows.where((F.col("ds") > cut) & (F.col("ds") <= F.date_add(cut, 30))).join(made, ["series_id", "ds"])
        errors.append(scored.select("series_id", F.lit(back).alias("back"), F.abs(F.col("y") - F.col("yhat")).alias("e")).toPandas())
    errors = pd.concat(errors).groupby("series_id").agg(mae=("e", "mean"), n=("e", "size"), cutoffs=("back", "nunique"))
    got = tune_trend(history, cfg=ModelConfig()).where("prior_scale = 0.5").toPandas().set_index("series_id")
    assert got.chosen.notna().all() and set(errors.index) == set(got.index[got.n_scored > 0])
    for i, r in errors.iterrows():
        assert (got.n_scored[i], got.n_cutoffs[i]) == (r.n, r.cutoffs) and got.mae[i] == pytest.approx(r.mae, rel=1e-6)
