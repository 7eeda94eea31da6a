"""End-to-end jobs checked against a plain re-computation of the same steps."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.operators.rollups import product_daily_sales, segment_daily_sales
from tidecast.plans.forecasting import FORCED, forecast_by_segment, forecast_series, product_forecasts
from tidecast.sources.tables import read_table


def test_segment_forecast_equals_fitting_the_pair_alone(spark, odd_dir):
    lines = read_table(spark, odd_dir, "order_lines")
    all_pairs = forecast_by_segment(lines).toPandas()
    history = segment_daily_sales(lines).select("region", "category", "ds", "y")
    pair = history.select("region", "category").distinct().orderBy("region", "category").first()
    alone = forecast_series(
        history.where((F.col("region") == pair.region) & (F.col("category") == pair.category)), ("region", "category"), 30, FORCED
    ).toPandas().sort_values("ds")
    got = all_pairs[(all_pairs.region == pair.region) & (all_pairs.category == pair.category)].sort_values("ds")
    assert list(got.ds) == list(alone.ds)
    assert np.allclose(got.yhat, alone.yhat, rtol=1e-12, atol=1e-9)
    assert (all_pairs.yhat_lower <= all_pairs.yhat).all() and (all_pairs.yhat <= all_pairs.yhat_upper).all()


def test_hot_product_forecast_equals_fitting_it_alone(spark, odd_dir):
    lines = read_table(spark, odd_dir, "order_lines")
    hot = lines.groupBy("product_id").count().orderBy(F.desc("count")).first().product_id
    everything = product_forecasts(lines).where(F.col("product_id") == hot).toPandas().sort_values("ds")
    history = product_daily_sales(lines).where(F.col("product_id") == hot).select("product_id", "ds", "y")
    alone = forecast_series(history, ("product_id",), 30, FORCED).toPandas().sort_values("ds")
    assert len(everything) == history.count() + 30
    assert np.allclose(everything.yhat, alone.yhat, rtol=1e-12, atol=1e-9)
