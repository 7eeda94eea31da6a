"""Forecasts that add up, demand of rarely sold products, and completed sales of the latest days."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import compare, duckdb_rows
from tidecast.plans import demand_jobs as demand
from tidecast.plans.reconciliation import adding_up, hierarchy_history, reconciled_forecasts
from tidecast.sources.tables import read_table


def test_reconciled_values_are_the_least_squares_solution():
    rng = np.random.default_rng(1)
    for pairs in ([(0, 0)], [(0, 0), (0, 1), (1, 1)], [(r, c) for r in range(5) for c in range(4) if (r + c) % 3]):
        region, category = np.array(pairs).T
        sums = np.vstack([np.eye(len(pairs)), region == np.arange(region.max() + 1)[:, None], category == np.arange(category.max() + 1)[:, None], np.ones(len(pairs))])
        base = rng.normal(100, 30, len(sums))
        cut = np.cumsum([len(pairs), region.max() + 1, category.max() + 1])
        own, regions, categories, total = np.split(base, cut)
        got = adding_up(region, category, own, regions, categories, total[0])
        assert np.allclose(got, np.linalg.lstsq(sums, base, rcond=None)[0], rtol=1e-10)
        # Values that add up already stay as they are.
        own, regions, categories, total = np.split(sums @ got, cut)
        assert np.allclose(adding_up(region, category, own, regions, categories, total[0]), got, rtol=1e-10)


def test_forecasts_add_up_on_every_day(spark, small_dir):
    lines = read_table(spark, small_dir, "order_lines")
    history = hierarchy_history(lines).groupBy("level").agg(F.sum("y").alias("y"), F.count_distinct("ds").alias("n")).toPandas()
    assert history.n.nunique() == 1 and np.allclose(history.y, history.y[0])
    got = reconciled_forecasts(lines, 3).toPandas()
    assert got.ds.nunique() == 3 and not got.duplicated(["level", "region", "category", "ds"]).any()
    pairs = got[got.level == "pair"]
    for level, keys in {"region": ["region", "ds"], "category": ["category", "ds"], "total": ["ds"]}.items():
        own = got[got.level == level].set_index(keys).yhat.sort_index()
        assert np.allclose(own, pairs.groupby(keys).yhat.sum().sort_index())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (demand.intermittent_demand_forecast_job, demand.INTERMITTENT_DEMAND_FORECAST_SQL), (demand.late_sales_nowcast_job, demand.LATE_SALES_NOWCAST_SQL),
])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    got = job(spark, base)
    columns, want = duckdb_rows(base, sql)
    assert compare(got.columns, [tuple(r) for r in got.collect()], columns, want) is None


def test_lines_loaded_later_change_nothing(spark, small_dir):
    lines = read_table(spark, small_dir, "order_lines")
    known = lines.where(F.col("loaded_at") < "2024-07-01")
    both = [sorted(map(tuple, demand.late_sales_nowcast(rows).collect())) for rows in (lines, known)]
    assert both[0] == both[1] and demand.late_sales_nowcast(lines.limit(0)).count() == demand.intermittent_demand(lines.limit(0)).count() == 0
