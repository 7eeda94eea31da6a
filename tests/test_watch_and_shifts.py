"""Alerts from a stream of days, level shifts, and quantiles from daily summaries."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import compare, duckdb_rows
from tidecast.model.shifts import find_shifts, level_shifts
from tidecast.operators.cleaning import dated_lines
from tidecast.plans.sale_values import sale_value_quantiles_job
from tidecast.sources.tables import read_table
from tidecast.streaming import forecast_watch as watch


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = watch.forecast_watch_job(spark, base)
    columns, want = duckdb_rows(base, watch.FORECAST_WATCH_SQL)
    assert want and compare(got.columns, [tuple(r) for r in got.collect()], columns, want) is None


def test_alerts_do_not_depend_on_arrival(spark, odd_dir, scratch):
    days, bands = read_table(spark, odd_dir, "daily_series"), watch.valid_bands(read_table(spark, odd_dir, "saved_forecasts"))
    for batch in (0, 1, 2, 2):  # the last batch runs twice, as after a stop
        watch.update_alerts(days.where(F.pmod(F.hash("series_id", "ds", "y"), F.lit(3)) == batch), batch, bands, scratch)
    want = watch.band_alerts(days.where("y is not null and not isnan(y)"), bands)
    assert compare(want.columns, watch.current_alerts(spark, scratch).select(*want.columns).collect(), want.columns, want.collect()) is None


def all_fits(days, y, shifts):
    """Squared residuals and coefficients with given shifts, by solving the whole problem."""
    columns = [np.ones(len(y)), days * 1.0] + [f(2 * np.pi * j * days / 7) for j in (1, 2, 3) for f in (np.sin, np.cos)]
    for s in shifts:
        columns += [np.where(days >= days[s], 1.0, 0.0), np.maximum(days - days[s], 0.0)]
    full = np.column_stack(columns)
    weights = np.linalg.lstsq(full, y, rcond=None)[0]
    return ((y - full @ weights) ** 2).sum(), weights[8:]


def test_shifts_are_those_of_trying_every_date():
    rng = np.random.default_rng(2)
    days = np.sort(rng.choice(300, 200, replace=False)) + 19_000
    y = 50 + 10 * np.sin(2 * np.pi * days / 7) + np.where(days > 19_100, 40, 0) + np.maximum(days - 19_200, 0) * 0.8 + rng.normal(0, 2, 200)
    shifts, before = [], all_fits(days, y, [])[0]
    while True:
        free = [s for s in range(200) if all(abs(s - e) >= 28 for e in (0, 200, *shifts))]
        after, best = min(((all_fits(days, y, [*shifts, s])[0], s) for s in free), default=(before, None))
        if best is None or 200 * np.log(before / after) <= 3 * np.log(200):
            break
        shifts, before = [*shifts, best], after
    got = find_shifts(days, y)
    assert len(shifts) >= 2 and [s for s, _, _ in got] == sorted(shifts)
    weights = all_fits(days, y, sorted(shifts))[1]
    assert np.allclose([(j, c) for _, j, c in got], weights.reshape(-1, 2), rtol=1e-6, atol=1e-8)


def test_constant_short_and_perfect_series(spark):
    day = lambda i: dt.date(2021, 1, 1) + dt.timedelta(i)
    rows = [(1, day(i), 5.0) for i in range(900)] + [(2, day(i), float(i % 3)) for i in range(55)] + [(3, day(i), 1.0 + 9.0 * (i >= 400)) for i in range(900)]
    rows += [(3, day(3), 1.0), (4, day(0), None), (5, day(0), 1.0)]
    got = level_shifts(spark.createDataFrame(rows, "series_id long, ds date, y double")).collect()
    assert [(r.series_id, r.ds) for r in got] == [(3, day(400))] and got[0].jump == pytest.approx(9) and got[0].slope_change == pytest.approx(0, abs=1e-9)


def test_quantiles_have_the_promised_ranks(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    got = sale_value_quantiles_job(spark, base, store_dir=scratch).collect()
    lines = dated_lines(read_table(spark, base, "order_lines"), ["region", "category", "sales"]).where("year(ds) = 2024").dropna().toPandas()
    groups = dict(list(lines.groupby(["region", "category"]).sales))
    assert {(r.region, r.category) for r in got} == set(groups)
    for r in got:
        sales = groups[r.region, r.category].to_numpy()
        assert r.n_lines == len(sales)
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert (sales < value).mean() <= share + 0.01 and (sales <= value).mean() >= share - 0.01
