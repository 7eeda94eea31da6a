"""Bands taken from simulated paths, held against the closed form and the laws of the simulation."""

import datetime as dt

import numpy as np
import pyarrow as pa

from tidecast.model.scoring import predict_intervals
from tidecast.model.simulation import series_in, simulated_intervals, simulated_offsets

MODEL = (
    "series_id long, status string, n_obs long, start_ds date, end_ds date, y_scale double, k double, m double, sigma double, "
    "changepoints array<double>, deltas array<double>, weekly_beta array<double>, yearly_beta array<double>"
)


def model(series_id, status="ok", sigma=0.1, deltas=(0.3, -0.5, 0.4)):
    bends = [0.2 * (i + 1) for i in range(len(deltas))]
    return (series_id, status, 200, dt.date(2024, 1, 1), dt.date(2024, 7, 18), 50.0, 0.5, 0.2, sigma, bends, list(deltas), [0.1] * 6, [])


def dates(spark, ids, n=800):
    rows = [(i, dt.date(2024, 1, 1) + dt.timedelta(d), d > 199) for i in ids for d in range(n)]
    return spark.createDataFrame(rows, "series_id long, ds date, is_future boolean")


def test_band_agrees_with_the_closed_form_and_repeats(spark):
    models = spark.createDataFrame([model(1), model(2, sigma=0.0, deltas=()), model(3, status="too_short")], MODEL)
    frame = dates(spark, [1, 2, 3, 4])
    columns = ["series_id", "ds"]
    got = simulated_intervals(models, frame, n_paths=4000).toPandas().sort_values(columns, ignore_index=True)
    again = simulated_intervals(models, frame.repartition(7), n_paths=4000).toPandas().sort_values(columns, ignore_index=True)
    assert got.equals(again)
    want = predict_intervals(models, frame).toPandas().sort_values(columns, ignore_index=True)
    assert got[columns].equals(want[columns]) and np.allclose(got.yhat, want.yhat)
    assert (got.yhat_lower <= got.yhat).all() and (got.yhat <= got.yhat_upper).all()
    # A series without noise or bends has no band at all.
    sure = got[got.series_id == 2]
    assert np.allclose(sure.yhat_lower, sure.yhat) and np.allclose(sure.yhat_upper, sure.yhat)
    past = (got.series_id == 1) & ~got.is_future
    assert np.allclose(got.yhat_upper[past], want.yhat_upper[past], atol=0.15 * 0.1 * 50)
    assert np.allclose(got.yhat_lower[past], want.yhat_lower[past], atol=0.15 * 0.1 * 50)
    # Far ahead many bends add up to a nearly normal spread, which the closed form gives.
    last = got[(got.series_id == 1)].iloc[-1], want[want.series_id == 1].iloc[-1]
    half = [(row.yhat_upper - row.yhat_lower) / 2 for row in last]
    assert 0.75 < half[0] / half[1] < 1.1


def test_paths_spread_as_their_bends_do():
    t = np.array([0.5, 1.0, 1.5, 3.0])
    ends = simulated_offsets(t, 0.0, 1000.0, 0.2, 0.6826894921, 40000, np.random.default_rng(1))
    # Bends at rate r and of variance 2·size² spread a path by r·2·size²·(t − 1)³/3.
    expected = np.sqrt(1000.0 * 2 * 0.2 ** 2 / 3 * np.maximum(t - 1, 0) ** 3)
    assert np.allclose(ends[:, 1], expected, rtol=0.05) and np.allclose(-ends[:, 0], expected, rtol=0.05)


def test_no_models_give_no_rows(spark):
    assert simulated_intervals(spark.createDataFrame([], MODEL), dates(spark, [1], 3)).count() == 0
    assert simulated_intervals(spark.createDataFrame([model(1)], MODEL), dates(spark, [], 3)).count() == 0


def test_series_are_handed_on_before_later_ones_are_read():
    nth = [list(range(5)), [5, 6, 0], [0, 1], [], [2]]
    read = []

    def batches():
        for part in nth:
            read.append(part)
            yield pa.RecordBatch.from_pydict({"nth": pa.array(part, pa.int32())})

    got = [(rows["nth"].to_pylist(), len(read)) for rows in series_in(batches())]
    assert got == [(list(range(7)), 2), ([0], 3), ([0, 1, 2], 5)]


def test_python_gets_batches_bounded_in_rows_however_long_a_series(spark):
    models, frame = spark.createDataFrame([model(1), model(2)], MODEL), dates(spark, [1, 2], 300)
    band = simulated_intervals(models, frame, n_paths=50)
    plan = band._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan
    want = band.orderBy("series_id", "ds").collect()
    limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    try:
        assert simulated_intervals(models, frame, n_paths=50).orderBy("series_id", "ds").collect() == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", limit)
