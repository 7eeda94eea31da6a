"""The nightly refresh fits only what is due, keeps earlier runs, and does nothing the second time."""

import datetime as dt
import os

import pytest

from tidecast.plans.refresh import RUN_SCHEMA, nightly_forecast_refresh

START = dt.date(2024, 1, 1)


def day(i):
    return START + dt.timedelta(days=i)


@pytest.fixture
def history(spark):
    """Series 1 is current, 2 gained history, 3 is new, 4 has one row, 5 gained only an empty value, 6 has a run without a cut-off."""
    rows = [(s, day(i), 10.0 + i % 7) for s in (1, 2, 3, 5, 6) for i in range(60)] + [(4, day(0), 1.0), (5, day(60), None)]
    return spark.createDataFrame(rows, "series_id long, ds date, y double")


def runs(spark):
    old, new = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    rows = [
        (1, 1, old, day(10), False), (2, 1, new, day(59), False), (2, 1, new, day(70), True), (3, 2, new, day(50), False), (4, 2, old, day(59), False),
        (5, 5, new, day(59), False), (6, 6, new, day(61), True),
    ]
    return spark.createDataFrame([(*r, 1.0, 0.0, 2.0) for r in rows], RUN_SCHEMA)


def test_refresh_fits_only_what_is_due(spark, history, scratch):
    store, saved = os.path.join(scratch, "runs"), runs(spark)
    rows = nightly_forecast_refresh(history, saved, store).collect()
    assert {(r.series_id, r.reason) for r in rows} == {(2, "stale"), (3, "new"), (6, "stale")}
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
    assert sorted(r.ds for r in rows if r.series_id == 3) == [day(i) for i in range(90)]
    kept = spark.read.parquet(store).select("run_id", "series_id").distinct().collect()
    assert len(kept) == len({r.run_id for r in kept}) == 3 and min(r.run_id for r in kept) > 6
    assert nightly_forecast_refresh(history, saved, store).count() == 0
    assert spark.read.parquet(store).count() == len(rows)
    more = history.union(spark.createDataFrame([(3, day(60), 12.0)], history.schema))
    assert {(r.series_id, r.reason) for r in nightly_forecast_refresh(more, saved, store).collect()} == {(3, "stale")}
    assert spark.read.parquet(store).select("run_id").distinct().count() == 4
