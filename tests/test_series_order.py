"""Ordering laws of the series sort and preview, which compare as multisets elsewhere."""

from tidecast.plans.series_jobs import daily_series, preview_job, sort_series_job
from tidecast.operators.series import sort_series


def _key(r):
    return (r.series_id, r.ds)


def test_sort_orders_by_series_then_date(spark, odd_dir):
    rows = sort_series_job(spark, odd_dir).collect()
    assert len(rows) == daily_series(spark, odd_dir).count()
    assert all(_key(a) <= _key(b) for a, b in zip(rows, rows[1:]))
    again = sort_series(spark.createDataFrame(rows, "series_id long, ds date, y double")).collect()
    assert [_key(r) for r in again] == [_key(r) for r in rows]


def test_preview_is_the_first_rows_in_total_order(spark, odd_dir):
    first = preview_job(spark, odd_dir).collect()
    everything = sorted(
        daily_series(spark, odd_dir).collect(),
        key=lambda r: (r.series_id, r.ds, r.y is not None, r.y if r.y is not None else 0.0),
    )
    assert [tuple(r) for r in first] == [tuple(r) for r in everything[:5]]
