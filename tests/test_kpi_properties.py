"""Properties of the positional KPI windows against a plain Python statement of them."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidecast.operators.kpis import kpi_table

forecasts = st.lists(
    st.tuples(
        st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False), min_size=1, max_size=25),
        st.integers(min_value=0, max_value=12),
    ),
    min_size=1,
    max_size=6,
)


def _expected(values, h):
    h = min(h, len(values))
    future = values[len(values) - h:]
    prior = values[max(0, len(values) - 2 * h):len(values) - h]
    total, prior_total = 1000 * sum(future), 1000 * sum(prior)
    growth = (total - prior_total) / prior_total * 100 if prior_total != 0 else 0.0
    return h, total, (1000 * sum(future) / h if h else None), len(prior), prior_total, growth


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(forecasts)
def test_kpis_match_positional_slices(spark, runs):
    rows = []
    start = dt.date(2024, 1, 1)
    shuffled = []
    for run_id, (values, h) in enumerate(runs):
        h = min(h, len(values))
        for i, v in enumerate(values):
            shuffled.append((run_id, 10 + run_id, start + dt.timedelta(days=i), i >= len(values) - h, v))
    rows = list(reversed(shuffled))
    df = spark.createDataFrame(rows, "run_id long, series_id long, ds date, is_future boolean, yhat double").repartition(3)
    got = {r.run_id: r for r in kpi_table(df).collect()}
    for run_id, (values, h) in enumerate(runs):
        h_, total, mean, n_prior, prior, growth = _expected(values, h)
        r = got[run_id]
        assert r.h == h_ and r.n_prior == n_prior
        assert abs(r.projected_total - total) <= 1e-6 * max(1.0, abs(total))
        assert (r.projected_daily_mean is None) == (mean is None)
        assert abs(r.prior_total - prior) <= 1e-6 * max(1.0, abs(prior))
        if prior != 0:
            assert abs(r.growth_pct - growth) <= 1e-6 * max(1.0, abs(growth))
        assert (r.direction == "positive") == (r.growth_pct >= 0)
