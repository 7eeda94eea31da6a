"""The per-series fit: exact optimality of each convex step, recovery of planted signals, degenerate series."""

import math

import numpy as np
import pytest

from tidecast.model.config import ModelConfig
from tidecast.model.solver import changepoint_rows, solve_ridge_lasso
from tidecast.model.fit import fit_series


def _kkt(Q, b, lasso, mu, w):
    g = Q @ w - b
    ridge_part = np.abs(g[~lasso]).max(initial=0.0)
    nz = lasso & (w != 0)
    zero = lasso & (w == 0)
    active_part = np.abs(g[nz] + mu * np.sign(w[nz])).max(initial=0.0)
    inactive_part = max(0.0, (np.abs(g[zero]) - mu).max(initial=0.0))
    return max(ridge_part, active_part, inactive_part)


@pytest.mark.parametrize("seed", range(40))
def test_ridge_lasso_step_meets_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    n, p = int(rng.integers(5, 120)), int(rng.integers(3, 50))
    X = rng.normal(size=(n, p))
    X[:, 1:] += 0.95 * X[:, :1]
    lasso = np.zeros(p, dtype=bool)
    lasso[p // 3:] = True
    Q = X.T @ X + np.diag(np.where(lasso, 1e-9, 0.05))
    b = X.T @ rng.normal(size=n)
    mu = float(abs(rng.normal()) * 2)
    w = solve_ridge_lasso(Q, b, lasso, mu, np.zeros(p))
    assert _kkt(Q, b, lasso, mu, w) < 1e-8 * max(1.0, np.abs(b).max())


def test_changepoint_rows_follow_the_grid_rule():
    # n = 100: H = 80, S = 25, rows round_half_even(j * 79 / 25)
    expected = [round(j * 79 / 25) for j in range(1, 26)]
    assert changepoint_rows(100).tolist() == expected
    assert changepoint_rows(2).size == 0
    # n = 3: H = 2, S = 1 -> row 1; n = 4: H = 3, S = 2 -> rows 1 and 2
    assert changepoint_rows(3).tolist() == [1]
    assert changepoint_rows(4).tolist() == [1, 2]


def _days(n, start=18000):
    return np.arange(start, start + n, dtype=np.int64)


def _predict(model, days):
    t = (days - days[0]) / float(days[-1] - days[0])
    cp = np.array(model["changepoints"])
    trend = model["m"] + model["k"] * t + (np.array(model["deltas"])[None, :] * np.maximum(t[:, None] - cp[None, :], 0)).sum(axis=1)
    return trend * model["y_scale"]


def test_recovers_a_planted_slope_change():
    days = _days(3 * 365)
    t = np.arange(days.size) / (days.size - 1)
    y = 100 + 50 * t + np.where(t > 0.5, -120 * (t - 0.5), 0.0)
    y = y + np.random.default_rng(1).normal(0, 0.5, days.size)
    model = fit_series(days, y, ModelConfig(yearly="off", weekly="off"))
    assert model["status"] == "ok"
    fitted = _predict(model, days)
    assert np.sqrt(np.mean((fitted - y) ** 2)) < 1.0
    slope_start = (fitted[100] - fitted[0]) / 100
    slope_end = (fitted[-1] - fitted[-101]) / 100
    assert slope_start > 0 > slope_end


def test_recovers_weekly_and_yearly_cycles():
    days = _days(3 * 365)
    d = days.astype(float)
    y = 50 + 10 * np.sin(2 * math.pi * d / 365.25) + 5 * np.cos(2 * math.pi * d / 7)
    model = fit_series(days, y, ModelConfig())
    yearly = np.array(model["yearly_beta"]) * model["y_scale"]
    weekly = np.array(model["weekly_beta"]) * model["y_scale"]
    assert abs(yearly[0] - 10) < 0.5 and abs(weekly[1] - 5) < 0.5


def test_constant_series_forecasts_the_constant():
    model = fit_series(_days(60), np.full(60, 7.5), ModelConfig())
    assert model["status"] == "constant"
    assert abs(model["m"] * model["y_scale"] - 7.5) < 1e-6 * 7.5
    assert all(v == 0 for v in model["deltas"] + model["weekly_beta"] + model["yearly_beta"])


def test_degenerate_series_never_fail():
    cfg = ModelConfig()
    assert fit_series(_days(1), np.array([3.0]), cfg)["status"] == "too_short"
    assert fit_series(_days(3), np.array([np.nan, 2.0, np.nan]), cfg)["status"] == "too_short"
    two = fit_series(_days(2), np.array([1.0, 3.0]), cfg)
    assert two["status"] == "ok" and math.isfinite(two["k"])
    zeros = fit_series(_days(10), np.zeros(10), cfg)
    assert zeros["status"] == "constant" and zeros["y_scale"] == 1.0
    short = fit_series(_days(30), np.random.default_rng(3).normal(10, 1, 30), cfg)
    assert short["status"] == "ok" and math.isfinite(short["sigma"]) and short["sigma"] >= cfg.sigma_floor


def test_copies_and_row_order_do_not_change_the_fit():
    rng = np.random.default_rng(5)
    days = _days(200)
    y = 20 + rng.normal(0, 2, 200)
    a = fit_series(days, y, ModelConfig())
    order = rng.permutation(200)
    b = fit_series(np.r_[days[order], days[:10]], np.r_[y[order], y[:10]], ModelConfig())
    assert a["k"] == pytest.approx(b["k"], rel=1e-9, abs=1e-12)
    assert a["yearly_beta"] == pytest.approx(b["yearly_beta"], rel=1e-9, abs=1e-12)
