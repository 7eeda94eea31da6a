"""Maximum a posteriori fit of one series, in NumPy.

The negative log posterior, with residuals on the scaled values y*, is

    n·ln σ + RSS/(2σ²) + (k² + m²)/(2·a²) + Σβ²/(2·b²) + Σ|δ|/c + σ²/(2·s²)

with a, b, c, s the trend, seasonality, changepoint and noise prior scales.
The fit alternates two exact steps, each lowering the objective:

* σ fixed: a convex problem, ridge on (m, k, β) and lasso on δ, solved exactly
  by an active-set (feature-sign) method on the Gram matrix, so its cost does
  not depend on the number of rows after one pass to form XᵀX.
* coefficients fixed: σ² = (√(n² + 4·RSS/s²) − n)·s²/2, the root of the
  derivative, floored to keep rank-deficient designs (short series with
  yearly terms) bounded.
"""

from __future__ import annotations

import math

import numpy as np

from tidecast.model.config import ModelConfig


def changepoint_rows(n: int, changepoint_range: float = 0.8, n_changepoints: int = 25) -> np.ndarray:
    """Zero-based row indices of the changepoints of a series of ``n`` rows.

    H = floor(range·n) rows are eligible, S = min(n_changepoints, H − 1) points
    are placed at round_half_even(j·(H − 1)/S) for j = 1..S.
    """
    eligible = int(math.floor(changepoint_range * n))
    count = min(n_changepoints, eligible - 1)
    if count < 1:
        return np.zeros(0, dtype=np.int64)
    j = np.arange(1, count + 1, dtype=np.int64)
    return np.rint(j * (eligible - 1) / count).astype(np.int64)


def fourier_matrix(d: np.ndarray, period: float, order: int) -> np.ndarray:
    """Columns sin(2πjd/P), cos(2πjd/P) for j = 1..order."""
    cols = []
    for j in range(1, order + 1):
        angle = 2.0 * math.pi * j * d / period
        cols.append(np.sin(angle))
        cols.append(np.cos(angle))
    return np.column_stack(cols) if cols else np.zeros((d.size, 0))


def _objective(Q: np.ndarray, b: np.ndarray, w: np.ndarray, lasso: np.ndarray, mu: float) -> float:
    return 0.5 * w @ Q @ w - b @ w + mu * np.abs(w[lasso]).sum()


def solve_ridge_lasso(Q: np.ndarray, b: np.ndarray, lasso: np.ndarray, mu: float, w0: np.ndarray, tol: float = 1e-9, max_steps: int = 2000) -> np.ndarray:
    """Minimise ½wᵀQw − bᵀw + μ·Σ_{j∈lasso}|w_j| exactly by feature-sign search.

    ``Q`` must be positive definite (a tiny jitter on the lasso block keeps it
    so). Each step solves the problem restricted to the active coordinates with
    their signs fixed, then moves along the segment to the best point where a
    coefficient reaches zero; the objective never increases. A newly activated
    coordinate whose sign the restricted solution contradicts is instead moved
    by an exact one-dimensional step, which always lowers the objective.
    """
    w = w0.astype(float).copy()
    sign = np.where(lasso, np.sign(w), 0.0)
    active = ~lasso | (w != 0)
    scale = tol * max(1.0, float(np.abs(b).max(initial=0.0)), float(np.abs(np.diag(Q)).max(initial=0.0)))
    fresh = -1
    for _ in range(max_steps):
        g = Q @ w - b
        resid = g + mu * sign
        if np.all(np.abs(resid[active]) <= scale):
            viol = np.where(lasso & ~active, np.abs(g) - mu, -np.inf)
            if viol.size == 0:
                return w
            j = int(np.argmax(viol))
            if viol[j] <= scale:
                return w
            active[j] = True
            sign[j] = -np.sign(g[j])
            fresh = j
        idx = np.flatnonzero(active)
        QA = Q[np.ix_(idx, idx)]
        rhs = b[idx] - mu * sign[idx]
        try:
            target = np.linalg.solve(QA, rhs)
        except np.linalg.LinAlgError:
            target = np.linalg.lstsq(QA, rhs, rcond=None)[0]
        start = w[idx]
        step = target - start
        lasso_a = lasso[idx]
        sign_a = sign[idx]
        contradicted = lasso_a & (start == 0) & (sign_a != 0) & (np.sign(target) != sign_a)
        if contradicted.any():
            # Exact 1-D step on the newly activated coordinate: soft-threshold of its Newton step.
            j = fresh if fresh >= 0 and active[fresh] and w[fresh] == 0 else int(idx[np.flatnonzero(contradicted)[0]])
            gj = float(Q[j] @ w - b[j])
            z = w[j] - gj / Q[j, j]
            thr = mu / Q[j, j]
            w[j] = np.sign(z) * max(abs(z) - thr, 0.0)
            if w[j] == 0:
                active[j] = False
            sign = np.where(lasso, np.sign(w), 0.0)
            fresh = -1
            continue
        crossing = lasso_a & (start != 0) & (np.sign(target) != np.sign(start))
        cands = [1.0] + [float(start[i] / (start[i] - target[i])) for i in np.flatnonzero(crossing)]
        best_t, best_f = 0.0, _objective(Q, b, w, lasso, mu)
        for t in cands:
            cand = w.copy()
            cand[idx] = start + t * step
            f = _objective(Q, b, cand, lasso, mu)
            if f < best_f:
                best_t, best_f = t, f
        if best_t == 0.0:
            return w
        new = start + best_t * step
        if best_t < 1.0:
            ts = np.full(start.shape, np.inf)
            ts[crossing] = start[crossing] / (start[crossing] - target[crossing])
            new[crossing & np.isclose(ts, best_t, rtol=1e-12, atol=0.0)] = 0.0
        w[idx] = new
        active[lasso & active & (w == 0)] = False
        sign = np.where(lasso, np.sign(w), 0.0)
        fresh = -1
    return w


def design(t: np.ndarray, d: np.ndarray, cp_t: np.ndarray, weekly: bool, yearly: bool, cfg: ModelConfig) -> np.ndarray:
    """Columns [1, t, hinge(t − s_j)..., weekly Fourier..., yearly Fourier...]."""
    hinge = np.maximum(t[:, None] - cp_t[None, :], 0.0) if cp_t.size else np.zeros((t.size, 0))
    week = fourier_matrix(d, cfg.weekly_period, cfg.weekly_order) if weekly else np.zeros((t.size, 0))
    year = fourier_matrix(d, cfg.yearly_period, cfg.yearly_order) if yearly else np.zeros((t.size, 0))
    return np.column_stack([np.ones_like(t), t, hinge, week, year])


def fit_map(t: np.ndarray, d: np.ndarray, y_scaled: np.ndarray, cp_t: np.ndarray, weekly: bool, yearly: bool, cfg: ModelConfig) -> dict:
    """MAP coefficients for one series on scaled values; returns k, m, deltas, betas and sigma."""
    X = design(t, d, cp_t, weekly, yearly, cfg)
    n, p = X.shape
    n_cp = cp_t.size
    n_week = 2 * cfg.weekly_order if weekly else 0
    lasso = np.zeros(p, dtype=bool)
    lasso[2:2 + n_cp] = True
    ridge = np.zeros(p)
    ridge[:2] = 1.0 / cfg.trend_prior_scale ** 2
    ridge[2 + n_cp:] = 1.0 / cfg.seasonality_prior_scale ** 2
    gram = X.T @ X
    xty = X.T @ y_scaled
    yty = float(y_scaled @ y_scaled)
    jitter = 1e-10 * max(1.0, float(np.diag(gram).max()))
    lasso_weight = 1.0 / cfg.changepoint_prior_scale
    s2 = cfg.sigma_prior_scale ** 2

    sigma = max(float(np.std(y_scaled)), 0.1)
    w = np.zeros(p)
    prev = math.inf
    for _ in range(cfg.max_outer_iter):
        Q = gram + np.diag(sigma ** 2 * ridge + np.where(lasso, jitter, 0.0))
        w = solve_ridge_lasso(Q, xty, lasso, lasso_weight * sigma ** 2, w, tol=cfg.tol)
        rss = max(yty - 2.0 * w @ xty + w @ gram @ w, 0.0)
        sigma2 = (math.sqrt(n * n + 4.0 * rss / s2) - n) * s2 / 2.0
        sigma = max(math.sqrt(max(sigma2, 0.0)), cfg.sigma_floor)
        obj = (
            n * math.log(sigma) + rss / (2 * sigma ** 2) + 0.5 * float(ridge @ (w * w))
            + lasso_weight * float(np.abs(w[lasso]).sum()) + sigma ** 2 / (2 * s2)
        )
        if abs(prev - obj) <= 1e-10 * max(1.0, abs(obj)):
            break
        prev = obj
    return {
        "m": float(w[0]),
        "k": float(w[1]),
        "deltas": w[2:2 + n_cp].tolist(),
        "weekly_beta": w[2 + n_cp:2 + n_cp + n_week].tolist(),
        "yearly_beta": w[2 + n_cp + n_week:].tolist(),
        "sigma": float(sigma),
    }
