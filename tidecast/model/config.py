"""Model settings. Defaults follow the published additive model (Taylor and Letham, 2018)."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

MODES = ("auto", "on", "off")


@dataclass(frozen=True)
class ModelConfig:
    """Settings of the additive trend-plus-seasonality model.

    ``yearly`` and ``weekly`` are ``on``, ``off`` or ``auto``; automatic
    seasonality is decided per series from its span and spacing.
    """

    yearly: str = "on"
    weekly: str = "on"
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    trend_prior_scale: float = 5.0
    sigma_prior_scale: float = 0.5
    weekly_order: int = 3
    yearly_order: int = 10
    weekly_period: float = 7.0
    yearly_period: float = 365.25
    interval_width: float = 0.8
    yearly_min_span_days: int = 730
    weekly_min_span_days: int = 14
    weekly_max_gap_days: int = 7
    sigma_floor: float = 1e-3
    max_outer_iter: int = 200
    tol: float = 1e-9

    def __post_init__(self):
        for mode in (self.yearly, self.weekly):
            if mode not in MODES:
                raise ValueError(f"seasonality must be one of {MODES}, got {mode!r}")
        if not 0 < self.interval_width < 1:
            raise ValueError("interval_width must lie in (0, 1)")

    @property
    def z(self) -> float:
        """Normal quantile for a central band of ``interval_width``."""
        return NormalDist().inv_cdf(0.5 + self.interval_width / 2.0)


def interval_z(width: float) -> float:
    """Normal quantile for a central band of ``width`` (1.2815515655 for 0.8)."""
    return NormalDist().inv_cdf(0.5 + width / 2.0)
