"""Fourier terms of the weekly and yearly cycles as Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_PERIOD = 7.0
YEAR_PERIOD = 365.25
WEEKLY_ORDER = 3
YEARLY_ORDER = 10


def epoch_days(ds: Column | str) -> Column:
    """Days from 1970-01-01 to ``ds``."""
    c = F.col(ds) if isinstance(ds, str) else ds
    return F.unix_date(c.cast("date")).cast("double")


def fourier_terms(d: Column, period: float, order: int) -> list[Column]:
    """``[sin(2π·1·d/P), cos(2π·1·d/P), ..., sin(2π·N·d/P), cos(2π·N·d/P)]``."""
    terms = []
    for j in range(1, order + 1):
        angle = d * F.lit(2.0 * math.pi * j / period)
        terms.extend([F.sin(angle), F.cos(angle)])
    return terms


def element(arr: Column, i: int) -> Column:
    """Zero-based element ``i`` of ``arr``, or 0 when the array is shorter or null."""
    return F.coalesce(F.get(arr, i), F.lit(0.0))


def checked_length(arr: Column, max_len: int, what: str) -> Column:
    """Fail the job when ``arr`` is longer than the terms written out for it."""
    return F.when(F.size(arr) > max_len, F.raise_error(F.lit(f"{what} has more than {max_len} coefficients")))


def seasonal_effect(d: Column, beta: Column, period: float, order: int) -> Column:
    """Σ β·F(d) for coefficients ``beta`` ordered sin, cos per harmonic, up to ``order`` harmonics.

    The sum is written out term by term (missing coefficients count as 0), so it
    compiles into plain generated code instead of an interpreted array lambda.
    """
    total = F.lit(0.0)
    for j in range(1, order + 1):
        angle = d * F.lit(2.0 * math.pi * j / period)
        total = total + element(beta, 2 * j - 2) * F.sin(angle) + element(beta, 2 * j - 1) * F.cos(angle)
    return F.coalesce(checked_length(beta, 2 * order, "a seasonal term").cast("double"), total)
