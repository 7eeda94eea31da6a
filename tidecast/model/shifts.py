"""Dates on which a series jumps to another level or turns to another trend, seasons aside."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidecast.model.config import ModelConfig
from tidecast.model.fit import series_table
from tidecast.model.solver import fourier_matrix
from tidecast.session import make_importable

SHIFT_FIELDS = [T.StructField("ds", T.DateType()), T.StructField("jump", T.DoubleType()), T.StructField("slope_change", T.DoubleType())]


def _tails(values: np.ndarray) -> np.ndarray:
    """Sums from every row to the last."""
    return np.cumsum(values[::-1], axis=0)[::-1]


def gains(columns: np.ndarray, time: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """By how much the squared residuals fall if the line gets a new level and slope from a row on, for every row.

    All other terms are refitted too: the two new columns are compared after taking off what
    ``columns`` (orthonormal) explain of them. Sums over the tail of the series give all rows at once.
    """
    n = len(time)
    count, first, second = np.arange(n, 0, -1.0), _tails(time), _tails(time ** 2)
    shared = np.stack([_tails(columns), _tails(columns * time[:, None])], axis=1)
    gram = np.stack([np.stack([count, first], axis=1), np.stack([first, second], axis=1)], axis=1) - shared @ shared.transpose(0, 2, 1)
    aim = np.stack([_tails(residual), _tails(residual * time)], axis=1)
    return np.einsum("ni,nij,nj->n", aim, np.linalg.pinv(gram, rcond=1e-9, hermitian=True), aim)


def find_shifts(days: np.ndarray, y: np.ndarray, min_dates: int = 28, penalty: float = 3.0, cfg: ModelConfig = ModelConfig()) -> list[tuple[int, float, float]]:
    """Shifts of one series as (row, jump, slope change per day); ``days`` are distinct and in order.

    The shift that lowers the squared residuals most is added as long as n·ln(before ÷ after)
    exceeds ``penalty``·ln n. Every stretch between shifts keeps ``min_dates`` dates.
    """
    n = len(days)
    if n < 2 * min_dates:
        return []
    time = (days - days[0]) / float(days[-1] - days[0])
    seasons = [fourier_matrix(days.astype(float), cfg.weekly_period, cfg.weekly_order)]
    if days[-1] - days[0] >= cfg.yearly_min_span_days:
        seasons.append(fourier_matrix(days.astype(float), cfg.yearly_period, cfg.yearly_order))
    design = np.column_stack([np.ones(n), time, *seasons])
    shifts: list[int] = []

    def fitted() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        steps = [np.where(np.arange(n) >= s, 1.0, 0.0) for s in shifts]
        full = np.column_stack([design, *steps, *(step * (time - time[s]) for s, step in zip(shifts, steps))])
        left, size, right = np.linalg.svd(full, full_matrices=False)
        left, size, right = (part[..., size > 1e-10 * size[0]] if part is not right else right[size > 1e-10 * size[0]] for part in (left, size, right))
        return left, y - left @ (left.T @ y), right.T @ ((left.T @ y) / size)

    columns, residual, weights = fitted()
    before = residual @ residual
    while before > 1e-22 * (y @ y):
        edges = np.array([0, *sorted(shifts), n])
        rows = np.arange(n)
        after_edge = rows - edges[np.searchsorted(edges, rows, side="right") - 1]
        room = (after_edge >= min_dates) & (edges[np.searchsorted(edges, rows, side="right")] - rows >= min_dates)
        if not room.any():
            break
        shifts.append(int(np.argmax(np.where(room, gains(columns, time, residual), -1.0))))
        columns, residual, added = fitted()
        after = residual @ residual
        if after > 0 and n * np.log(before / after) <= penalty * np.log(n):
            shifts.pop()
            break
        before, weights = after, added
    jumps = weights[design.shape[1]:].reshape(2, -1)
    return sorted((s, float(jump), float(slope) / float(days[-1] - days[0])) for s, jump, slope in zip(shifts, *jumps))


def level_shifts(history: DataFrame, keys: Sequence[str] = ("series_id",), min_dates: int = 28, penalty: float = 3.0) -> DataFrame:
    """One row per shift: ``keys..., ds, jump, slope_change``, see :func:`find_shifts`.

    ``ds`` is the first date after the shift, ``jump`` the new line minus the old one on it. Null
    and NaN values are left out, and a date's different values are averaged.
    """
    keys = list(keys)
    make_importable(history.sparkSession)
    table = series_table(history, keys).select(*keys, "__obs_days", "__obs_y")
    schema = T.StructType([*(table.schema[k] for k in keys), *SHIFT_FIELDS])

    def shifted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *key, days, y in batch.itertuples(index=False):
                if len(days):
                    dates, place = np.unique(np.asarray(days, np.int64), return_inverse=True)
                    values = np.bincount(place, np.asarray(y, float)) / np.bincount(place)
                    rows += [(*key, dt.date(1970, 1, 1) + dt.timedelta(int(dates[s])), jump, slope) for s, jump, slope in find_shifts(dates, values, min_dates, penalty)]
            yield pd.DataFrame(rows, columns=schema.names)

    return table.mapInPandas(shifted, schema)
