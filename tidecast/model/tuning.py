"""Choosing per series how freely the trend may bend, by the error of repeated backtests."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidecast.model.config import ModelConfig
from tidecast.model.fit import fit_series, predict_series, series_table
from tidecast.session import make_importable

PRIOR_SCALES = (0.005, 0.05, 0.5)
CUTOFF_DAYS = (30, 60, 90)
TUNING_FIELDS = [
    T.StructField("prior_scale", T.DoubleType()), T.StructField("n_cutoffs", T.IntegerType()), T.StructField("n_scored", T.LongType()),
    T.StructField("mae", T.DoubleType()), T.StructField("chosen", T.BooleanType()),
]


def backtest(days: np.ndarray, y: np.ndarray, cfg: ModelConfig, cutoff_days: Sequence[int], horizon: int) -> tuple[int, np.ndarray]:
    """Cut-offs used, and the absolute error of every row scored after one of them.

    A cut-off lies some days before the last date. It is used if there are two dates to fit
    up to it and rows to score within ``horizon`` days after it.
    """
    errors = []
    for back in cutoff_days:
        cut = days[-1] - back
        train, test = days <= cut, (days > cut) & (days <= cut + horizon)
        if test.any() and np.unique(days[train]).size >= 2:
            model = fit_series(days[train], y[train], cfg)
            errors.append(np.abs(y[test] - predict_series(model, days[test], cfg)))
    return len(errors), np.concatenate(errors) if errors else np.zeros(0)


def best_scale(errors: dict[float, float | None], default: float) -> float:
    """The scale with the least error. Of several, or without any error known, the default, else the smallest."""
    known = {scale: e for scale, e in errors.items() if e is not None}
    best = [scale for scale, e in known.items() if e == min(known.values())]
    return default if default in best or not best else min(best)


def tune_trend(
    history: DataFrame, keys: Sequence[str] = ("series_id",), cfg: ModelConfig = ModelConfig(), prior_scales: Sequence[float] = PRIOR_SCALES,
    cutoff_days: Sequence[int] = CUTOFF_DAYS, horizon: int = 30,
) -> DataFrame:
    """Backtest every series with each prior scale of the slope changes, and choose one.

    One row per series with a usable value and scale: ``keys..., prior_scale, n_cutoffs,
    n_scored, mae, chosen``. ``mae`` is the mean absolute error over all scored rows, null if
    there are none. Exactly one row of a series is chosen, see :func:`best_scale`, whose default
    is the scale in ``cfg``. All fits of a series happen where its one row of values lies.
    """
    keys = list(keys)
    make_importable(history.sparkSession)
    table = series_table(history, keys).select(*keys, "__obs_days", "__obs_y")
    schema = T.StructType([*(table.schema[k] for k in keys), *TUNING_FIELDS])

    def tuned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for series in batch.itertuples(index=False):
                *key, days, y = series
                if not len(days):
                    continue
                results = {s: backtest(np.asarray(days, np.int64), np.asarray(y, float), replace(cfg, changepoint_prior_scale=s), cutoff_days, horizon) for s in prior_scales}
                errors = {s: float(e.mean()) if e.size else None for s, (_, e) in results.items()}
                best = best_scale(errors, cfg.changepoint_prior_scale)
                rows += [(*key, s, n, e.size, errors[s], s == best) for s, (n, e) in results.items()]
            yield pd.DataFrame(rows, columns=schema.names).astype({"mae": float})

    return table.mapInPandas(tuned, schema)
