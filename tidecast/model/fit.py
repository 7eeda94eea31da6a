"""Fitting one model per series in parallel.

The history is aggregated once per series (one shuffle of map-side collapsed
partials); each task then streams its series rows through the NumPy solver
with ``mapInPandas`` and emits one model row per series. A rolled-up daily
series is bounded by the calendar (about 366 rows a year), so one series row
always fits in memory no matter how many order lines fed it; the number of
series is what grows, and it spreads across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.cleaning import nan_to_null
from tidecast.model.config import ModelConfig
from tidecast.model.solver import changepoint_rows, design, fit_map
from tidecast.session import make_importable

MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("start_ds", T.DateType()),
    T.StructField("end_ds", T.DateType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("weekly_beta", T.ArrayType(T.DoubleType())),
    T.StructField("yearly_beta", T.ArrayType(T.DoubleType())),
]

_EPOCH = np.datetime64("1970-01-01", "D")
_ONE_KEY = "__series"


def _days(values: pd.Series) -> np.ndarray:
    return (pd.to_datetime(values).values.astype("datetime64[D]") - _EPOCH).astype(np.int64)


def _date(day: int):
    return (_EPOCH + np.timedelta64(int(day), "D")).astype(object)


def resolve_modes(days: np.ndarray, yearly: str, weekly: str, cfg: ModelConfig) -> tuple[bool, bool]:
    """Turn ``on``/``off``/``auto`` into flags; ``auto`` looks at span and smallest gap of the distinct dates."""
    distinct = np.unique(days)
    span = int(distinct[-1] - distinct[0]) if distinct.size else 0
    gaps = np.diff(distinct)
    min_gap = int(gaps.min()) if gaps.size else None
    auto_yearly = span >= cfg.yearly_min_span_days
    auto_weekly = span >= cfg.weekly_min_span_days and min_gap is not None and min_gap < cfg.weekly_max_gap_days
    y_on = auto_yearly if yearly == "auto" else yearly == "on"
    w_on = auto_weekly if weekly == "auto" else weekly == "on"
    return y_on, w_on


def fit_series(days: np.ndarray, y: np.ndarray, cfg: ModelConfig, yearly: str | None = None, weekly: str | None = None) -> dict:
    """Fit one series given epoch days and values (NaN = missing). Returns the model fields."""
    keep = ~np.isnan(y)
    days, y = days[keep], y[keep]
    if days.size:
        pairs = np.unique(np.column_stack([days.astype(float), y]), axis=0)
        days, y = pairs[:, 0].astype(np.int64), pairs[:, 1]
    n_dates = np.unique(days).size
    base = {"n_obs": int(n_dates), "start_ds": None, "end_ds": None, "y_scale": None, "k": None, "m": None, "sigma": None,
            "changepoints": None, "deltas": None, "weekly_beta": None, "yearly_beta": None}
    if n_dates < 2:
        return {**base, "status": "too_short"}
    y_on, w_on = resolve_modes(days, yearly or cfg.yearly, weekly or cfg.weekly, cfg)
    start, end = int(days[0]), int(days[-1])
    t = (days - start) / float(end - start)
    peak = float(np.abs(y).max())
    y_scale = peak if peak > 0 else 1.0
    y_scaled = y / y_scale
    cp_t = t[changepoint_rows(days.size, cfg.changepoint_range, cfg.n_changepoints)]
    n_week = 2 * cfg.weekly_order if w_on else 0
    n_year = 2 * cfg.yearly_order if y_on else 0
    if np.all(y == y[0]):
        coef = {"m": float(y_scaled[0]), "k": 0.0, "deltas": [0.0] * cp_t.size, "weekly_beta": [0.0] * n_week,
                "yearly_beta": [0.0] * n_year, "sigma": cfg.sigma_floor}
        status = "constant"
    else:
        coef = fit_map(t, days.astype(float), y_scaled, cp_t, w_on, y_on, cfg)
        status = "ok"
    return {**base, **coef, "status": status, "start_ds": _date(start), "end_ds": _date(end), "y_scale": y_scale,
            "changepoints": cp_t.tolist()}


def predict_series(model: dict, days: np.ndarray, cfg: ModelConfig) -> np.ndarray:
    """Predictions of a model that :func:`fit_series` returned with coefficients, at epoch days."""
    start, end = ((np.datetime64(model[k], "D") - _EPOCH).astype(np.int64) for k in ("start_ds", "end_ds"))
    weekly, yearly = bool(model["weekly_beta"]), bool(model["yearly_beta"])
    columns = design((days - start) / float(end - start), days.astype(float), np.array(model["changepoints"]), weekly, yearly, cfg)
    return model["y_scale"] * (columns @ np.concatenate([[model["m"], model["k"]], model["deltas"], model["weekly_beta"], model["yearly_beta"]]))


def model_schema(history: DataFrame, keys: Sequence[str]) -> T.StructType:
    """Key fields of ``history`` followed by the model fields."""
    key_fields = [history.schema[k] for k in keys]
    return T.StructType([*key_fields, *MODEL_FIELDS])


def series_table(history: DataFrame, keys: Sequence[str] = ("series_id",), extra: Sequence[str] = ()) -> DataFrame:
    """One row per series: its usable observations, its stored dates and its last date.

    ``__obs_days``/``__obs_y`` hold the distinct non-null ``(day, y)`` pairs in
    order (days since 1970-01-01), ``history_days`` the distinct stored dates
    in order, whatever ``y`` holds, and ``extra`` columns keep each series' settings. Copies collapse map-side before the
    single shuffle on the keys, and a series is bounded by the calendar, so
    one row per series is safe. The fit hands the dates on with each model, so
    scoring needs no second look at the history.
    """
    keys = list(keys)
    rows = history.select(*keys, F.col("ds").cast("date").alias("ds"), nan_to_null("y").alias("y"), *extra)
    if not keys:
        rows = rows.withColumn(_ONE_KEY, F.lit(0))
    group_keys = keys or [_ONE_KEY]
    usable = F.col("y").isNotNull() & F.col("ds").isNotNull()
    table = rows.groupBy(*group_keys).agg(
        F.array_sort(F.collect_set(F.when(usable, F.struct(F.unix_date("ds").alias("day"), F.col("y"))))).alias("__obs"),
        F.array_sort(F.collect_set(F.unix_date("ds"))).alias("history_days"),
        *[F.first(c, ignorenulls=True).alias(c) for c in extra],
    )
    return table.select(
        *group_keys,
        F.col("__obs.day").alias("__obs_days"),
        F.col("__obs.y").alias("__obs_y"),
        "history_days", *extra,
    )


def fit_series_table(table: DataFrame, keys: Sequence[str] = ("series_id",), cfg: ModelConfig = ModelConfig(), mode_columns: tuple[str, str] | None = None) -> DataFrame:
    """Fit the model of every row of a :func:`series_table`; one model row per series, with its ``history_days``.

    The table holds exactly one row per series, so no grouping is needed:
    ``mapInPandas`` streams Arrow batches of series rows (bounded by Spark's
    per-batch record and byte limits) through the NumPy solver, without the
    fixed per-group cost of a grouped Python operator.
    """
    keys = list(keys)
    group_keys = keys or [_ONE_KEY]
    extra = list(mode_columns) if mode_columns else []
    make_importable(table.sparkSession)
    schema = T.StructType([*model_schema(table, group_keys), table.schema["history_days"]])
    names = [f.name for f in schema.fields]

    def fit_batches(batches):
        for pdf in batches:
            out = []
            settings = [pdf[c].tolist() for c in extra]
            for i, (days, y) in enumerate(zip(pdf["__obs_days"], pdf["__obs_y"])):
                yearly = str(settings[0][i]) if extra else None
                weekly = str(settings[1][i]) if extra else None
                row = fit_series(np.asarray(days, dtype=np.int64), np.asarray(y, dtype=float), cfg, yearly, weekly)
                for k in group_keys:
                    row[k] = pdf[k].iat[i]
                row["history_days"] = pdf["history_days"].iat[i]
                out.append(row)
            yield pd.DataFrame(out, columns=names)

    inputs = table.select(*group_keys, "__obs_days", "__obs_y", "history_days", *extra)
    models = inputs.mapInPandas(fit_batches, schema)
    return models.drop(_ONE_KEY) if not keys else models


def fit_models(history: DataFrame, keys: Sequence[str] = ("series_id",), cfg: ModelConfig = ModelConfig(), mode_columns: tuple[str, str] | None = None) -> DataFrame:
    """Fit one model per series and return the model table, one row per series.

    ``history`` holds ``(keys..., ds, y)``. Optional ``mode_columns`` name two
    columns carrying each series' yearly and weekly setting (``on``, ``off`` or
    ``auto``), overriding ``cfg``. Statuses: ``ok``, ``constant`` (a flat
    model) and ``too_short`` (under two usable dates; no coefficients).
    """
    extra = list(mode_columns) if mode_columns else []
    return fit_series_table(series_table(history, keys, extra), keys, cfg, mode_columns).drop("history_days")


def with_dates(models: DataFrame, h: Column | int, past: Column | int | None = None) -> DataFrame:
    """Each model once per date to score: its ``history_days``, or the last ``past`` of them, then ``h`` days ahead.

    Adds ``ds`` and ``is_future`` and drops ``history_days``; rows without a stored date give none.
    """
    if isinstance(h, int) and h < 1:
        raise ValueError("horizon h must be at least 1")
    h = F.lit(h) if isinstance(h, int) else h
    stored = F.col("history_days")
    if past is not None:
        past = F.lit(past) if isinstance(past, int) else past
        stored = F.slice(stored, F.greatest(F.size(stored) - past + 1, F.lit(1)), past)
    last = F.array_max("history_days")
    row = lambda day, future: F.struct(F.date_from_unix_date(day).alias("ds"), F.lit(future).alias("is_future"))
    dates = F.concat(F.transform(stored, lambda d: row(d, False)), F.transform(F.sequence(F.lit(1), h), lambda i: row(last + i, True)))
    others = [c for c in models.columns if c != "history_days"]
    return models.where(F.size("history_days") > 0).select(*others, F.inline(dates))
