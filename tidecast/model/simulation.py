"""Prediction bands taken from simulated future paths of a fitted model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.model.config import ModelConfig
from tidecast.model.scoring import model_time, scorable, score_rows
from tidecast.operators.joins import join_on_keys
from tidecast.session import make_importable

DATES_AT_ONCE = 512


def simulated_offsets(t: np.ndarray, sigma: float, rate: float, size: float, width: float, n_paths: int, rng: np.random.Generator) -> np.ndarray:
    """Lower and upper ends of the central band of simulated paths at times ``t``, relative to the prediction.

    After the history's end at t = 1, each path's trend bends ``rate`` times per unit of time on
    average, by Laplace-distributed changes of slope with scale ``size``. Every date adds normal
    noise of deviation ``sigma``. Dates are handled a few hundred at a time, which bounds the memory.
    """
    ahead = max(float(t.max(initial=1.0)) - 1.0, 0.0)
    n_bends = rng.poisson(rate * ahead, n_paths)
    path = np.repeat(np.arange(n_paths), n_bends)
    start = 1.0 + ahead * rng.random(path.size)
    change = rng.laplace(0.0, size, path.size)
    ends = np.empty((t.size, 2))
    for first in range(0, t.size, DATES_AT_ONCE):
        times = t[first:first + DATES_AT_ONCE]
        values = rng.normal(0.0, sigma, (times.size, n_paths))
        for i in np.flatnonzero(times > 1.0):
            values[i] += np.bincount(path, change * np.maximum(times[i] - start, 0.0), n_paths)
        ends[first:first + DATES_AT_ONCE] = np.quantile(values, [0.5 - width / 2, 0.5 + width / 2], axis=1).T
    return np.column_stack([np.minimum(ends[:, 0], 0.0), np.maximum(ends[:, 1], 0.0)])


def series_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one series after another, from batches that may end within a series.

    A series starts where ``nth`` is 0. Only the batches that it touches are held.
    """
    held = []
    for batch in batches:
        first = 0
        for start in np.flatnonzero(batch.column("nth").to_numpy() == 0).tolist():
            held.append(batch.slice(first, start - first))
            if any(part.num_rows for part in held):
                yield pa.Table.from_batches(held)
            held, first = [], start
        held.append(batch.slice(first))
    if any(part.num_rows for part in held):
        yield pa.Table.from_batches(held)


def simulated_intervals(
    models: DataFrame, frame: DataFrame, keys: Sequence[str] = ("series_id",), width: float = 0.8, n_paths: int = 1000, seed: int = 0, cfg: ModelConfig = ModelConfig(),
) -> DataFrame:
    """``yhat`` with the ends of the central ``width`` of ``n_paths`` simulated paths, per frame date.

    Unlike the closed-form band of :func:`tidecast.model.scoring.predict_intervals`, this one follows
    the heavy tails of rare, large bends. The random numbers of a series depend on its keys and
    ``seed`` alone, so a repeated or retried run gives the same band. Series whose model has no
    coefficients give no rows.
    """
    make_importable(models.sparkSession)

    def banded(rows: pa.Table) -> pa.Table:
        sigma, rate, size, key, scale = (rows[name][0].as_py() for name in ("sigma", "rate", "size", "stream", "y_scale"))
        rng = np.random.default_rng([seed, key & 0xFFFFFFFFFFFFFFFF])
        ends = rows["yhat"].to_numpy()[:, None] + scale * simulated_offsets(rows["t"].to_numpy(), sigma, rate, size, width, n_paths, rng)
        out = rows.select([*keys, "ds", "is_future", "yhat"])
        return out.append_column("yhat_lower", pa.array(ends[:, 0])).append_column("yhat_upper", pa.array(ends[:, 1]))

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in series_in(batches):
            yield from banded(rows).combine_chunks().to_batches()

    noise = F.struct(model_time(F.col("ds")).alias("t"), "y_scale", "sigma", F.col("__S").cast("double").alias("rate"), F.col("__lam").alias("size"))
    rows = score_rows(join_on_keys(frame, scorable(models), keys).withColumn("noise", noise), keys, width, cfg, carry=["noise"])
    days = F.array_sort(F.collect_list(F.struct("ds", "is_future", "yhat", F.col("noise.t").alias("t"))))
    series = rows.groupBy(*keys).agg(days.alias("days"), F.first("noise").alias("noise"))
    stream = F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")
    # One row per date, not per series: Arrow batches are limited in rows, however long these are.
    dated = series.select(*keys, "noise", stream.alias("stream"), F.posexplode("days").alias("nth", "day")).select(
        *keys, "day.*", "nth", "stream", *[F.col(f"noise.{name}").alias(name) for name in ("y_scale", "sigma", "rate", "size")]
    )
    ends = [T.StructField(name, T.DoubleType()) for name in ("yhat_lower", "yhat_upper")]
    return dated.mapInArrow(simulate, T.StructType([*dated.select(*keys, "ds", "is_future", "yhat").schema, *ends]))
