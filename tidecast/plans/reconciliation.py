"""Forecasts for region and category pairs, regions, categories and the total that add up on every day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.model.fit import fit_series_table, series_table, with_dates
from tidecast.model.scoring import scorable, score_rows
from tidecast.operators.joins import join_on_keys
from tidecast.operators.rollups import segment_daily_sales
from tidecast.plans.forecasting import FORCED
from tidecast.session import make_importable
from tidecast.sources.tables import read_table, written

SERIES = ["level", "region", "category"]


def hierarchy_history(lines: DataFrame) -> DataFrame:
    """Daily sales of every pair, region, category and the total: ``level, region, category, ds, y``.

    Every series covers all days from the first to the last clean line's; a day without sales
    has 0. A label is empty where the level spans all of them.
    """
    pairs = written(segment_daily_sales(lines).select("region", "category", "ds", "y"), "pair_sales")
    sets = [["region", "category", "ds"], ["region", "ds"], ["category", "ds"], ["ds"]]
    summed = pairs.groupingSets(sets, "region", "category", "ds").agg(F.sum("y").alias("y"), F.grouping_id().alias("over"))
    level = F.when(F.col("over") == 0, "pair").when(F.col("over") == 2, "region").when(F.col("over") == 4, "category").otherwise("total")
    days = summed.select(level.alias("level"), F.coalesce("region", F.lit("")).alias("region"), F.coalesce("category", F.lit("")).alias("category"), "ds", "y")
    span = pairs.agg(F.min("ds").alias("first"), F.max("ds").alias("last")).where("first is not null")
    calendar = join_on_keys(days.select(*SERIES).distinct(), span, ()).select(*SERIES, F.explode(F.sequence("first", "last")).alias("ds"))
    return calendar.join(days, [*SERIES, "ds"], "left").select(*SERIES, "ds", F.coalesce("y", F.lit(0.0)).alias("y"))


def adding_up(region: np.ndarray, category: np.ndarray, pairs: np.ndarray, regions: np.ndarray, categories: np.ndarray, total: float) -> np.ndarray:
    """Values of the pairs whose sums come closest, by least squares over all series, to the given values.

    ``region`` and ``category`` number each pair's labels. Solved by conjugate gradients, which
    only ever add up pairs, so memory grows with the number of series and not its square.
    """
    spread = lambda r, c, t: r[region] + c[category] + t
    apply = lambda v: v + spread(np.bincount(region, v, len(regions)), np.bincount(category, v, len(categories)), v.sum())
    x = np.zeros(len(pairs))
    left = pairs + spread(regions, categories, total)
    size = np.sqrt(left @ left)
    step = left.copy()
    for _ in range(2 * len(pairs) + 20):
        norm = left @ left
        if np.sqrt(norm) <= 1e-14 * size:
            break
        image = apply(step)
        x, rest = x + norm / (step @ image) * step, left - norm / (step @ image) * image
        step, left = rest + (rest @ rest) / norm * step, rest
    return x


def _reconciled_day(day: pd.DataFrame) -> pd.DataFrame:
    of = {level: day[day.level == level] for level in ("pair", "region", "category", "total")}
    places = [pd.Index(of[name][name]).get_indexer(of["pair"][name]) for name in ("region", "category")]
    pairs = adding_up(*places, *(of[name].base_yhat.to_numpy() for name in ("pair", "region", "category")), of["total"].base_yhat.sum())
    sums = {"pair": pairs, "total": pairs.sum(keepdims=True)}
    sums |= {name: np.bincount(place, pairs, len(of[name])) for name, place in zip(("region", "category"), places)}
    return pd.concat([rows.assign(yhat=sums[level]) for level, rows in of.items()])


def reconcile(base: DataFrame) -> DataFrame:
    """Add ``yhat`` to forecasts ``level, region, category, ds, base_yhat``: the values that add up nearest to ``base_yhat``.

    One day's forecasts, a row per series, are solved together; the days spread over tasks.
    """
    make_importable(base.sparkSession)
    columns = ", ".join(f"{name} {kind}" for name, kind in base.dtypes)
    return base.groupBy("ds").applyInPandas(_reconciled_day, f"{columns}, yhat double")


def reconciled_forecasts(lines: DataFrame, h: int = 30) -> DataFrame:
    """Forecast every series of the hierarchy ``h`` days ahead by itself, then make the forecasts add up."""
    models = fit_series_table(series_table(hierarchy_history(lines), SERIES), SERIES, FORCED)
    forecast = score_rows(with_dates(scorable(models), h, past=0), SERIES, FORCED.interval_width, FORCED)
    return reconcile(forecast.select(*SERIES, "ds", F.col("yhat").alias("base_yhat")))


def reconciled_forecasts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciled_forecasts(read_table(spark, base_dir, "order_lines"))
