"""Model inputs as Spark tables: usable rows, scaled time and values, seasonality choice,
changepoint grid, Fourier features and the dates a forecast scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.cleaning import nan_to_null
from tidecast.functions.seasonality import (
    WEEK_PERIOD, WEEKLY_ORDER, YEAR_PERIOD, YEARLY_ORDER, epoch_days, fourier_terms,
)
from tidecast.model.config import ModelConfig

SERIES_KEYS = ("series_id",)


def usable_rows(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows a model sees: NaN and null ``y`` dropped, exact copies once."""
    return (
        history.select(*keys, F.col("ds").cast("date").alias("ds"), nan_to_null("y").alias("y"))
        .where(F.col("y").isNotNull())
        .distinct()
    )


def scale_history(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Time mapped onto [0, 1] and values divided by their largest magnitude, per series.

    One window pass over each series (an unordered frame, so no sort is needed
    beyond the shuffle on the keys).
    """
    rows = usable_rows(history, keys)
    w = Window.partitionBy(*keys)
    first = F.min("ds").over(w)
    last = F.max("ds").over(w)
    peak = F.max(F.abs("y")).over(w)
    out = rows.withColumn("__first", first).withColumn("__last", last).withColumn("y_scale", F.when(peak == 0, F.lit(1.0)).otherwise(peak))
    span = F.datediff("__last", "__first")
    t = F.when(span == 0, F.lit(0.0)).otherwise(F.datediff("ds", "__first") / span)
    return out.select(*keys, "ds", "y", t.cast("double").alias("t"), (F.col("y") / F.col("y_scale")).alias("y_scaled"), "y_scale")


def select_seasonalities(history: DataFrame, keys: Sequence[str] = SERIES_KEYS, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Whether automatic yearly, weekly and daily seasonality would be fitted, per series.

    Yearly needs a span of at least two years; weekly a span of two weeks and a
    smallest gap under a week; daily a gap under a day, which dates never have.
    """
    rows = usable_rows(history, keys)
    by_date = Window.partitionBy(*keys).orderBy("ds")
    gaps = rows.withColumn("__gap", F.datediff("ds", F.lag("ds").over(by_date)))
    out = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.min(F.when(F.col("__gap") > 0, F.col("__gap"))).cast("int").alias("min_gap_days"),
    )
    span = F.datediff("last_ds", "first_ds")
    return out.select(
        *keys, "n_obs", "first_ds", "last_ds", span.cast("int").alias("span_days"), "min_gap_days",
        (span >= cfg.yearly_min_span_days).alias("yearly"),
        ((span >= cfg.weekly_min_span_days) & F.coalesce(F.col("min_gap_days") < cfg.weekly_max_gap_days, F.lit(False))).alias("weekly"),
        F.coalesce(F.col("min_gap_days") < 1, F.lit(False)).alias("daily"),
    )


def changepoint_grid(history: DataFrame, keys: Sequence[str] = SERIES_KEYS, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Dates at which each series' trend may bend, spaced by row over its first rows.

    With n usable rows (numbered from 0 by date), H = floor(range·n),
    S = min(n_changepoints, H − 1); point j sits at row round_half_even(j(H − 1)/S).
    Each row tests whether it is a grid point in closed form, so no grid table
    is joined back.
    """
    rows = usable_rows(history, keys)
    ordered = Window.partitionBy(*keys).orderBy("ds", "y")
    whole = Window.partitionBy(*keys)
    numbered = (
        rows.withColumn("__i", F.row_number().over(ordered) - 1)
        .withColumn("__n", F.count(F.lit(1)).over(whole))
        .withColumn("__first", F.min("ds").over(whole))
        .withColumn("__last", F.max("ds").over(whole))
    )
    H = F.floor(F.col("__n") * F.lit(cfg.changepoint_range))
    S = F.least(F.lit(cfg.n_changepoints), H - 1)
    positive_S = F.when(S >= 1, S)
    positive_H1 = F.when(H - 1 >= 1, H - 1)
    i = F.col("__i")

    def grid_row(j):
        return F.bround(j * (H - 1) / positive_S, 0)

    upper = F.floor((i + 0.5) * S / positive_H1)
    j = F.when(grid_row(upper) == i, upper).otherwise(upper - 1)
    hit = (S >= 1) & (j >= 1) & (j <= S) & (grid_row(j) == i)
    span = F.datediff("__last", "__first")
    t = F.when(span == 0, F.lit(0.0)).otherwise(F.datediff("ds", "__first") / span)
    return numbered.where(hit).select(*keys, j.cast("int").alias("j"), F.col("ds").alias("changepoint_ds"), t.cast("double").alias("t"))


def fourier_features(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Weekly (3 pairs) and yearly (10 pairs) sine and cosine terms for each distinct series date."""
    dates = history.select(*keys, F.col("ds").cast("date").alias("ds")).distinct()
    d = epoch_days("ds")
    return dates.select(
        *keys, "ds",
        F.array(*fourier_terms(d, WEEK_PERIOD, WEEKLY_ORDER)).alias("weekly"),
        F.array(*fourier_terms(d, YEAR_PERIOD, YEARLY_ORDER)).alias("yearly"),
    )


def future_frame(history: DataFrame, h: int = 30, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each series' distinct stored dates (``is_future`` false) plus the ``h`` days after its last one.

    Built per series (the distinct dates of a series are bounded by the
    calendar and collected with map-side de-duplication), so the frame comes
    out partitioned by the series keys, like the model table it is joined to:
    scoring then needs no further shuffle of the frame.
    """
    if h < 1:
        raise ValueError("horizon h must be at least 1")
    per_series = (
        history.select(*keys, F.col("ds").cast("date").alias("ds"))
        .where(F.col("ds").isNotNull())
        .groupBy(*keys)
        .agg(F.collect_set("ds").alias("__dates"), F.max("ds").alias("__last"))
    )
    past = F.transform("__dates", lambda d: F.struct(d.alias("ds"), F.lit(False).alias("is_future")))
    ahead = F.transform(F.sequence(F.lit(1), F.lit(h)), lambda i: F.struct(F.date_add(F.col("__last"), i).alias("ds"), F.lit(True).alias("is_future")))
    return per_series.select(*keys, F.explode(F.concat(past, ahead)).alias("__row")).select(*keys, "__row.ds", "__row.is_future")
