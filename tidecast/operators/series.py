"""Operators on daily histories ``(keys..., ds, y)``: ordering, latest rows, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.cleaning import nan_to_null

SERIES_KEYS = ("series_id",)


def load_series(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date_col: str = "ds", value_col: str = "y") -> DataFrame:
    """Type a prepared series table as ``(keys..., ds date, y double)``; NaN becomes null, nothing else changes."""
    return df.select(
        *[F.col(k).cast("bigint").alias(k) if k == "series_id" else F.col(k) for k in keys],
        F.col(date_col).cast("date").alias("ds"),
        nan_to_null(value_col).alias("y"),
    )


def sort_series(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every row, in ascending key then date order (a range-partitioned global sort).

    Rows that tie on keys and date are further ordered by value and by the input
    split they came from, so even a huge group of identical copies is spread
    over several range partitions instead of landing in one task.
    """
    tagged = history.withColumn("__split", F.spark_partition_id())
    return tagged.orderBy(*keys, "ds", F.col("y").asc_nulls_first(), "__split").drop("__split")


def preview(history: DataFrame, n: int = 5, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The first ``n`` rows under the total order keys, ``ds``, ``y`` (nulls first); a top-k, not a sort."""
    return history.orderBy(*keys, "ds", F.col("y").asc_nulls_first()).limit(n)


def _numbered_latest(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    rows = history.distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc(), F.col("y").desc_nulls_last())
    return rows.withColumn("rn", F.row_number().over(w))


def last_n(history: DataFrame, n: int = 7, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The latest ``n`` rows of each series (copies once), numbered ``rn`` from the latest.

    Rows are counted, not days. Spark plans the ``rn <= n`` filter as a
    per-partition group limit before the window, so only ``n`` rows per series
    survive the sort.
    """
    return _numbered_latest(history, keys).where(F.col("rn") <= n)


def prior_n(history: DataFrame, n: int = 7, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The ``n`` rows just before the latest ``n`` of each series, numbered ``n+1 .. 2n``."""
    return _numbered_latest(history, keys).where(F.col("rn").between(n + 1, 2 * n))


def recent_actual_mean(history: DataFrame, n: int = 7, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Mean of the non-null ``y`` among each series' latest ``n`` rows, with the count used and the last date."""
    return last_n(history, n, keys).groupBy(*keys).agg(
        F.avg("y").alias("recent_mean"),
        F.count("y").cast("int").alias("n_used"),
        F.max("ds").alias("last_ds"),
    )


def series_health(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Profile each series before fitting and mark it ``too_short``, ``constant`` or ``ok``.

    Two aggregation levels: per (series, date) then per series, both with
    map-side partial aggregation.
    """
    per_day = history.groupBy(*keys, "ds").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("y").isNull()).alias("nulls"),
        F.count_distinct("y").alias("values"),
        F.min("y").alias("lo"),
        F.max("y").alias("hi"),
    )
    has_value = F.col("values") > 0
    out = per_day.groupBy(*keys).agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.sum("nulls").cast("bigint").alias("n_null"),
        F.count_if(has_value).cast("bigint").alias("n_obs"),
        F.count_if(F.col("values") >= 2).cast("bigint").alias("n_conflicts"),
        F.min(F.when(has_value, F.col("ds"))).alias("first_ds"),
        F.max(F.when(has_value, F.col("ds"))).alias("last_ds"),
        F.min("lo").alias("__lo"),
        F.max("hi").alias("__hi"),
    )
    status = (
        F.when(F.col("n_obs") < 2, F.lit("too_short"))
        .when(F.col("__lo") == F.col("__hi"), F.lit("constant"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status).drop("__lo", "__hi")
