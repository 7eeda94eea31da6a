"""Rollups of order lines and events into daily series and label breakdowns.

Every rollup is a hash aggregation with a map-side partial step, so a hot key
(one product holding a large share of the lines) is pre-summed inside each
task before the shuffle and never lands in one task as raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.cleaning import nan_to_null, parse_day_first, sum_or_zero
from tidecast.operators.cleaning import dated_lines
from tidecast.operators.joins import join_on_keys


def as_date(df: DataFrame, col: str) -> DataFrame:
    """Column ``col`` as a date: text is parsed day first, timestamps lose their time of day."""
    dtype = dict(df.dtypes)[col]
    if dtype == "string":
        return df.withColumn(col, parse_day_first(col))
    return df.withColumn(col, F.col(col).cast("date"))


def daily_sales(lines: DataFrame, keys: Sequence[str] = (), date_col: str = "order_date", value_col: str = "sales") -> DataFrame:
    """Sum sales per order date (and keys) into daily history rows ``(keys..., ds, y)``.

    Every stored row counts, undated rows are left out, null and NaN sales are
    skipped and a date of only null sales sums to 0. No missing day is filled.
    """
    df = as_date(lines.select(*keys, date_col, value_col), date_col)
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(*keys, F.col(date_col).alias("ds"))
        .agg(sum_or_zero(nan_to_null(value_col)).alias("y"))
    )


def sales_by_label(lines: DataFrame, label: str, value_col: str = "sales") -> DataFrame:
    """Total sales per distinct non-null label, compared exactly as stored."""
    return (
        lines.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(sum_or_zero(nan_to_null(value_col)).alias(value_col))
    )


def sales_by_region(lines: DataFrame) -> DataFrame:
    """Total sales per region label."""
    return sales_by_label(lines, "region")


def sales_by_category(lines: DataFrame) -> DataFrame:
    """Total sales per category label."""
    return sales_by_label(lines, "category")


def with_share(totals: DataFrame, value_col: str = "sales", keys: Sequence[str] = ()) -> DataFrame:
    """Add ``share_pct`` = 100 × value ÷ total of the values within ``keys`` (null when that is 0).

    The total is a separate aggregate joined back, so no window has to gather all
    rows of a group into one partition.
    """
    grand = totals.groupBy(*keys).agg(F.sum(value_col).alias("__total"))
    joined = join_on_keys(totals, grand, keys)
    share = F.when(F.col("__total") != 0, F.lit(100.0) * F.col(value_col) / F.col("__total"))
    return joined.withColumn("share_pct", share).drop("__total")


def category_share(lines: DataFrame) -> DataFrame:
    """Each category's percentage of total sales."""
    return with_share(sales_by_category(lines))


def filter_labels(lines: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly; null never matches."""
    return lines.where(F.col(column).isin(list(values)))


def filter_region(lines: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Keep the order lines of the chosen regions."""
    return filter_labels(lines, "region", regions)


def filter_category(lines: DataFrame, categories: Sequence[str], regions: Sequence[str] = ()) -> DataFrame:
    """Keep the order lines of the chosen categories, and of the chosen regions when any are given."""
    out = filter_labels(lines, "category", categories)
    return filter_region(out, regions) if regions else out


def segment_daily_sales(lines: DataFrame, keys: Sequence[str] = ("region", "category")) -> DataFrame:
    """Daily sales per segment from clean lines: ``(keys..., ds, y, n_lines)``.

    One row per line id counts, undated lines and lines with a null label are
    dropped, labels are trimmed and upper-cased.
    """
    clean = dated_lines(lines, [*keys, "sales"])
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    return clean.groupBy(*keys, "ds").agg(
        sum_or_zero("sales").alias("y"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def product_daily_sales(lines: DataFrame) -> DataFrame:
    """Daily sales and units per product from clean lines: ``(product_id, ds, y, units)``."""
    clean = dated_lines(lines, ["product_id", "sales", "quantity"])
    return clean.groupBy("product_id", "ds").agg(
        sum_or_zero("sales").alias("y"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )


def event_daily_series(events: DataFrame) -> DataFrame:
    """Daily series per event type: the time of day is dropped first; every stored row counts."""
    return (
        events.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
        .groupBy("event_type", F.col("ts").cast("date").alias("ds"))
        .agg(sum_or_zero(nan_to_null("value")).alias("y"), F.count(F.lit(1)).alias("n_events"))
    )


def weekday_profile(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Observed sales per weekday: days with sales, mean and total of the daily values, per series.

    ``history`` holds one row per ``(keys..., ds)``; days without a row are not
    counted as zero. ``weekday_no`` runs from 1 (Monday) to 7 (Sunday).
    """
    return history.groupBy(
        *keys,
        F.date_format("ds", "EEEE").alias("weekday"),
        ((F.dayofweek("ds") + 5) % 7 + 1).alias("weekday_no"),
    ).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("y").alias("mean_daily_sales"),
        F.sum("y").alias("total_sales"),
    )
