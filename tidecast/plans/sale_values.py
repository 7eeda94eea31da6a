"""How large order lines are, answered for any range of days from stored daily summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.cleaning import dated_lines
from tidecast.session import run_dir
from tidecast.sources.tables import read_stored, read_table

SEGMENT = ("region", "category")
SUMMARY_SCHEMA = "region string, category string, ds date, n_lines bigint, sketch binary"
# Keeps ranks right to about a quarter of a percent; a day with fewer lines is stored exactly.
SKETCH_SIZE = 1024
SHARES = (0.1, 0.5, 0.9)


def write_daily_summaries(lines: DataFrame, path: str) -> None:
    """Write one quantile sketch per region, category and day of clean lines with sales, replacing earlier ones."""
    clean = dated_lines(lines, [*SEGMENT, "sales"]).where("region is not null and category is not null and sales is not null")
    daily = clean.groupBy(*SEGMENT, "ds").agg(F.count("*").alias("n_lines"), F.kll_sketch_agg_double("sales", SKETCH_SIZE).alias("sketch"))
    daily.write.mode("overwrite").parquet(path)


def sale_value_quantiles(spark: SparkSession, path: str, first: dt.date, last: dt.date, shares: Sequence[float] = SHARES) -> DataFrame:
    """Quantiles of line sales per segment from ``first`` to ``last``, from the summaries at ``path`` alone.

    Returns ``region, category, n_lines`` and a column such as ``p50`` for each share.
    """
    days = read_stored(spark, path, SUMMARY_SCHEMA).where(F.col("ds").between(F.lit(first), F.lit(last)))
    merged = days.groupBy(*SEGMENT).agg(F.sum("n_lines").alias("n_lines"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select(*SEGMENT, "n_lines", *(F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(f"p{100 * q:g}") for q in shares))


def sale_value_quantiles_job(
    spark: SparkSession, base_dir: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 12, 31), store_dir: str | None = None
) -> DataFrame:
    path = store_dir or run_dir(spark, "sale_values")
    write_daily_summaries(read_table(spark, base_dir, "order_lines"), path)
    return sale_value_quantiles(spark, path, first, last)
