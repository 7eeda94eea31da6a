"""Jobs over raw order lines: date parsing, clean table, rollups, breakdowns and filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.sql_text import CLEAN_LINES_SQL, day_first_sql, nan_null_sql, trim_sql
from tidecast.operators import cleaning, rollups
from tidecast.sources.tables import read_table
from tidecast.session import run_dir


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_lines")


def parse_order_dates_job(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Every order line's date text, the parsed day-first date and whether the text could be read."""
    return cleaning.parse_order_dates(order_lines(spark, base_dir), strict=strict)


def to_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines as a line-grain ``(ds, y)`` history."""
    return cleaning.to_series(order_lines(spark, base_dir))


def write_clean_order_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean order-line table and the quarantine of undated lines in one pass.

    The cleaned lines are written once to ``out_dir/order_lines``, partitioned
    by outcome, with ``overwrite`` so a rerun replaces them. Returns (clean,
    quarantine) as read back.
    """
    target = f"{out_dir}/order_lines"
    rows = cleaning.with_outcome(lines)
    rows.write.mode("overwrite").partitionBy("outcome").parquet(target)
    stored = lines.sparkSession.read.schema(rows.schema).parquet(target)
    clean = stored.where(F.col("outcome") == "clean").select(*cleaning.CLEAN_COLUMNS)
    quarantine = stored.where(F.col("outcome") == "quarantine").select("line_id", "order_date_text", "reason", "loaded_at")
    return clean, quarantine


def clean_order_lines_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean order-line table, after writing it and the quarantine."""
    out = out_dir or run_dir(spark, "clean_order_lines")
    return write_clean_order_lines(order_lines(spark, base_dir), out)[0]


def daily_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales per order date: the history a single forecast is fitted on."""
    return rollups.daily_sales(order_lines(spark, base_dir))


def sales_by_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.sales_by_region(order_lines(spark, base_dir))


def sales_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.sales_by_category(order_lines(spark, base_dir))


def category_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.category_share(order_lines(spark, base_dir))


# The dashboard's example selections.
EXAMPLE_REGIONS = ["West", "Côte-Sud"]
EXAMPLE_CATEGORIES = ["Bücher", "Toys & Games"]
EXAMPLE_CATEGORY_REGIONS = ["West"]


def filter_region_job(spark: SparkSession, base_dir: str, regions: Sequence[str] = tuple(EXAMPLE_REGIONS)) -> DataFrame:
    return rollups.filter_region(order_lines(spark, base_dir), regions)


def filter_category_job(
    spark: SparkSession,
    base_dir: str,
    categories: Sequence[str] = tuple(EXAMPLE_CATEGORIES),
    regions: Sequence[str] = tuple(EXAMPLE_CATEGORY_REGIONS),
) -> DataFrame:
    return rollups.filter_category(order_lines(spark, base_dir), categories, regions)


def segment_daily_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.segment_daily_sales(order_lines(spark, base_dir))


def product_daily_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.product_daily_sales(order_lines(spark, base_dir))


def weekday_sales_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised region and weekday: days with sales, mean and total daily sales from clean lines."""
    daily = rollups.segment_daily_sales(order_lines(spark, base_dir), ("region",))
    return rollups.weekday_profile(daily, ("region",)).select(
        "region", "weekday", "weekday_no", "n_days", "mean_daily_sales", "total_sales"
    )


def event_daily_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.event_daily_series(read_table(spark, base_dir, "events"))


# SQL (DuckDB, tables as views) stating what the jobs above return.

PARSE_ORDER_DATES_SQL = f"""
SELECT line_id, order_date AS order_date_text, {day_first_sql('order_date')} AS order_date,
       CASE WHEN order_date IS NULL OR {trim_sql('order_date')} = '' THEN NULL
            ELSE {day_first_sql('order_date')} IS NOT NULL END AS parse_ok
FROM order_lines
"""

TO_SERIES_SQL = f"""
SELECT line_id, {day_first_sql('order_date')} AS ds, {nan_null_sql('sales')} AS y FROM order_lines
"""

DAILY_SALES_SQL = f"""
SELECT {day_first_sql('order_date')} AS ds, coalesce(sum({nan_null_sql('sales')}), 0) AS y
FROM order_lines WHERE {day_first_sql('order_date')} IS NOT NULL GROUP BY 1
"""

SALES_BY_REGION_SQL = f"""
SELECT region, coalesce(sum({nan_null_sql('sales')}), 0) AS sales FROM order_lines WHERE region IS NOT NULL GROUP BY 1
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT category, coalesce(sum({nan_null_sql('sales')}), 0) AS sales FROM order_lines WHERE category IS NOT NULL GROUP BY 1
"""

CATEGORY_SHARE_SQL = f"""
WITH c AS ({SALES_BY_CATEGORY_SQL})
SELECT category, sales, CASE WHEN sum(sales) OVER () != 0 THEN 100 * sales / sum(sales) OVER () END AS share_pct FROM c
"""

FILTER_REGION_SQL = """
SELECT * FROM order_lines WHERE region IN ('West', 'Côte-Sud')
"""

FILTER_CATEGORY_SQL = """
SELECT * FROM order_lines WHERE category IN ('Bücher', 'Toys & Games') AND region IN ('West')
"""

CLEAN_ORDER_LINES_SQL = CLEAN_LINES_SQL

SEGMENT_DAILY_SALES_SQL = f"""
SELECT region, category, order_date AS ds, coalesce(sum(sales), 0) AS y, count(*) AS n_lines
FROM ({CLEAN_LINES_SQL}) WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
"""

PRODUCT_DAILY_SALES_SQL = f"""
SELECT product_id, order_date AS ds, coalesce(sum(sales), 0) AS y, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM ({CLEAN_LINES_SQL}) GROUP BY 1, 2
"""

EVENT_DAILY_SERIES_SQL = f"""
SELECT event_type, CAST(ts AS DATE) AS ds, coalesce(sum({nan_null_sql('value')}), 0) AS y, count(*) AS n_events
FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2
"""

REGION_DAILY_SALES_SQL = f"""
SELECT region, order_date AS ds, coalesce(sum(sales), 0) AS y, count(*) AS n_lines
FROM ({CLEAN_LINES_SQL}) WHERE region IS NOT NULL GROUP BY 1, 2
"""

WEEKDAY_SALES_PROFILE_SQL = f"""
WITH d AS (SELECT region, order_date AS ds, coalesce(sum(sales), 0) AS y
           FROM ({CLEAN_LINES_SQL}) WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT region, dayname(ds) AS weekday, CAST(isodow(ds) AS INTEGER) AS weekday_no, count(*) AS n_days,
       avg(y) AS mean_daily_sales, sum(y) AS total_sales
FROM d GROUP BY 1, 2, 3
"""
