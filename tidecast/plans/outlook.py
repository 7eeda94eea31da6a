"""Linear-trend outlooks: per region of the shared order tables, and per region and category pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.sql_text import CLEAN_LINES_SQL, epoch_days_sql, nan_null_sql
from tidecast.model.linear import linear_outlook, linear_trend_forecast
from tidecast.operators.rollups import segment_daily_sales
from tidecast.plans.series_jobs import daily_series
from tidecast.sources.tables import read_table


def order_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact decimal sales per order: ``l_extendedprice × (1 − l_discount)`` summed over its lines.

    Price and discount are taken to two places. Summing per order first (with
    map-side partial sums) shrinks the large side of the join with ``orders``
    to one row per order; decimal sums are exact, so totals are unchanged.
    """
    lineitem = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_extendedprice", "l_discount")
    sales = F.col("l_extendedprice").cast("decimal(12,2)") * (F.lit(1) - F.col("l_discount").cast("decimal(4,2)"))
    return lineitem.groupBy("l_orderkey").agg(F.sum(sales).alias("sales"))


def order_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(o_orderkey, ds, region)``: each order's date and its customer's region name.

    The small dimension tables (customer → nation → region) are joined to the
    orders before anything meets the line-level data.
    """
    orders = read_table(spark, base_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    customer = read_table(spark, base_dir, "customer").select("c_custkey", "c_nationkey")
    nation = read_table(spark, base_dir, "nation").select("n_nationkey", "n_regionkey")
    region = read_table(spark, base_dir, "region").select("r_regionkey", "r_name")
    geo = nation.join(region, nation.n_regionkey == region.r_regionkey).select("n_nationkey", "r_name")
    cust = customer.join(geo, customer.c_nationkey == geo.n_nationkey).select("c_custkey", "r_name")
    return orders.join(cust, orders.o_custkey == cust.c_custkey).select(
        "o_orderkey", F.col("o_orderdate").cast("date").alias("ds"), F.col("r_name").alias("region")
    )


def region_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact decimal daily sums per region, as doubles; every ``lineitem`` row counts."""
    per_order = order_sales(spark, base_dir)
    placed = per_order.join(order_regions(spark, base_dir), per_order.l_orderkey == F.col("o_orderkey"))
    return placed.groupBy("region", "ds").agg(F.sum("sales").cast("double").alias("y"))


def region_outlook_slice_job(spark: SparkSession, base_dir: str, h: int = 30, scale: float = 1000.0) -> DataFrame:
    """Per region: a 24-month linear trend projected ``h`` days and compared with its fitted last ``h`` rows."""
    out = linear_outlook(region_daily_sales(spark, base_dir), ("region",), h, 24, scale)
    return out.select("region", "projected_total", "prior_total", "growth_pct", "direction")


def segment_outlook_job(spark: SparkSession, base_dir: str, h: int = 30, scale: float = 1000.0) -> DataFrame:
    history = segment_daily_sales(read_table(spark, base_dir, "order_lines"))
    out = linear_outlook(history, ("region", "category"), h, 24, scale)
    return out.select("region", "category", "projected_total", "prior_total", "growth_pct", "direction")


def segment_advice_job(spark: SparkSession, base_dir: str, h: int = 30, n: int = 7) -> DataFrame:
    from tidecast.operators.advice import with_advice

    history = segment_daily_sales(read_table(spark, base_dir, "order_lines"))
    out = linear_outlook(history, ("region", "category"), h, 24, 1.0, tail=n)
    return with_advice(out, ternary=True).select("region", "category", "recent_mean", "predicted_mean", "outlook", "action")


def linear_trend_forecast_job(spark: SparkSession, base_dir: str, h: int = 30) -> DataFrame:
    return linear_trend_forecast(daily_series(spark, base_dir), h)


# SQL (DuckDB, tables as views) stating what the jobs above return.
LINEAR_TREND_FORECAST_SQL = f"""
WITH u AS (SELECT DISTINCT series_id, ds, y FROM (SELECT series_id, ds, {nan_null_sql('y')} AS y FROM daily_series) WHERE y IS NOT NULL),
w AS (SELECT *, max(ds) OVER (PARTITION BY series_id) AS l, {epoch_days_sql('ds')} AS x FROM u),
lines AS (
  SELECT series_id, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_count(y, x) AS n,
         greatest(regr_syy(y, x) - regr_sxy(y, x) * regr_sxy(y, x) / regr_sxx(y, x), 0) AS rss
  FROM w WHERE ds > l - INTERVAL 24 MONTH GROUP BY 1 HAVING count(DISTINCT ds) >= 2),
frame AS (
  SELECT DISTINCT series_id, ds, false AS is_future FROM daily_series
  UNION ALL
  SELECT series_id, CAST(l + CAST(i AS INTEGER) AS DATE), true FROM (SELECT series_id, max(ds) AS l FROM daily_series GROUP BY 1), range(1, 31) r(i))
SELECT f.series_id, f.ds, f.is_future, a + b * {epoch_days_sql('f.ds')} AS trend, 0.0 AS weekly, 0.0 AS yearly,
       a + b * {epoch_days_sql('f.ds')} AS yhat,
       a + b * {epoch_days_sql('f.ds')} - CASE WHEN n > 2 THEN 1.2815515655446004 * sqrt(rss / (n - 2)) END AS yhat_lower,
       a + b * {epoch_days_sql('f.ds')} + CASE WHEN n > 2 THEN 1.2815515655446004 * sqrt(rss / (n - 2)) END AS yhat_upper
FROM frame f JOIN lines USING (series_id)
"""

_OUTLOOK_SQL = """
WITH w AS (SELECT *, max(ds) OVER (PARTITION BY {keys}) AS l,
                  row_number() OVER (PARTITION BY {keys} ORDER BY ds DESC) AS rn,
                  CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) AS x FROM hist),
lines AS (
  SELECT {keys}, regr_slope(y, x) FILTER (WHERE ds > l - INTERVAL 24 MONTH) AS b,
         regr_intercept(y, x) FILTER (WHERE ds > l - INTERVAL 24 MONTH) AS a,
         count(DISTINCT ds) FILTER (WHERE ds > l - INTERVAL 24 MONTH) AS nd, max(ds) AS l,
         avg(y) FILTER (WHERE rn <= 7) AS recent_mean
  FROM w GROUP BY {keys}),
future AS (SELECT {keys}, i, a + b * CAST(date_diff('day', DATE '1970-01-01', CAST(l + CAST(i AS INTEGER) AS DATE)) AS DOUBLE) AS yhat
           FROM lines, range(1, 31) r(i) WHERE nd >= 2),
prior AS (SELECT {keys}, sum(a + b * x) AS p FROM w JOIN lines USING ({keys}) WHERE rn <= 30 AND nd >= 2 GROUP BY {keys}),
o AS (SELECT {keys}, 1000 * sum(yhat) AS projected_total, avg(yhat) FILTER (WHERE i > 23) AS predicted_mean FROM future GROUP BY {keys})
SELECT o.*, 1000 * p AS prior_total, lines.recent_mean,
       CASE WHEN p != 0 THEN (projected_total - 1000 * p) / (1000 * p) * 100 ELSE 0.0 END AS growth_pct
FROM o JOIN prior USING ({keys}) JOIN lines USING ({keys})
"""

_REGION_HIST_SQL = """
SELECT r_name AS region, CAST(o_orderdate AS DATE) AS ds,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS y
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""

REGION_OUTLOOK_SLICE_SQL = f"""
WITH hist AS ({_REGION_HIST_SQL}), res AS ({_OUTLOOK_SQL.format(keys='region')})
SELECT region, projected_total, prior_total, growth_pct, CASE WHEN growth_pct >= 0 THEN 'positive' ELSE 'negative' END AS direction FROM res
"""

_SEGMENT_HIST_SQL = f"""
SELECT region, category, order_date AS ds, coalesce(sum(sales), 0) AS y
FROM ({CLEAN_LINES_SQL}) WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
"""

SEGMENT_OUTLOOK_SQL = f"""
WITH hist AS ({_SEGMENT_HIST_SQL}), res AS ({_OUTLOOK_SQL.format(keys='region, category')})
SELECT region, category, projected_total, prior_total, growth_pct,
       CASE WHEN growth_pct >= 0 THEN 'positive' ELSE 'negative' END AS direction FROM res
"""

SEGMENT_ADVICE_SQL = f"""
WITH hist AS ({_SEGMENT_HIST_SQL}), res AS ({_OUTLOOK_SQL.format(keys='region, category')})
SELECT region, category, recent_mean, predicted_mean,
       CASE WHEN predicted_mean < recent_mean THEN 'decline' WHEN predicted_mean > recent_mean THEN 'grow' ELSE 'stable' END AS outlook,
       CASE WHEN predicted_mean < recent_mean THEN 'discount_or_market' WHEN predicted_mean > recent_mean THEN 'add_stock' ELSE 'hold' END AS action
FROM res
"""
