"""Daily history without mistyped order lines, which go to a quarantine table instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.cleaning import sum_or_zero
from tidecast.functions.sql_text import CLEAN_LINES_SQL
from tidecast.operators.cleaning import dated_lines
from tidecast.operators.medians import exact_median
from tidecast.session import run_dir
from tidecast.sources.tables import read_table, written

# A line this many times dearer per unit than its product usually is counts as mistyped.
TIMES_USUAL_PRICE = 100.0


def price_outliers(clean: DataFrame, times: float = TIMES_USUAL_PRICE) -> DataFrame:
    """Clean lines with ``unit_price``, their product's median one as ``usual_price``, and ``outlier``.

    The unit price is |sales| ÷ quantity; lines without sales or a quantity above zero have
    none, and are no outliers. Neither are lines of products whose median price is zero.
    """
    priced = clean.withColumn("unit_price", F.when(F.col("quantity") > 0, F.abs("sales") / F.col("quantity")))
    usual = exact_median(priced, ["product_id"], "unit_price").withColumnRenamed("median", "usual_price")
    outlier = (F.col("usual_price") > 0) & (F.col("unit_price") > times * F.col("usual_price"))
    return priced.join(usual, "product_id", "left").withColumn("outlier", F.coalesce(outlier, F.lit(False)))


def outlier_screened_history(lines: DataFrame, out_dir: str, times: float = TIMES_USUAL_PRICE) -> DataFrame:
    """Daily sales without outliers: ``ds, y, n_outliers, outlier_sales``; the outliers are written to ``out_dir/outliers``.

    ``y`` and ``outlier_sales`` add up to the day's total. A day with outliers only stays, with
    ``y`` 0. A rerun with the same ``out_dir`` replaces the outliers.
    """
    clean = written(dated_lines(lines, ["product_id", "sales", "quantity"]), "dated_lines")
    marked = written(price_outliers(clean, times), "priced_lines")
    marked.where("outlier").drop("outlier").write.mode("overwrite").parquet(f"{out_dir}/outliers")
    return marked.groupBy("ds").agg(
        sum_or_zero(F.when(~F.col("outlier"), F.col("sales"))).alias("y"),
        F.count_if("outlier").alias("n_outliers"),
        sum_or_zero(F.when(F.col("outlier"), F.col("sales"))).alias("outlier_sales"),
    )


def outlier_screened_history_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return outlier_screened_history(read_table(spark, base_dir, "order_lines"), out_dir or run_dir(spark, "screened_history"))


# SQL (DuckDB, tables as views) stating what the job returns.
OUTLIER_SCREENED_HISTORY_SQL = f"""
WITH priced AS (SELECT order_date AS ds, product_id, sales, CASE WHEN quantity > 0 THEN abs(sales) / quantity END AS price FROM ({CLEAN_LINES_SQL})),
usual AS (SELECT product_id, median(price) AS usual FROM priced GROUP BY 1),
marked AS (SELECT ds, sales, coalesce(usual > 0 AND price > 100 * usual, false) AS outlier FROM priced JOIN usual USING (product_id))
SELECT ds, coalesce(sum(sales) FILTER (NOT outlier), 0) AS y, count(*) FILTER (outlier) AS n_outliers,
       coalesce(sum(sales) FILTER (outlier), 0) AS outlier_sales
FROM marked GROUP BY ds
"""
