"""Demand of rarely sold products, and sales of the latest days completed by what still arrives late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.cleaning import sum_or_zero
from tidecast.functions.sql_text import CLEAN_LINES_SQL
from tidecast.operators.cleaning import dated_lines
from tidecast.operators.joins import join_on_keys
from tidecast.sources.tables import read_table, written

KNOWN_UPTO = dt.date(2024, 6, 30)


def intermittent_demand(lines: DataFrame, h: int = 30, chance_step: float = 0.02, size_step: float = 0.1) -> DataFrame:
    """Units each product will sell in ``h`` days: ``product_id, sale_chance, sale_size, projected_units``.

    The chance of a sale on a day and the size of a day's sales are smoothed apart (Teunter,
    Syntetos and Babai, 2011): the chance moves a step towards 1 or 0 every day since the first
    sale, the size moves a step towards the units of every day with sales. Both start at their
    means. A smoothed value is a sum of powers, so plain aggregates give it. Products that
    never sold a unit have no row.
    """
    days = written(dated_lines(lines, ["product_id", "quantity"]).groupBy("product_id", "ds").agg(F.sum("quantity").alias("units")), "daily_units")
    sold = join_on_keys(days.where("units > 0"), days.agg(F.max("ds").alias("last")), ())
    later_sales = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("ds"))) - 1
    weighed = sold.withColumn("since", F.datediff("last", "ds")).withColumn("later", later_sales)
    recent = lambda step, age: step * F.pow(F.lit(1 - step), F.col(age))
    sums = weighed.groupBy("product_id").agg(
        F.count("*").alias("n"), (F.max("since") + 1).alias("days"), F.avg("units").alias("mean_size"),
        F.sum(recent(chance_step, "since")).alias("chance"), F.sum(recent(size_step, "later") * F.col("units")).alias("size"),
    )
    chance = F.col("chance") + F.col("n") / F.col("days") * F.pow(F.lit(1 - chance_step), F.col("days"))
    size = F.col("size") + F.col("mean_size") * F.pow(F.lit(1 - size_step), F.col("n"))
    return sums.select("product_id", chance.alias("sale_chance"), size.alias("sale_size"), (h * chance * size).alias("projected_units"))


def late_sales_nowcast(lines: DataFrame, known_upto: dt.date = KNOWN_UPTO) -> DataFrame:
    """Each day's sales as known at the end of ``known_upto``, and as expected once all lines are in.

    Returns ``ds, known_sales, arrived_share, expected_sales``. The share of lines that arrive
    exactly ``j`` days late, among those at most ``j`` days late, comes from the days old enough to
    tell. The share of a day's lines that has arrived is the product of what those leave over
    for all longer delays. Lines loaded later change nothing.
    """
    upto = F.lit(known_upto)
    known = lines.where(F.col("loaded_at").cast("date") <= upto)
    clean = dated_lines(known, ["sales", "loaded_at"]).where(F.col("ds") <= upto)
    age, delay = F.datediff(upto, F.col("ds")), F.greatest(F.datediff(F.col("loaded_at").cast("date"), F.col("ds")), F.lit(0))
    cells = written(clean.groupBy("ds", age.alias("age"), delay.alias("delay")).agg(F.count("*").alias("n"), sum_or_zero("sales").alias("sales")), "arrivals")
    # A cell counts among the lines at most j days late for every j from its delay to its age.
    change = lambda at, n, late: F.struct(at.alias("delay"), n.alias("within"), late.alias("late"))
    changes = cells.select(F.inline(F.array(change(F.col("delay"), F.col("n"), F.col("n")), change(F.col("age") + 1, -F.col("n"), F.lit(0).cast("bigint")))))
    # From here on there is one row per day of delay at most, so a window over all of them is small.
    by_delay = changes.groupBy("delay").agg(F.sum("within").alias("within"), F.sum("late").alias("late"))
    rates = by_delay.select("delay", F.col("late"), F.sum("within").over(Window.orderBy("delay")).alias("within"))
    left_over = F.when((F.col("delay") >= 1) & (F.col("within") > 0), 1 - F.col("late") / F.col("within")).otherwise(1.0)
    days = cells.groupBy("ds", "age").agg(F.sum("sales").alias("known_sales"))
    # Days and delays in one falling order: a day takes the product over all delays above its age.
    both = rates.select(F.col("delay").alias("at"), left_over.alias("share")).unionByName(days.select(F.col("age").alias("at"), F.lit(1.0).alias("share"), "ds", "known_sales"), allowMissingColumns=True)
    longer = Window.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    arrived = both.withColumn("arrived_share", F.coalesce(F.product("share").over(longer), F.lit(1.0))).where("ds is not null")
    return arrived.select("ds", "known_sales", "arrived_share", F.try_divide("known_sales", "arrived_share").alias("expected_sales"))


def intermittent_demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return intermittent_demand(read_table(spark, base_dir, "order_lines"))


def late_sales_nowcast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_sales_nowcast(read_table(spark, base_dir, "order_lines"))


# SQL (DuckDB, tables as views) stating what the jobs return, day by day and delay by delay.
INTERMITTENT_DEMAND_FORECAST_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
sold AS (SELECT product_id, order_date AS ds, CAST(sum(quantity) AS DOUBLE) AS units FROM clean GROUP BY 1, 2 HAVING sum(quantity) > 0),
days AS (
    SELECT product_id, unnest(generate_series(min(ds), (SELECT max(order_date) FROM clean), INTERVAL 1 DAY))::DATE AS ds FROM sold GROUP BY 1
), chances AS (
    SELECT product_id, list(CASE WHEN units IS NULL THEN 0.0 ELSE 1.0 END::DOUBLE ORDER BY ds) AS hits FROM days LEFT JOIN sold USING (product_id, ds) GROUP BY 1
), sizes AS (SELECT product_id, list(units ORDER BY ds) AS units FROM sold GROUP BY 1),
final AS (
    SELECT product_id, list_reduce(list_prepend(list_avg(hits), hits), lambda p, x: p + 0.02::DOUBLE * (x - p)) AS sale_chance,
           list_reduce(list_prepend(list_avg(units), units), lambda p, x: p + 0.1::DOUBLE * (x - p)) AS sale_size
    FROM chances JOIN sizes USING (product_id)
)
SELECT product_id, sale_chance, sale_size, 30 * sale_chance * sale_size AS projected_units FROM final
"""

LATE_SALES_NOWCAST_SQL = f"""
WITH known AS (
    SELECT order_date AS ds, sales, date_diff('day', order_date, DATE '2024-06-30') AS age, greatest(date_diff('day', order_date, loaded_at::DATE), 0) AS delay
    FROM ({CLEAN_LINES_SQL}) WHERE loaded_at < TIMESTAMP '2024-07-01' AND order_date <= DATE '2024-06-30'
), cells AS (SELECT age, delay, count(*) AS n FROM known GROUP BY 1, 2),
rates AS (
    SELECT j, coalesce(sum(n) FILTER (delay = j) / sum(n) FILTER (delay <= j), 0) AS late
    FROM (SELECT DISTINCT delay AS j FROM cells WHERE delay >= 1) JOIN cells ON age >= j GROUP BY j
), days AS (SELECT ds, age, coalesce(sum(sales), 0) AS known_sales FROM known GROUP BY 1, 2),
shares AS (SELECT ds, any_value(known_sales) AS known_sales, coalesce(product(1 - late), 1) AS arrived_share FROM days LEFT JOIN rates ON j > age GROUP BY ds)
SELECT ds, known_sales, arrived_share, CASE WHEN arrived_share != 0 THEN known_sales / arrived_share END AS expected_sales FROM shares
"""
