"""Alerts for series that stay outside their saved forecast's band, kept current as days arrive.

Every micro-batch writes its days, then the alerts of the series it brings, recomputed from all
days of those series. Each goes to a folder named by the batch, so running a batch again after a
stop replaces its own output and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.model.features import usable_rows
from tidecast.session import run_dir
from tidecast.sources.tables import read_stored, read_table
from tidecast.streaming.daily_sales_stream import arrivals

ALERT = "series_id bigint, first_ds date, last_ds date, side string, n_days bigint, excess double"


def valid_bands(saved: DataFrame) -> DataFrame:
    """The band that judges a series' day: of the runs that forecast it, the latest one's."""
    latest = F.max(F.struct("created_at", "run_id", "yhat_lower", "yhat_upper")).alias("run")
    return saved.where("is_future").groupBy("series_id", "ds").agg(latest).select("series_id", "ds", F.col("run.yhat_lower").alias("lower"), F.col("run.yhat_upper").alias("upper"))


def band_alerts(days: DataFrame, bands: DataFrame, min_days: int = 3) -> DataFrame:
    """Longest sequences of at least ``min_days`` judged days on one side of the band, one row each.

    A series' date with different values is left out, as are dates without a band; neither
    ends a sequence. A NaN bound is never crossed.
    """
    observed = days.groupBy("series_id", "ds").agg(F.min("y").alias("y"), F.max("y").alias("most")).where("y = most")
    above = ~F.isnan("upper") & (F.col("y") > F.col("upper"))
    below = ~F.isnan("lower") & (F.col("y") < F.col("lower"))
    side = F.when(above, "above").when(below, "below").otherwise("inside")
    beyond = F.when(above, F.col("y") - F.col("upper")).when(below, F.col("lower") - F.col("y"))
    judged = observed.join(bands, ["series_id", "ds"]).select("series_id", "ds", side.alias("side"), beyond.alias("beyond"))
    in_order = Window.partitionBy("series_id").orderBy("ds")
    turned = judged.withColumn("turn", (F.lag("side").over(in_order) != F.col("side")).cast("int"))
    runs = turned.withColumn("run", F.coalesce(F.sum("turn").over(in_order), F.lit(0))).where("side <> 'inside'").groupBy("series_id", "run", "side").agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count("*").alias("n_days"), F.sum("beyond").alias("excess")
    )
    return runs.where(F.col("n_days") >= min_days).select("series_id", "first_ds", "last_ds", "side", "n_days", "excess")


def update_alerts(arrived: DataFrame, batch: int, bands: DataFrame, store_dir: str) -> None:
    """Add one batch of ``series_id, ds, y`` to the store and restate the alerts of its series."""
    spark = arrived.sparkSession
    usable_rows(arrived).write.mode("overwrite").parquet(f"{store_dir}/days/batch={batch}")
    days = read_stored(spark, f"{store_dir}/days", "series_id bigint, ds date, y double, batch bigint").where(F.col("batch") <= batch)
    touched = days.where(F.col("batch") == batch).select("series_id").distinct()
    alerts = band_alerts(days.join(touched, "series_id", "left_semi"), bands)
    # A series without alerts leaves an empty row, which supersedes its earlier alerts.
    touched.join(alerts, "series_id", "left").write.mode("overwrite").parquet(f"{store_dir}/alerts/batch={batch}")


def current_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The alerts of each series as its last batch left them."""
    rows = read_stored(spark, f"{store_dir}/alerts", f"{ALERT}, batch bigint")
    last = rows.groupBy("series_id").agg(F.max("batch").alias("batch"))
    return rows.join(last, ["series_id", "batch"], "left_semi").where("side is not null").drop("batch")


def watch_forecasts(series: DataFrame, saved: DataFrame, store_dir: str) -> None:
    """Take in what has arrived in the stream ``series`` since the last call with the same ``store_dir``."""
    bands = valid_bands(saved)
    query = series.writeStream.foreachBatch(lambda rows, batch: update_alerts(rows, batch, bands, store_dir))
    query.option("checkpointLocation", f"{store_dir}/progress").trigger(availableNow=True).start().awaitTermination()


def forecast_watch_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """All alerts once every row of the daily series has arrived."""
    store = store_dir or run_dir(spark, "forecast_watch")
    watch_forecasts(arrivals(spark, base_dir, "daily_series"), read_table(spark, base_dir, "saved_forecasts"), store)
    return current_alerts(spark, store)


# SQL (DuckDB, tables as views) stating the alerts after the last row.
FORECAST_WATCH_SQL = """
WITH observed AS (
    SELECT series_id, ds, min(y) AS y FROM daily_series WHERE y IS NOT NULL AND NOT isnan(y) GROUP BY 1, 2 HAVING count(DISTINCT y) = 1
), bands AS (
    SELECT series_id, ds, yhat_lower AS lower, yhat_upper AS upper FROM saved_forecasts WHERE is_future
    QUALIFY row_number() OVER (PARTITION BY series_id, ds ORDER BY created_at DESC, run_id DESC) = 1
), judged AS (
    SELECT series_id, ds, CASE WHEN NOT isnan(upper) AND y > upper THEN 'above' WHEN NOT isnan(lower) AND y < lower THEN 'below' ELSE 'inside' END AS side,
           greatest(y - upper, lower - y) AS beyond FROM observed JOIN bands USING (series_id, ds)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) - row_number() OVER (PARTITION BY series_id, side ORDER BY ds) AS run FROM judged
)
SELECT series_id, min(ds) AS first_ds, max(ds) AS last_ds, side, count(*) AS n_days, sum(beyond) AS excess
FROM numbered WHERE side != 'inside' GROUP BY series_id, side, run HAVING count(*) >= 3
"""
