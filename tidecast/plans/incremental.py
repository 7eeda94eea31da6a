"""Late and repeated deliveries: upsert order lines by line id and restate only the touched days.

Both tables only ever grow by whole batches. A batch writes its lines, and for every stored line
that it brings again a note that the old row is replaced, into a folder named by the batch's
number; then it writes the days it touches into another. It looks only at earlier batches, so
running it again, also after a stop, writes the same folders again and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.cleaning import sum_or_zero
from tidecast.functions.sql_text import CLEAN_LINES_SQL
from tidecast.operators.cleaning import CLEAN_COLUMNS, clean_order_lines, dated_lines, with_outcome
from tidecast.session import run_dir
from tidecast.sources.tables import read_stored, read_table, written

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)
FIRST_BATCH = 0
DAILY_SCHEMA = "region string, ds date, y double, n_lines bigint, batch bigint"


def _cutoff(cutoff: dt.datetime):
    """The cut-off as a timestamp without time zone, built from its text so no zone applies."""
    return F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def loaded_before(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return lines.where(F.col("loaded_at") < _cutoff(cutoff))


def loaded_since(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return lines.where(F.col("loaded_at") >= _cutoff(cutoff))


def batch_number(cutoff: dt.datetime) -> int:
    """The number of the batch of lines loaded since a cut-off; later cut-offs have greater ones."""
    return int(f"{cutoff:%Y%m%d%H%M%S}")


def region_daily(clean: DataFrame) -> DataFrame:
    """Daily sales per normalised region from clean lines (one row per line id)."""
    return clean.where(F.col("region").isNotNull()).groupBy("region", F.col("order_date").alias("ds")).agg(
        sum_or_zero("sales").alias("y"), F.count(F.lit(1)).alias("n_lines")
    )


def _line_rows(like: DataFrame, store_dir: str) -> DataFrame:
    """All rows of the line table: lines, and notes (``replaced_batch`` set) of lines replaced by a later batch."""
    fields = ", ".join(f"{name} {kind}" for name, kind in like.dtypes)
    return read_stored(like.sparkSession, f"{store_dir}/lines", f"{fields}, replaced_batch bigint, batch bigint, order_month string")


def stored_lines(like: DataFrame, store_dir: str, upto: int | None = None) -> DataFrame:
    """The stored lines as the last batch left them, or as the batches below ``upto`` did.

    ``like`` has the table's columns. A replaced line and its note lie in the same month, so a
    filter on ``order_month`` leaves the other months unread. The notes' keys are written out first:
    their size is then known, and while they are few, the lines are not shuffled to find them.
    """
    rows = _line_rows(like, store_dir)
    if upto is not None:
        rows = rows.where(F.col("batch") < upto)
    replaced = rows.where("replaced_batch is not null").select("line_id", "order_month", F.col("replaced_batch").alias("batch"))
    replaced = written(replaced, "replaced_lines")
    return rows.where("replaced_batch is null").drop("replaced_batch").join(replaced, ["line_id", "order_month", "batch"], "left_anti")


def upsert_lines(clean: DataFrame, store_dir: str, batch: int) -> None:
    """Write one batch of clean lines; each replaces the stored line of the same id."""
    rows = clean.withColumn("replaced_batch", F.lit(None).cast("bigint")).withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    # Without earlier batches there is nothing to replace, so the lines need no comparison.
    if _line_rows(clean, store_dir).where(F.col("batch") < batch).select("batch").take(1):
        rows = rows.unionByName(_replacement_notes(clean, store_dir, batch))
    # Each month's rows gather in few tasks, so a batch writes few files.
    rows.hint("rebalance", "order_month").write.mode("overwrite").partitionBy("order_month").parquet(f"{store_dir}/lines/batch={batch}")


def _replacement_notes(clean: DataFrame, store_dir: str, batch: int) -> DataFrame:
    """A note for every line stored before ``batch`` that its clean lines bring again."""
    stored = stored_lines(clean, store_dir, batch)
    # Only keys are compared with all stored lines; whole rows are then read for those found.
    found = written(stored.select("line_id", "order_month").join(clean.select("line_id"), "line_id", "left_semi"), "found_lines")
    again = stored.join(found, ["line_id", "order_month"], "left_semi")
    return again.select(*clean.columns, F.col("batch").alias("replaced_batch"), "order_month")


def stored_days(spark: SparkSession, store_dir: str) -> DataFrame:
    """The daily table ``region, ds, y, n_lines``: of each day, the row of the last batch that touched it."""
    rows = read_stored(spark, f"{store_dir}/daily", DAILY_SCHEMA)
    newest = rows.groupBy("region", "ds").agg(F.max(F.struct("batch", "y", "n_lines")).alias("last"))
    return newest.select("region", "ds", "last.y", "last.n_lines").where("n_lines > 0")


def restate_days(arrived: DataFrame, store_dir: str, batch: int) -> None:
    """Upsert one batch of order lines and write the days it touches anew.

    Those are the days of its lines and of the lines they replace. Their totals come from the
    stored lines of their months alone; a day that lost all its lines gets a row with none.
    """
    clean = written(dated_lines(arrived, ["region", "sales"]).withColumnRenamed("ds", "order_date"), "arrived_lines")
    upsert_lines(clean, store_dir, batch)
    touched = _line_rows(clean, store_dir).where((F.col("batch") == batch) & F.col("region").isNotNull()).select("region", "order_date", "order_month").distinct()
    lines = stored_lines(clean, store_dir, batch + 1)
    # A list of months is bounded by the calendar.
    lines = lines.join(F.broadcast(touched.select("order_month").distinct()), "order_month", "left_semi").join(touched, ["region", "order_date"], "left_semi")
    days = touched.select("region", F.col("order_date").alias("ds")).join(region_daily(lines), ["region", "ds"], "left")
    restated = days.select("region", "ds", F.coalesce("y", F.lit(0.0)).alias("y"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"))
    restated.write.mode("overwrite").parquet(f"{store_dir}/daily/batch={batch}")


def order_lines_upsert(lines: DataFrame, store_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the clean table from lines loaded before ``cutoff`` (first run only), then upsert the rest.

    Lines without a usable order date go to ``quarantine`` beside the table, one folder for each
    batch. It is written last, so where the first batch has one, that batch is complete.
    """
    def apply(own: DataFrame, batch: int) -> None:
        rows = written(with_outcome(own), "arrived_lines")
        upsert_lines(rows.where("outcome = 'clean'").select(*CLEAN_COLUMNS), store_dir, batch)
        unusable = rows.where("outcome = 'quarantine'").select("line_id", "order_date_text", "reason", "loaded_at")
        unusable.write.mode("overwrite").parquet(f"{store_dir}/quarantine/batch={batch}")

    if read_stored(lines.sparkSession, f"{store_dir}/quarantine/batch={FIRST_BATCH}") is None:
        apply(loaded_before(lines, cutoff), FIRST_BATCH)
    apply(loaded_since(lines, cutoff), batch_number(cutoff))
    return stored_lines(clean_order_lines(lines), store_dir).select(*CLEAN_COLUMNS)


def incremental_daily_sales(lines: DataFrame, store_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Keep a daily region sales table current, restating only the days the new batch touches."""
    if read_stored(lines.sparkSession, f"{store_dir}/daily/batch={FIRST_BATCH}") is None:
        restate_days(loaded_before(lines, cutoff), store_dir, FIRST_BATCH)
    restate_days(loaded_since(lines, cutoff), store_dir, batch_number(cutoff))
    return stored_days(lines.sparkSession, store_dir)


def _store_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """A new store folder for one run; pass an existing folder to keep applying batches to it."""
    tag = "".join(ch if ch.isalnum() else "_" for ch in base_dir.strip("/"))
    return run_dir(spark, f"{name}/{tag}")


def order_lines_upsert_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    return order_lines_upsert(read_table(spark, base_dir, "order_lines"), store_dir or _store_dir(spark, "upsert", base_dir))


def incremental_daily_sales_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    return incremental_daily_sales(read_table(spark, base_dir, "order_lines"), store_dir or _store_dir(spark, "incremental", base_dir))


# SQL (DuckDB, tables as views): by their laws both jobs equal a full recompute.
ORDER_LINES_UPSERT_SQL = CLEAN_LINES_SQL

INCREMENTAL_DAILY_SALES_SQL = f"""
SELECT region, order_date AS ds, coalesce(sum(sales), 0) AS y, count(*) AS n_lines
FROM ({CLEAN_LINES_SQL}) WHERE region IS NOT NULL GROUP BY 1, 2
"""
