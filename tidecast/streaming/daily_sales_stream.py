"""Daily sales per region kept current from a stream of order lines.

Every micro-batch is upserted by ``line_id`` into a table of lines, and the days it touches
are recomputed from there. So a redelivered line replaces itself, a line counts however
late it comes, and replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidecast.functions.sql_text import CLEAN_LINES_SQL
from tidecast.plans.incremental import restate_days, stored_days
from tidecast.session import run_dir
from tidecast.sources.tables import table_path


def restating(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts the batch's lines and restates their days."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        restate_days(batch, table_dir, batch_id)

    return apply


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet", max_files_per_trigger: int = 1000) -> DataFrame:
    """The Parquet files in ``folder`` matching ``file_glob`` as a stream, ``max_files_per_trigger`` at a time in arrival order."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("pathGlobFilter", file_glob).parquet(folder)


def arrivals(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table as a stream. The table may be one Parquet file or a folder of part files."""
    source = table_path(base_dir, name)
    table = spark.read.parquet(source)
    own_name = os.path.basename(source)
    if [os.path.basename(file) for file in table.inputFiles()] == [own_name]:
        return file_stream(spark, base_dir, table.schema, own_name)
    return file_stream(spark, source, table.schema)


def start_region_daily_stream(lines: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start the stream of order lines ``lines``; the query processes what is available and then stops."""
    query = lines.writeStream.foreachBatch(restating(table_dir)).option("checkpointLocation", checkpoint_dir)
    return query.trigger(availableNow=True).start()


def streaming_daily_sales_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the order-line table until all of it has arrived; return the daily table.

    Without ``out_dir`` the run starts from scratch in a new folder; with one it resumes from
    the progress saved there.
    """
    out = out_dir or run_dir(spark, "stream_daily")
    start_region_daily_stream(arrivals(spark, base_dir, "order_lines"), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return stored_days(spark, f"{out}/table")


# SQL (DuckDB, tables as views): once every line has arrived the stream equals the batch rollup.
STREAMING_DAILY_SALES_SQL = f"""
SELECT region, order_date AS ds, coalesce(sum(sales), 0) AS y, count(*) AS n_lines
FROM ({CLEAN_LINES_SQL}) WHERE region IS NOT NULL GROUP BY 1, 2
"""
