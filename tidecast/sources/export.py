"""Report files: one header-first UTF-8 CSV per forecast, found by its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Predicted Sales", T.DoubleType()),
    T.StructField("Lower Estimate", T.DoubleType()),
    T.StructField("Upper Estimate", T.DoubleType()),
])


HISTORY_SCHEMA = T.StructType([T.StructField("Date", T.DateType()), T.StructField("Sales", T.DoubleType())])

REPORTS_FOLDER = "forecast_reports"
HISTORIES_FOLDER = "histories"


def write_files(rows: DataFrame, path: str, keys: Sequence[str]) -> str:
    """Write the rows of each key as one CSV file, by ``Date``, under ``path/<key>=<value>/``; other keys' files stay.

    Small files take their time for being opened, not for their rows. The number of tasks is
    therefore set here: chosen by size, few tasks would write thousands of files.
    """
    spark = rows.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (
        rows.repartition(tasks, *keys)
        .sortWithinPartitions(*keys, "Date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return path


def export_histories(history: DataFrame, out_dir: str, keys: Sequence[str]) -> str:
    """Write each key's daily history (``ds, y``) as one CSV file, found as its report is."""
    return write_files(history.select(*keys, F.col("ds").alias("Date"), F.col("y").alias("Sales")), f"{out_dir}/{HISTORIES_FOLDER}", keys)


def read_files(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Read what :func:`write_files` wrote, if anything, with the whole-number key recovered from the folder name."""
    keyed = T.StructType([*schema.fields, T.StructField(key, T.LongType())])
    return spark.read.schema(keyed).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def read_histories(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    return read_files(spark, f"{out_dir}/{HISTORIES_FOLDER}", HISTORY_SCHEMA, key)


def export_reports(report: DataFrame, out_dir: str, keys: Sequence[str] = ("run_id",)) -> str:
    """Write each forecast's report rows as one CSV file under ``out_dir/forecast_reports/<key>=<value>/``.

    The data is shuffled on the keys so every forecast's rows meet in one task
    (a report is bounded by its horizon), sorted by date within the file, and
    written with Spark's CSV writer: header ``Date,Predicted Sales,Lower
    Estimate,Upper Estimate``, ISO dates, full-precision numbers, UTF-8.
    Exporting a forecast again replaces its own file only. Returns the folder written.
    """
    path = f"{out_dir}/{REPORTS_FOLDER}"
    out = report.select(
        *keys,
        F.col("date").alias("Date"),
        F.col("predicted_sales").alias("Predicted Sales"),
        F.col("lower_estimate").alias("Lower Estimate"),
        F.col("upper_estimate").alias("Upper Estimate"),
    )
    return write_files(out, path, keys)


def read_reports(spark: SparkSession, out_dir: str, key: str = "run_id") -> DataFrame:
    """Read exported report files back, with the key recovered from the folder name."""
    return read_files(spark, f"{out_dir}/{REPORTS_FOLDER}", REPORT_SCHEMA, key)

