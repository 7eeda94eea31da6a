"""Tables that a job writes on the way, so that a lost executor never costs more than one step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidecast.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
