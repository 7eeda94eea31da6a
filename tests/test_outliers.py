"""Exact medians and the history screened of mistyped lines."""

import os
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare, duckdb_rows
from tidecast.operators.medians import exact_median
from tidecast.plans.outlier_jobs import OUTLIER_SCREENED_HISTORY_SQL, outlier_screened_history, outlier_screened_history_job
from tidecast.sources.tables import read_table


def test_medians_of_even_odd_and_hot_groups(spark):
    pick = random.Random(4)
    groups = {"hot": [pick.random() for _ in range(6000)], "ties": [1.0] * 500 + [2.0] * 500, "even": [4.0, 1.0, 3.0, 2.0], "odd": [5.0, -1.0, 2.0], "one": [7.0]}
    groups |= {f"g{i}": [pick.randrange(5) / 2 for _ in range(pick.randrange(1, 9))] for i in range(60)}
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("none", None), ("odd", None)]
    table = spark.createDataFrame(rows, "name string, price double").repartition(7)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        # Many partitions, so the hot group spans several.
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = {r["name"]: r["median"] for r in exact_median(table, ["name"], "price").collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {k: median(v) for k, v in groups.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_screened_history_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = outlier_screened_history_job(spark, base)
    columns, want = duckdb_rows(base, OUTLIER_SCREENED_HISTORY_SQL)
    assert compare(got.columns, [tuple(r) for r in got.collect()], columns, want) is None


def test_outliers_are_quarantined_and_nothing_is_lost(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "order_lines")
    for _ in range(2):
        days = outlier_screened_history(lines, scratch).agg(F.sum("n_outliers").alias("n"), F.sum("outlier_sales").alias("s")).first()
    kept = spark.read.parquet(os.path.join(scratch, "outliers"))
    assert kept.count() == days.n and abs(kept.agg(F.coalesce(F.sum("sales"), F.lit(0))).first()[0] - days.s) < 1e-6
    assert kept.where("unit_price <= 100 * usual_price").isEmpty()
    assert outlier_screened_history(lines.limit(0), scratch).count() == 0
