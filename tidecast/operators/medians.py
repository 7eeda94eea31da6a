"""Exact medians per group, also where one group holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.sources.tables import written


def exact_median(values: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """The median of ``column`` per group, as ``keys..., median``; with an even count, the mean of the middle two.

    Equal values are counted first. The counts are then split by range of key and value, so
    a large group spans many partitions. Their totals tell which partitions hold a group's
    middle, and only there are running counts taken. Nulls are skipped; a group of only nulls,
    or with a null key, has no row.
    """
    keys = list(keys)
    present = values.where(F.col(column).isNotNull())
    counts = present.groupBy(*keys, F.col(column).alias("value")).agg(F.count("*").alias("times"))
    ranged = written(counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()), "value_counts")
    group = Window.partitionBy(*keys)
    parts = ranged.groupBy(*keys, "part").agg(F.sum("times").alias("inside"))
    parts = parts.withColumn("upto", F.sum("inside").over(group.orderBy("part"))).withColumn("total", F.sum("inside").over(group))
    first, second = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = parts.select(*keys, "part", (F.col("upto") - F.col("inside")).alias("before"), "upto", first.alias("first"), second.alias("second"))
    middle = middle.where("first <= upto and second > before").drop("upto")
    reached = F.col("before") + F.sum("times").over(Window.partitionBy(*keys, "part").orderBy("value"))
    running = ranged.join(middle, [*keys, "part"]).withColumn("reached", reached)
    holds = lambda rank: (F.col(rank) <= F.col("reached")) & (F.col(rank) > F.col("reached") - F.col("times"))
    of = lambda rank: F.max(F.when(holds(rank), F.col("value")))
    return running.groupBy(*keys).agg(((of("first") + of("second")) / 2).alias("median"))
