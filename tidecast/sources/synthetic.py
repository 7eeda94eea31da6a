"""Demo daily sales generated in Spark: trend, weekly cycle and repeatable normal noise.

For a series of n days and zero-based day i:
y = max(0, 50 + 100·i/(n − 1) + 20·sin(2πi/7) + e), e ~ N(0, 15²),
the trend term being 50 when n = 1. Noise comes from two hashed uniforms per
(seed, series, day) through Box–Muller, so the same input and seed give the
same rows on any cluster layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = 50.0
RAMP = 100.0
WEEKLY_AMPLITUDE = 20.0
NOISE_SD = 15.0
_MASK = (1 << 53) - 1


def hashed_uniform(*cols: Column) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of ``cols``."""
    bits = F.xxhash64(*cols).bitwiseAND(F.lit(_MASK))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def normal_noise(seed: int, keys: Sequence[Column], day: Column, sd: float = NOISE_SD) -> Column:
    u1 = hashed_uniform(F.lit(seed), *keys, day, F.lit(1))
    u2 = hashed_uniform(F.lit(seed), *keys, day, F.lit(2))
    return F.lit(sd) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def synthetic_sales(spans: DataFrame, seed: int = 7, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Generate every day from ``start`` to ``end`` (inclusive) of each span row as ``(keys..., ds, y)``."""
    n = F.datediff("end", "start") + 1
    days = spans.select(*keys, "start", n.alias("__n"), F.explode(F.sequence(F.lit(0), n - 1)).alias("__i"))
    i = F.col("__i").cast("double")
    trend = F.when(F.col("__n") > 1, F.lit(BASE) + F.lit(RAMP) * i / (F.col("__n") - 1)).otherwise(F.lit(BASE))
    weekly = F.lit(WEEKLY_AMPLITUDE) * F.sin(F.lit(2.0 * math.pi / 7.0) * i)
    noise = normal_noise(seed, [F.col(k) for k in keys], F.col("__i"))
    return days.select(*keys, F.date_add("start", F.col("__i")).alias("ds"), F.greatest(trend + weekly + noise, F.lit(0.0)).alias("y"))


def synthetic_sales_job(spark, base_dir: str, seed: int = 7) -> DataFrame:
    """Stand-in daily sales for every series of the prepared series table, over that series' own span."""
    from tidecast.sources.tables import read_table

    spans = read_table(spark, base_dir, "daily_series").groupBy(F.col("series_id").cast("bigint").alias("series_id")).agg(
        F.min("ds").alias("start"), F.max("ds").alias("end")
    )
    return synthetic_sales(spans, seed)
