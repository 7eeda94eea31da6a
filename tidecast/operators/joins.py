"""Join helpers that keep per-series joins free of cross joins and single-partition plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ATTACHED = "__attached"


def join_on_keys(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join per-series rows to per-series values on ``keys``.

    With keys, this is an equi-join; adaptive execution broadcasts ``small`` when
    it turns out small at runtime and otherwise shuffles both sides on the keys.
    With no keys, ``small`` is a global result of at most one row: it is
    attached to every row as a scalar subquery (computed once, no join), and
    the job fails if it ever holds more than one row. An empty ``small`` gives
    no rows for an inner join and nulls for a left join.
    """
    if keys:
        return big.join(small, list(keys), how)
    if how not in ("inner", "left"):
        raise ValueError("without keys only inner and left joins are supported")
    value = small.select(F.struct(*small.columns)).scalar()
    out = big.withColumn(_ATTACHED, value)
    if how == "inner":
        out = out.where(F.col(_ATTACHED).isNotNull())
    return out.select(*[F.col(c) for c in big.columns], *[F.col(f"{_ATTACHED}.{c}").alias(c) for c in small.columns])
