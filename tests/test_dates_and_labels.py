"""Day-first date parsing and label normalisation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidecast.functions.cleaning import normalize_label, parse_day_first
from tidecast.operators.cleaning import parse_order_dates

CASES = [
    ("01/02/2017", dt.date(2017, 2, 1)),
    ("1/2/2017", dt.date(2017, 2, 1)),
    ("  05/11/2020  ", dt.date(2020, 11, 5)),
    ("05/11/2020 13:45", dt.date(2020, 11, 5)),
    ("05-11-2020", dt.date(2020, 11, 5)),
    ("2017-01-02", dt.date(2017, 1, 2)),
    ("31/02/2017", None),
    ("12/13/2023", None),
    ("n/a", None),
    ("TBD", None),
    ("01/01/20x1", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("29/02/2020", dt.date(2020, 2, 29)),
    ("29/02/2021", None),
]


def test_parse_day_first(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.d for r in df.select(parse_day_first("t").alias("d")).collect()]
    assert got == [d for _, d in CASES]


def test_parse_flags_and_strict_mode(spark):
    df = spark.createDataFrame([(1, "01/02/2017"), (2, "n/a"), (3, "  "), (4, None)], "line_id long, order_date string")
    flags = {r.line_id: r.parse_ok for r in parse_order_dates(df).collect()}
    assert flags == {1: True, 2: False, 3: None, 4: None}
    with pytest.raises(Exception, match="unreadable order date"):
        parse_order_dates(df, strict=True).collect()
    ok = df.where(F.col("line_id") != 2)
    assert parse_order_dates(ok, strict=True).count() == 3


def test_normalize_label(spark):
    df = spark.createDataFrame([(" côte-sud ",), ("West  ",), ("",), ("  ",), ("NA",), (None,)], "r string")
    got = [r.n for r in df.select(normalize_label("r").alias("n")).collect()]
    assert got == ["CÔTE-SUD", "WEST", None, None, "NA", None]
