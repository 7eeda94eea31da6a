"""Generated demo series, checked by their statistical promises."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from tidecast.sources.synthetic import synthetic_sales


def test_synthetic_sales_shape_and_noise(spark):
    spans = spark.createDataFrame(
        [(i, dt.date(2020, 1, 1), dt.date(2020, 1, 1) + dt.timedelta(days=300 + i)) for i in range(40)] + [(99, dt.date(2021, 5, 5), dt.date(2021, 5, 5))],
        "series_id long, start date, end date",
    )
    pdf = synthetic_sales(spans, seed=7).toPandas()
    assert len(pdf) == sum(301 + i for i in range(40)) + 1
    assert (pdf.y >= 0).all()
    again = synthetic_sales(spans, seed=7).toPandas()
    assert pdf.sort_values(["series_id", "ds"]).y.tolist() == again.sort_values(["series_id", "ds"]).y.tolist()
    pdf = pdf[pdf.series_id < 99].copy()
    pdf["i"] = (pd.to_datetime(pdf.ds) - pd.Timestamp("2020-01-01")).dt.days
    n = pdf.series_id + 301
    clean = 50 + 100 * pdf.i / (n - 1) + 20 * np.sin(2 * math.pi * pdf.i / 7)
    resid = (pdf.y - clean)[clean >= 75]
    assert abs(resid.mean()) < 1 and abs(resid.std() - 15) < 1
    assert len(synthetic_sales(spans, seed=8).toPandas().merge(pdf, on=["series_id", "ds"]).query("y_x == y_y")) < 10
