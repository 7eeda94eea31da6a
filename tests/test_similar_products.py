"""Products matched by the words of their names, and forecasts borrowed from them."""

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest

from tidecast.plans.similar_products import similar_by_words, similar_product_forecast
from tidecast.sources.tables import read_table
from tests.oracle import duckdb_rows
from tidecast.functions.sql_text import CLEAN_LINES_SQL


def similarity(a, b):
    return len(a & b) / len(a | b)


def best(words, others, k=10):
    return sorted((s for s in (similarity(words, o) for o in others) if s > 0), reverse=True)[:k]


def test_matches_are_the_most_similar_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(25)]
    # A third of all products share one word, many are equal, and each has a word of its own.
    rows = [(i, sorted({*rng.sample(vocabulary, rng.randint(0, 6)), f"model-{i}", *(["hot"] if i % 3 == 0 else [])}), i % 4 == 0) for i in range(600)]
    rows += [(600 + i, ["w1", "w2"], False) for i in range(30)] + [(700, [], True), (701, ["unheard"], True)]
    got = similar_by_words(spark.createDataFrame(rows, "product_id long, words array<string>, thin boolean")).toPandas()
    words = {i: set(w) for i, w, _ in rows}
    seasoned = [words[i] for i, _, thin in rows if not thin]
    assert all(np.isclose(s, similarity(words[p], words[n])) for p, n, s in got.itertuples(index=False))
    assert not got.duplicated(["product_id", "neighbour"]).any()
    found = got.groupby("product_id").similarity.apply(lambda s: sorted(s, reverse=True)).to_dict()
    for i, _, thin in rows:
        assert np.allclose(found.get(i, []), best(words[i], seasoned) if thin else [])


def test_long_names_are_matched_by_their_rarest_words(spark):
    rng = random.Random(6)
    # Frequent filler words and rarer ones that tell what the product is.
    kinds = [[f"kind{k}-{j}" for j in range(6)] for k in range(20)]
    rows = [(i, sorted({*rng.sample(kinds[i % 20], 5), *rng.sample([f"filler{j}" for j in range(12)], 9)}), i >= 300) for i in range(340)]
    got = similar_by_words(spark.createDataFrame(rows, "product_id long, words array<string>, thin boolean")).toPandas()
    words = {i: set(w) for i, w, _ in rows}
    hits = wanted = 0
    for i in range(300, 340):
        least = best(words[i], [words[j] for j in range(300)])[-1]
        hits += sum(similarity(words[i], words[n]) >= least for n in got[got.product_id == i].neighbour)
        wanted += 10
    assert hits >= 0.9 * wanted, hits / wanted


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_follow_from_the_listed_neighbours(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = similar_product_forecast(read_table(spark, base, "order_lines")).toPandas()
    lines = pd.DataFrame(duckdb_rows(base, f"SELECT product_id, order_date, sales, product_name FROM ({CLEAN_LINES_SQL})")[1], columns=["p", "ds", "y", "name"])
    today, dates = lines.ds.max(), lines.groupby("p").ds.nunique()
    words = lines.groupby("p").name.first().str.lower().str.split().map(set)
    seasoned = dates.index[dates >= 60]
    assert sorted(got.product_id) == sorted(dates.index[dates < 60])
    by_product = {p: rows for p, rows in lines.groupby("p")}
    season = (today - dt.timedelta(364), today - dt.timedelta(335))
    for row in got.itertuples():
        similar = [similarity(words[row.product_id], words[n]) for n in row.neighbours]
        assert set(row.neighbours) <= set(seasoned) and np.allclose(similar, best(words[row.product_id], words[seasoned]))
        own = by_product[row.product_id]
        factors = []
        for n in row.neighbours:
            other = by_product[n]
            since = other.y[other.ds >= own.ds.min()].sum()
            if since > 0:
                factors.append(other.y[other.ds.between(*season)].sum() / since)
        assert np.isclose(row.own_sales, own.y.sum())
        assert np.isclose(row.projected_sales, own.y.sum() * np.mean(factors)) if factors else np.isnan(row.projected_sales)


def test_no_lines_give_no_forecasts(spark, small_dir):
    assert similar_product_forecast(read_table(spark, small_dir, "order_lines").limit(0)).count() == 0
